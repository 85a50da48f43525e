"""Tests for domain posteriors and for fitting sampling rates to token targets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from duebook.llm.domains import UNKNOWN_DOMAIN, fit_domain_model
from duebook.llm.mixing import MixTargets, fit_mix
from duebook.llm.training import SampleLimits
from tests.llm.brute_force import generate_text
from tests.support import to_multiset, by_key

SYLLABLES = {"big": "ba de fi", "mid": "go hu ka", "low": "le mi no"}
DOMAIN_CYCLE = ["big"] * 7 + ["mid"] * 2 + ["low"]


@pytest.fixture(scope="module")
def docs(corpus):
    rng = random.Random(11)
    texts = [
        generate_text(rng, rng.randint(5, 40), SYLLABLES[DOMAIN_CYCLE[n % 10]])
        for n in range(900)
    ]
    edge_cases = [
        (900, "ba go " * 20),
        (901, None),
        (902, "xyz"),
        (None, "ba"),
        (0, texts[0]),
    ]
    source = when(col("doc_id") % 3 > 0, "hot").when(col("doc_id") % 9 > 0, "cold")
    return corpus([*enumerate(texts), *edge_cases]).withColumn("source", source)


@pytest.fixture(scope="module")
def model(docs, labelled):
    return fit_domain_model(
        docs, labelled(((n, DOMAIN_CYCLE[n % 10]) for n in range(300)), "string")
    )


def expected_tokens(mix) -> Counter:
    totals = Counter()
    for row in mix.rates.collect():
        for name, share in {**row.posteriors, row.source: 1, "all": 1}.items():
            totals[name] += row.rate * row.n_tokens * share
    return totals


def test_posteriors_are_confident_for_single_domain_texts_and_split_for_mixed(
    corpus, docs, model
):
    docs = docs.drop("source").distinct().union(corpus([(903, "le mi " * 500_000)]))
    posteriors = by_key(
        docs.select("doc_id", model.posteriors().alias("p")), "doc_id", "p"
    )
    assert all(
        posteriors[n][model.domains.index(DOMAIN_CYCLE[n % 10])] > 0.99
        for n in range(300, 900)
    )
    assert posteriors[900] == pytest.approx([0.5, 0, 0.5], abs=0.2)
    assert posteriors[901] == posteriors[902] == pytest.approx([1 / 3] * 3)
    assert posteriors[903] == pytest.approx([0, 1, 0], abs=1e-6)


def test_expected_totals_meet_domain_and_source_targets(docs, model):
    domains = {"big": 2, "mid": 1, "low": 1}
    sources = {"hot": 1, "cold": 1}
    mix = fit_mix(
        docs, model, length("text"), MixTargets(domains, sources, max_rate=9.0)
    )
    totals = expected_tokens(mix)
    corpus_tokens = docs.agg(F.sum(length("text"))).first()[0]
    shares = {name: tokens / corpus_tokens for name, tokens in totals.items()}
    target_shares = {
        "all": 1,
        "big": 0.5,
        "mid": 0.25,
        "low": 0.25,
        "hot": 0.5,
        "cold": 0.5,
        None: 0,
    }
    assert shares == pytest.approx(target_shares, abs=0.005)
    assert all(
        total.expected == pytest.approx(totals[total.name]) for total in mix.totals
    )

    rates = mix.rates.collect()
    sample = mix.sample(docs)
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rates)
    assert sample.columns == docs.columns
    assert to_multiset(sample, "doc_id") == to_multiset(
        (row.doc_id,) for row in rates for _ in range(row.copies)
    )
    assert sum(row.copies * row.n_tokens for row in rates) == pytest.approx(
        corpus_tokens, rel=0.1
    )


def test_default_targets_scale_with_square_root_of_available_tokens(docs, model):
    mix = fit_mix(docs, model, length("text"), MixTargets(token_share=0.5))
    null, cold, hot = (total for total in mix.totals if total.kind == "source")
    for minority in (null, cold):
        assert hot.target / minority.target == pytest.approx(
            (hot.available / minority.available) ** 0.5
        )
    assert all(
        total.expected == pytest.approx(total.target, rel=0.01) for total in mix.totals
    )


def test_high_cardinality_sources_get_individual_targets(corpus, labelled):
    sizes = [4] * 256 + [1] * 1000
    docs = corpus(enumerate("x" * size for size in sizes)).withColumn(
        "source", col("doc_id")
    )
    mix = fit_mix(docs, fit_domain_model(docs, labelled([], "string")), length("text"))
    scale = sum(sizes) / sum(size**0.5 for size in sizes)
    expected = {n: scale / size**0.5 for n, size in enumerate(sizes)}
    assert by_key(mix.rates, "doc_id", "rate") == pytest.approx(expected, rel=0.01)


def test_learns_all_labelled_domains_including_rare_ones(corpus, labelled):
    names = ["common"] * 300 + [f"rare{n}" for n in range(70)]
    docs = corpus(enumerate(names))
    labels = labelled(enumerate(names), "string")
    model = fit_domain_model(docs, labels, SampleLimits(documents=100))
    assert model.domains == tuple(sorted(set(names)))
    posteriors = by_key(
        docs.select("doc_id", model.posteriors().alias("p")), "doc_id", "p"
    )
    assert all(
        model.domains[p.index(max(p))] == names[n] for n, p in posteriors.items()
    )
    with pytest.raises(ValueError, match="No document of common"):
        fit_domain_model(docs, labels, SampleLimits(text_bytes=5))


def test_infeasible_target_is_capped_by_max_rate(docs, model):
    targets = MixTargets(
        {"big": 1, "low": 1}, flattening=1, token_share=0.6, max_rate=1.0
    )
    mix = fit_mix(docs, model, length("text"), targets)
    [low] = (total for total in mix.totals if total.name == "low")
    assert low.target > low.expected == pytest.approx(low.available, rel=0.01)
    assert mix.rates.agg(F.max("copies")).first()[0] == 1


@pytest.mark.parametrize(
    ("sizes", "kept"),
    [
        ({"only": 50}, {"only": 50}),
        ({"a": 40, "b": 40, None: 40}, {"a": 40, "b": 40, None: 40}),
        ({"large": 900, "small": 100}, {"large": 0.75 * 100 / 0.23, "small": 100}),
        ({"large": 3000, "tiny": 1}, {"large": 3000, "tiny": 1}),
    ],
)
def test_largest_mix_downsamples_only_as_required_by_targets(
    corpus, labelled, sizes, kept
):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    docs = corpus(enumerate(sources)).withColumn("source", col("text"))
    model = fit_domain_model(docs, labelled([], "string"))
    mix = fit_mix(docs, model, lit(7), MixTargets(token_share=None, max_rate=1.0))
    rates = by_key(mix.rates.groupBy("source").sum("rate"), "source", "sum(rate)")
    assert mix.converged and rates == pytest.approx(kept, rel=0.02)
    assert len(set(sizes.values())) > 1 or to_multiset(mix.sample(docs)) == to_multiset(
        docs
    )


def test_rates_match_dense_gradient_descent_and_non_convergence_is_logged(
    docs, model, caplog
):
    targets = MixTargets(
        {"big": 1, "mid": 1, "low": 2}, {"hot": 1, "cold": 1}, max_rate=3.0
    )
    mix = fit_mix(docs, model, length("text"), targets, max_steps=3)
    assert not mix.converged and "still moving after 3 steps" in caplog.text

    rows = mix.rates.collect()
    shares = {"big": 0.25, "mid": 0.25, "low": 0.5, "hot": 0.5, "cold": 0.5, None: 0}
    membership = np.array(
        [[{**r.posteriors, r.source: 1}.get(n, 0) for n in shares] for r in rows]
    )
    tokens = np.array([row.n_tokens for row in rows])
    rates = np.ones(len(rows))
    for _ in range(3):
        residuals = (rates * tokens) @ membership - tokens.sum() * np.array(
            list(shares.values())
        )
        rates = np.clip(
            rates - 2 / 3 * membership @ (residuals / (tokens @ membership)), 0, 3
        )
    assert [row.rate for row in rows] == pytest.approx(rates)


def test_tables_without_labels_or_tokens(docs, labelled):
    model = fit_domain_model(docs, labelled([], "string"))
    assert model.domains == (UNKNOWN_DOMAIN,)
    assert fit_mix(docs.limit(0), model, length("text")).rates.collect() == []
    null_text_docs = docs.filter(col("text").isNull())
    assert to_multiset(
        fit_mix(null_text_docs, model, length("text")).rates, "doc_id", "rate"
    ) == to_multiset([(901, 1.0)])
    with pytest.raises(ValueError, match="no domain law"):
        fit_mix(docs, model, length("text"), MixTargets({"law": 1}))
