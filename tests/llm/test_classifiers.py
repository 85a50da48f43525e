"""Tests for the quality and toxicity classifiers: held-out accuracy and edge cases."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from duebook.llm.quality import fit_linear_svm, fit_quality, log_count_ratios
from duebook.llm.toxicity import CompressionDictionaries, _make_compressor, fit_toxicity
from duebook.llm.training import SampleLimits, sample_labelled_documents
from tests.llm.brute_force import generate_text
from tests.support import to_multiset, by_key

# Nonsense words used as placeholders for insults.
INSULTS = ["zorblax", "quixwump", "vryst", "plonkus"]


def generate_corrupted_text(rng: random.Random) -> str:
    """Generate synthetic low-quality text with symbol noise or repeated words."""
    words = generate_text(rng, 40).split()
    if rng.random() < 0.5:
        return " ".join(f"{word}###" for word in words)
    return " ".join(word for word in words[:4] for _ in range(10))


def generate_toxic_text(rng: random.Random) -> str:
    words = generate_text(rng, 60).split() + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(words, len(words)))


def collect_scores(docs, model) -> dict:
    return by_key(
        docs.select("doc_id", model.score().alias("score")), "doc_id", "score"
    )


def test_log_count_ratios_ignore_rare_features():
    ratios = log_count_ratios(np.array([3, 0, 1]), np.array([0, 3, 0]))
    assert ratios == pytest.approx([np.log(4), -np.log(4), 0])


def test_coordinate_descent_finds_maximum_margin():
    points = [(np.array([0]), np.array([x], np.float32)) for x in (2, 5, -2, -7)]
    weights, bias = fit_linear_svm(points, np.array([1, 1, -1, -1]), 1, cost=100)
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.05)


def test_coordinate_descent_loss_matches_grid_search():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 2)).astype(np.float32)
    signs = np.sign(points @ [1, -2] + rng.normal(size=40) + 0.5)

    def loss(models: np.ndarray) -> np.ndarray:
        margins = signs * (models[:, :2] @ points.T + models[:, 2:])
        return (models**2).sum(axis=1) / 2 + np.maximum(1 - margins, 0).sum(axis=1)

    weights, bias = fit_linear_svm(
        [(np.arange(2), point) for point in points], signs, 2, cost=1
    )
    grid = np.mgrid[-3:3:0.1, -3:3:0.1, -3:3:0.1].reshape(3, -1).T
    assert loss(np.array([[*weights, bias]]))[0] <= 1.02 * loss(grid).min()


def test_sample_respects_document_and_byte_limits_without_truncating(corpus, labelled):
    docs = corpus((n, "x" * (10_000 if n % 2 else 10)) for n in range(60))
    labels = labelled(
        [*((n, 1) for n in range(50)), (2, 0), (55, None), (None, 1), (99, 1)]
    )
    assert (
        sample_labelled_documents(docs, labels, SampleLimits(documents=7)).count() == 7
    )
    byte_limited = sample_labelled_documents(
        docs, labels, SampleLimits(text_bytes=5_000)
    )
    assert to_multiset(byte_limited) == to_multiset(
        (n, "x" * 10, 1) for n in range(0, 50, 2)
    )


def test_quality_generalizes_and_scores_edge_cases(corpus, labelled):
    rng = random.Random(1)
    texts = {
        n: generate_text(rng, 40) if n % 4 else generate_corrupted_text(rng)
        for n in range(240)
    }
    edge_cases = {300: None, 301: "", 302: generate_text(rng, 500_000), None: texts[1]}
    labels = labelled(
        [*((n, int(n % 4 > 0)) for n in range(160)), (300, 1), (301, None)]
    )
    model = fit_quality(corpus([*(texts | edge_cases).items(), (1, texts[1])]), labels)
    scores = collect_scores(corpus((texts | edge_cases).items()), model)
    assert [scores[n] >= 0.5 for n in range(160, 240)] == [
        n % 4 > 0 for n in range(160, 240)
    ]
    assert 0 <= scores[300] == scores[301] <= 1
    assert scores[302] >= 0.5
    assert scores[None] == scores[1]


def test_toxicity_generalizes_and_scores_full_texts(corpus, labelled):
    rng = random.Random(2)
    texts = {
        n: generate_text(rng, 60) if n % 4 else generate_toxic_text(rng)
        for n in range(240)
    }
    long_text = generate_text(rng, 100_000)
    edge_cases = {
        300: None,
        301: "",
        302: long_text,
        303: f"{long_text} {' and so on, '.join(INSULTS * 9).upper()}!",
    }
    labels = labelled(
        [*((n, int(n % 4 == 0)) for n in range(160)), (300, 0), (301, None)]
    )
    model = fit_toxicity(
        corpus([*(texts | edge_cases).items(), (1, texts[1]), (None, "")]), labels
    )
    scores = collect_scores(corpus((texts | edge_cases).items()), model)
    assert [scores[n] >= 0.5 for n in range(160, 240)] == [
        n % 4 == 0 for n in range(160, 240)
    ]
    assert [scores[n] >= 0.5 for n in edge_cases] == [False, False, False, True]


def test_toxicity_scores_use_both_dictionaries_and_match_brute_force(corpus, labelled):
    rng = random.Random(5)
    texts = {
        n: (
            f"{generate_text(rng, 60)} kind regards"
            if n % 4
            else generate_toxic_text(rng)
        )
        for n in range(200)
    }
    docs = corpus([*texts.items(), (200, f"{INSULTS[0]}, kind regards")])
    model = fit_toxicity(docs, labelled((n, int(n % 4 == 0)) for n in texts))
    toxic_dict = model.dictionaries.toxic
    non_toxic_dict = model.dictionaries.ordinary
    assert (
        any(word[:5].encode() in toxic_dict for word in INSULTS)
        and b"regar" in non_toxic_dict
    )
    scores = collect_scores(docs, model)
    assert (
        scores[200]
        < collect_scores(
            docs, replace(model, dictionaries=CompressionDictionaries(toxic_dict))
        )[200]
    )

    for n in range(8):
        data = f" {texts[n]} ".encode()
        windows = [
            data[offset : offset + 60] + bytes(32)
            for offset in range(0, len(data) - 12, 48)
        ]
        compressors = map(_make_compressor, (b"", toxic_dict, non_toxic_dict))
        baseline_sizes, *sizes_by_dict = (
            [len(compress(w)) for w in windows] for compress in compressors
        )
        gains = np.subtract(baseline_sizes, sizes_by_dict)
        logits = sum(
            table[gain + len(table) // 2]
            for table, gain in zip(model.gain_logits, gains)
        )
        max_span_sum = max(
            0, *(logits[a:b].sum() for a, b in combinations(range(len(logits) + 1), 2))
        )
        margin = max_span_sum - np.log(len(logits) + 1) - model.threshold
        assert scores[n] == pytest.approx(1 / (1 + np.exp(-margin)))


@pytest.mark.parametrize(
    ("fit", "labels", "answer"),
    [
        (fit_quality, [], True),
        (fit_quality, [(1, 0)], False),
        (fit_quality, [(2, 0), (3, 1), (4, 1)], True),
        (fit_toxicity, [], False),
        (fit_toxicity, [(1, 1)], False),
        (fit_toxicity, [(1, 1), (2, 0)], False),
    ],
)
def test_too_few_labels_yield_constant_prediction(
    corpus, labelled, fit, labels, answer
):
    docs = corpus([(1, "some words"), (2, None), (3, ""), (4, " ")])
    model = fit(docs, labelled(labels))
    assert {score >= 0.5 for score in collect_scores(docs, model).values()} == {answer}


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_empty_table(corpus, labelled, fit):
    assert collect_scores(corpus([]), fit(corpus([]), labelled([(1, 1), (2, 0)]))) == {}
