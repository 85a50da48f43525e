"""Tests for the n-gram Jaccard join and connected components against an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from duebook.llm import jaccard
from duebook.llm.components import connected_components
from duebook.llm.jaccard_tiles import JaccardSimilarity, build_bitmaps
from duebook.plans.lineage import materialize
from tests.llm import brute_force
from tests.support import to_multiset, by_key


def generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate clusters of edited text variants, so many pairs fall near the Jaccard threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = brute_force.generate_text(rng, 12)
    for length in (1, 3, 6, 9, 20, 45, 60, 90, 130, 400):
        variants = [brute_force.generate_text(rng, length).split()]
        for _ in range(24):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 2)] = ["x"] * rng.randint(0, 2)
            variants.append(
                words + brute_force.generate_text(rng, rng.choice([0, 0, 4])).split()
            )
        texts += [
            " ".join([boilerplate] * (rng.random() < 0.3) + words) for words in variants
        ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@given(
    st.lists(
        st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1), min_size=3, max_size=3
    )
)
def test_bitmap_distance_never_exceeds_symmetric_difference(parts):
    left = parts[0] | parts[1]
    right = parts[0] | parts[2]
    bitmaps = build_bitmaps(
        np.array([*left, *right], np.int64), np.array([len(left), len(right)])
    )
    assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= len(left ^ right)


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(5, 80, 200_000), (5, 80, 500), (2, 55, 900)]
)
def test_groups_match_brute_force_at_any_block_size(corpus, width, percent, block):
    texts = generate_near_duplicates(block)
    groups = jaccard.find_near_duplicate_groups(
        corpus(texts.items()), JaccardSimilarity(width, percent), block
    )
    expected = brute_force.find_jaccard_clusters(texts, width, percent)
    assert by_key(groups, "doc_id", "n_shingles", "component_id") == expected
    assert 10 < len({component for _, component in expected.values()}) < len(texts)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(corpus):
    texts = generate_near_duplicates(1)
    links, members = jaccard.find_similar_pairs(
        corpus(texts.items()), block_shingles=1500
    )
    sets = {doc_id: brute_force.build_shingles(text) for doc_id, text in texts.items()}
    min_doc_ids = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    assert by_key(members, "doc_id", "set_id") == {
        n: min_doc_ids.get(shingles, n) for n, shingles in sets.items()
    }
    expected = brute_force.find_jaccard_pairs(
        {doc_id: shingles for shingles, doc_id in min_doc_ids.items()}
    )
    assert to_multiset(links) == to_multiset(
        (*pair, *sizes) for pair, sizes in expected.items()
    )

    degrees = Counter(
        doc_id for pair in brute_force.find_jaccard_pairs(sets) for doc_id in pair
    )
    link_counts = jaccard.with_link_counts(links, members)
    assert by_key(link_counts, "doc_id", "n_links") == {
        doc_id: degrees[doc_id] for doc_id in sets
    }


@pytest.mark.parametrize(("own", "seated"), [(10, 50), (11, 10)])
def test_neighbourhoods_exclude_sets_just_below_threshold(spark, own, seated):
    def make_variant(set_id: int, n_replaced: int) -> tuple[int, list[int]]:
        return set_id, [
            *range(n_replaced, 90),
            *(1000 * (set_id + 1) + n for n in range(n_replaced)),
        ]

    # A set with ten shingles unique to it has a Jaccard similarity of exactly 80/100 with the others.
    rows = [make_variant(set_id, 1 if set_id < 10 else own) for set_id in range(50)]
    sets = spark.createDataFrame(rows, "set_id long, shingles array<long>")
    members = jaccard._build_neighbourhoods(
        jaccard._select_prefix_shingles(sets, 80)
    ).collect()
    assert {member.set_id for member in members} == set(range(seated))


def test_handles_edge_case_rows(corpus):
    long_text = " ".join(f"w{n}" for n in range(300_000))
    texts = {
        1: None,
        2: None,
        3: " \t\n",
        4: "One  TWO",
        5: "\x0bone\x0ctwo\r",
        6: "É two",
        7: "é two",
        8: "one two",
        9: "a b c d e f g h",
        10: "a b c d e f g h i",
        11: "a b c d e f g",
        12: long_text,
        2**62: f"{long_text} and more",
    }
    docs = corpus([*texts.items(), (9, texts[9]), (11, texts[11]), (None, "one two")])
    groups = by_key(
        jaccard.find_near_duplicate_groups(docs), "doc_id", "n_shingles", "component_id"
    )
    assert groups == brute_force.find_jaccard_clusters(texts)
    assert (groups[10], groups[11], groups[2]) == ((5, 9), (3, 11), (0, 2))


def test_deduplication_keeps_one_row_per_group_with_all_columns(corpus):
    docs = corpus(
        [
            (3, "a b"),
            (2, "A  b"),
            (2, "A  b"),
            (5, None),
            (6, "c"),
            (6, "d"),
            (None, "e"),
        ]
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert by_key(deduplicated, "doc_id", "row") == dict.fromkeys(
        [2, 5, 6, None], "extra"
    )


def test_empty_table(corpus):
    assert jaccard.find_near_duplicate_groups(corpus([])).collect() == []


def test_long_chain_converges_in_logarithmic_iterations(spark):
    nodes = random.Random(0).sample(range(500), 500)
    materialize_calls = []
    links = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (7, 7), (900, 901)], "a long, b long"
    )
    components = connected_components(
        links, lambda df: materialize_calls.append(1) or materialize(df)
    )
    assert by_key(components, "node", "component") == {
        **dict.fromkeys(range(1, 500), 0),
        901: 900,
    }
    assert len(materialize_calls) < 25
