"""Tests for length bucketing against brute force, and round-trip tests for padded batches."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.llm.packing import (
    BatchShape,
    find_optimal_boundaries,
    pack_chunks,
    build_padded_batches,
    plan_batches,
)
from duebook.llm.tokens import Tokenizer
from tests.llm.brute_force import generate_text
from tests.support import to_multiset

BATCH_SHAPE = BatchShape(max_length=64, buckets=4, token_budget=256)


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**9), max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, buckets):
    def count_padded_tokens(boundaries):
        padded_lengths = (
            min((x for x in boundaries if x >= n), default=10**30) for n in histogram
        )
        return sum(
            length * count for length, count in zip(padded_lengths, histogram.values())
        )

    boundaries = find_optimal_boundaries(histogram, buckets)
    assert len(boundaries) == min(buckets, len(histogram))
    assert count_padded_tokens(boundaries) == min(
        map(count_padded_tokens, combinations(histogram, len(boundaries)))
    )


def test_batches_are_full_within_budget_and_deterministic(corpus):
    rng = random.Random(9)
    lengths = [rng.choice([17, rng.randint(1, 200)]) for _ in range(400)] + [64, 128, 0]
    rows = [
        *((n, "x" * size) for n, size in enumerate(lengths)),
        (0, "x"),
        (None, "x"),
        (500, None),
    ]
    plan = plan_batches(corpus(rows), F.length("text"), BATCH_SHAPE).collect()

    assert sum(chunk.n_tokens for chunk in plan) == sum(lengths) + 2
    assert {chunk.doc_id for chunk in plan if chunk.batch_id is None} == {402, 500}
    batches = defaultdict(list)
    for chunk in (chunk for chunk in plan if chunk.n_tokens):
        batches[chunk.batch_id].append(chunk)
    assert sorted(batches) == list(range(len(batches)))
    histogram = Counter(chunk.n_tokens for chunk in plan if chunk.n_tokens)
    boundaries = find_optimal_boundaries(histogram, BATCH_SHAPE.buckets)
    partial_batch_counts = Counter()
    for chunks in batches.values():
        [(bucket, length)] = {(chunk.bucket, chunk.padded_length) for chunk in chunks}
        assert {
            min(x for x in boundaries if x >= chunk.n_tokens) for chunk in chunks
        } == {length}
        assert sorted(chunk.slot for chunk in chunks) == list(range(len(chunks)))
        assert len(chunks) * length <= BATCH_SHAPE.token_budget
        partial_batch_counts[bucket] += len(chunks) < BATCH_SHAPE.token_budget // length
    assert max(partial_batch_counts.values()) <= 1
    assert to_multiset(
        plan_batches(corpus(rows[::-1]).coalesce(1), F.length("text"), BATCH_SHAPE)
    ) == to_multiset(plan)


def test_padded_batches_decode_to_original_texts(spark, corpus):
    rng = random.Random(10)
    tokenizer = Tokenizer(spark)
    texts = {n: generate_text(rng, rng.randint(1, 90)) for n in range(40)}
    texts[40] = "😀 é <|endoftext|>\n\n  " * 30
    chunks_by_doc = defaultdict(dict)
    docs = corpus([*texts.items(), (41, None), (42, "")])
    for batch in build_padded_batches(docs, tokenizer.ids(), -1, BATCH_SHAPE).collect():
        for doc_id, start, length, ids in zip(*batch[2:]):
            assert ids[length:] == [-1] * (batch.padded_length - length)
            chunks_by_doc[doc_id][start] = ids[:length]
    tokens_by_doc = {
        n: [token for offset in sorted(chunks) for token in chunks[offset]]
        for n, chunks in chunks_by_doc.items()
    }
    assert {
        n: tokenizer.encoding.decode(ids) for n, ids in tokens_by_doc.items()
    } == texts


def test_packed_chunks_match_plan_and_include_token_ids(spark, corpus):
    rng = random.Random(11)
    tokenizer = Tokenizer(spark)
    texts = {n: generate_text(rng, rng.randint(1, 90)) for n in (None, *range(40))}
    texts |= {41: None, 42: ""}
    docs = corpus([*texts.items(), *list(texts.items())[::3]])
    chunks = pack_chunks(docs, tokenizer, BATCH_SHAPE).collect()
    assert to_multiset(row[:-1] for row in chunks) == to_multiset(
        plan_batches(docs, tokenizer.count(), BATCH_SHAPE)
    )
    for row in chunks:
        ids = tokenizer.encoding.encode_ordinary(texts[row.doc_id] or "")
        assert row.input_ids == ids[row.token_start :][: row.n_tokens]


def test_very_long_texts_are_counted_without_truncation(spark, corpus):
    docs = corpus([(1, " " * 2_000_000 + "x"), (2, " the" * 500_000)])
    plan = plan_batches(docs, Tokenizer(spark).count())
    assert to_multiset(plan.groupBy("doc_id").sum("n_tokens")) == to_multiset(
        [(1, 2_000_000), (2, 500_000)]
    )


def test_empty_table(spark, corpus):
    assert plan_batches(corpus([]), Tokenizer(spark).count()).collect() == []
