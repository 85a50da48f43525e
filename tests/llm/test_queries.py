"""Tests for the corpus queries and pipeline, run on the sample tables."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from duebook.llm import queries
from duebook.llm.license_templates import PHRASES
from duebook.llm.tokens import Tokenizer
from tests.llm import brute_force
from tests.support import to_multiset, by_key, read_stored_rows


def column(folder: str, table: str, name: str) -> dict:
    return {row["doc_id"]: row[name] for row in read_stored_rows(folder, table)}


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return column(sample_dir, "documents", "text")


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.98),
        (queries.toxicity_scores, "toxic", 5, 0, 0.94),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, texts, query, label, folds, fold, accuracy
):
    predictions = by_key(
        query(spark, sample_dir), "doc_id", "held_out", "score", "predicted"
    )
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % folds == fold}
    assert predictions.keys() == texts.keys()
    assert all(
        row[0] == (n in held_out) and row[2] == (row[1] >= 0.5)
        for n, row in predictions.items()
    )
    labels = column(sample_dir, "labels", label)
    is_correct = [predictions[n][2] == labels[n] for n in held_out & labels.keys()]
    assert sum(is_correct) / len(is_correct) >= accuracy


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 3, 1),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, label, folds, fold
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    rows = labels.to_pylist()
    for row in rows:
        row[label] ^= zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    pq.write_table(
        pa.Table.from_pylist(rows, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(
        query(spark, sample_dir)
    )


def test_near_duplicate_groups(spark, sample_dir, texts):
    groups = queries.near_duplicate_groups(spark, sample_dir)
    assert by_key(groups, *groups.columns) == brute_force.find_jaccard_clusters(texts)


def test_nearest_embeddings(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings")
    items = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force.top_k(
        {n: v for n, v in items.items() if n % 50 == 0}, items, 5
    )
    assert to_multiset(queries.nearest_embeddings(spark, sample_dir)) == to_multiset(
        expected
    )


def test_personal_data(spark, sample_dir, texts):
    report = queries.personal_data(spark, sample_dir)
    actual = by_key(report, *report.columns)
    assert actual.keys() == texts.keys()
    for doc_id, (*counts, digest, spans, n_spans) in actual.items():
        seeds = brute_force.find_seed_spans(texts[doc_id])
        kind_counts, serialized_seeds = Counter(kind for kind, *_ in seeds), [
            "%s:%d:%d" % span for span in seeds
        ]
        assert counts == [kind_counts[kind] for kind in brute_force.PII_PATTERNS]
        assert digest == hashlib.sha256(",".join(serialized_seeds).encode()).hexdigest()
        assert set(serialized_seeds) <= set(spans.split(","))
        assert n_spans == spans.count(":") // 2


def test_license_report(spark, sample_dir, texts):
    report = queries.license_report(spark, sample_dir)
    actual = by_key(report, *report.columns)
    for doc_id, text in texts.items():
        *base_fields, labels, score = actual[doc_id]
        family_by_position = dict(brute_force.find_phrase_positions(text, PHRASES))
        bounds = [
            min(family_by_position, default=None),
            max(family_by_position, default=None),
        ]
        families = ",".join(sorted(set(family_by_position.values())))
        assert base_fields == [
            len(brute_force.tokenize_license(text)),
            len(family_by_position),
            *bounds,
            families,
        ]
        assert set(family_by_position.values()) <= set(labels.split(","))
        assert "CC BY-NC 4.0" not in text or ("cc-by-nc" in labels and score == 1)


def test_deduplicated_lines(spark, sample_dir, texts):
    actual = by_key(queries.deduplicated_lines(spark, sample_dir), "doc_id", "text")
    assert actual == brute_force.remove_repeated_runs(texts) != texts


def test_mixing_rates_upsample_low_resource_languages(spark, sample_dir):
    languages = column(sample_dir, "documents", "lang")
    rows = queries.mixing_rates(spark, sample_dir).collect()
    assert sum(row.domain == languages[row.doc_id] for row in rows) >= 0.97 * len(
        languages
    )
    tokens_before, tokens_after = Counter(), Counter()
    for row in rows:
        tokens_before[row.domain] += row.n_tokens
        tokens_after[row.domain] += row.n_tokens * row.rate
    scale = tokens_before.total() / sum(map(math.sqrt, tokens_before.values()))
    assert tokens_after == pytest.approx(
        {name: scale * n**0.5 for name, n in tokens_before.items()}, rel=0.02
    )


def test_batch_plan_includes_every_token_once(spark, sample_dir, texts):
    plan = queries.batch_plan(spark, sample_dir)
    encode = Tokenizer(spark).encoding.encode_ordinary
    counts = to_multiset(plan.groupBy("doc_id").sum("n_tokens"))
    assert counts == to_multiset(
        (doc_id, len(encode(text))) for doc_id, text in texts.items()
    )
    assert set(to_multiset(plan.dropna(), "batch_id", "slot").values()) == {1}


def test_pipeline_applies_every_stage(spark, sample_dir, texts, out):
    plan = corpus_pipeline.run(spark, sample_dir, out)
    tables = [pq.read_table(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]]
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    assert all(
        (t.schema.names, t.schema.types) == (schema.names, schema.types) for t in tables
    )
    assert all(row["n_chars"] == len(row["text"]) for row in tables[1].to_pylist())
    quality_filtered, line_deduped, doc_deduped, mixed = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()} for table in tables
    )
    assert all(
        (n in quality_filtered) == label
        for n, label in column(sample_dir, "labels", "quality").items()
    )
    assert line_deduped == {
        n: t for n, t in brute_force.remove_repeated_runs(quality_filtered).items() if t
    }
    groups = brute_force.find_jaccard_clusters(line_deduped)
    assert doc_deduped == {
        n: text for n, text in line_deduped.items() if groups[n][1] == n
    }
    assert mixed.items() < doc_deduped.items()
    encode = Tokenizer(spark).encoding.encode_ordinary
    token_counts = plan.groupBy("doc_id").sum("n_tokens")
    assert to_multiset(token_counts) == to_multiset(
        (doc_id, len(encode(text))) for doc_id, text in mixed.items()
    )
    for chunk in plan.collect():
        assert (
            chunk.input_ids
            == encode(mixed[chunk.doc_id])[chunk.token_start :][: chunk.n_tokens]
        )


@pytest.mark.parametrize("count", [0, 60])
def test_pipeline_handles_dirty_rows_and_empty_tables(
    spark, sample_dir, tmp_path, count
):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    rows = [row for row in documents.to_pylist() if row["text"].count("\n") < 2][:count]
    for row, name in zip(rows, documents.column_names * 3):
        row[name] = None
    for row in rows[-1:]:
        row["text"] = "\n".join(f"{row['text'][:40]} {n}." for n in range(20_000))
    dirty_table = pa.Table.from_pylist(rows + rows[:20], documents.schema)
    for name in ("row", "lines_removed", "rate"):
        dirty_table = dirty_table.append_column(name, dirty_table["source"])
    pq.write_table(dirty_table, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )
    plan = corpus_pipeline.run(spark, str(tmp_path))
    chunk_counts = to_multiset(plan.dropna(subset="doc_id"), "doc_id", "piece")
    assert set(chunk_counts.values()) == ({1} if count else set())
