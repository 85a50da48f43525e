"""Queries that run the corpus operators on full tables with their production settings.

The tables are `documents` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels` (`doc_id`,
`quality`, `toxic`) and `embeddings` (`vec_id`, `embedding`), stored as `<data_dir>/<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    element_at,
    lit,
    map_keys,
    map_values,
    sha2,
    size,
    sort_array,
    transform,
)

from duebook.llm import jaccard, licenses, line_dedup, mixing, packing, pii, top_k
from duebook.llm.domains import fit_domain_model
from duebook.llm.quality import fit_quality
from duebook.llm.tokens import Tokenizer
from duebook.llm.toxicity import fit_toxicity
from duebook.session import apply_runtime_settings


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return apply_runtime_settings(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the `labels` table in the (`doc_id`, `label`) schema classifiers expect."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def fit_language_mix(
    docs: DataFrame, data_dir: str, targets: mixing.MixTargets
) -> mixing.FittedMix:
    """Fit a source and language mix, training the language classifier on documents in `labels`."""
    spark = docs.sparkSession
    languages = docs.select("doc_id", col("lang").alias("label"))
    labelled = languages.join(read_table(spark, data_dir, "labels"), "doc_id", "semi")
    return mixing.fit_mix(
        docs, fit_domain_model(docs, labelled), Tokenizer(spark).count(), targets
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _predict_held_out(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality. The `held_out` third is excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_quality(docs, read_labels(spark, sf_dir, "quality").filter(~held_out))
    return _predict_held_out(docs, model.score(), held_out)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. The `held_out` fifth is excluded from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity(docs, read_labels(spark, sf_dir, "toxic").filter(~held_out))
    return _predict_held_out(docs, model.score(), held_out)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by 80% Jaccard similarity of five-word shingles."""
    return jaccard.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding by quantized inner product."""
    items = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding").alias("vector")
    )
    queries = items.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k.top_k(queries, items, k=5)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule-based matches, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return pii.find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*pii.SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report license mentions and notices per document. `score` is the top notice score, or 0."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.position").cast("long").alias("first_word"),
        array_max("mentions.position").cast("long").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines in the documents, keeping the first occurrence."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_runs(docs)


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count for rebalancing languages and sources.

    `domain` is the most probable language, with ties broken by name.
    """
    docs = read_table(spark, sf_dir, "documents")
    posteriors = map_values("posteriors")
    argmax = array_position(posteriors, array_max(posteriors)).cast("int")
    return fit_language_mix(docs, sf_dir, mixing.MixTargets()).rates.select(
        "doc_id",
        "source",
        element_at(map_keys("posteriors"), argmax).alias("domain"),
        array_max(posteriors).alias("posterior"),
        "n_tokens",
        "rate",
        "copies",
    )


def batch_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a bucket, batch and slot."""
    return packing.plan_batches(
        read_table(spark, sf_dir, "documents"), Tokenizer(spark).count()
    )
