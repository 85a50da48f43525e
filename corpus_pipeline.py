"""Pipeline from raw documents to training batches: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output and the corpus tables directory. All
stages except the last preserve the input columns. Every stage processes texts of any length without
truncation, treats null text as empty, and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py <tables folder> <output folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from duebook.llm import jaccard, line_dedup, mixing, packing
from duebook.llm.quality import fit_quality
from duebook.llm.queries import fit_language_mix, read_labels, read_table
from duebook.llm.tokens import Tokenizer
from duebook.plans.lineage import new_work_folder_path
from duebook.session import get_session, apply_runtime_settings

# Mixing runs right after deduplication, so it only downsamples and never repeats a document. The
# sample is as large as the targets allow.
MIX_TARGETS = mixing.MixTargets(token_share=None, max_rate=1.0)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality classifier, or all of them if there are no labels.

    The score depends only on the text, so null ids have no effect and duplicate rows are kept or
    dropped together.
    """
    model = fit_quality(docs, read_labels(spark, sf_dir, "quality"))
    return docs.filter(model.score() >= 0.5)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated line sequences and drop documents that become blank as a result.

    The occurrence in the document with the lowest id is kept. Documents that were already blank
    are kept too.
    """
    apply_runtime_settings(spark)
    input_df = docs.select("doc_id", "text", struct("*").alias("row"))
    text = col("text")
    is_unchanged = col("lines_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length(text))
    return (
        line_dedup.remove_repeated_runs(input_df)
        .filter(is_unchanged | text.rlike(r"\S"))
        .select(
            col("row")
            .withField("text", text)
            .withField("n_chars", n_chars)
            .alias("row")
        )
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Compares the texts output by the previous stage. Texts with no words are never clustered.
    """
    apply_runtime_settings(spark)
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to downweight large sources and languages relative to small ones.

    A corpus that already meets the targets is returned in full. A null source is its own group.
    """
    return fit_language_mix(docs, sf_dir, MIX_TARGETS).sample(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, bucket, batch and slot for each chunk of every row, regardless of id.

    A row with no tokens yields one empty chunk that is not assigned to a batch.
    """
    return packing.pack_chunks(docs, Tokenizer(apply_runtime_settings(spark)))


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written as Parquet to a new `<output_dir>/<stage name>` directory and read
    back for the next stage. `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or new_work_folder_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(get_session("corpus-pipeline"), *sys.argv[1:])
