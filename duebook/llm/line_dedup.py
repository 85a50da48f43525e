"""Line-level deduplication: remove repeated runs of lines using a suffix array over line ids.

Lines are split on line feeds, stripped of ASCII whitespace and compared by 128-bit digest. Blank
lines neither match nor interrupt a run. The first occurrence of a run, ordered by `doc_id` and then
by line, is always retained. A later occurrence is a duplicate if it has at least `min_lines` lines
or `min_chars` characters. In shorter runs, only lines that occur at least `min_copies` times in the
corpus are duplicates. This removes boilerplate but preserves rare short lines that recur by chance.

Null and blank texts have no lines. Rows with a null id are ignored. Rows that share an id are
treated as one document; if their texts differ, only the one with the greatest hash is considered.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from duebook.llm.frames import select_docs_with_id
from duebook.llm.suffix_array import find_longest_previous_matches
from duebook.plans.joins import join_aggregated
from duebook.plans.keyed import get_latest_per_key
from duebook.plans.lineage import materialize, scratch_tables

MIN_LINES = 3
MIN_CHARS = 40
MIN_COPIES = 10


def _non_blank_lines(text_col: str) -> Column:
    """Return an array with the `number`, `chars` and `line_id` of each non-blank line."""
    trimmed_lines = transform(
        split(text_col, "\n"), lambda line: btrim(line, lit(string.whitespace))
    )
    lines = transform(
        trimmed_lines,
        lambda line, line_number: struct(
            line_number.alias("number"),
            F.length(line).alias("chars"),
            unhex(md5(line)).alias("line_id"),
        ),
    )
    return F.filter(lines, lambda line: line["chars"] > 0)


def _find_frequent_lines(
    documents: DataFrame, min_chars: int, min_copies: int
) -> DataFrame:
    """Return `doc_id`, `offset` and `count` for short lines with `min_copies` or more copies."""
    short_lines = (
        documents.select("doc_id", posexplode("lines").alias("offset", "line"))
        .filter(col("line.chars") < min_chars)
        .select("doc_id", "offset", "line.line_id")
    )
    frequent_lines = (
        short_lines.groupBy("line_id").count().filter(col("count") >= min_copies)
    )
    return join_aggregated(short_lines, frequent_lines, "line_id").drop("line_id")


def _find_runs_by_document(
    docs: DataFrame, min_lines: int, min_chars: int, min_copies: int
) -> DataFrame:
    """Return the repeated `runs` of each document that has any, sorted by both first and last line."""
    lines = col("lines")

    def is_long_enough(run: Column) -> Column:
        run_lines = F.slice(lines, run["offset"] + 1, run["length"])
        n_chars = aggregate(run_lines, lit(0), lambda acc, line: acc + line["chars"])
        return (run["length"] >= min_lines) | (n_chars >= min_chars)

    def to_line_range(run: Column) -> Column:
        length = when(is_long_enough(run), run["length"]).otherwise(run["n_frequent"])
        return struct(
            lines[run["offset"]]["number"].alias("first_line"),
            lines[run["offset"] + length - 1]["number"].alias("last_line"),
            length.alias("n_lines"),
            run["source"].alias("source_doc_id"),
        )

    offset = col("offset")
    doc_window = Window.partitionBy("doc_id")
    end = offset + col("length")
    last_line = col("run.last_line")
    is_maximal = end > lag(end, 1, 0).over(doc_window.orderBy(offset))
    next_rare_offset = F.min(when(col("count").isNull(), offset)).over(
        doc_window.orderBy(offset.desc())
    )
    match = struct("offset", "length", "n_frequent", "source")
    eligible_runs = F.filter(
        "runs", lambda run: (run["n_frequent"] > 0) | is_long_enough(run)
    )
    preceding_window = doc_window.orderBy("run.first_line").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with scratch_tables(docs.sparkSession) as materializer:
        docs_with_lines = select_docs_with_id(docs).select(
            "doc_id", "text_hash", _non_blank_lines("text").alias("lines")
        )
        documents = materializer(
            get_latest_per_key(docs_with_lines, ["doc_id"], ["text_hash"])
        )
        sequences = documents.select("doc_id", "lines.line_id").toDF(
            "sequence", "symbols"
        )
        return materialize(
            find_longest_previous_matches(sequences, materializer)
            .withColumnRenamed("sequence", "doc_id")
            .join(
                _find_frequent_lines(documents, min_chars, min_copies),
                ["doc_id", "offset"],
                "left",
            )
            .withColumns(
                {
                    "is_maximal": is_maximal,
                    "n_frequent": least(end, next_rare_offset) - offset,
                }
            )
            .filter(
                col("is_maximal")
                | (col("n_frequent") > 0) & (col("length") < min_lines)
            )
            .groupBy("doc_id")
            .agg(collect_list(match).alias("runs"))
            .join(documents, "doc_id")
            .select(
                "doc_id",
                "text_hash",
                explode(transform(eligible_runs, to_line_range)).alias("run"),
            )
            .withColumn(
                "covered_to", coalesce(F.max(last_line).over(preceding_window), lit(-1))
            )
            .filter(last_line > col("covered_to"))
            .groupBy("doc_id", "text_hash")
            .agg(sort_array(collect_list("run")).alias("runs"))
        )


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Find the maximal runs of lines that also occur earlier in the corpus. Runs may overlap.

    Returns `doc_id`, `first_line` and `last_line` (zero-based, inclusive), `n_lines` (excluding
    blank lines) and `source_doc_id`, a document that contains an earlier occurrence.
    """
    runs_by_doc = _find_runs_by_document(docs, min_lines, min_chars, min_copies)
    return runs_by_doc.select("doc_id", inline("runs"))


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Remove the runs reported by `find_repeated_runs` from `text` and set `lines_removed`.

    Every row of `docs` is returned. A text whose lines are all removed becomes an empty string.
    Texts without repeated runs and all other columns are unchanged.
    """
    rows = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    runs, lines = col("runs"), col("lines")
    gap_starts = array_prepend(transform(runs, lambda run: run["last_line"] + 1), 0)
    gap_ends = array_append(runs["first_line"], size(lines))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
    )
    cleaned_row = (
        col("row")
        .withField("text", coalesce(array_join("kept", "\n"), col("row.text")))
        .withField(
            "lines_removed", coalesce(array_size(lines) - array_size("kept"), lit(0))
        )
    )
    runs_by_doc = _find_runs_by_document(docs, min_lines, min_chars, min_copies)
    return (
        rows.join(runs_by_doc, ["doc_id", "text_hash"], "left")
        .withColumn("lines", when(runs.isNotNull(), split("row.text", "\n")))
        .withColumn("kept", flatten(gaps))
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )
