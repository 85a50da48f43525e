"""License detection by diagonal voting, as in sequence alignment (Wilbur and Lipman, 1983).

Each word trigram in a text is hashed and joined to an inverted index of template positions. Hits
from the same notice share an offset between text and template, called the *diagonal*. Insertions
and deletions shift it slightly, so neighbouring diagonals are merged before a span is verified.
A span must contain all of its template's required keywords and must not diverge from it with a
restriction word or a different version number. The scan uses only native Spark expressions, and
only the hits are shuffled.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collate,
    collect_list,
    concat_ws,
    count_if,
    first,
    flatten,
    floor,
    from_json,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from duebook.llm.license_templates import (
    PHRASES,
    RESTRICTION_WORDS,
    TEMPLATES,
    LicenseTemplate,
)
from duebook.plans.lineage import materialize, scratch_tables

# List each separator: Java regex tests listed characters in one lookup, but ranges one by one.
_WORD_SEPARATOR_PATTERN = "[{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
# The only non-ASCII character that lowercases to an ASCII letter.
_KELVIN_SIGN = "\N{KELVIN SIGN}"
_NGRAM_SIZE = 3
# Maximum gap in words between merged diagonals, capped at a quarter of the template length.
_MAX_ALIGNMENT_DRIFT = 8
# Broadcast the template index up to this total length. Above it, Spark picks the join strategy.
_MAX_BROADCAST_CHARS = 2_000_000


def _tokenize(search_texts: Iterable[str]) -> Column:
    """Split the `text` column into words with A-Z lowercased, for matching against `search_texts`.

    `lower` is much faster than `translate` but also changes non-ASCII letters. It is used only when
    all search texts are ASCII, since words with such letters then cannot match either way.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    if all(map(str.isascii, search_texts)):
        # Without a collation, `lower` uses the JVM locale, which may not map I to i.
        unicode_lowercased = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
        lowercased = when(text.contains(_KELVIN_SIGN), lowercased).otherwise(
            unicode_lowercased
        )
    return array_remove(split(lowercased, _WORD_SEPARATOR_PATTERN), "")


def _explode_word_windows(texts: DataFrame, words: Column, width: int) -> DataFrame:
    """Explode each `text` to one row per word `position`, with a `width`-word window in `ahead`.

    A text with no words produces one row with a null position.
    """
    shifted_words = [
        F.slice("words", n + 1, col("n_words")).alias(f"w{n}") for n in range(width)
    ]
    return (
        texts.withColumn("words", words)
        .withColumn("n_words", size("words"))
        .select(
            *(name for name in texts.columns if name != "text"),
            "n_words",
            posexplode_outer(arrays_zip(*shifted_words)).alias("position", "ahead"),
        )
    )


def _lookahead_columns(count: int) -> list[Column]:
    return [col(f"ahead.w{n}") for n in range(count)]


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], words: Column
) -> DataFrame:
    """Build an inverted index from each n-gram `hash` to its template occurrences (`places`)."""
    templates_json = json.dumps(
        [{"template": n, **template._asdict()} for n, template in enumerate(templates)]
    )
    schema = "array<struct<template: int, label: string, mark: string, text: string>>"
    templates_df = spark.range(1).select(inline(from_json(lit(templates_json), schema)))
    *ngram, next_word = _lookahead_columns(_NGRAM_SIZE + 1)
    keywords = array_distinct(split("mark", " "))
    posting = struct(
        "template",
        "label",
        col("n_words").alias("template_words"),
        col("position").alias("place"),
        concat_ws(" ", *ngram).alias("template_gram"),
        next_word.alias("template_following"),
        array_intersect(keywords, array(*ngram)).alias("marks"),
        size(keywords).alias("n_marks"),
    )
    index = (
        _explode_word_windows(templates_df, words, _NGRAM_SIZE + 1)
        .filter(ngram[-1].isNotNull())
        .groupBy(xxhash64(*ngram).alias("hash"))
        .agg(collect_list(posting).alias("places"))
    )
    return broadcast(index) if len(templates_json) <= _MAX_BROADCAST_CHARS else index


def _find_hits(
    docs: DataFrame, templates: Sequence[LicenseTemplate], phrases: Mapping[str, str]
) -> DataFrame:
    """Find the positions that start a text, a phrase or a template n-gram, in a single scan."""
    family = lit(None).cast("string")
    for phrase, label in phrases.items():
        tokens = phrase.split()
        matches = (
            column == token
            for column, token in zip(_lookahead_columns(len(tokens)), tokens)
        )
        family = when(reduce(and_, matches), label).otherwise(family)

    indexed_docs = docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", "text"
    )
    words = _tokenize([*phrases, *(template.text for template in templates)])
    width = max([_NGRAM_SIZE + 1, *(len(phrase.split()) for phrase in phrases)])
    *ngram, next_word = _lookahead_columns(_NGRAM_SIZE + 1)
    is_text_start = coalesce("position", lit(0)) == 0
    return (
        _explode_word_windows(indexed_docs, words, width)
        .withColumns({"hash": xxhash64(*ngram), "family": family})
        .join(
            _build_template_index(docs.sparkSession, templates, words), "hash", "left"
        )
        .filter(is_text_start | col("family").isNotNull() | col("places").isNotNull())
        .withColumns({"gram": concat_ws(" ", *ngram), "following": next_word})
        .drop("hash", "ahead")
    )


def _diverges_from_template() -> Column:
    """Check if a hit's next word departs from the template with a restriction or another number."""
    actual = col("following")
    expected = col("template_following")
    both_numeric = actual.rlike(r"\A\d+\z") & expected.rlike(r"\A\d+\z")
    return (actual != expected) & (actual.isin(RESTRICTION_WORDS) | both_numeric)


def _find_aligned_spans(hits: DataFrame) -> DataFrame:
    """Return one span per band of neighbouring diagonals that has all keywords and no divergence.

    `score` is the number of matched template words divided by the longer of span and template.
    """
    position = col("position")
    diagonal = col("diagonal")
    group_keys = ["row", "template", "label", "template_words", "n_marks"]
    votes = (
        hits.select("row", "position", "gram", "following", inline("places"))
        .filter(col("gram") == col("template_gram"))
        .groupBy(*group_keys, (position - col("place")).alias("diagonal"))
        .agg(
            F.min(position).alias("first_word"),
            F.max(position + _NGRAM_SIZE - 1).alias("last_word"),
            collect_list("place").alias("places"),
            flatten(collect_list("marks")).alias("marks"),
            count_if(_diverges_from_template()).alias("strays"),
        )
    )
    diagonal_window = Window.partitionBy("row", "template").orderBy(diagonal)
    max_drift = least(lit(_MAX_ALIGNMENT_DRIFT), floor(col("template_words") / 4))
    ngram_starts = flatten(collect_list("places"))
    matched_positions = flatten(
        transform(ngram_starts, lambda start: sequence(start, start + _NGRAM_SIZE - 1))
    )
    max_length = greatest("template_words", col("last_word") - col("first_word") + 1)
    return (
        votes.withColumn(
            "opens_band", diagonal - lag(diagonal).over(diagonal_window) > max_drift
        )
        .withColumn("band", count_if("opens_band").over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            size(array_distinct(matched_positions)).alias("matched"),
            size(array_distinct(flatten(collect_list("marks")))).alias("marked"),
            F.sum("strays").alias("strays"),
        )
        .filter("marked = n_marks AND strays = 0")
        .withColumn("score", col("matched") / max_length)
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Collect each row's `notices`, resolving overlapping spans by highest `matched` * `score`."""
    span_window = Window.partitionBy("row").orderBy("first_word", "template", "band")
    max_previous_end = F.max("last_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranking_key = struct(
        col("matched") * col("score"), -col("template"), -col("first_word")
    )
    notice = struct("first_word", "last_word", "label", "score")
    return (
        spans.withColumn("stands_apart", col("first_word") > max_previous_end)
        .withColumn("passage", count_if("stands_apart").over(span_window))
        .groupBy("row", "passage")
        .agg(max_by(notice, ranking_key).alias("notice"))
        .groupBy("row")
        .agg(sort_array(collect_list("notice")).alias("notices"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_score: float = 0.75,
) -> DataFrame:
    """Scan documents for licenses, returning `doc_id`, `n_words`, `mentions` and `notices`.

    There is one output row per input row, even for null or duplicate ids. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased, and positions are zero-based. A
    mention has the `position` and `label` of one of the lowercase `phrases`. A notice has the
    `first_word`, `last_word`, `label` and `score` of a span that matches a template with a score of
    at least `min_score`. Both arrays are sorted by position, and ties between templates go to the
    earlier one. A null or empty text has no words, mentions or notices. Other columns are ignored,
    and empty input produces no rows.
    """
    with scratch_tables(docs.sparkSession) as materializer:
        hits = materializer(_find_hits(docs, templates, phrases))
        family = col("family")
        mention = when(family.isNotNull(), struct("position", family.alias("label")))
        doc_mentions = hits.groupBy("row").agg(
            first("doc_id").alias("doc_id"),
            first("n_words").cast("long").alias("n_words"),
            sort_array(collect_list(mention)).alias("mentions"),
        )
        notices = _resolve_overlapping_spans(
            _find_aligned_spans(hits).filter(col("score") >= min_score)
        )
        return materialize(
            doc_mentions.join(notices, "row", "left")
            .withColumn("notices", coalesce("notices", array()))
            .drop("row")
        )
