"""Detect PII using rule-based seeds and pattern bootstrapping (Brin, 1998).

Email addresses, IP addresses, card numbers and phone numbers are seed entities. So are known
identifiers supplied by the caller, and those recognized by a sensitive field name or a published
key format. The words around seeds become lexical patterns. Any other token that looks like an
identifier is a candidate, and patterns and candidates are then scored against each other
iteratively. All of this uses built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    forall,
    get,
    inline,
    inline_outer,
    lead,
    least,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from duebook.plans.joins import join_aggregated, filter_by_values
from duebook.plans.lineage import (
    Materializer,
    evaluate_once,
    materialize,
    scratch_tables,
)

# Quantifiers are possessive and matches begin only at the start of a character run, which keeps
# matching time linear.
_PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # A token of six or more characters that contains a digit or an at sign.
    "identifier": r"(?<![\w.%+@/#-])(?=[\w.%+@/#-]*?[0-9@])[\w.%+@/#-]{5,}[A-Za-z0-9]",
}
PII_KINDS = tuple(_PII_PATTERNS)
*SEED_KINDS, LEARNED_KIND = PII_KINDS

# Matches the name of a credential or personal identifier field, up to the start of its value.
_SENSITIVE_FIELD_PATTERN = (
    r"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)|secret|token|(?:api|access)[ _-]?key"
    r"|ssn|iban|passport|user[ _-]?(?:name|id)|(?:account|passport|tax)[ _-]?(?:number|no|id))"
    r"""["']?\s*+[:=]++>?+\s*+["']?+"""
)
# Matches a quoted value, or else text up to whitespace or the next field, excluding trailing
# punctuation.
_FIELD_VALUE_PATTERN = (
    r"""(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')"""
    rf"""|(?!{_SENSITIVE_FIELD_PATTERN})[^\s"']+?(?=[.,;:)\]}}]{{0,3}}(?:[\s"']|\z)|[&,;]\w++[:=])"""
)
# The published formats of access keys for AWS, GitHub and Slack.
_SECRET_FORMAT_PATTERN = (
    r"(?<![A-Za-z0-9])"
    r"(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|gh[pousr]_\w{36,}+|xox[bp]-[\w-]{20,}+)"
)
# Texts are split on each of these. The patterns after those of `PII_KINDS` match confirmed
# identifiers.
_SPLIT_PATTERNS = (
    *_PII_PATTERNS.values(),
    f"{_SENSITIVE_FIELD_PATTERN}(?:{_FIELD_VALUE_PATTERN})",
    _SECRET_FORMAT_PATTERN,
)
_CANDIDATE = PII_KINDS.index(LEARNED_KIND)
_FIELD = len(PII_KINDS)
_KNOWN = len(_SPLIT_PATTERNS)
# Known values are matched by token, where a token is a whole word or any other single character.
_TOKEN_PATTERN = r"(?s)[\p{L}\p{M}\p{N}_]++|."

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration count and thresholds for trusting context patterns.

    A pattern's support is the sum of the belief scores of the distinct values it matches, and its
    confidence is support / (number of values + 1). A trusted pattern propagates its confidence to
    all of those values.
    """

    iterations: int = 3
    min_support: float = 3.0
    min_confidence: float = 0.6

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError("Bootstrapping takes one iteration at least.")


def _split_on_matches(text: Column, kind: int) -> Column:
    """Split text on a kind's pattern into segments: a gap's length, head, tail and next match."""
    pattern = lit(_SPLIT_PATTERNS[kind])
    gap_match_pairs = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("value"),
    )
    segments = transform(
        gap_match_pairs,
        lambda pair, index: struct(
            lit(kind).alias("kind"),
            index.alias("place"),
            length(pair["gap"]).alias("gap"),
            left(pair["gap"], lit(_CONTEXT_CHARS)).alias("gap_head"),
            right(pair["gap"], lit(_CONTEXT_CHARS)).alias("before"),
            pair["value"].alias("value"),
        ),
    )
    return when(regexp_like(text, pattern), segments)


def _passes_luhn(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    weighted_digits = transform(split(reverse(digits), ""), apply_weight)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_seed(kind: Column, value: Column) -> Column:
    """Return true for a seed, false for a match that fails validation, and null otherwise."""
    digits = regexp_replace(value, "[^0-9]", "")
    octet_pattern = "^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    is_email, is_ip, is_card, is_phone = (
        kind == PII_KINDS.index(name) for name in SEED_KINDS
    )
    return (
        when(is_email, True)
        .when(
            is_ip, forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))
        )
        .when(is_card & length(digits).between(14, 19), _passes_luhn(digits))
        .when(is_phone & length(digits).between(10, 15), True)
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """Return the context patterns around a match, with `<>` as the placeholder for its value.

    Patterns use one or two words on either side, or one word on both sides. Text attached directly
    to the value, such as a quote or `id=`, is skipped when selecting these words. An attached
    prefix forms a separate pattern.
    """

    def extract_words(context: Column, pattern: str) -> Column:
        normalized = regexp_replace(lower(context), r"\s+", " ")
        return nullif(regexp_extract(normalized, pattern, 1), lit(""))

    placeholder = lit("<>")
    prev_word = extract_words(before, r"(\S+ )\S*$")
    next_word = extract_words(after, r"^\S*( \S+)")
    patterns = array(
        concat(extract_words(before, r"(\S+)$"), placeholder),
        concat(prev_word, placeholder),
        concat(extract_words(before, r"(\S+ \S+ )\S*$"), placeholder),
        concat(prev_word, placeholder, next_word),
        concat(placeholder, next_word),
        concat(placeholder, extract_words(after, r"^\S*( \S+ \S+)")),
    )
    return array_compact(patterns)


def _find_known_matches(texts: DataFrame, known_identifiers: DataFrame) -> DataFrame:
    """Find each occurrence of a known `value`, with its `end` and `before`/`after` context."""

    def tokenize(col_name: str) -> Column:
        return regexp_extract_all(col_name, lit(_TOKEN_PATTERN), 0)

    def concat_tokens(offset: Column, count: Column | int) -> Column:
        return array_join(F.slice("tokens", offset + 1, count), "")

    def build_match(hit: Column) -> Column:
        position = hit["place"]
        n_tokens = hit["width"]
        context_size = lit(_CONTEXT_CHARS)
        n_preceding = least(position, context_size)
        return struct(
            concat_tokens(position, n_tokens).alias("value"),
            length(concat_tokens(lit(0), position + n_tokens))
            .cast("long")
            .alias("end"),
            right(
                concat_tokens(position - n_preceding, n_preceding), context_size
            ).alias("before"),
            left(concat_tokens(position + n_tokens, context_size), context_size).alias(
                "after"
            ),
        )

    known_values = known_identifiers.toDF("value").select(col("value").cast("string"))
    known_values = known_values.filter(col("value").rlike(r"\S"))
    first_tokens = known_values.select(
        get(tokenize("value"), 0), size(tokenize("value"))
    ).toDF("head", "width")
    text_tokens = texts.select(
        "row", posexplode(tokenize("text")).alias("place", "head")
    )
    hits = (
        join_aggregated(text_tokens, first_tokens.distinct(), "head")
        .groupBy("row")
        .agg(collect_list(struct("place", "width")).alias("hits"))
    )
    candidate_matches = evaluate_once(
        texts.join(hits, "row"), tokens=tokenize("text")
    ).select("row", lit(_KNOWN).alias("kind"), inline(transform("hits", build_match)))
    return filter_by_values(candidate_matches, "value", known_values)


def _find_pattern_matches(segments: DataFrame) -> DataFrame:
    """Return the regex matches in `segments`, with the same schema as `_find_known_matches`.

    For a sensitive field, the field name is moved from `value` to the `before` context.
    """
    segment_window = Window.partitionBy("row", "kind").orderBy("place")
    value = col("value")
    field_name = when(
        col("kind") == _FIELD, regexp_extract(value, _SENSITIVE_FIELD_PATTERN, 0)
    ).otherwise("")
    return (
        segments.filter(col("kind").isNotNull())
        .repartition("row")
        .select(
            "row",
            "kind",
            substr(value, length(field_name) + 1).alias("value"),
            F.sum(col("gap") + length(value)).over(segment_window).alias("end"),
            right(concat("before", field_name), lit(_CONTEXT_CHARS)).alias("before"),
            lead("gap_head").over(segment_window).alias("after"),
        )
        .filter(value.isNotNull())
    )


def _build_mentions(matches: DataFrame) -> DataFrame:
    """Return seeds, invalid matches and candidates that overlap neither, with context patterns.

    The `telling` column marks confirmed identifiers: known values, and those recognized by field
    name or key format. Candidates contained in a confirmed identifier are dropped.
    """
    kind, value, start, end = (col(name) for name in ("kind", "value", "start", "end"))
    annotated_matches = matches.withColumns(
        {
            "start": end - length(value),
            "is_seed": _is_seed(kind, value),
            "telling": kind > _CANDIDATE,
        }
    )
    is_labeled = col("is_seed").isNotNull()
    doc_window = Window.partitionBy("row")
    overlaps_labeled = (
        F.max(when(is_labeled, end)).over(doc_window.orderBy(start)) > start
    ) | (F.min(when(is_labeled, start)).over(doc_window.orderBy(start.desc())) < end)
    span_window = doc_window.orderBy(start, end.desc(), kind.desc())
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    is_contained = F.max(when(col("telling"), end)).over(preceding_window) >= end
    return (
        annotated_matches.filter(is_labeled | (kind >= _CANDIDATE))
        .withColumn("overlaps", coalesce(overlaps_labeled, lit(False)))
        .filter(is_labeled | ~col("overlaps"))
        .withColumn("inside", coalesce(is_contained, lit(False)))
        .filter(~col("inside"))
        .withColumn("patterns", _extract_context_patterns(col("before"), col("after")))
        .withColumn("kind", least(kind, lit(_CANDIDATE)))
        .select(
            "row", "kind", "start", "end", "value", "is_seed", "telling", "patterns"
        )
    )


def _bootstrap_patterns(
    mentions: DataFrame, config: BootstrapConfig, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the `belief` score of each discovered `value`, and the final trusted patterns.

    The graph has one edge per distinct (pattern, value) pair, so duplicate texts count once.
    """
    edges = materializer(
        mentions.select(explode("patterns").alias("pattern"), "value", "is_seed")
        .groupBy("pattern", "value")
        .agg(F.max("is_seed").alias("is_seed"))
    )
    patterns = materializer(
        edges.groupBy("pattern")
        .agg(count_if("is_seed").alias("seeds"), F.count("*").alias("instances"))
        .filter(col("instances") >= config.min_support)
    )
    unlabeled_edges = edges.filter(col("is_seed").isNull())
    confirmed_values = mentions.filter("telling").select(
        "value", lit(1.0).alias("belief")
    )
    beliefs = confirmed_beliefs = materializer(confirmed_values.distinct())
    support = col("seeds") + coalesce("learned", lit(0.0))
    for _ in range(config.iterations):
        scored_edges = unlabeled_edges.join(beliefs, "value")
        learned_support = scored_edges.groupBy("pattern").agg(
            F.sum("belief").alias("learned")
        )
        trusted_patterns = (
            patterns.join(learned_support, "pattern", "left")
            .filter(support >= config.min_support)
            .withColumn("confidence", F.round(support / (col("instances") + 1), 6))
            .filter(col("confidence") >= config.min_confidence)
            .drop("learned")
        )
        beliefs = materializer(
            join_aggregated(unlabeled_edges, trusted_patterns, "pattern")
            .select("value", "confidence")
            .union(confirmed_beliefs)
            .groupBy("value")
            .agg(F.max("confidence").alias("belief"))
        )
    return beliefs, trusted_patterns


def _split_texts(texts: DataFrame) -> DataFrame:
    """Split each text into segments on every pattern. A text with no match gets one null segment."""
    text = col("text")

    def split_on_kinds(kinds: range) -> Column:
        return flatten(
            array_compact(array(*(_split_on_matches(text, kind) for kind in kinds)))
        )

    # Every `PII_KINDS` pattern requires a digit or an at sign, so skip texts that have neither.
    pii_segments = when(
        text.rlike("[0-9@]"), split_on_kinds(range(len(PII_KINDS)))
    ).otherwise(array())
    confirmed_segments = split_on_kinds(range(len(PII_KINDS), len(_SPLIT_PATTERNS)))
    return texts.select(
        "row", "doc_id", inline_outer(concat(pii_segments, confirmed_segments))
    )


def _scan_documents(
    docs: DataFrame, known_identifiers: DataFrame | None, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the segments and mentions of all texts, keyed by the surrogate id `row`."""
    row_id = monotonically_increasing_id().alias("row")
    texts = docs.select(row_id, "doc_id", col("text").cast("string"))
    if known_identifiers is not None:
        # The texts are read more than once, so materialize them to keep the row ids stable.
        texts = materializer(texts)
    segments = materializer(_split_texts(texts))
    matches = _find_pattern_matches(segments)
    if known_identifiers is not None:
        matches = matches.unionByName(_find_known_matches(texts, known_identifiers))
    return segments, materializer(_build_mentions(matches))


def learn_trusted_patterns(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known_identifiers: DataFrame | None = None,
) -> DataFrame:
    """Return each trusted context `pattern` with its `seeds`, `instances` and `confidence`."""
    with scratch_tables(docs.sparkSession) as materializer:
        _, mentions = _scan_documents(docs, known_identifiers, materializer)
        return materialize(_bootstrap_patterns(mentions, config, materializer)[1])


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known_identifiers: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id` and the PII `spans` in the full text of every input row, regardless of its id.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `confidence`. Spans
    are sorted by start, then in `PII_KINDS` order. A null or empty text has no spans.

    Seeds are the leftmost matches of each kind that pass validation: octets up to 255 for an IP
    address, 14 to 19 digits with a valid Luhn checksum for a card, and 10 to 15 digits for a phone
    number. Their confidence is 1. A discovered identifier is reported wherever it does not overlap
    a seed. A sensitive field's value is reported regardless of its format. Elsewhere, that value
    must match the identifier pattern, so that `password: none` does not flag every "none".

    `known_identifiers` is a single-column DataFrame of any size, such as a table's customer
    numbers. Its values are reported with confidence 1, and their contexts are used to discover
    similar identifiers. Nulls and duplicates are ignored. Values may have any format, but never
    match inside a word.
    """
    with scratch_tables(docs.sparkSession) as materializer:
        segments, mentions = _scan_documents(docs, known_identifiers, materializer)
        beliefs, _ = _bootstrap_patterns(mentions, config, materializer)
        seeds = mentions.filter("is_seed").withColumn("belief", lit(1.0))
        discovered = mentions.filter(col("is_seed").isNull()).join(beliefs, "value")
        spans_by_row = (
            seeds.unionByName(discovered)
            .groupBy("row")
            .agg(collect_list(struct("start", "kind", "end", "belief")).alias("found"))
        )
        spans = transform(
            sort_array("found"),
            lambda span: struct(
                lit(list(PII_KINDS))[span["kind"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                span["belief"].alias("confidence"),
            ),
        )
        rows = (
            segments.select("row", "doc_id")
            .distinct()
            .join(spans_by_row, "row", "left")
        )
        return materialize(
            rows.select("doc_id", coalesce(spans, array()).alias("spans"))
        )
