"""Convert the `attrs` conditions in stored views into per-attribute expressions.

    attrs="{'readonly': ['|', ('amount', '!=', 0), ('note', '=', False)]}"

becomes

    readonly="amount != 0 or note == False"

An inheriting view's `<attribute name="attrs">` likewise becomes one `<attribute>` per entry.
Comments, CDATA and all other text are preserved. Conditions with no equivalent expression, such as
those using hierarchy operators, are left unchanged and counted as failed.

Spark extracts the conditions from the markup and substitutes their replacements. The conditions
are Python literals, so they are parsed in a Python UDF. They are deduplicated first, so each is
converted only once across all views and databases.
"""

from __future__ import annotations

import ast
import html
import re
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    sort_array,
    struct,
    transform,
    transform_values,
    unhex,
    when,
    zip_with,
)

from duebook.functions import json_text as J
from duebook.functions.xml import CDATA_PATTERN, COMMENT_PATTERN, OPAQUE_SECTION_PATTERN
from duebook.operators.records import (
    RECORD_KEY,
    field,
    text_field,
    with_fields,
    deduplicate_records,
)
from duebook.plans.joins import join_aggregated
from duebook.plans.lineage import evaluate_once, materialize
from duebook.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Expression template for each operator in a `(field, operator, value)` condition.
COMPARISON_TEMPLATES = {
    "=": "{field} == {value}",
    "==": "{field} == {value}",
    "!=": "{field} != {value}",
    "<>": "{field} != {value}",
    "<": "{field} < {value}",
    "<=": "{field} <= {value}",
    ">": "{field} > {value}",
    ">=": "{field} >= {value}",
    "in": "{field} in {value}",
    "not in": "{field} not in {value}",
}
PATTERN_OPERATORS = ("like", "ilike", "not like", "not ilike", "=like", "=ilike")

_QUOTED_VALUE_PATTERN = r"""(?:"[^"]*"|'[^']*')"""
_ATTRIBUTE_PATTERN = rf"\s+[\w:.-]+\s*=\s*{_QUOTED_VALUE_PATTERN}"
_ATTRS_NAME_PATTERN = r"""\s+name\s*=\s*(?:"attrs"|'attrs')"""
_ELEMENT_PATTERN = rf"<attribute{_ATTRS_NAME_PATTERN}\s*>((?:[^<]++|{CDATA_PATTERN}|{COMMENT_PATTERN})*+)</attribute\s*>"
_ELEMENT_START_PATTERN = rf"<attribute(?:{_ATTRIBUTE_PATTERN})*?{_ATTRS_NAME_PATTERN}"
_TAG_START_PATTERN = rf"<[\w:.-]+(?:{_ATTRIBUTE_PATTERN})*?\s+attrs\s*="
# Group 1 matches plain markup. Group 2 matches what follows: a complete element or start tag with
# conditions, the start of a malformed one, or the end of the input.
_SEGMENT_PATTERN = (
    rf"(?U)((?:[^<]++|{OPAQUE_SECTION_PATTERN}|(?!{_TAG_START_PATTERN}|{_ELEMENT_START_PATTERN})<)*+)"
    rf"({_ELEMENT_PATTERN}|{_TAG_START_PATTERN}(?:\s*{_QUOTED_VALUE_PATTERN}(?:{_ATTRIBUTE_PATTERN})*+(?=\s*/?>))?|{_ELEMENT_START_PATTERN}|\z)"
)
_CONVERSION_ERRORS = (
    SyntaxError,
    ValueError,
    AttributeError,
    KeyError,
    StopIteration,
    RecursionError,
)


def _convert_like_condition(field_name: str, operator: str, pattern: str) -> str:
    """Translate a LIKE condition into string operations. Only the '%' wildcard is supported."""
    if not isinstance(pattern, str) or "_" in pattern or "\\" in pattern:
        raise ValueError(pattern)
    text = f"({field_name} or '')"
    if operator.endswith("ilike"):
        text, pattern = f"{text}.lower()", pattern.lower()
    if not operator.startswith("="):
        pattern = f"%{pattern}%"
    if "%" not in pattern:
        return f"{text} == {pattern!r}"
    prefix, *middle, suffix = pattern.split("%")
    checks = []
    if prefix:
        checks = [f"{text}.startswith({prefix!r})"]
        text = f"{text}[{len(prefix)}:]"
    for part in filter(None, middle):
        checks = [*checks, f"{part!r} in {text}"]
        text = f"{text}.partition({part!r})[2]"
    if suffix:
        checks.append(f"{text}.endswith({suffix!r})")
    predicate = " and ".join(checks) or "True"
    return f"not ({predicate})" if operator.startswith("not") else predicate


def _combine_operands(operator: ast.boolop, operands: list[ast.expr]) -> ast.expr:
    return operands[0] if len(operands) == 1 else ast.BoolOp(operator, operands)


def _domain_to_expression(domain: ast.expr) -> ast.expr:
    """Convert a prefix-notation domain to an expression, joining top-level conditions with AND."""
    if isinstance(domain, ast.Constant):
        return ast.Constant(bool(domain.value))
    items = iter(domain.elts)

    def parse_operand(item: ast.expr) -> ast.expr:
        match item:
            case ast.Constant("!"):
                return ast.UnaryOp(ast.Not(), parse_operand(next(items)))
            case ast.Constant("&" | "|" as operator):
                operands = [parse_operand(next(items)), parse_operand(next(items))]
                return ast.BoolOp(ast.And() if operator == "&" else ast.Or(), operands)
        name, comparison, value = item.elts
        if comparison.value in PATTERN_OPERATORS:
            text = _convert_like_condition(
                name.value, comparison.value, ast.literal_eval(value)
            )
        else:
            if comparison.value.endswith("in") and isinstance(value, ast.Constant):
                value = ast.List([value])
            template = COMPARISON_TEMPLATES[comparison.value]
            text = template.format(field=name.value, value=f"({ast.unparse(value)})")
        return ast.parse(text, mode="eval").body

    return _combine_operands(
        ast.And(), [parse_operand(item) for item in items] or [ast.Constant(True)]
    )


def _parse_expression(text: str) -> ast.expr:
    return ast.parse(f"({text})", mode="eval").body


def _parse_attrs(attrs: str) -> dict[str, ast.expr]:
    conditions = _parse_expression(attrs)
    if not all(key.value.isidentifier() for key in conditions.keys):
        raise ValueError(attrs)
    return {
        key.value: _domain_to_expression(domain)
        for key, domain in zip(conditions.keys, conditions.values)
    }


def convert_tag(tag: str) -> str | None:
    """Replace `attrs` in a start tag with individual attributes, or return None on failure.

    `tag` is the start tag up to its last attribute. If it already sets an attribute, the existing
    value and the converted condition are combined with OR.
    """
    attributes = dict(re.findall(rf"([\w:.-]+)\s*=\s*({_QUOTED_VALUE_PATTERN})", tag))
    try:
        for name, expression in _parse_attrs(
            html.unescape(attributes.pop("attrs")[1:-1])
        ).items():
            existing = (
                [_parse_expression(html.unescape(attributes[name][1:-1]))]
                if name in attributes
                else []
            )
            attributes[name] = quoteattr(
                ast.unparse(_combine_operands(ast.Or(), [*existing, expression]))
            )
    except _CONVERSION_ERRORS:
        return None
    return " ".join(
        [tag.split()[0], *(f"{name}={value}" for name, value in attributes.items())]
    )


def _convert_element(content: str) -> str | None:
    """The elements that replace an `<attribute name="attrs">`; None if it cannot be understood.

    An empty one clears whatever the parent view sets, which cannot be known here.
    """
    escaped = re.sub(
        f"({CDATA_PATTERN})|{COMMENT_PATTERN}",
        lambda match: escape((match[1] or "")[9:-3]),
        content,
    )
    try:
        elements = [
            f'<attribute name="{name}">{escape(ast.unparse(expression))}</attribute>'
            for name, expression in _parse_attrs(html.unescape(escaped)).items()
        ]
    except _CONVERSION_ERRORS:
        return None
    return "".join(elements) or None


def _build_replacements(conditions: pa.Array, contents: pa.Array) -> pa.Array:
    pairs = zip(conditions.to_pylist(), contents.to_pylist())
    replacements = (
        _convert_element(content) if content else convert_tag(tag)
        for tag, content in pairs
    )
    return pa.array(replacements, pa.string())


def _convert_texts(views_df: DataFrame) -> DataFrame:
    """Convert the `texts` of each `digest` into `results`: the new markup and counts per locale."""
    text, condition, replacement = map(col, ("text", "condition", "replacement"))
    match_groups = (
        regexp_extract_all(text, lit(_SEGMENT_PATTERN), group) for group in (1, 2)
    )
    segments_df = materialize(
        views_df.select("digest", posexplode("texts").alias("locale", "text"))
        .fillna("", "text")
        .distinct()
        .select("digest", "locale", posexplode(arrays_zip(*match_groups)))
        .select("digest", "locale", "pos", "col.*")
        .toDF("digest", "locale", "place", "plain", "condition")
    )
    content = regexp_extract(condition, rf"(?U)\A{_ELEMENT_PATTERN}", 1)
    conditions_df = segments_df.select(condition).filter(condition != "").distinct()
    replacements_df = conditions_df.withColumn(
        "replacement", arrow_udf(_build_replacements, "string")(condition, content)
    )

    def collect_ordered(order_by: str, value: Column) -> Column:
        return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]

    result = struct(
        array_join(
            collect_ordered("place", concat("plain", coalesce(replacement, condition))),
            "",
        ),
        F.count(replacement),
        count_if(replacement.isNull() & (condition != "")),
    ).cast("struct<markup: string, converted: int, failed: int>")
    return (
        join_aggregated(segments_df, replacements_df, "condition", "left")
        .groupBy("digest", "locale")
        .agg(result.alias("result"))
        .groupBy("digest")
        .agg(collect_ordered("locale", col("result")).alias("results"))
    )


def convert_attrs(views_df: DataFrame, column: str = "arch_db") -> DataFrame:
    """Convert the `attrs` in a markup column and add `converted` and `failed` counts.

    The markup is either XML or a JSON object mapping locales to XML. Truncated JSON is left
    unchanged, and each occurrence of `attrs` in it counts as failed.
    """
    markup = col(column)
    by_locale = col("by_locale")
    has_attrs = coalesce(markup.contains("attrs"), lit(False))
    is_truncated = by_locale.isNull() & markup.rlike(r"\A\s*\{")
    localized_texts = transform(
        map_values(by_locale), lambda x: when(J.is_string(x), J.unquote(x))
    )
    texts = coalesce(localized_texts, array(when(~is_truncated, markup)))
    parsed_df = evaluate_once(
        views_df.filter(has_attrs),
        by_locale=when(J.is_object(markup), J.members(markup)),
    ).withColumn("digest", unhex(sha2(markup, 256)))
    conversions_df = _convert_texts(parsed_df.withColumn("texts", texts))
    results_df = join_aggregated(parsed_df, conversions_df, "digest")

    converted_count, failed_count = (
        aggregate(f"results.{name}", lit(0), lambda total, count: total + count)
        for name in ("converted", "failed")
    )
    values = zip_with(
        map_values(by_locale),
        "results",
        lambda old, new: when(new["converted"] > 0, J.quote(new["markup"])).otherwise(
            old
        ),
    )
    translations = J.to_json_object(map_from_arrays(map_keys(by_locale), values))
    new_markup = coalesce(translations, get("results.markup", 0))
    updates = {
        column: when(converted_count > 0, new_markup).otherwise(markup),
        "converted": converted_count,
        "failed": when(is_truncated, regexp_count(markup, lit(r"\battrs\b"))).otherwise(
            failed_count
        ),
    }
    unaffected_df = views_df.filter(~has_attrs).withColumns(
        {"converted": lit(0), "failed": lit(0)}
    )
    return (
        results_df.withColumns(updates)
        .select(*unaffected_df.columns)
        .union(unaffected_df)
    )


def convert_view_attrs(views_df: DataFrame, column: str = "arch_db") -> DataFrame:
    """Apply `convert_attrs` to view records and return each record with its conversion counts."""
    markup_df = evaluate_once(
        with_fields(deduplicate_records(views_df)), markup=text_field(column)
    )
    encoded_markup = when(J.is_string(field(column)), J.quote("markup")).otherwise(
        col("markup")
    )
    fields = transform_values(
        "fields", lambda name, old: when(name == column, encoded_markup).otherwise(old)
    )
    definition = when(col("converted") > 0, J.to_json_object(fields)).otherwise(
        col("definition")
    )
    return convert_attrs(markup_df, "markup").select(
        *RECORD_KEY, definition.alias("definition"), "converted", "failed"
    )
