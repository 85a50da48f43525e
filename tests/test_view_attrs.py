from __future__ import annotations

import ast
import json
import operator
import re
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from duebook.jobs.upgrade import convert_views
from duebook.operators.view_attrs import convert_attrs, convert_tag
from duebook.queries import load_sql_statement
from duebook.queries.upgrade import addon_view_attrs_convert, view_attrs_convert
from tests.support import make_record, run_sql, read_stored_rows

OPERATORS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    ">=": operator.ge,
    "in": lambda value, options: value in options,
    "not in": lambda value, options: value not in options,
}

numbers = st.integers(-1, 1)
names = st.sampled_from("abc")
conditions = st.tuples(
    names, st.sampled_from(["=", "!=", "<", ">="]), numbers
) | st.tuples(names, st.sampled_from(["in", "not in"]), st.lists(numbers, max_size=2))
formulas = st.recursive(
    conditions,
    lambda inner: st.tuples(st.just("!"), inner)
    | st.tuples(st.sampled_from("&|"), inner, inner),
    max_leaves=8,
)


def to_prefix_notation(formula):
    head, *operands = formula
    if head not in "!&|":
        return [formula]
    return [
        head,
        *(token for operand in operands for token in to_prefix_notation(operand)),
    ]


def evaluate_formula(formula, values):
    head, *rest = formula
    if head not in "!&|":
        return OPERATORS[rest[0]](values[head], rest[1])
    results = [evaluate_formula(operand, values) for operand in rest]
    return {"!": not results[0], "&": all(results), "|": any(results)}[head]


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(formulas, max_size=3), st.fixed_dictionaries(dict.fromkeys("abc", numbers))
)
def test_converted_expression_is_equivalent_to_domain(clauses, values):
    domain = [token for clause in clauses for token in to_prefix_notation(clause)]
    tag = convert_tag(f"<field attrs={quoteattr(repr({'invisible': domain}))}")
    expression = ElementTree.fromstring(f"{tag}/>").get("invisible")
    assert eval(expression, {}, values) == all(
        evaluate_formula(clause, values) for clause in clauses
    )


@pytest.mark.parametrize(
    ("attributes", "expected"),
    [
        (
            """attrs="{'readonly': [('parent.user_id', '=', uid)]}" """,
            "parent.user_id == uid",
        ),
        ("""attrs="{'readonly': [['name', 'like', 'x']]}" """, "'x' in (name or '')"),
        ("""attrs="{'readonly': 1}" """, "True"),
        (
            """readonly="locked" attrs="{'readonly':\n [('n', '&gt;', 0)]}" """,
            "locked or n &gt; 0",
        ),
    ],
)
def test_preserves_dynamic_values_constants_and_existing_attributes(
    attributes, expected
):
    assert convert_tag(f"<field {attributes}") == f'<field readonly="{expected}"'


@pytest.mark.parametrize(
    "attrs",
    [
        "{",
        "[]",
        "{'a': ['|', ('x', '=', 1)]}",
        "{'a': [('x', 'child_of', 1)]}",
        "{'a b': 1}",
    ],
)
def test_malformed_or_unsupported_attrs_are_not_converted(attrs):
    assert convert_tag(f'<field attrs="{attrs}"') is None


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.sampled_from(["like", "not ilike", "=like", "=ilike"]),
    st.text("aB%"),
    st.text("abB"),
)
def test_like_patterns_preserve_wildcards(comparison, pattern, value):
    tag = convert_tag(
        f"<field attrs={quoteattr(repr({'a': [('x', comparison, pattern)]}))}"
    )
    regex = (pattern if comparison.startswith("=") else f"%{pattern}%").replace(
        "%", ".*"
    )
    matches = re.fullmatch(regex, value, re.IGNORECASE if "ilike" in comparison else 0)
    expression = ElementTree.fromstring(f"{tag}/>").get("a")
    assert eval(expression, {"x": value or False}) == (
        bool(matches) != ("not" in comparison)
    )


@pytest.fixture
def convert_markup(spark):
    def convert(markup):
        views_df = spark.range(0, 1, 1, 1).select(lit(markup).alias("arch_db"))
        return tuple(convert_attrs(views_df).first())

    return convert


def test_inheriting_view_gets_one_attribute_element_per_condition(convert_markup):
    attrs_text = "\n {'readonly': [('n', '&lt;', 1)], <![CDATA['required': [('n', 'in', 'a&b')]]]>}"
    expected = (
        '<attribute name="readonly">n &lt; 1</attribute>'
        """<attribute name="required">n in ['a&amp;b']</attribute>"""
    )
    assert convert_markup(f'<attribute name="attrs">{attrs_text}</attribute>') == (
        expected,
        1,
        0,
    )


@pytest.mark.parametrize(
    ("markup", "failed"),
    [
        ("""<!-- <b attrs="{'a': 1}"/> --><![CDATA[<b attrs="{'a': 1}"/>]]>""", 0),
        ("""<b data-attrs="{'a': 1}" help=" attrs='{}'">attrs="{}"</b>""", 0),
        (
            """<b attrs="{'a': [('x', 'like', 'a_b')]}"/><b attrs="{'a': [('x', 'like', y)]}"/>""",
            2,
        ),
        ("""<attribute name="attrs"/><attribute name='attrs'>{}</attribute>""", 2),
        ("""<attribute name="attrs">{'a': 1}</attr<b attrs="{'a': [(""", 2),
    ],
)
def test_unconverted_markup_is_preserved_and_only_real_attrs_count_as_failed(
    convert_markup, markup, failed
):
    assert convert_markup(markup) == (markup, 0, failed)


def test_all_addon_view_attrs_are_converted_or_counted_as_failed(spark, rough_dir):
    def count_attrs(markup):
        trees = map(ElementTree.fromstring, json.loads(markup or "{}").values())
        elements = [element for tree in trees for element in tree.iter()]
        return sum(
            "attrs" in (*element.attrib, element.get("name")) for element in elements
        )

    originals = {
        row["view_id"]: row["arch_db"]
        for row in read_stored_rows(rough_dir, "addon_views")
    }
    rows = addon_view_attrs_convert(spark, rough_dir).collect()
    assert sorted(row.view_id for row in rows) == sorted(originals)
    for row in rows:
        try:
            original_count = count_attrs(originals[row.view_id])
        except (ValueError, ElementTree.ParseError):
            continue
        assert (row.converted + row.failed, row.failed) == (
            original_count,
            count_attrs(row.arch_db),
        )
    assert sum(row.converted for row in rows) > 4 * sum(row.failed for row in rows)


def test_only_converted_tags_change_in_each_locale(frame, out):
    template = "<form>\n  <!-- attrs --><b %s />text<i attrs='{'/><b %s>é</b></form>"
    before = template % (
        ("""attrs="{'required': [('n', '>', 1)], 'invisible': 0}\"""",) * 2
    )
    after = template % (('required="n &gt; 1" invisible="False"',) * 2)
    markups = [before, {"en_US": before, "fr_FR": "<form/>", "de_DE": None}, None]
    rows = [
        make_record("ir_ui_view", view_id, {"arch_db": m, "name": "v"})
        for view_id, m in enumerate(markups)
    ]
    converted = (
        convert_views(frame("db_dumps", *rows), out)
        .read("views")
        .orderBy("id")
        .collect()
    )
    assert [
        (json.loads(row.definition), row.converted, row.failed) for row in converted
    ] == [
        ({"name": "v", "arch_db": after}, 2, 1),
        ({"name": "v", "arch_db": {**markups[1], "en_US": after}}, 2, 1),
        ({"name": "v", "arch_db": None}, 0, 0),
    ]


def test_converts_all_stored_view_attrs_and_preserves_other_attributes(
    spark, rough_dir
):
    def parse_elements(markup):
        return (
            list(ElementTree.fromstring(json.loads(markup)["en_US"]).iter())
            if markup
            else []
        )

    source_rows = run_sql(rough_dir, load_sql_statement("stored_views")).to_pylist()
    originals = {(row["db_id"], row["view_id"]): row["arch_db"] for row in source_rows}
    rows = view_attrs_convert(spark, rough_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(originals)
    for row in rows:
        original_elements = parse_elements(originals[row[:2]])
        assert (row.converted, row.failed) == (
            sum("attrs" in old.attrib for old in original_elements),
            0,
        )
        for old, new in zip(
            original_elements, parse_elements(row.arch_db), strict=True
        ):
            added_attributes = ast.literal_eval(old.attrib.pop("attrs", "{}")).keys()
            assert new.attrib.keys() == old.attrib.keys() | added_attributes
            assert old.attrib.items() <= new.attrib.items()
