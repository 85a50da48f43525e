"""Migrate records from old to new databases using JSON mapping specs. Record ids are preserved.

A spec is a JSON object whose sections are all optional:

    normal_mapping          {old column: new column}
    many2one_mapping        {column: {referenced_table}}, copied under the same name
    default_field_mapping   {new column: constant}, which overrides a copied value
    filter_by_company       true to migrate only the selected company's records
    convert_m2o_to_m2m      {column: {relation_table, relation_local_key, relation_target_key}}

Specs are joined to the records as data, so a single query plan handles any number of tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_except,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    create_map,
    element_at,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from duebook.functions import json_text as J
from duebook.functions import variants as V
from duebook.functions.text import or_default
from duebook.operators.mapping import PLACEHOLDER
from duebook.operators.records import (
    RECORD_KEY,
    TABLE_KEY,
    definition_to_cells,
    to_cell_array,
    field,
    integer_field,
    filter_well_formed,
    with_fields,
    deduplicate_records,
)
from duebook.plans.joins import join_aggregated
from duebook.plans.keyed import upsert_by_key
from duebook.plans.lineage import evaluate_once

TEXT_TYPES = ("text", "character varying")
INTEGER_BITS = {"smallint": 16, "integer": 32, "bigint": 64}

# Spec sections that are JSON objects. In generated specs, `added_fields` holds new columns' types.
_SECTIONS = (
    "normal_mapping",
    "many2one_mapping",
    "default_field_mapping",
    "convert_m2o_to_m2m",
    "added_fields",
)

# Maps each bridge row column to the corresponding key of a `convert_m2o_to_m2m` entry.
_BRIDGE_NAMES = {
    "relation_table": "relation_table",
    "local_key": "relation_local_key",
    "target_key": "relation_target_key",
}


def _find_malformed_sections() -> Column:
    """Return the names of spec sections that are present but have an invalid structure."""

    def has_type(type_name: str, value: str, path: str = "$") -> str:
        schema_expr = f"schema_of_variant(try_variant_get({value}, '{path}'))"
        return f"(startswith({schema_expr}, '{type_name}') IS TRUE)"

    def all_entries_match(name: str, predicate: str) -> str:
        entries_valid = f"forall(map_values({name}), entry -> {predicate})"
        return f"{has_type('OBJECT', 'parsed', f'$.{name}')} AND {entries_valid}"

    is_conversion = " AND ".join(
        has_type("STRING", "entry", f"$.{n}") for n in _BRIDGE_NAMES.values()
    )
    section_checks = {
        "normal_mapping": all_entries_match(
            "normal_mapping", has_type("STRING", "entry")
        ),
        "many2one_mapping": all_entries_match(
            "many2one_mapping", has_type("OBJECT", "entry")
        ),
        "default_field_mapping": has_type(
            "OBJECT", "parsed", "$.default_field_mapping"
        ),
        "filter_by_company": has_type("BOOLEAN", "parsed", "$.filter_by_company"),
        "convert_m2o_to_m2m": all_entries_match("convert_m2o_to_m2m", is_conversion),
    }
    error_exprs = (
        f"if(try_variant_get(parsed, '$.{name}', 'string') IS NULL OR {check}, NULL, '{name}')"
        for name, check in section_checks.items()
    )
    return F.expr(f"array_compact(array({', '.join(error_exprs)}))")


def _with_copied_columns(sections: DataFrame) -> DataFrame:
    """Add `copies`: the `name`, JSON-`quoted` name and first `source` of each copied column."""
    fk_columns = map_keys("many2one_mapping")
    renamed_columns = transform(map_values("normal_mapping"), lambda name: V.text(name))
    mappings = evaluate_once(
        sections,
        sources=concat(map_keys("normal_mapping"), fk_columns),
        outputs=concat(renamed_columns, fk_columns),
    )

    def build_column_mapping(output: Column) -> Column:
        position = array_position("outputs", output).cast("int")
        source = element_at("sources", position)
        quoted = J.quote(output).alias("quoted")
        return struct(output.alias("name"), quoted, source.alias("source"))

    excluded_columns = array_append(map_keys("default_field_mapping"), "id")
    copied_columns = array_except(array_compact("outputs"), excluded_columns)
    return mappings.withColumn(
        "copies", transform(copied_columns, build_column_mapping)
    )


def _find_unsafe_defaults() -> Column:
    """Return the added columns that default to the placeholder but are not known to be text."""

    def is_unsafe(name: Column, field_spec: Column) -> Column:
        default = V.text(try_element_at("default_field_mapping", name))
        is_text = or_default(V.text(field_spec, "$.data_type").isin(*TEXT_TYPES), False)
        return default.eqNullSafe(PLACEHOLDER) & ~is_text

    return sort_array(map_keys(map_filter("added_fields", is_unsafe)))


def parse_specs(specs: DataFrame) -> DataFrame:
    """Parse a spec table into the rules used by the operators in this module.

    Specs that are not JSON objects are dropped. `problems` lists the malformed sections.
    """
    key_columns = [name for name in TABLE_KEY if name in specs.columns]
    parsed = evaluate_once(specs, parsed=J.parse_strict("spec")).filter(
        V.is_object("parsed")
    )
    sections = {
        n: coalesce(V.get_members("parsed", f"$.{n}"), create_map()) for n in _SECTIONS
    }
    raw_defaults = try_element_at(J.members("spec"), lit("default_field_mapping"))
    constants = when(
        V.is_object("parsed", "$.default_field_mapping"), raw_defaults
    ).otherwise("{}")
    constants = J.drop_members(J.members(constants), ["id"])
    return _with_copied_columns(
        evaluate_once(parsed, **sections, constants=constants)
    ).select(
        *key_columns,
        "copies",
        J.format_members("constants").alias("constants"),
        to_cell_array("constants").alias("constant_cells"),
        V.get_boolean(V.get_member("parsed", "$.filter_by_company"))
        .eqNullSafe(True)
        .alias("by_company"),
        map_entries("many2one_mapping").alias("links"),
        map_entries("convert_m2o_to_m2m").alias("conversions"),
        _find_unsafe_defaults().alias("unsafe_defaults"),
        _find_malformed_sections().alias("problems"),
    )


def _join_rules(records: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    return records.join(
        rules, [name for name in TABLE_KEY if name in rules.columns], how
    )


def _select_records_to_migrate(
    records: DataFrame, rules: DataFrame, company_id: int | None
) -> DataFrame:
    joined = _join_rules(records, rules)
    is_shared = ~col("by_company")
    if company_id is None:
        return with_fields(joined)
    # Prefilter with a regex to avoid parsing records in which no value equals the company id.
    contains_company_id = col("definition").rlike(rf":\s*+-?{abs(company_id)}\s*+[,}}]")
    candidates = with_fields(joined.filter(is_shared | contains_company_id))
    return candidates.filter(is_shared | (integer_field("company_id") == company_id))


def _copied_value(mapping: Column) -> Column:
    source = mapping["source"]
    return when(source == "id", col("id").cast("string")).otherwise(field(source))


def _build_mapped_definition() -> Column:
    """Build a record's output JSON, reusing the names and constants serialized once per spec."""
    copied_members = transform(
        "copies", lambda m: J.format_member(m["quoted"], _copied_value(m))
    )
    return J.join_members(concat(copied_members, "constants"))


def _apply_mapping(
    records: DataFrame, rules: DataFrame, company_id: int | None
) -> DataFrame:
    definition = _build_mapped_definition().alias("definition")
    return _select_records_to_migrate(records, rules, company_id).select(
        *RECORD_KEY, definition
    )


def migrate_rows(
    records: DataFrame, rules: DataFrame, company_id: int | None = None
) -> DataFrame:
    """Select, rename and fill the columns of each record whose table has rules.

    Values keep their original JSON text. If `company_id` is None, all companies are migrated.
    """
    return deduplicate_records(_apply_mapping(records, rules, company_id))


def migrate_rows_as_cells(
    records: DataFrame, rules: DataFrame, company_id: int | None = None
) -> DataFrame:
    """Return the output of `migrate_rows` as `cells`, avoiding a JSON serialization round trip."""

    def build_cell(mapping: Column) -> Column:
        return struct(
            mapping["name"].alias("name"), J.text(_copied_value(mapping)).alias("value")
        )

    cells = sort_array(concat(transform("copies", build_cell), "constant_cells")).alias(
        "cells"
    )
    return deduplicate_records(
        _select_records_to_migrate(records, rules, company_id).select(
            *RECORD_KEY, cells
        )
    )


def migrate_all_companies(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Like `migrate_rows`, but also return each record's `company_id` and `by_company` flag."""
    return deduplicate_records(
        _select_records_to_migrate(records, rules, None).select(
            *RECORD_KEY,
            _build_mapped_definition().alias("definition"),
            integer_field("company_id").alias("company_id"),
            "by_company",
        )
    )


def migrate_rows_with_validation(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Like `migrate_rows`, but add a `status` of 'migrated' or 'rejected'.

    A record is rejected, with a null definition, if its spec would write '' to a non-text
    column.
    """
    is_safe = size("unsafe_defaults") == 0
    return deduplicate_records(
        _select_records_to_migrate(records, rules, None).select(
            *RECORD_KEY,
            when(is_safe, "migrated").otherwise("rejected").alias("status"),
            when(is_safe, _build_mapped_definition()).alias("definition"),
        )
    )


def build_bridge_rows(
    records: DataFrame,
    rules: DataFrame,
    company_id: int | None = None,
    id_map: DataFrame | None = None,
) -> DataFrame:
    """Build the many-to-many bridge rows that replace converted many-to-one columns.

    `id_map` (`db_id`, `table_name`, `id`, `new_id`) remaps targets that were loaded with different
    ids. An unmapped target keeps its id, whether or not the referenced row exists.
    """
    conversion = inline("conversions").alias("source_column", "entry")
    bridge_rows = (
        _select_records_to_migrate(
            records, rules.filter(size("conversions") > 0), company_id
        )
        .select(*RECORD_KEY, "fields", conversion)
        .select(
            *TABLE_KEY,
            "source_column",
            col("id").alias("local_id"),
            *(
                V.text("entry", f"$.{member}").alias(n)
                for n, member in _BRIDGE_NAMES.items()
            ),
            integer_field(col("source_column")).alias("target_id"),
            V.text("entry", "$.ref_table").alias("target_table"),
        )
        .filter(col("target_id").isNotNull())
        .distinct()
    )
    if id_map is not None:
        join_keys = ["db_id", "target_table", "target_id"]
        bridge_rows = (
            bridge_rows.join(
                id_map.select(*RECORD_KEY, "new_id").toDF(*join_keys, "new_id"),
                join_keys,
                "left",
            )
            .withColumn("target_id", coalesce("new_id", "target_id"))
            .select(*bridge_rows.columns)
        )
    return bridge_rows.drop("target_table")


def upsert_by_id(destination: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert whole records by id, setting `action` to 'inserted', 'replaced' or 'kept'."""
    inputs = (df.select(*RECORD_KEY, "definition") for df in (destination, incoming))
    return upsert_by_key(*inputs, RECORD_KEY)


def migrate_into(
    destination: DataFrame,
    source: DataFrame,
    rules: DataFrame,
    company_id: int | None = None,
) -> DataFrame:
    """Return the destination tables that have rules, with the mapped source records upserted."""
    existing = filter_well_formed(_join_rules(destination, rules, "left_semi"))
    return upsert_by_id(existing, _apply_mapping(source, rules, company_id))


def migration_orphan_check(
    migrated: DataFrame, source: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find many-to-one values in `migrated` that do not reference a migrated record.

    `left_behind` is true if the missing record exists in the source, e.g. after a company filter.
    """
    join_keys = ["db_id", "referenced_table", "missing_id"]
    references = (
        with_fields(_join_rules(migrated, rules.filter(size("links") > 0)))
        .select(*RECORD_KEY, "fields", inline("links").alias("column_name", "entry"))
        .withColumn("referenced_table", V.text("entry", "$.referenced_table"))
        .withColumn("missing_id", integer_field(col("column_name")))
        .filter(col("missing_id").isNotNull())
    )
    known_keys = (
        migrated.select(*RECORD_KEY, lit(True))
        .union(filter_well_formed(source).select(*RECORD_KEY, lit(False)))
        .toDF(*join_keys, "arrived")
        .groupBy(*join_keys)
        .agg(bool_or("arrived").alias("arrived"))
    )
    return (
        join_aggregated(references, known_keys, join_keys, "left")
        .filter(~col("arrived").eqNullSafe(True))
        .select(
            *RECORD_KEY,
            "column_name",
            "referenced_table",
            "missing_id",
            col("arrived").isNotNull().alias("left_behind"),
        )
    )


def _is_valid_for_type(value: Column, data_type: Column) -> Column:
    """Check a value against a column type. Only integer and boolean types are validated."""
    number = J.parse_integer(value)
    is_valid = when(data_type == "boolean", value.isin("true", "false"))
    for type_name, bits in INTEGER_BITS.items():
        in_range = number.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)
        is_valid = is_valid.when(data_type == type_name, or_default(in_range, False))
    return is_valid.otherwise(True)


def migration_constraint_check(migrated: DataFrame, columns: DataFrame) -> DataFrame:
    """Find values in `migrated` that violate the destination schema from `select_column_rows`.

    `problem` is 'unknown_column', 'null_not_allowed' or 'bad_value'. The id is validated like any
    other column, and a missing column is treated as null unless it has a default. Each record is
    joined to a single schema row for its table, so only invalid cells are exploded into rows.
    """
    constraints = struct("data_type", "not_null", "column_default")
    table_schemas = columns.groupBy(*TABLE_KEY).agg(
        map_from_entries(collect_set(struct("column_name", constraints))).alias(
            "layout"
        )
    )

    def validate_cell(name: Column, cell: Column, column_spec: Column) -> Column:
        value = cell["value"]
        data_type = column_spec["data_type"]
        is_null = value.isNull() & (
            cell.isNotNull() | column_spec["column_default"].isNull()
        )
        problem = (
            when(column_spec.isNull(), "unknown_column")
            .when(is_null & column_spec["not_null"], "null_not_allowed")
            .when(
                value.isNotNull() & ~_is_valid_for_type(value, data_type), "bad_value"
            )
        )
        result_fields = {
            "column_name": name,
            "problem": problem,
            "data_type": data_type,
            "value": value,
        }
        return struct(
            *(expr.alias(field_name) for field_name, expr in result_fields.items())
        )

    id_cell = struct(lit("id").alias("name"), col("id").cast("string").alias("value"))
    cells = transform(
        array_append("cells", id_cell), lambda cell: struct(cell["name"], cell)
    )
    table_schema = coalesce("layout", create_map())
    results = map_values(
        map_zip_with(map_from_entries(cells), table_schema, validate_cell)
    )
    return definition_to_cells(
        join_aggregated(migrated, table_schemas, TABLE_KEY, "left")
    ).select(
        *RECORD_KEY,
        inline(F.filter(results, lambda result: result["problem"].isNotNull())),
    )
