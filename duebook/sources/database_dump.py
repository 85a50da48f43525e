"""Dump live databases to the `db_dumps` schema, and load dumped records back into them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_keys,
    parse_json,
    struct,
    to_json,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from duebook.functions import json_text as J
from duebook.plans.keyed import union_all
from duebook.plans.lineage import evaluate_once
from duebook.sources.jdbc import Database, read_table, upsert_table
from duebook.sources.schemas import TABLES

# One query per kind of catalog object, returning the dump columns that apply to that kind.
POSTGRES_CATALOG = {
    "column": """
        SELECT table_name, column_name AS name, data_type AS definition,
               is_nullable, column_default, ordinal_position
        FROM information_schema.columns WHERE table_schema = current_schema()
    """,
    "index": """
        SELECT tablename AS table_name, indexname AS name, indexdef AS definition
        FROM pg_indexes WHERE schemaname = current_schema()
    """,
    "foreign_key": """
        SELECT t.relname AS table_name, k.conname AS name, pg_get_constraintdef(k.oid) AS definition
        FROM pg_constraint k JOIN pg_class t ON t.oid = k.conrelid
        WHERE k.contype = 'f' AND t.relnamespace = to_regnamespace(quote_ident(current_schema()))
    """,
    "view": """
        SELECT viewname AS name, definition FROM pg_views WHERE schemaname = current_schema()
    """,
    "sequence": """
        SELECT sequencename AS name FROM pg_sequences WHERE schemaname = current_schema()
    """,
    "trigger": """
        SELECT DISTINCT event_object_table AS table_name, trigger_name AS name,
               action_statement AS definition
        FROM information_schema.triggers WHERE trigger_schema = current_schema()
    """,
}

# Preserve null fields and microsecond timestamp precision when serializing records.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _read_table_records(
    spark: SparkSession, database: Database, table: str
) -> DataFrame:
    df = read_table(spark, database, table)
    payload = struct(*df.drop("id").columns)
    return df.select(
        lit(table).alias("table_name"),
        col("id").alias("name"),
        to_json(payload, _JSON_OPTIONS).alias("definition"),
    )


def dump_database(
    spark: SparkSession,
    database: Database,
    db_id: str,
    side: str,
    record_tables: Sequence[str] = (),
    catalog: Mapping[str, str] = POSTGRES_CATALOG,
) -> DataFrame:
    """Dump a database's catalog and the rows of `record_tables`, which must have an integer `id`."""
    schema = StructType.fromDDL(TABLES["db_dumps"])

    def conform_to_schema(kind: str, df: DataFrame) -> DataFrame:
        values = {
            "db_id": db_id,
            "side": side,
            "kind": kind,
            **{name: col(name) for name in df.columns},
        }
        typed_columns = (
            lit(values.get(field.name)).cast(field.dataType) for field in schema
        )
        return df.select(*typed_columns).toDF(*schema.names)

    parts = [
        (kind, database.reader(spark).load(query=sql)) for kind, sql in catalog.items()
    ]
    parts += [
        ("row", _read_table_records(spark, database, table)) for table in record_tables
    ]
    return union_all(conform_to_schema(*part) for part in parts)


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value via variant, so incompatible values fail even with ANSI mode off."""
    if isinstance(data_type, IntegralType):
        return parse_json(value).cast(data_type)
    return J.text(value).cast("variant").cast(data_type)


def load_records(records_df: DataFrame, database: Database, table: str) -> None:
    """Upsert records (`id`, `definition`) into an existing table, cast to its column types.

    Columns absent from every record are left to their defaults. An incompatible value or an
    unknown column fails the load and leaves the table unchanged.
    """
    schema = database.reader(records_df.sparkSession).load(dbtable=table).schema
    fields = J.members("definition")
    name_rows = (
        records_df.select(explode(map_keys(fields))).distinct().take(len(schema) + 1)
    )
    source_columns = {name for (name,) in name_rows}
    if unknown_columns := sorted(source_columns - set(schema.names)):
        raise ValueError(f"{table} has no column {', '.join(unknown_columns)}.")
    typed_columns = (
        _cast_json_value(col("fields")[name], schema[name].dataType).alias(name)
        for name in sorted(source_columns)
    )
    upsert_table(
        evaluate_once(records_df, fields=fields).select("id", *typed_columns),
        database,
        table,
    )
