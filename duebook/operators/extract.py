"""Extract one company's records from a database, along with their transitive dependencies."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lit,
    lpad,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from duebook.functions.text import or_default
from duebook.operators.records import (
    COMPANY_TABLE,
    OLD,
    RECORD_KEY,
    TABLE_KEY,
    integer_field,
    select_side_records,
    filter_well_formed,
    with_fields,
    deduplicate_records,
)
from duebook.operators.relationships import parse_foreign_keys
from duebook.plans.joins import join_aggregated
from duebook.plans.lineage import materialize
from duebook.plans.reach import MAX_EDGES_PER_BLOCK, compute_bfs_depths


class ExtractResult(NamedTuple):
    """The extracted `records` and their references that were already `dangling` in the source."""

    records: DataFrame
    dangling: DataFrame


def _node_key(table_col: str, id_col: str) -> Column:
    """Encode a record key as a single string, padding the id so that adjacent ids sort together."""
    return to_json(array("db_id", table_col, lpad(col(id_col).cast("string"), 20, " ")))


def _get_foreign_keys_by_table(dumps: DataFrame) -> DataFrame:
    """Collect each table's single-column foreign keys that reference an `id` column."""
    foreign_key = struct(get("local_columns", 0).alias("column_name"), "target_table")
    return (
        parse_foreign_keys(dumps, OLD)
        .filter((size("local_columns") == 1) & (col("target_columns") == "id"))
        .groupBy(*TABLE_KEY)
        .agg(collect_set(foreign_key).alias("links"))
    )


def _extract_record_references(dumps: DataFrame) -> DataFrame:
    """Return deduplicated records with `company_id` and `references` instead of the raw text."""

    def build_reference(foreign_key: Column) -> Column:
        return foreign_key.withField(
            "target_id", integer_field(foreign_key["column_name"])
        )

    references = F.filter(
        transform("links", build_reference), lambda ref: ref["target_id"].isNotNull()
    )
    parsed = with_fields(
        join_aggregated(
            select_side_records(dumps, OLD),
            _get_foreign_keys_by_table(dumps),
            TABLE_KEY,
            "left",
        )
    )
    return deduplicate_records(
        parsed.select(
            *RECORD_KEY,
            integer_field("company_id").alias("company_id"),
            references.alias("references"),
        )
    )


def extract_company_records(
    dumps: DataFrame, company_id: int, max_edges_per_block: int = MAX_EDGES_PER_BLOCK
) -> ExtractResult:
    """Extract the company's old-side records in each database and all they transitively reference.

    The traversal starts from the company's row in the company table and every record with its
    `company_id`. A reference is an integer in a column that has a foreign key to an id. For each
    record, `depth` is the shortest path length from a starting record, `other_company` flags that
    it belongs to another company, and `dangling` lists the columns whose target does not exist.
    `definition` is the original record text.
    """
    nodes = materialize(_extract_record_references(dumps)).withColumn(
        "node", _node_key("table_name", "id")
    )
    record_company_id = col("company_id")
    is_company_row = (col("table_name") == COMPANY_TABLE) & (col("id") == company_id)
    targets = nodes.select(col("node").alias("target"), lit(True).alias("found"))
    references = materialize(
        nodes.select(*RECORD_KEY, "node", inline("references"))
        .withColumn("target", _node_key("target_table", "target_id"))
        .join(targets, "target", "left")
    )
    depths = compute_bfs_depths(
        nodes.filter(is_company_row | (record_company_id == company_id)),
        references.filter("found").withColumnRenamed("node", "source"),
        max_edges_per_block,
    )

    dangling = references.filter("found IS NULL").join(depths, "node", "left_semi")
    dangling_columns = dangling.groupBy("node").agg(
        sort_array(collect_set("column_name")).alias("dangling")
    )
    reachable_nodes = nodes.join(depths, "node").join(dangling_columns, "node", "left")
    records = filter_well_formed(select_side_records(dumps, OLD)).join(
        reachable_nodes, list(RECORD_KEY)
    )
    return ExtractResult(
        deduplicate_records(
            records.select(
                *RECORD_KEY,
                "depth",
                or_default(record_company_id != company_id, False).alias(
                    "other_company"
                ),
                coalesce("dangling", array()).alias("dangling"),
                "definition",
            )
        ),
        dangling.select(*RECORD_KEY, "column_name", "target_table", "target_id"),
    )
