"""Read the input tables, stored as `<folder>/<name>.parquet` files or directories."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.plans.parallel import run_concurrently
from duebook.session import apply_runtime_settings
from duebook.sources.schemas import (
    IDENTITY_COLUMNS,
    TABLES,
    SchemaError,
    find_schema_mismatches,
)


class Tables:
    """Reads each table with its declared schema, avoiding a Spark job for schema inference."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = apply_runtime_settings(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def check(self, names: Iterable[str]) -> None:
        """Validate the stored schemas, raising a `SchemaError` that lists all mismatches found."""

        def validate_table(name: str) -> list[str]:
            return find_schema_mismatches(
                name, self.spark.read.parquet(self.path(name)).schema
            )

        errors = [
            error
            for result in run_concurrently(self.spark, validate_table, names)
            for error in result
        ]
        if errors:
            raise SchemaError("; ".join(errors))

    def lookup(self, kind: str) -> DataFrame:
        """Return a small lookup table, such as 'currency' or 'rate'."""
        return self.read("lookups").filter(col("kind") == kind)

    def identities(self, kind: str) -> DataFrame:
        """Return the identities of one kind: 'user', 'employee' or directory 'entry'."""
        identities_df = self.read("identities").filter(col("kind") == kind)
        return identities_df.select("id", *IDENTITY_COLUMNS[kind])

    def feed(self, name: str) -> DataFrame:
        """Return a feed's files and folders from the landing zone."""
        return self.read("landed_files").filter(col("feed") == name)

    def files(self, feed: str) -> DataFrame:
        """Return a feed's files, excluding folders."""
        return self.feed(feed).filter(~col("is_dir"))

    @property
    def messages(self) -> DataFrame:
        return self.read("messages")

    @property
    def deliveries(self) -> DataFrame:
        return self.read("deliveries")

    @property
    def attempts(self) -> DataFrame:
        return self.read("delivery_attempts")

    @property
    def invoices(self) -> DataFrame:
        return self.read("invoices")

    @property
    def vouchers(self) -> DataFrame:
        return self.read("vouchers")

    @property
    def moves(self) -> DataFrame:
        return self.read("ledger_moves")

    @property
    def partners(self) -> DataFrame:
        return self.read("partners")

    @property
    def orders(self) -> DataFrame:
        return self.read("purchase_orders")

    @property
    def dumps(self) -> DataFrame:
        return self.read("db_dumps")
