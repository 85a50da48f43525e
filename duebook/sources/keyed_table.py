"""A table with one row per key and merge-on-read upserts and deletes.

The oldest layer holds most of the rows. Reads avoid shuffling it as long as the keys of the newer
layers are small enough to broadcast. Filters on key columns are pushed down to every layer.

Each layer is bucketed by key hash, with one bucket per shuffle partition at write time. The bucket
ID is stored as a column, so Parquet dictionary filtering can skip row groups. A lookup therefore
scans only the relevant buckets, even if its keys are scattered across the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, isnull, lit, pmod, when
from pyspark.sql.types import StructType

from duebook.plans.keyed import get_latest_per_key, union_all
from duebook.plans.lineage import materialize
from duebook.sources import hadoop
from duebook.sources.layers import LayeredTable

ACTION_COLUMN = "action"
INSERTED, REPLACED, KEPT = ACTIONS = ("inserted", "replaced", "kept")

_BUCKET = "_bucket"
_DELETED = "_deleted"
_LAYER = "_layer"


def _join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to the key columns of `other_df` and a `_found` flag, using null-safe equality."""
    keys_df = other_df.select(*(col(key).alias(f"_key_{key}") for key in keys))
    condition = reduce(and_, (col(key).eqNullSafe(col(f"_key_{key}")) for key in keys))
    return df.join(keys_df.withColumn("_found", lit(True)), condition, how).drop(
        *keys_df.columns
    )


class KeyedTable(LayeredTable):
    """A merge-on-read table configured by the `keys`, `schema` and `with_action` settings.

    If `with_action` is set, the `action` column records how the latest upsert affected each row.
    """

    @staticmethod
    def settings_for(
        df: DataFrame, keys: Sequence[str], with_action: bool
    ) -> dict[str, Any]:
        """Build the settings for a new table from the schema of `df`."""
        if with_action:
            df = df.select(
                *keys, lit(KEPT).alias(ACTION_COLUMN), *df.drop(*keys).columns
            )
        schema = df.schema.toNullable().jsonValue()
        return {"keys": list(keys), "schema": schema, "with_action": with_action}

    @property
    def keys(self) -> list[str]:
        return self.settings["keys"]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.settings["schema"])

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(F.hash(*self.keys), lit(num_buckets))

    def _store(self, df: DataFrame, folder: str) -> dict[str, Any]:
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Spark skips this shuffle if the input was already shuffled on the same keys.
        clustered_df = df.to(self.schema.add(_DELETED, "boolean")).repartition(
            *self.keys
        )
        bucketed_df = clustered_df.withColumn(_BUCKET, self._bucket(num_buckets))
        bucketed_df.sortWithinPartitions(_BUCKET, *self.keys).write.parquet(folder)
        return {"buckets": num_buckets}

    def _scans(self) -> list[DataFrame]:
        """Return one DataFrame per layer, oldest first, including tombstones."""
        schema = self.schema.add(_DELETED, "boolean").add(_BUCKET, "integer")
        reader = self.spark.read.schema(schema)
        scans = [
            reader.parquet(hadoop.escape_glob(self.location(layer)))
            for layer in self.layers
        ]
        if self.settings["with_action"]:
            scans[:-1] = (
                scan.withColumn(ACTION_COLUMN, lit(KEPT)) for scan in scans[:-1]
            )
        return scans or [reader.parquet()]

    def _newest(self, scans: Sequence[DataFrame]) -> DataFrame:
        if len(scans) == 1:
            return scans[0]
        union_df = union_all(
            scan.withColumn(_LAYER, lit(i)) for i, scan in enumerate(scans)
        )
        return get_latest_per_key(union_df, self.keys, [_LAYER]).drop(_LAYER)

    def _merged(self, num_layers: int) -> DataFrame:
        base_df, *delta_dfs = self._scans()
        if num_layers < len(self.layers):
            return self._newest(delta_dfs[-num_layers:])
        if delta_dfs:
            unchanged_df = _join_on_keys(
                base_df, union_all(delta_dfs), self.keys, "left_anti"
            )
            base_df = unchanged_df.unionByName(self._newest(delta_dfs))
        return base_df.filter(~col(_DELETED))

    def read(self) -> DataFrame:
        return self._merged(len(self.layers)).select(*self.schema.names)

    def _where_to_look(self, keys_df: DataFrame) -> list[Column]:
        """Build one data-skipping predicate per layer that matches every key in `keys_df`.

        Collects a single row to the driver: each column's min and max, and the distinct bucket IDs.
        """
        columns = keys_df.columns
        bucket_counts = [layer.facts.get("buckets") for layer in self.layers]
        usable_counts = (
            set(filter(None, bucket_counts))
            if len(columns) == len(self.keys)
            else set()
        )
        typed_df = keys_df.select(
            *(col(c).try_cast(self.schema[c].dataType) for c in columns)
        )
        stats = typed_df.agg(
            *(array(F.min(c), F.max(c)) for c in columns),
            *(collect_set(self._bucket(count)) for count in usable_counts),
        ).first()
        in_range = reduce(
            and_,
            (col(c).between(*bounds) | isnull(c) for c, bounds in zip(columns, stats)),
        )
        bucket_filters = {
            count: in_range
            & expr(f"{_BUCKET} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
            for count, bucket_ids in zip(usable_counts, stats[len(columns) :])
        }
        return [bucket_filters.get(count, in_range) for count in bucket_counts]

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, which contains some or all of the key columns.

        The scan is limited to the requested key range, and is also pruned by bucket if all key
        columns are given. Only matching rows are merged. `keys_df` is evaluated more than once.
        """
        if not self.layers:
            return self.read()
        scans = (
            scan.filter(cond)
            for scan, cond in zip(self._scans(), self._where_to_look(keys_df))
        )
        df = union_all(scan.withColumn(_LAYER, lit(i)) for i, scan in enumerate(scans))
        df = _join_on_keys(df, keys_df, keys_df.columns, "semi")
        if len(self.layers) > 1:
            df = get_latest_per_key(df, self.keys, [_LAYER])
        return df.filter(~col(_DELETED)).select(*self.schema.names)

    def _with_action(self, df: DataFrame) -> DataFrame:
        if not self.layers:
            return df.withColumn(ACTION_COLUMN, lit(INSERTED))
        df = materialize(df)
        joined_df = _join_on_keys(
            df, self.lookup(df.select(*self.keys)), self.keys, "left"
        )
        return joined_df.withColumn(
            ACTION_COLUMN, when(col("_found"), REPLACED).otherwise(INSERTED)
        )

    def upsert(self, df: DataFrame, deleted: DataFrame | None = None) -> None:
        """Upsert full rows as one new layer, keeping an arbitrary row for each duplicate key.

        Keys in `deleted` are removed from the table unless they also appear in `df`.
        """
        df = df.dropDuplicates(self.keys)
        if self.settings["with_action"]:
            df = self._with_action(df)
        delta_df = df.withColumn(_DELETED, lit(False))
        if deleted is not None:
            deletes_df = _join_on_keys(
                deleted.select(*self.keys).distinct(), df, self.keys, "left_anti"
            )
            delta_df = delta_df.unionByName(
                deletes_df.withColumn(_DELETED, lit(True)), True
            )
        self._add(delta_df)
