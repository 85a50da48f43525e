"""An index of a job's processed keys (paths, ids, digests) for lookups without a full scan.

Each layer is a segment: sorted key files, their min/max range, and a Bloom filter using four bytes
per key. A segment is pruned if the incoming keys fall outside its range, as is typical for
increasing ids and dated names. Otherwise its Bloom filter is probed, and stored keys are read only
for possible matches. A false positive therefore costs an extra read but never drops a row.

The Bloom filter is a table of 512-bit blocks, built with an aggregation and probed with a join, so
it never has to fit in a single task or on the driver.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, xxhash64

from duebook.plans.keyed import union_all
from duebook.sources import hadoop
from duebook.sources.layers import Layer, LayeredTable

KEY_TYPES = ("string", "bigint", "binary")

# Each key sets two bits in every word of one block. The false positive rate is about 1 in 250,000.
KEYS_PER_BLOCK = 16
_WORD_INDICES = range(8)


class KeyIndex(LayeredTable):
    """An append-only set of keys, configured by the `column` and `key_type` settings.

    Null keys are never stored.
    """

    @staticmethod
    def settings_for(column: str, key_type: str) -> dict[str, Any]:
        """Validate the key type and return the settings for a new index."""
        if key_type not in KEY_TYPES:
            raise ValueError(
                f"An index holds one of {', '.join(KEY_TYPES)}, not {key_type}."
            )
        return {"column": column, "key_type": key_type}

    @property
    def column(self) -> str:
        return self.settings.get("column", "path")

    @property
    def key_type(self) -> str:
        return self.settings.get("key_type", "string")

    def _keys_of(self, rows: DataFrame) -> DataFrame:
        """Select non-null keys, cast to the index's key type because hashes are type-dependent."""
        return rows.select(col(self.column).cast(self.key_type)).dropna()

    def _table(self, folder: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(hadoop.escape_glob(folder))

    def _stored(self, folder: str) -> DataFrame:
        return self._table(f"{folder}/{self.column}s", f"{self.column} {self.key_type}")

    def _extent(self, keys: DataFrame) -> tuple[int, Any, Any]:
        """Return the key count, min and max. Binary bounds are hex-encoded, preserving sort order."""
        bounds = F.min(self.column), F.max(self.column)
        bounds = map(F.hex, bounds) if self.key_type == "binary" else bounds
        return keys.agg(F.count("*"), *bounds).first()

    def _between(self, *bounds: Any) -> Column:
        bounds = map(bytes.fromhex, bounds) if self.key_type == "binary" else bounds
        return col(self.column).between(*bounds)

    def _with_bits(self, keys: DataFrame, blocks: int) -> DataFrame:
        """Return each `key` with its `block` and one bitmask per word. Shifts are modulo 64."""
        bit_expr = "shiftleft(1L, hash(hashed, {}))".format
        masks = (
            f"{bit_expr(2 * n)} | {bit_expr(2 * n + 1)} AS mask{n}"
            for n in _WORD_INDICES
        )
        hashed_df = keys.toDF("key").withColumn("hashed", xxhash64("key"))
        return hashed_df.selectExpr(
            "key", f"pmod(xxhash64(hashed), {blocks}L) AS block", *masks
        )

    def _store(self, rows: DataFrame, folder: str) -> dict[str, Any]:
        rows.sort(self.column).write.parquet(f"{folder}/{self.column}s")
        keys = self._stored(folder)
        count, min_key, max_key = self._extent(keys)
        blocks = count // KEYS_PER_BLOCK + 1
        words = (bit_or(f"mask{n}").alias(f"word{n}") for n in _WORD_INDICES)
        self._with_bits(keys, blocks).groupBy("block").agg(*words).write.parquet(
            f"{folder}/filter"
        )
        return {"blocks": blocks, "first": min_key, "last": max_key}

    def _merged(self, count: int) -> DataFrame:
        return union_all(
            self._stored(self.location(layer)) for layer in self.layers[-count:]
        )

    def read(self) -> DataFrame:
        return self._merged(len(self.layers))

    def add(self, rows: DataFrame) -> None:
        """Write the rows' keys as a new segment. Keys must be distinct and not yet indexed."""
        self._add(self._keys_of(rows))

    def _maybe_in(self, segment: Layer, keys: DataFrame) -> DataFrame:
        folder = self.location(segment)
        metadata = segment.facts
        filter_schema = ", ".join(
            ["block long", *(f"word{n} long" for n in _WORD_INDICES)]
        )
        in_range_df = keys.filter(self._between(metadata["first"], metadata["last"]))
        return (
            self._with_bits(in_range_df, metadata["blocks"])
            .join(self._table(f"{folder}/filter", filter_schema), "block")
            .filter(" AND ".join(f"word{n} & mask{n} = mask{n}" for n in _WORD_INDICES))
            .select(lit(folder).alias("folder"), "key")
        )

    def seen(self, rows: DataFrame) -> DataFrame:
        """Return the indexed keys that occur in `rows`. Its key column is scanned multiple times."""
        keys = self._keys_of(rows)
        _, min_key, max_key = self._extent(keys) if self.layers else (0, None, None)

        def overlaps(first: Any, last: Any, **_: int) -> bool:
            return None not in (min_key, first) and min_key <= last and first <= max_key

        candidate_dfs = [
            self._maybe_in(segment, keys)
            for segment in self.layers
            if overlaps(**segment.facts)
        ]
        if not candidate_dfs:
            return keys.limit(0)
        # Collects at most one row per segment.
        ranges = (
            union_all(candidate_dfs)
            .groupBy("folder")
            .agg(F.min("key"), F.max("key"))
            .collect()
        )
        if not ranges:
            return keys.limit(0)
        key = col(self.column)
        stored_df = union_all(
            self._stored(folder).filter(key.between(*bounds))
            for folder, *bounds in ranges
        )
        # Keep the stored keys on the left so they are not shuffled when `keys` is small enough to broadcast.
        return stored_df.join(keys, self.column, "left_semi")

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the index."""
        return rows.join(self.seen(rows), self.column, "left_anti")
