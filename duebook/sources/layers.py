"""Log-structured tables stored as layers, so each run writes only its changes.

A layer is an immutable folder inside the version that wrote it. Each version has a small manifest
listing the table's layers, oldest first, including those stored in earlier versions. A manifest
takes effect only when its version is committed, so an interrupted run leaves the table unchanged.

Before a layer is added, the newest layers are merged if their combined size has reached that of the
preceding layer. This keeps both the number of layers and the write amplification logarithmic.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duebook.sources import hadoop

MANIFEST_FILE = "_layers.json"
COMPACTED_MARKER = "_COMPACTED"
LAYER_PREFIX = "layer-"
MIN_LAYERS_TO_MERGE = 4


class Layer(NamedTuple):
    """The manifest entry for one layer.

    `folder` is relative to the output root, `size` is in bytes, and `facts` holds metadata for
    data skipping.
    """

    folder: str
    size: int
    facts: dict[str, Any]


def count_layers_to_merge(sizes: Sequence[int]) -> int:
    """Return how many of the newest layers to merge, given all layer sizes, oldest first."""
    start_indices = range(len(sizes) - MIN_LAYERS_TO_MERGE + 1)
    return next(
        (len(sizes) - i for i in start_indices if sizes[i] <= sum(sizes[i + 1 :])), 0
    )


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Return the active manifest for a table folder, or None if the table is not layered."""
    if not hadoop.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        return None
    if compacted_folders := hadoop.list_folders_containing(
        spark, folder, COMPACTED_MARKER
    ):
        folder = f"{folder}/{min(compacted_folders)}"
    return json.loads(hadoop.read_file(spark, f"{folder}/{MANIFEST_FILE}"))


class LayeredTable(ABC):
    """A layered table at a specific version. `folder` is `<output>/<version>/<table>`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layers: Sequence[Sequence] = (),
        **settings: Any,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.layers = [Layer(*layer) for layer in layers]
        self._root = folder.rsplit("/", 2)[0]

    @abstractmethod
    def _store(self, df: DataFrame, folder: str) -> dict[str, Any]:
        """Write a layer's files and return its data-skipping metadata."""

    @abstractmethod
    def _merged(self, num_layers: int) -> DataFrame:
        """Merge the newest `num_layers` layers into one DataFrame that can replace them."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    def location(self, layer: Layer) -> str:
        return f"{self._root}/{layer.folder}"

    def _new_layer(self, df: DataFrame) -> Layer:
        folder = f"{self.folder}/{LAYER_PREFIX}{uuid.uuid4().hex}"
        metadata = self._store(df, folder)
        hadoop.register_created_folder(folder)
        return Layer(
            folder[len(self._root) + 1 :],
            hadoop.get_folder_size(self.spark, folder),
            metadata,
        )

    def _add(self, df: DataFrame) -> None:
        if num_layers := count_layers_to_merge([layer.size for layer in self.layers]):
            self.layers[-num_layers:] = [self._new_layer(self._merged(num_layers))]
        self.layers.append(self._new_layer(df))

    def save(self, folder: str | None = None) -> None:
        """Write the manifest. Call once per version, after the last change to the table."""
        manifest = json.dumps({**self.settings, "layers": self.layers})
        hadoop.create_file(
            self.spark, f"{folder or self.folder}/{MANIFEST_FILE}", manifest
        )

    def compact(self) -> None:
        """Compact a committed table into one layer, which becomes active only once complete."""
        if len(self.layers) > 1:
            self.layers = [self._new_layer(self._merged(len(self.layers)))]
            folder = self.location(self.layers[0])
            self.save(folder)
            hadoop.create_file(self.spark, f"{folder}/{COMPACTED_MARKER}")
