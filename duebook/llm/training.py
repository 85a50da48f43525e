"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, xxhash64


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size of a training sample."""

    documents: int = 20_000
    text_bytes: int = 32_000_000


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a deterministic random sample of documents with `doc_id`, full `text` and `label`.

    `labels` has `doc_id` and `label`. Rows with a null id or label are dropped, and duplicate ids
    keep the greatest label. Documents are sampled in hash order, skipping any that exceed the
    remaining byte budget.
    """
    doc_sizes = docs.groupBy("doc_id").agg(F.sum(octet_length("text")).alias("size"))
    valid_labels = labels.groupBy("doc_id").agg(F.max("label").alias("label")).dropna()
    in_hash_order = doc_sizes.join(valid_labels, "doc_id").orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    candidates = in_hash_order.limit(limits.documents).toArrow()

    remaining_bytes = limits.text_bytes
    fits_budget = []
    for size in candidates["size"].fill_null(0).to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    sampled_labels = candidates.filter(pa.array(fits_budget, pa.bool_())).select(
        ["doc_id", "label"]
    )
    return docs.select("doc_id", "text").join(
        broadcast(docs.sparkSession.createDataFrame(sampled_labels)), "doc_id"
    )
