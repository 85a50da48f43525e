"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from duebook.plans.joins import join_aggregated
from duebook.plans.lineage import Materializer


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_aggregated(edges, min_parents, "parent", "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = join_aggregated(edges, _get_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).count() == 0


def connected_components(edge_list: DataFrame, materializer: Materializer) -> DataFrame:
    """Label each `node` of a two-column undirected edge list with its `component`.

    A component is identified by its minimum node, which gets no row of its own. The iteration count
    is logarithmic in the graph diameter. High-degree nodes are handled without skew, because a
    node's neighbours are only combined in a partial aggregate or a splittable join.
    """
    endpoints = [
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("parent"),
    ]
    edges = materializer(
        edge_list.select(*endpoints).filter(col("node") != col("parent")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materializer(_small_star(materializer(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")
