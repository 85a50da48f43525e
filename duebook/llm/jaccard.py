"""An exact n-gram Jaccard self-join, using size-banded tiles and bitmap signatures.

Two shingle sets are *linked* if they meet the similarity threshold. Within a tile, bitmap popcounts
give an upper bound on each pair's overlap, and only pairs that pass this filter have their sorted
shingles intersected (see `jaccard_tiles`). Tiling a whole size band would compare all of its pairs,
so three lossless steps generate the candidates first:

1. Identical sets are deduplicated, and sets with too many shingles unique to one document are
   pruned.
2. Prefix filtering: linked sets share one of their rarest shingles (Xiao et al., 2008). All sets in
   a size band and the next one that contain such a shingle are grouped under one of them, the
   *hub*. A set is skipped if too few of its shingles follow that one to link with even the smallest
   set in the group.
3. Each hub's neighbourhood is split into blocks of bounded weight. A pair of blocks is a tile.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
produces one shingle. A null or blank text produces none and has no links. Shingles are compared by
64-bit hash. Rows with a null id are ignored. Rows with the same id are treated as one document; if
their texts differ, the text with the highest hash is used.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duebook.llm.components import connected_components
from duebook.llm.frames import ceil_div, select_docs_with_id, floor_div, shard_id
from duebook.llm.jaccard_tiles import LINK_SCHEMA, PROFILE_TYPE, JaccardSimilarity
from duebook.llm.words import map_texts
from duebook.plans.joins import join_aggregated
from duebook.plans.lineage import Materializer, materialize, scratch_tables

# Target number of shingles per block. A single long text can exceed it.
SHINGLES_PER_BLOCK = 200_000
# Fixed cost added to each set's shingle count, which limits the number of tiny sets per block.
_SET_OVERHEAD = 100

_TILE_ASSIGNMENT_COLUMNS = [
    "hub",
    "first",
    "second",
    "first_side",
    "set_id",
    "label",
    "active",
]


def _build_set_membership(
    docs: DataFrame, similarity: JaccardSimilarity, materializer: Materializer
) -> DataFrame:
    """Map each document to its shingle set's `size`, `may_link` and `set_id` (lowest `doc_id`)."""
    with scratch_tables(docs.sparkSession) as temp_materializer:
        profiles = temp_materializer(
            select_docs_with_id(docs)
            .withColumn("profile", map_texts(similarity.profiles, "text", PROFILE_TYPE))
            .select("doc_id", "text_hash", "profile.*")
        )
        unique_shingle_counts = (
            profiles.select("doc_id", explode("probes").alias("shingle"))
            .groupBy("shingle")
            .agg(count("*").alias("holders"), F.max("doc_id").alias("doc_id"))
            .filter(col("holders") == 1)
            .groupBy("doc_id")
            .agg(count("*").alias("private"))
        )
        canonical_row = F.max(struct("text_hash", "size", "digest"))
        size = col("row.size")
        max_overlap = size - coalesce(when(col("rows") == 1, col("private")), lit(0))
        may_link = (size > 0) & (100 * max_overlap >= similarity.percent * size)
        doc_profiles = temp_materializer(
            profiles.groupBy("doc_id")
            .agg(canonical_row.alias("row"), count("*").alias("rows"))
            .join(unique_shingle_counts, "doc_id", "left")
            .select("doc_id", "row.*", may_link.alias("may_link"))
        )
        min_doc_ids = doc_profiles.groupBy("digest").agg(
            F.min("doc_id").alias("lowest")
        )
        set_id = when(col("size") > 0, col("lowest")).otherwise(col("doc_id"))
        return materializer(
            join_aggregated(doc_profiles, min_doc_ids, "digest").select(
                "doc_id", "text_hash", "size", "may_link", set_id.alias("set_id")
            )
        )


def _get_candidate_sets(
    docs: DataFrame, membership: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the `shingles` of each distinct set flagged `may_link`."""
    representatives = membership.filter(
        col("may_link") & (col("doc_id") == col("set_id"))
    )
    texts = (
        select_docs_with_id(docs)
        .join(representatives, ["doc_id", "text_hash"], "semi")
        .dropDuplicates(["doc_id", "text_hash"])
    )
    shingles = map_texts(similarity.shingle_sets, "text", "array<long>")
    return texts.select(col("doc_id").alias("set_id"), shingles.alias("shingles"))


def _select_prefix_shingles(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Select each set's prefix: enough of its rarest shingles to share one with every linked set.

    If a shingle is the rarest one a linked pair shares, the overlap is limited to the shingles from
    that position onward, so the other set's size is at most `reach`. In the smaller set, that
    shingle's `reach` is at least the set's own size, which is flagged as `leading`.

    Shingles unique to the set sort first and need no output row; `private` counts them.
    """
    size = col("size")
    set_shingles = sets.select(
        "set_id",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = set_shingles.groupBy("shingle").count().filter(col("count") > 1)
    sorted_by_frequency = (
        join_aggregated(set_shingles, shared_shingles, "shingle")
        .groupBy("set_id", "size")
        .agg(sort_array(collect_list(struct("count", "shingle"))).alias("shared"))
    )
    prefix_length = F.size("shared") - ceil_div(threshold_percent * size, 100) + 1
    suffix_length = size - col("private") - col("place")
    prefix = F.slice("shared.shingle", 1, prefix_length.cast("int"))
    # Bands are slightly wider than the maximum size ratio of a linked pair, to allow for rounding.
    band = floor(log(size) / (math.log(100 / threshold_percent) + 1e-6))
    return (
        sorted_by_frequency.filter(prefix_length > 0)
        .select(
            "set_id",
            "size",
            band.alias("band"),
            (size - F.size("shared")).alias("private"),
            posexplode(prefix).alias("place", "shingle"),
        )
        .withColumn(
            "reach",
            floor_div((100 + threshold_percent) * suffix_length, threshold_percent)
            - size,
        )
        .withColumn("leading", col("reach") >= size)
        .drop("place")
    )


def _build_neighbourhoods(prefixes: DataFrame) -> DataFrame:
    """Group candidate sets into one neighbourhood per `hub`.

    Every linked pair appears in some neighbourhood, with its smaller set flagged `active`. The hub
    is the most representative set, the one with the fewest unique shingles. Sets with the same
    `label` are known to be connected; each set starts with its own label.
    """
    hubs = (
        prefixes.filter("leading")
        .groupBy("shingle", col("band").alias("hub_band"))
        .agg(
            F.min(struct("private", "set_id")).alias("centre"),
            F.min("size").alias("smallest"),
        )
        .withColumn("band", explode(array("hub_band", col("hub_band") + 1)))
    )
    return (
        prefixes.join(hubs, ["shingle", "band"])
        .filter(col("reach") >= col("smallest"))
        .groupBy(
            col("centre.set_id").alias("hub"),
            col("centre.private").alias("hub_private"),
            "hub_band",
            "set_id",
            (col("size") + _SET_OVERHEAD).alias("weight"),
        )
        .agg(bool_or(col("leading") & (col("band") == col("hub_band"))).alias("active"))
        .withColumn("label", col("set_id"))
    )


def _assign_hub_tiles(neighbourhoods: DataFrame, block_shingles: int) -> DataFrame:
    """Assign tiles that each pair a hub with a block of the sets for which it is the best hub."""
    spokes = (
        neighbourhoods.groupBy("set_id", "weight", "hub_band")
        .agg(F.min(struct("hub_private", "hub"))["hub"].alias("hub"))
        .filter(col("hub") != col("set_id"))
    )
    hubs = spokes.groupBy("hub").agg(
        ceil_div(F.sum("weight"), block_shingles).alias("blocks")
    )
    block_ids = explode(sequence(lit(0).cast("long"), col("blocks") - 1))
    assignments = hubs.select(
        "hub", col("hub").alias("set_id"), block_ids.alias("second")
    ).union(
        join_aggregated(spokes, hubs, "hub").select(
            "hub", "set_id", shard_id("set_id", col("blocks"))
        )
    )
    return assignments.withColumns(
        {
            "first": lit(-1),
            "first_side": col("set_id") == col("hub"),
            "label": col("set_id"),
            "active": lit(True),
        }
    )


def _assign_block_tiles(neighbourhoods: DataFrame, block_shingles: int) -> DataFrame:
    """Assign tiles that cover every pair of sets in a neighbourhood whose `label` differs.

    Sets with the main label (highest total weight) get dedicated blocks, which are never compared
    with each other.
    """
    minor_weight = col("total") - col("main.weight")
    fits_one_block = col("total") <= block_shingles
    num_minor_blocks = ceil_div(minor_weight, block_shingles)
    num_blocks = when(fits_one_block, 1).otherwise(
        num_minor_blocks + ceil_div(col("main.weight"), block_shingles)
    )
    layouts = (
        neighbourhoods.groupBy("hub", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hub")
        .agg(
            F.max(struct("weight", "label")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .filter(minor_weight > 0)
        .select(
            "hub",
            when(~fits_one_block, col("main.label")).alias("main_label"),
            num_minor_blocks.alias("strays"),
            num_blocks.alias("blocks"),
        )
    )
    num_minor_blocks, num_blocks, own_block, other_block = map(
        col, ("strays", "blocks", "own", "other")
    )
    is_main = col("label").eqNullSafe(col("main_label"))
    main_block = num_minor_blocks + shard_id("set_id", num_blocks - num_minor_blocks)
    block_id = when(is_main, main_block).otherwise(shard_id("set_id", num_minor_blocks))
    max_other_block = when(is_main, num_minor_blocks).otherwise(num_blocks) - 1
    return (
        join_aggregated(neighbourhoods, layouts, "hub")
        .withColumn("own", block_id)
        .withColumn("other", explode(sequence(lit(0).cast("long"), max_other_block)))
        .withColumns(
            {
                "first": least(own_block, other_block),
                "second": greatest(own_block, other_block),
            }
        )
        .withColumn("first_side", own_block <= other_block)
    )


def _join_tiles(
    assignments: DataFrame,
    sets: DataFrame,
    similarity: JaccardSimilarity,
    spanning: bool,
) -> DataFrame:
    def join_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, first_block, second_block = (part.as_py() for part in key)
        return similarity.join_tile(tile, first_block != second_block, spanning)

    tiles = (
        assignments.select(*_TILE_ASSIGNMENT_COLUMNS)
        .join(sets, "set_id")
        .groupBy("hub", "first", "second")
    )
    return tiles.applyInArrow(join_tile, LINK_SCHEMA)


def _relabel(df: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    """Replace the ids in `columns` with their component ids, leaving unmatched ids unchanged."""
    for column in columns:
        joined_df = df.join(
            components.withColumnRenamed("node", column), column, "left"
        )
        df = joined_df.withColumn(column, coalesce("component", column)).select(
            *df.columns
        )
    return df


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and each document's set membership.

    Links have the set ids `left` < `right` and the sizes of their `overlap` and `union`. Membership
    has `doc_id`, `n_shingles` and `set_id`, the lowest document id with that set. A group of near
    duplicates produces a quadratic number of links, so prefer `find_near_duplicate_groups` if only
    the groups are needed.
    """
    with scratch_tables(docs.sparkSession) as materializer:
        membership = _build_set_membership(docs, similarity, materialize)
        sets = materializer(_get_candidate_sets(docs, membership, similarity))
        neighbourhoods = materializer(
            _build_neighbourhoods(
                materializer(_select_prefix_shingles(sets, similarity.percent))
            )
        )
        assignments = _assign_block_tiles(neighbourhoods, block_shingles)
        links = materialize(
            _join_tiles(assignments, sets, similarity, spanning=False).distinct()
        )
    return links, membership.select("doc_id", col("size").alias("n_shingles"), "set_id")


def with_link_counts(links: DataFrame, membership: DataFrame) -> DataFrame:
    """Add `n_links`, the number of other linked documents, to `find_similar_pairs` membership."""
    doc_counts = membership.groupBy("set_id").count()
    symmetric_links = links.select("left", "right").union(links.select("right", "left"))
    neighbour_counts = join_aggregated(
        symmetric_links.toDF("set_id", "other"), doc_counts, "set_id"
    )
    counts_by_set = doc_counts.union(neighbour_counts.select("other", "count")).groupBy(
        "set_id"
    )
    link_counts = counts_by_set.agg((F.sum("count") - 1).alias("n_links"))
    return join_aggregated(membership, link_counts, "set_id").select(
        *membership.columns, "n_links"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the lowest id in its component.

    The first pass compares sets only with their hubs, which connects most of a near-duplicate group
    in linear time. The second pass uses full tiles, but only for pairs that are not yet connected.
    """
    with scratch_tables(docs.sparkSession) as materializer:
        membership = _build_set_membership(docs, similarity, materializer)
        sets = materializer(_get_candidate_sets(docs, membership, similarity))
        neighbourhoods = materializer(
            _build_neighbourhoods(
                materializer(_select_prefix_shingles(sets, similarity.percent))
            )
        )

        def find_links(assignments: DataFrame) -> DataFrame:
            return _join_tiles(assignments, sets, similarity, spanning=True).select(
                "left", "right"
            )

        hub_components = connected_components(
            find_links(_assign_hub_tiles(neighbourhoods, block_shingles)), materializer
        )
        labelled_neighbourhoods = materializer(
            _relabel(neighbourhoods, hub_components, "label")
        )
        cross_component_links = find_links(
            _assign_block_tiles(labelled_neighbourhoods, block_shingles)
        )
        merged_components = connected_components(
            _relabel(cross_component_links, hub_components, "left", "right"),
            materializer,
        )

        groups = membership.select("doc_id", "size", "set_id")
        groups = _relabel(
            _relabel(groups, hub_components, "set_id"), merged_components, "set_id"
        )
        return materialize(groups.toDF("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the full row with the lowest id per near-duplicate group, plus all null-id rows."""
    groups = find_near_duplicate_groups(docs, similarity)
    return (
        docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
        )
        .join(groups.filter(col("doc_id") == col("component_id")), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(max_by("row", "text_hash").alias("row"))
        .select("row.*")
        .union(docs.filter(col("doc_id").isNull()))
    )
