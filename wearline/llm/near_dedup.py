"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated to one representative. Chosen Path trees then
group the representatives into candidates, and every edge is verified on the full sets in *tiles*,
groups small enough for one task. The first pass assigns each candidate to at most two tiles, which
connects nearly all duplicates at linear cost. The second pass compares the members of each group
that are still in different components, so that no edge between two components is lost.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.chosen_path import PathPlan, candidate_groups
from wearline.llm.components import connected_components
from wearline.llm.corpus import select_unique_texts
from wearline.llm.scratch import Scratch, stored
from wearline.llm.shingle_sets import (
    build_shingle_sets,
    cluster_within_groups,
    sets_are_similar,
    build_minhash_sketches,
)

# Target number of shingles on each side of a tile.
_BLOCK_SHINGLES = 500_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    node_limit: int = 1024,
) -> DataFrame:
    """Cluster documents into connected components of pairs with similarity at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its component) and ``kept``. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. Tree nodes of up to ``node_limit``
    documents are compared exhaustively.

    A text with fewer than ``shingle_words`` words forms a single shingle, and a null or wordless
    text has no shingles and no edges. Rows with a null id are dropped, rows are deduplicated by
    id, extra columns are ignored, and an empty corpus returns no rows.
    """
    if not (
        0.3 <= threshold <= 1
        and 0 < recall < 1
        and shingle_words >= 1
        and node_limit >= 2
    ):
        raise ValueError(
            "Use a threshold from 0.3 to 1, a recall below 1 and positive sizes."
        )
    texts = select_unique_texts(docs)
    is_similar = partial(
        sets_are_similar, threshold=Fraction(threshold).limit_denominator(10**6)
    )
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.store(build_minhash_sketches(texts, shingle_words))
        representatives = scratch.store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"), F.first("minhashes").alias("minhashes")
            )
        )
        plan = PathPlan(threshold, recall)
        groups = candidate_groups(
            representatives.drop("digest"), plan, node_limit, scratch
        )
        pivot_bounds = groups.groupBy("doc_id").agg(
            F.min("pivot").alias("least_pivot"), F.max("pivot").alias("greatest_pivot")
        )
        # The candidate set grows with the corpus, so use a shuffle hash join instead of a broadcast.
        candidates = texts.join(pivot_bounds.hint("shuffle_hash"), "doc_id")
        shingle_sets = scratch.store(build_shingle_sets(candidates, shingle_words))

        def find_verified_edges(tiles: DataFrame) -> DataFrame:
            clusters = cluster_within_groups(
                tiles.select("tile", "doc_id", "shingles"), is_similar
            )
            return clusters.select(F.explode("doc_ids"), F.col("doc_ids")[0])

        block_fraction = F.greatest(
            F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(2 / node_limit)
        )
        shingle_sets = shingle_sets.withColumn(
            "load", F.least(block_fraction, F.lit(1.0))
        )
        components = connected_components(
            find_verified_edges(_build_initial_tiles(shingle_sets, scratch)), scratch
        )
        remaining_edges = find_verified_edges(
            _build_remaining_tiles(groups, components, shingle_sets, scratch)
        )
        components = connected_components(components.union(remaining_edges), scratch)

        digest_components = representatives.join(components, "doc_id", "left").select(
            "digest", F.coalesce("component_id", "doc_id").alias("component_id")
        )
        component_id = F.coalesce("component_id", "doc_id")
        return stored(
            sketches.join(digest_components, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def _build_initial_tiles(shingle_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each document to one tile keyed by its minimum pivot and one keyed by its maximum.

    A pivot with too many documents for one tile is salted across several. Each document's two
    tiles are chosen by independent hashes, so the tiles overlap and their clusters can connect.
    """
    pivot_columns = ["least_pivot", "greatest_pivot"]
    pivot_loads = shingle_sets.select(
        F.explode(F.array_distinct(F.array(*pivot_columns))).alias("home"), "load"
    )
    tile_counts = pivot_loads.groupBy("home").agg(F.ceil(F.sum("load")).alias("tiles"))
    skewed_pivots = scratch.store(tile_counts.filter("tiles > 1"))
    tile_keys = []
    for pivot_column in pivot_columns:
        shingle_sets = shingle_sets.join(
            skewed_pivots.toDF(pivot_column, f"{pivot_column}_tiles"),
            pivot_column,
            "left",
        )
        tile_keys.append(
            F.xxhash64(
                pivot_column,
                F.pmod(
                    F.xxhash64("doc_id", F.lit(pivot_column)), f"{pivot_column}_tiles"
                ),
            )
        )
    return shingle_sets.withColumn(
        "tile", F.explode(F.array_distinct(F.array(*tile_keys)))
    )


def _build_remaining_tiles(
    groups: DataFrame, components: DataFrame, shingle_sets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build tiles for groups that span several components, skipping pairs within the largest one.

    Side 0 holds the core members and the largest component; side 1 holds every member outside that
    component. To avoid shuffling a shingle set once per tree, dense groups with the same largest
    component are merged, as are small groups with the same pivot.
    """
    labelled = scratch.store(
        groups.join(components, "doc_id", "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
    )
    largest_component = F.max_by("component_id", F.struct("count", "component_id"))
    multi_component_groups = scratch.store(
        labelled.groupBy("group", "component_id")
        .count()
        .groupBy("group")
        .agg(largest_component.alias("largest"), F.count("*").alias("components"))
        .filter("components > 1")
    )
    in_largest = F.col("component_id") == F.col("largest")
    member_sides = F.array_compact(
        F.array(F.when(in_largest | F.col("core"), 0), F.when(~in_largest, 1))
    )
    side_assignments = labelled.join(multi_component_groups, "group").select(
        "doc_id",
        F.explode(member_sides).alias("side"),
        F.expr("xxhash64(dense, if(dense, largest, pivot))").alias("group"),
    )
    members = scratch.store(side_assignments.distinct().join(shingle_sets, "doc_id"))

    def count_blocks(side: int) -> Column:
        return F.ceil(F.sum(F.when(F.col("side") == side, F.col("load"))))

    grid_sizes = members.groupBy("group").agg(
        count_blocks(0).alias("rows"), count_blocks(1).alias("columns")
    )
    row, column = (
        F.pmod(F.xxhash64("doc_id"), dimension) for dimension in ("rows", "columns")
    )
    all_rows, all_columns = (
        F.sequence(F.lit(0), F.col(dimension) - 1) for dimension in ("rows", "columns")
    )
    row_tiles = F.transform(
        all_columns, lambda column_idx: F.xxhash64("group", row, column_idx)
    )
    column_tiles = F.transform(
        all_rows, lambda row_idx: F.xxhash64("group", row_idx, column)
    )
    tile_key = F.explode(F.when(F.col("side") == 0, row_tiles).otherwise(column_tiles))
    return members.join(scratch.store(grid_sizes), "group").withColumn("tile", tile_key)
