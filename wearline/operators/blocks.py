"""Skew-resistant window operations over series of any length.

A window partitioned by series sends a whole history to one task, and a single endurance rig can
account for a third of the table. To avoid this skew, series are split into *blocks* of consecutive
cycle values. Cycles are unique within a series, which bounds the block size, and a typical engine
fits in one block.

Computations that cross block boundaries use one of two techniques:

* trailing window frames use *overlap* rows copied from preceding blocks (:class:`Lookback`);
* running aggregates use one summary row per block (:func:`with_cross_block_aggregates`).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wearline.operators.joins import broadcast_within_limit, join_lookup
from wearline.schema import SERIES_KEY
from wearline.session import get_block_cycles, checkpoint_to_shared_dir

BLOCK = "_block"
BLOCK_KEY = [*SERIES_KEY, BLOCK]
IS_OVERLAP = "_borrowed"

_ENGINE_GROUP = "_engine_group"
# Smaller tasks are dominated by overhead; larger ones need a lot of memory to sort feature rows.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 150_000


def block_number(df: DataFrame) -> Column:
    return F.expr(f"cycle div {get_block_cycles(df.sparkSession)}")


def with_block(df: DataFrame) -> DataFrame:
    return df.withColumn(BLOCK, block_number(df))


def block_window(block_key: Sequence[str] = BLOCK_KEY) -> WindowSpec:
    """Return a window partitioned by block and ordered by cycle."""
    return Window.partitionBy(*block_key).orderBy("cycle")


def running_block_window() -> WindowSpec:
    """Return a window from the start of the block up to and including the current row."""
    return block_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def block_summary_window() -> WindowSpec:
    """Return a window over block summaries, partitioned by series and ordered by block."""
    return Window.partitionBy(*SERIES_KEY).orderBy(BLOCK)


def preceding_blocks_window() -> WindowSpec:
    """Return a window over the summaries of all preceding blocks in the series."""
    return block_summary_window().rowsBetween(Window.unboundedPreceding, -1)


def partition_by_engine_group(
    blocked_df: DataFrame, engine_group: Column | None
) -> tuple[DataFrame, list[str]]:
    """Repartition by split, block number and ``engine_group``; a no-op if the group is None.

    Returns the DataFrame and the partition key that lets block windows avoid a further shuffle.
    """
    if engine_group is None:
        return blocked_df, BLOCK_KEY
    row_count = blocked_df.count()
    parallelism = blocked_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(parallelism, row_count // _MIN_ROWS_PER_TASK),
        row_count // _MAX_ROWS_PER_TASK,
    )
    grouped_df = blocked_df.withColumn(_ENGINE_GROUP, engine_group)
    repartitioned_df = grouped_df.repartition(
        num_partitions, "dataset_split", BLOCK, _ENGINE_GROUP
    )
    return repartitioned_df, [*BLOCK_KEY, _ENGINE_GROUP]


def attach_annotations(
    df: DataFrame, annotation_col: str, block_key: Sequence[str] = BLOCK_KEY
) -> DataFrame:
    """Collect annotations into an array on the data rows with the same cycle.

    Annotation rows are those with a non-null ``annotation_col``, and are dropped from the result.
    Unlike a join on cycle, this shares its shuffle with the windows over ``block_key``.
    """
    cycle_window = block_window(block_key).rangeBetween(
        Window.currentRow, Window.currentRow
    )
    annotated_df = df.withColumn(
        "_notes", F.collect_list(annotation_col).over(cycle_window)
    )
    return (
        annotated_df.filter(F.col(annotation_col).isNull())
        .drop(annotation_col)
        .withColumnRenamed("_notes", annotation_col)
    )


def join_series(df: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a lookup table with one row per series, avoiding skew from long series."""
    return join_lookup(df, lookup_df, SERIES_KEY, block_number(df), how)


def with_cross_block_aggregates(
    blocked_df: DataFrame, block_aggs: Sequence[Column], *column_maps: dict[str, Column]
) -> DataFrame:
    """Add columns aggregated over the other blocks of each row's series.

    ``block_aggs`` reduce each block to one summary row. Each of ``column_maps`` then adds columns
    to those summaries, usually over :func:`preceding_blocks_window`, and the columns of the last
    map are joined back to the rows. The join shares its shuffle with any :func:`block_window`.
    """
    summaries_df = blocked_df.groupBy(*BLOCK_KEY).agg(*block_aggs)
    for column_map in column_maps:
        summaries_df = summaries_df.withColumns(column_map)
    return blocked_df.join(
        summaries_df.select(*BLOCK_KEY, *column_maps[-1]).hint("merge"), BLOCK_KEY
    )


@dataclass(frozen=True)
class Lookback:
    """A plan of the overlap rows to copy into each block to complete its trailing window frames.

    ``loans`` maps each source block to its target blocks and the first cycle to copy to each.
    ``first_lent_cycle`` is the lowest such cycle, or None if no overlap is needed.
    """

    loans: DataFrame
    first_lent_cycle: int | None

    @classmethod
    def plan(cls, history_df: DataFrame, depth: int) -> "Lookback":
        """Plan ``depth`` rows of lookback from the keys of ``history_df``.

        Gaps can leave a block with fewer than ``depth`` rows, so a block supplies overlap rows to
        every later block that starts within ``depth`` rows of its end.
        """
        block_stats_df = (
            with_block(history_df)
            .groupBy(*BLOCK_KEY)
            .agg(F.count("*").alias("size"), F.min("cycle").alias("first_cycle"))
            .withColumn(
                "start",
                F.coalesce(F.sum("size").over(preceding_blocks_window()), F.lit(0)),
            )
        )
        following_blocks = F.collect_list(F.struct(BLOCK, "start")).over(
            block_summary_window().rowsBetween(1, depth)
        )
        # Number of leading rows in the source block that fall outside the target's lookback. As
        # cycles are distinct integers, all other rows have cycle >= first_cycle + rows_to_skip.
        rows_to_skip = F.col("borrower.start") - depth - F.col("start")
        overlaps_df = checkpoint_to_shared_dir(
            block_stats_df.withColumn("followers", following_blocks)
            .withColumn("borrower", F.explode("followers"))
            .filter(rows_to_skip < F.col("size"))
            .select(
                *BLOCK_KEY,
                F.col("borrower")[BLOCK].alias("_to_block"),
                (F.col("first_cycle") + F.greatest(rows_to_skip, F.lit(0))).alias(
                    "_from_cycle"
                ),
            )
        )
        overlap_count, min_overlap_cycle = overlaps_df.agg(
            F.count("*"), F.min("_from_cycle")
        ).first()
        return cls(
            broadcast_within_limit(overlaps_df, overlap_count), min_overlap_cycle
        )

    def extend(self, df: DataFrame) -> DataFrame:
        """Assign rows to blocks, and add copies flagged ``IS_OVERLAP`` to the target blocks."""
        blocked_df = with_block(df).withColumn(IS_OVERLAP, F.lit(False))
        if self.first_lent_cycle is None:
            return blocked_df
        # The literal predicate is pushed down to the scan, which then skips short series.
        overlap_rows_df = (
            blocked_df.filter(F.col("cycle") >= self.first_lent_cycle)
            .join(self.loans, BLOCK_KEY)
            .filter(F.col("cycle") >= F.col("_from_cycle"))
            .withColumns({BLOCK: F.col("_to_block"), IS_OVERLAP: F.lit(True)})
        )
        return blocked_df.unionByName(overlap_rows_df.select(*blocked_df.columns))
