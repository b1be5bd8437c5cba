"""Distributed row numbers, running totals and exact quantiles that avoid single-task groups.

Rows are range-partitioned by the sort order. Each partition is processed independently, then
offset by the totals of the preceding partitions, which take only one row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.session import checkpoint_to_shared_dir

_GROUP = "_group"
_RANGE_ID = "_range"


def _materialize_range_partitions(
    df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint each row's partition ID so that a recomputed task cannot change it."""
    group_key = F.struct(*within) if within else F.lit(0)
    return checkpoint_to_shared_dir(
        df.withColumns({_GROUP: group_key, _RANGE_ID: F.spark_partition_id()})
    )


def _sum_preceding_ranges(range_total: Column) -> Column:
    preceding_window = (
        Window.partitionBy(_GROUP)
        .orderBy(_RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(range_total).over(preceding_window), F.lit(0))


def with_row_numbers(df: DataFrame, output_col: str, first: int = 1) -> DataFrame:
    """Add consecutive row numbers in the current row order. Sort first if the order matters."""
    partitioned_df = _materialize_range_partitions(
        df.withColumn(output_col, F.monotonically_increasing_id())
    )
    offsets = partitioned_df.groupBy(_GROUP, _RANGE_ID).agg(
        (first + _sum_preceding_ranges(F.count("*")) - F.min(output_col)).alias(
            "_shift"
        )
    )
    # The offsets are safe to broadcast: there is only one row per partition.
    joined_df = partitioned_df.join(F.broadcast(offsets), [_GROUP, _RANGE_ID])
    return joined_df.select(
        (F.col(output_col) + F.col("_shift")).alias(output_col), *df.columns
    )


def with_running_totals(
    df: DataFrame, order_col: str, value_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add an inclusive running sum ``<name>_so_far`` and a ``<name>_total`` per value column.

    ``order_col`` must be unique in each ``within`` group.
    """
    partitioned_df = _materialize_range_partitions(
        df.repartitionByRange(*within, order_col), within
    )
    group_window = Window.partitionBy(_GROUP)
    offsets = partitioned_df.groupBy(_GROUP, _RANGE_ID).agg(
        *(
            _sum_preceding_ranges(F.sum(name)).alias(f"{name}_so_far")
            for name in value_cols
        ),
        *(
            F.sum(F.sum(name)).over(group_window).alias(f"{name}_total")
            for name in value_cols
        ),
    )
    running_window = (
        Window.partitionBy(_GROUP, _RANGE_ID)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(running_window)
        for name in value_cols
    }
    joined_df = partitioned_df.join(offsets.hint("merge"), [_GROUP, _RANGE_ID])
    return joined_df.withColumns(running_totals).drop(_GROUP, _RANGE_ID)


def compute_cumulative_counts(
    df: DataFrame, value_col: str, within: Sequence[str]
) -> DataFrame:
    """Compute ``count``, ``count_so_far`` and ``count_total`` per group and non-null value."""
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*within, value_col).count()
    )
    return with_running_totals(value_counts, value_col, ["count"], within)


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile, as an aggregate over :func:`compute_cumulative_counts`.

    This is the smallest value with at least ``percent`` percent of the values at or below it.
    """
    reaches_percentile = F.col("count_so_far") * 100 >= F.col("count_total") * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))


def exact_median(value_col: str) -> Column:
    """Return the exact median, as an aggregate over :func:`compute_cumulative_counts`.

    For an even count, this is the mean of the two middle values.
    """
    upper_median = F.min(
        F.when(F.col("count_so_far") * 2 > F.col("count_total"), F.col(value_col))
    )
    return exact_percentile(value_col, 50) / 2 + upper_median / 2
