"""Row selection: filters by split, version and engine, and latest or top-N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.operators.ordered import with_row_numbers
from wearline.schema import CHANNELS, SERIES_KEY
from wearline.session import get_block_cycles

ROWS_FROM_END = "_rows_from_end"
_MIN_CYCLE_SENTINEL = -(2**63)


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("dataset_split") == split)


def filter_by_version(predictions: DataFrame, version: str) -> DataFrame:
    return predictions.filter(F.col("model_version") == version)


def get_latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *extra_aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, followed by ``extra_aggregates``.

    Using an aggregate allows partial aggregation before the shuffle, even for heavily skewed keys.
    """
    value_columns = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    grouped_df = df.groupBy(*key).agg(latest, *extra_aggregates)
    return grouped_df.select(*key, "_latest.*", *grouped_df.columns[len(key) + 1 :])


def _get_top_n_per_series(
    df: DataFrame, order_by: Column, count: int, rank_column: str
) -> DataFrame:
    # Spark pushes the rank limit down to each map task, which avoids shuffling entire series.
    rank = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy(order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= count)


def get_first_rows(df: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows of each series."""
    return _get_top_n_per_series(df, F.asc("cycle"), count, "_position").drop(
        "_position"
    )


def get_last_rows(df: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` rows of each series, numbered from the end in ``ROWS_FROM_END``."""
    return _get_top_n_per_series(df, F.desc("cycle"), count, ROWS_FROM_END)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the reading with the highest cycle in each series, along with the series row count."""
    # Scalar columns allow hash aggregation. A struct would force Spark to sort all the readings.
    cycle = F.coalesce("cycle", F.lit(_MIN_CYCLE_SENTINEL))
    return readings.groupBy(*SERIES_KEY).agg(
        F.max("cycle").alias("cycle"),
        F.count("*").alias("series_rows"),
        *(F.max_by(name, cycle).alias(name) for name in (*CHANNELS, "ingested_at")),
    )


def get_engine_history(
    readings: DataFrame,
    engine_id: int,
    split: str,
    first_cycle: int | None = None,
    last_cycle: int | None = None,
) -> DataFrame:
    """Return an engine's readings in an optional, inclusive cycle range, numbered in ``row_no``."""
    history_df = filter_by_split(readings, split).filter(
        F.col("engine_id") == engine_id
    )
    if first_cycle is not None:
        history_df = history_df.filter(F.col("cycle") >= first_cycle)
    if last_cycle is not None:
        history_df = history_df.filter(F.col("cycle") <= last_cycle)

    is_bounded = first_cycle is not None and last_cycle is not None
    if is_bounded and last_cycle - first_cycle < get_block_cycles(
        readings.sparkSession
    ):
        row_no = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("cycle"))
        return history_df.select(row_no.cast("bigint").alias("row_no"), "*")
    return with_row_numbers(history_df.orderBy("cycle"), "row_no")
