"""Remaining useful life (RUL) labels, and ground truth for engines that have not yet failed."""

from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.life import capped_rul, remaining_cycles, failure_flag
from wearline.operators.blocks import BLOCK_KEY, join_series, with_block
from wearline.operators.selection import filter_by_split
from wearline.schema import READING_KEY, RUL_CAP, SERIES_KEY, TEST
from wearline.session import get_broadcast_row_limit

LABEL_COLUMNS = ["max_cycle", "true_rul", "failure_flag"]

# Engine ranges are split at approximate quantiles, so target this fraction of the broadcast limit.
_RANGE_FILL_FACTOR = 0.8


def compute_max_cycles(readings: DataFrame) -> DataFrame:
    """Return the last observed cycle of each series."""
    return readings.groupBy(*SERIES_KEY).agg(F.max("cycle").alias("max_cycle"))


def _with_label_columns(df: DataFrame, cap: int) -> DataFrame:
    return df.withColumns(
        {
            "true_rul": capped_rul(remaining_cycles(), cap),
            "failure_flag": failure_flag(),
        }
    )


def with_labels(readings: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """Add ``max_cycle``, ``true_rul`` and ``failure_flag``. The input must hold complete series."""
    labelled_df = _with_label_columns(
        join_series(readings, compute_max_cycles(readings)), cap
    )
    return labelled_df.select(*readings.columns, *LABEL_COLUMNS)


def label_by_engine_range(df: DataFrame, cap: int = RUL_CAP) -> list[DataFrame]:
    """Apply :func:`with_labels` to a wide stored table, in batches to be computed sequentially.

    Each batch is an engine range whose max cycles can be broadcast, so its rows are not shuffled.
    The range predicate is pushed down to the scan, which skips the files of other engines.
    """
    series_keys = df.select(*SERIES_KEY).distinct()
    broadcast_limit = get_broadcast_row_limit(df.sparkSession)
    series_count = series_keys.count()
    if not 0 < broadcast_limit < series_count:
        return [with_labels(df, cap)]
    engine_id = F.col("engine_id")
    num_ranges = ceil(series_count / (_RANGE_FILL_FACTOR * broadcast_limit))
    quantiles = F.percentile_approx(
        engine_id, [i / num_ranges for i in range(1, num_ranges)]
    )
    boundaries = sorted(set(series_keys.agg(quantiles).first()[0] or [0]))
    inner_filters = (
        (engine_id > low) & (engine_id <= high) for low, high in pairwise(boundaries)
    )
    range_filters = [
        engine_id <= boundaries[0],
        *inner_filters,
        engine_id > boundaries[-1],
    ]
    return [with_labels(df.filter(in_range), cap) for in_range in range_filters]


def with_labels_by_block(
    partitioned_df: DataFrame, readings: DataFrame, cap: int = RUL_CAP
) -> DataFrame:
    """Label rows of ``readings`` that are already partitioned by block, without reshuffling them."""
    max_cycle = F.max(F.max("cycle")).over(Window.partitionBy(*SERIES_KEY))
    max_cycles = (
        with_block(readings).groupBy(*BLOCK_KEY).agg(max_cycle.alias("max_cycle"))
    )
    return _with_label_columns(
        partitioned_df.join(max_cycles.hint("merge"), BLOCK_KEY), cap
    )


def build_labels(readings: DataFrame, cap: int = RUL_CAP) -> DataFrame:
    """Build the label table.

    In a test series, ``failure_flag`` marks the end of observation rather than a failure.
    """
    return with_labels(readings.select(*READING_KEY), cap)


def compute_label_changes(
    labels: DataFrame, loaded_keys: DataFrame, cap: int = RUL_CAP
) -> DataFrame:
    """Return the label rows to upsert as a result of loading ``loaded_keys``.

    An existing row is updated when its series' ``max_cycle`` grows. ``loaded_keys`` must be unique.
    """
    labels = join_series(labels, loaded_keys.select(*SERIES_KEY).distinct())
    max_cycles = (
        compute_max_cycles(loaded_keys)
        .join(
            compute_max_cycles(labels).withColumnRenamed("max_cycle", "stored_end"),
            SERIES_KEY,
            "left",
        )
        .select(*SERIES_KEY, F.greatest("max_cycle", "stored_end").alias("max_cycle"))
    )
    existing_labels = labels.select(
        *READING_KEY,
        F.col("max_cycle").alias("old_max_cycle"),
        F.col("true_rul").alias("old_true_rul")
    )
    candidates = existing_labels.unionByName(
        loaded_keys.select(*READING_KEY), allowMissingColumns=True
    )
    changed_df = (
        join_series(candidates, max_cycles)
        .groupBy(*READING_KEY, "max_cycle")
        .agg(*(F.max(name).alias(name) for name in ("old_max_cycle", "old_true_rul")))
        .filter(~F.col("old_max_cycle").eqNullSafe(F.col("max_cycle")))
    )
    change_kind = F.when(F.col("old_max_cycle").isNull(), "insert").otherwise("update")
    return _with_label_columns(changed_df, cap).select(
        *READING_KEY, change_kind.alias("change_kind"), *LABEL_COLUMNS, "old_true_rul"
    )


def get_test_series_ends(readings: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each test engine's ``max_cycle`` and its RUL at that cycle (null if unknown)."""
    max_cycles = compute_max_cycles(filter_by_split(readings, TEST))
    return max_cycles.join(
        offsets.select("engine_id", "rul_offset"), "engine_id", "left"
    )


def with_ground_truth(
    df: DataFrame, readings: DataFrame, offsets: DataFrame, cap: int = RUL_CAP
) -> DataFrame:
    """Return the test rows with ``max_cycle``, ``rul_offset``, ``uncapped_rul`` and ``true_rul``.

    The cap is applied after adding the offset. RUL is null for engines without an offset.
    """
    uncapped_rul = remaining_cycles() + F.col("rul_offset")
    return join_series(
        filter_by_split(df, TEST), get_test_series_ends(readings, offsets)
    ).withColumns(
        {"uncapped_rul": uncapped_rul, "true_rul": capped_rul(uncapped_rul, cap)}
    )


def build_ground_truth(
    readings: DataFrame, offsets: DataFrame, cap: int = RUL_CAP
) -> DataFrame:
    """Return the true RUL of every test reading."""
    return with_ground_truth(readings.select(*READING_KEY), readings, offsets, cap)


def build_known_ground_truth(readings: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the capped and uncapped RUL of test readings whose engine has an offset."""
    ground_truth = build_ground_truth(readings, offsets)
    return ground_truth.filter(F.col("rul_offset").isNotNull()).select(
        *READING_KEY, "true_rul", "uncapped_rul"
    )
