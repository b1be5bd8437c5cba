"""Sensor degradation analysis: fleet-wide curves, per-engine drift and wear onset detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.values import is_finite, stable_mean, stable_variance
from wearline.operators.blocks import (
    running_block_window,
    preceding_blocks_window,
    join_series,
    with_block,
    with_cross_block_aggregates,
)
from wearline.operators.features import compute_rolling_features, stage_readings
from wearline.operators.labels import compute_max_cycles, with_labels
from wearline.operators.ordered import exact_median, with_running_totals
from wearline.operators.reshape import summarise_columns
from wearline.operators.selection import get_first_rows, filter_by_split, get_last_rows
from wearline.schema import (
    FRAMES,
    INFORMATIVE_SENSORS,
    READING_KEY,
    SERIES_KEY,
    TRAIN,
    mean_name,
)

# Sensors shown on the dashboard.
TREND_SENSORS = ("s2", "s4", "s11")

# Prevents rounding noise from triggering an onset when a sensor has zero baseline variance.
_ONSET_MARGIN = 0.000001


def sensor_trends(
    readings: DataFrame, sensors: Sequence[str] = TREND_SENSORS
) -> DataFrame:
    """Compute each reading's rolling mean of ``sensors`` over the longest feature window."""
    return trends_in(compute_rolling_features(readings, sensors), sensors)


def trends_in(features: DataFrame, sensors: Sequence[str] = TREND_SENSORS) -> DataFrame:
    return features.select(
        *READING_KEY, *(mean_name(sensor, max(FRAMES)) for sensor in sensors)
    )


def fleet_curve(
    readings: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS
) -> DataFrame:
    """Compute each sensor's mean, standard deviation and exact median per train RUL label.

    The data is skewed, with about half of all readings at the capped label, so values are
    pre-aggregated into counts.
    """
    group_cols = ["sensor", "true_rul"]
    value_counts = (
        with_labels(stage_readings(filter_by_split(readings, TRAIN), sensors))
        .unpivot(["true_rul"], list(sensors), "sensor", "reading")
        .groupBy(*group_cols, "reading")
        .agg(F.count("reading").alias("count"))
        .filter(F.col("count") > 0)
        .withColumn("sum", F.col("reading") * F.col("count"))
    )
    mean = F.col("sum_total") / F.col("count_total")
    variance = F.sum(F.col("count") * F.pow(F.col("reading") - mean, 2)) / F.sum(
        "count"
    )
    return (
        with_running_totals(value_counts, "reading", ["count", "sum"], group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("value_count"),
            F.max(mean).alias("mean_reading"),
            F.when(F.count("*") > 1, F.sqrt(variance))
            .otherwise(0.0)
            .alias("std_reading"),
            exact_median("reading").alias("median_reading"),
        )
    )


def _slope(sensor: str) -> Column:
    is_constant = (F.count(sensor) > 1) & (F.min(sensor) == F.max(sensor))
    return F.when(is_constant, 0.0).otherwise(F.regr_slope(sensor, "cycle"))


def drift_slopes(
    readings: DataFrame, sensors: Sequence[str] = TREND_SENSORS, recent_rows: int = 20
) -> DataFrame:
    """Compute lifetime and recent least-squares slopes per cycle for each series and sensor."""
    staged = stage_readings(readings, sensors)
    lifetime_slopes = summarise_columns(
        staged,
        sensors,
        "sensor",
        lambda sensor: {"value_count": F.count(sensor), "life_slope": _slope(sensor)},
        by=SERIES_KEY,
    )
    recent_slopes = summarise_columns(
        get_last_rows(staged, recent_rows),
        sensors,
        "sensor",
        lambda sensor: {"recent_slope": _slope(sensor)},
        by=SERIES_KEY,
    )
    return lifetime_slopes.join(recent_slopes, [*SERIES_KEY, "sensor"])


def _with_cumulative_sum(df: DataFrame, increment: Column) -> DataFrame:
    """Add a ``cusum`` column, defined along each series as ``max(0, previous + increment)``.

    This recurrence equals the running sum minus its running minimum. Both can be carried
    across blocks, so no series has to be processed by a single task.
    """
    block_sums = with_block(df).withColumn(
        "rise", F.sum(increment).over(running_block_window())
    )
    preceding_min = F.min(F.col("level") + F.col("dip")).over(preceding_blocks_window())
    carryover_df = with_cross_block_aggregates(
        block_sums,
        [F.max_by("rise", "cycle").alias("gain"), F.min("rise").alias("dip")],
        {"level": F.zeroifnull(F.sum("gain").over(preceding_blocks_window()))},
        {"carried": F.col("level") - F.least(F.lit(0.0), preceding_min)},
    )
    running_min = F.least(-F.col("carried"), F.min("rise").over(running_block_window()))
    return carryover_df.withColumn("cusum", F.col("rise") - running_min).select(
        *df.columns, "cusum"
    )


def wear_onsets(
    readings: DataFrame,
    sensor: str = "s11",
    baseline_rows: int = 20,
    threshold: float = 8.0,
) -> DataFrame:
    """Detect the cycle at which a sensor starts a sustained rise, using Page's CUSUM test.

    The first ``baseline_rows`` finite values of a series give its baseline mean and standard
    deviation. The onset is the first cycle at which the cumulative excess over the mean plus one
    standard deviation exceeds ``threshold`` standard deviations.
    """
    finite_readings = readings.filter(is_finite(sensor)).select(*READING_KEY, sensor)
    baseline_stats = (
        get_first_rows(finite_readings, baseline_rows)
        .groupBy(*SERIES_KEY)
        .agg(
            stable_mean(sensor).alias("early_mean"),
            F.sqrt(stable_variance(sensor)).alias("early_std"),
            F.max("cycle").alias("early_end"),
        )
    )
    post_baseline = join_series(finite_readings, baseline_stats).filter(
        F.col("cycle") > F.col("early_end")
    )
    excess = F.col(sensor) - F.col("early_mean") - F.col("early_std")
    exceeds_threshold = F.col("cusum") > threshold * F.col("early_std") + _ONSET_MARGIN
    return (
        _with_cumulative_sum(post_baseline, excess)
        .groupBy(*SERIES_KEY, "early_mean", "early_std")
        .agg(
            F.min(F.when(exceeds_threshold, F.col("cycle"))).alias("onset_cycle"),
            F.max("cusum").alias("peak_sum"),
        )
        .join(compute_max_cycles(readings), SERIES_KEY)
        .withColumn("warning_cycles", F.col("max_cycle") - F.col("onset_cycle"))
        .drop("max_cycle")
    )
