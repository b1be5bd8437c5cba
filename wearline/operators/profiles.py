"""Sensor and feature profiling for sensor selection, limit setting and drift detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.times import utc_date
from wearline.functions.values import denoised_stddev, stable_variance
from wearline.operators.features import build_labelled_train_features, stage_readings
from wearline.operators.ordered import with_running_totals
from wearline.operators.reshape import (
    unpivot_features,
    create_small_dataframe,
    summarise_columns,
)
from wearline.operators.selection import filter_by_split
from wearline.operators.sketches import compute_approx_quantiles
from wearline.schema import (
    INFORMATIVE_SENSORS,
    RUL_CAP,
    SENSORS,
    SERIES_KEY,
    SPLITS,
    TEST,
    TRAIN,
    get_feature_names,
)

SENSOR_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_sensor_variances(
    readings: DataFrame, threshold: float = 0.0001
) -> DataFrame:
    """Compute each sensor's train variance and flag those above ``threshold`` as informative."""
    return summarise_columns(
        stage_readings(filter_by_split(readings, TRAIN), SENSORS),
        SENSORS,
        "sensor",
        lambda sensor: {
            "value_count": F.count(sensor),
            "min_reading": F.min(sensor),
            "max_reading": F.max(sensor),
            "variance": stable_variance(sensor),
        },
        columns_per_scan=7,
    ).withColumn("informative", (F.col("variance") > threshold).eqNullSafe(True))


def compute_sensor_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate quantiles, per split and sensor."""
    staged_df = stage_readings(readings, SENSORS)
    quantiles_df = compute_approx_quantiles(
        staged_df, SENSORS, "sensor", ["dataset_split"], SENSOR_QUANTILES
    )
    return quantiles_df.withColumnsRenamed(
        {"least": "min_reading", "greatest": "max_reading"}
    )


def estimate_active_engines(readings: DataFrame, week_days: int = 7) -> DataFrame:
    """Estimate the daily, trailing-week and cumulative distinct engine counts per load day."""
    daily_df = readings.groupBy(utc_date("ingested_at").alias("load_day")).agg(
        F.count("*").alias("loaded_rows"),
        F.hll_sketch_agg(F.xxhash64(*SERIES_KEY), _SKETCH_BITS).alias("sketch"),
    )
    # An unpartitioned window is safe here: it holds one sketch per day, regardless of fleet size.
    day_window = Window.orderBy(F.unix_date("load_day"))

    def estimate_engines_since(start_offset: int) -> Column:
        merged_sketch = F.hll_union_agg("sketch").over(
            day_window.rangeBetween(start_offset, 0)
        )
        return F.hll_sketch_estimate(merged_sketch)

    return daily_df.select(
        "load_day",
        "loaded_rows",
        F.hll_sketch_estimate("sketch").alias("engines_day"),
        estimate_engines_since(1 - week_days).alias("engines_week"),
        estimate_engines_since(Window.unboundedPreceding).alias("engines_to_date"),
    )


def _pad_with_null_sensor_rows(df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Append a row of nulls per sensor so that sensors without readings still appear in reports."""
    sensors_df = create_small_dataframe(df.sparkSession, zip(sensors), "sensor string")
    return df.unionByName(sensors_df, allowMissingColumns=True)


def compute_split_drift(
    readings: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between train and test values per sensor."""
    unpivoted_df = stage_readings(
        readings.filter(F.col("dataset_split").isin(SPLITS)), sensors
    ).unpivot(["dataset_split"], list(sensors), "sensor", "reading")
    has_value = F.col("reading").isNotNull()
    counts_df = (
        _pad_with_null_sensor_rows(unpivoted_df, sensors)
        .groupBy("sensor", "reading")
        .agg(
            *(
                F.count_if(has_value & (F.col("dataset_split") == s)).alias(s)
                for s in SPLITS
            )
        )
    )

    def weighted_mean(split: str) -> Column:
        return F.try_divide(F.sum(F.col("reading") * F.col(split)), F.sum(split))

    def empirical_cdf(split: str) -> Column:
        return F.try_divide(f"{split}_so_far", f"{split}_total")

    return (
        with_running_totals(counts_df, "reading", SPLITS, within=["sensor"])
        .groupBy("sensor")
        .agg(
            *(F.sum(split).alias(f"{split}_values") for split in SPLITS),
            *(weighted_mean(split).alias(f"{split}_mean") for split in SPLITS),
            F.max(F.abs(empirical_cdf(TRAIN) - empirical_cdf(TEST))).alias(
                "ks_distance"
            ),
        )
    )


def compute_label_correlations(readings: DataFrame) -> DataFrame:
    """Compute each feature's Pearson correlation with the label over its non-null train rows."""
    unpivoted_df = unpivot_features(
        build_labelled_train_features(readings), leading=["true_rul"]
    )
    moments_df = summarise_columns(
        _pad_with_null_sensor_rows(unpivoted_df, INFORMATIVE_SENSORS),
        get_feature_names(["s"]),
        "kind",
        lambda feature: {
            "pair_count": F.count(feature),
            "level": F.max(F.abs(feature)),
            "deviation": F.stddev_pop(feature),
            "label_deviation": F.stddev_pop(
                F.when(F.col(feature).isNotNull(), F.col("true_rul"))
            ),
            "covariance": F.covar_pop(feature, "true_rul"),
        },
        by=["sensor"],
    )
    stddev_product = denoised_stddev("deviation", "level") * denoised_stddev(
        "label_deviation", str(RUL_CAP)
    )
    return moments_df.select(
        F.regexp_replace("kind", F.lit("(?<![a-z])s(?![a-z])"), F.col("sensor")).alias(
            "feature"
        ),
        "pair_count",
        F.try_divide("covariance", stddev_product).alias("correlation"),
    )
