"""Deduplication, coverage metrics, watchlists and alerts for stored predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.values import is_finite
from wearline.operators.blocks import IS_OVERLAP, Lookback, block_window
from wearline.operators.labels import compute_max_cycles
from wearline.operators.selection import (
    filter_by_split,
    filter_by_version,
    get_latest_per_key,
)
from wearline.schema import READING_KEY, PREDICTION_KEY, SERIES_KEY, TEST, GBT_VERSION

# Sort columns for predictions of the same reading and model version; the greatest is the latest.
SCORING_ORDER = ["prediction_ts", "id"]


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per reading and model version, with ``times_scored``."""
    return get_latest_per_key(
        predictions, PREDICTION_KEY, SCORING_ORDER, F.count("*").alias("times_scored")
    )


def get_valid_predictions(predictions: DataFrame, split: str = TEST) -> DataFrame:
    """Return a split's latest predictions, dropping non-finite ones with no fallback to older ones."""
    latest_df = get_latest_per_key(
        filter_by_split(predictions, split), PREDICTION_KEY, SCORING_ORDER
    )
    return latest_df.filter(is_finite("pred_rul"))


def compute_prediction_coverage(
    predictions: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute prediction coverage of the test split per model version.

    Counts scored, unscored and stale readings, orphaned predictions and fully scored engines.
    """
    test_readings = filter_by_split(readings, TEST).select(*READING_KEY, "ingested_at")
    engine_counts = (
        get_valid_predictions(predictions)
        .join(test_readings, READING_KEY, "left")
        .groupBy("model_version", "engine_id")
        .agg(
            F.count("ingested_at").alias("scored"),
            F.count_if(F.col("ingested_at") > F.col("prediction_ts")).alias("stale"),
            F.count_if(F.col("ingested_at").isNull()).alias("orphans"),
        )
        .join(test_readings.groupBy("engine_id").count(), "engine_id", "left")
    )
    version_counts = engine_counts.groupBy("model_version").agg(
        F.sum("scored").alias("scored_rows"),
        F.sum("stale").alias("stale_rows"),
        F.sum("orphans").alias("orphan_rows"),
        F.count_if(F.col("scored") == F.col("count")).alias("complete_engines"),
    )
    test_row_count = test_readings.agg(F.count("*")).scalar()
    return (
        predictions.select("model_version")
        .distinct()
        .join(version_counts, "model_version", "left")
        .fillna(0)
        .select(
            "model_version",
            "scored_rows",
            (test_row_count - F.col("scored_rows")).alias("unscored_rows"),
            "stale_rows",
            "orphan_rows",
            "complete_engines",
        )
    )


def build_watchlist(
    predictions: DataFrame,
    readings: DataFrame,
    version: str = GBT_VERSION,
    top_n: int = 25,
) -> DataFrame:
    """Rank the ``top_n`` test engines with the lowest predicted RUL at their last scored reading."""
    test_readings = filter_by_split(readings, TEST)
    most_urgent = (
        get_valid_predictions(filter_by_version(predictions, version))
        .join(test_readings, READING_KEY, "left_semi")
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("cycle").alias("scored_cycle"),
            F.max_by("pred_rul", "cycle").alias("pred_rul"),
        )
        .join(
            compute_max_cycles(test_readings).withColumnRenamed(
                "max_cycle", "last_cycle"
            ),
            SERIES_KEY,
        )
        .orderBy("pred_rul", "engine_id")
        .limit(top_n)
    )
    entry = F.struct("pred_rul", "engine_id", "scored_cycle", "last_cycle")
    ranked_df = most_urgent.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return ranked_df.select(F.posexplode("entries").alias("place", "entry")).select(
        (F.col("place") + 1).alias("urgency"),
        "entry.engine_id",
        "entry.scored_cycle",
        "entry.last_cycle",
        "entry.pred_rul",
    )


def detect_low_rul_alerts(
    valid_predictions: DataFrame, threshold: float = 30.0, min_consecutive: int = 3
) -> DataFrame:
    """Find each engine's first cycle with ``min_consecutive`` low predictions in a row.

    A prediction is low if it is at or below ``threshold``. ``valid_predictions`` must hold finite
    predictions for a single model version and split, one per reading.
    """
    scores = valid_predictions.select(*READING_KEY, "pred_rul")
    low_rul_count = F.count_if(F.col("pred_rul") <= threshold).over(
        block_window().rowsBetween(1 - min_consecutive, 0)
    )
    return (
        Lookback.plan(scores, depth=min_consecutive)
        .extend(scores)
        .withColumn("low_in_a_row", low_rul_count)
        .filter((F.col("low_in_a_row") == min_consecutive) & ~F.col(IS_OVERLAP))
        .groupBy("engine_id")
        .agg(
            F.min("cycle").alias("alert_cycle"),
            F.min_by("pred_rul", "cycle").alias("pred_rul"),
        )
    )
