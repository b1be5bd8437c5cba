"""Streaming jobs over predictions: daily error metrics per model version and low-RUL alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.times import utc_date
from wearline.functions.values import finite_or_null, is_finite
from wearline.operators.blocks import join_series
from wearline.operators.joins import broadcast_if_small, join_lookup
from wearline.operators.labels import build_known_ground_truth
from wearline.operators.predictions import SCORING_ORDER, detect_low_rul_alerts
from wearline.operators.selection import (
    filter_by_split,
    filter_by_version,
    get_latest_per_key,
)
from wearline.plans.tables import stored_offsets
from wearline.schema import READING_KEY, RAW, SERIES_KEY, TEST, GBT_VERSION
from wearline.sources.warehouse import Warehouse
from wearline.streaming.running import drain

DAILY_ERRORS = "daily_prediction_errors"
LATEST_SCORES = "latest_scores"
ALERTS = "low_rul_alerts"

_DAILY_KEY = ["model_version", "score_day"]
_SUM_COLUMNS = ["prediction_count", "pair_count", "absolute_error", "squared_error"]


def _aggregate_daily_errors(
    predictions: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    scored_keys = broadcast_if_small(
        filter_by_split(predictions, TEST).select(*READING_KEY).distinct()
    )
    matched_labels = ground_truth.join(scored_keys, READING_KEY, "left_semi")
    error = finite_or_null("pred_rul") - F.col("true_rul")
    return (
        join_lookup(
            predictions, matched_labels, READING_KEY, spread_by=F.col("id"), how="left"
        )
        .groupBy("model_version", utc_date("prediction_ts").alias("score_day"))
        .agg(F.count("*"), F.count(error), F.sum(F.abs(error)), F.sum(error * error))
        .toDF(*_DAILY_KEY, *_SUM_COLUMNS)
    )


def track_prediction_error(warehouse: Warehouse, predictions: DataFrame) -> None:
    """Update error metrics per model version and scoring day, including rescored predictions.

    The table stores running sums alongside MAE and RMSE, and each batch is added exactly once.
    """
    warehouse.create(
        DAILY_ERRORS,
        "model_version string, score_day date, prediction_count bigint, pair_count bigint, "
        "absolute_error double, squared_error double, mae double, rmse double",
    )
    ground_truth = build_known_ground_truth(
        warehouse.read(RAW.name), stored_offsets(warehouse)
    )
    metric_columns = {
        "mae": F.try_divide("absolute_error", "pair_count"),
        "rmse": F.sqrt(F.try_divide("squared_error", "pair_count")),
    }

    def process_batch(batch_df: DataFrame, token: str) -> None:
        if warehouse.has_applied(DAILY_ERRORS, token):
            return
        previous_totals = warehouse.read(DAILY_ERRORS).select(
            *_DAILY_KEY, *_SUM_COLUMNS
        )
        totals = (
            previous_totals.unionByName(_aggregate_daily_errors(batch_df, ground_truth))
            .groupBy(*_DAILY_KEY)
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
        warehouse.overwrite(DAILY_ERRORS, totals.withColumns(metric_columns), token)

    drain(warehouse, "track_prediction_error", predictions, process_batch)


def raise_low_life_alerts(
    warehouse: Warehouse, predictions: DataFrame, version: str = GBT_VERSION
) -> None:
    """Maintain one alert per test engine whose predicted RUL under ``version`` stays low.

    Late and rescored predictions can change or retract an alert, so the latest score for every
    reading is stored and alerts are recomputed for the engines in each batch. A warehouse can
    track only one model version.
    """
    scores = filter_by_version(filter_by_split(predictions, TEST), version)
    scores = scores.select(*READING_KEY, "pred_rul", *SCORING_ORDER)
    warehouse.create(LATEST_SCORES, scores.schema, partition_by=READING_KEY)
    warehouse.create(ALERTS, "engine_id bigint, alert_cycle bigint, pred_rul double")

    def process_batch(batch_df: DataFrame, _token: str) -> None:
        batch_keys = broadcast_if_small(batch_df.select(*READING_KEY).distinct())
        existing_df = warehouse.read_near(LATEST_SCORES, batch_keys)
        candidates_df = existing_df.join(
            batch_keys, READING_KEY, "left_semi"
        ).unionByName(batch_df)
        upserted_df = warehouse.upsert(
            LATEST_SCORES,
            get_latest_per_key(candidates_df, READING_KEY, SCORING_ORDER),
            READING_KEY,
        )

        affected_series = upserted_df.select(*SERIES_KEY).distinct()
        latest_scores = warehouse.read_near(LATEST_SCORES, affected_series)
        finite_scores = join_series(
            latest_scores.filter(is_finite("pred_rul")), affected_series
        )
        warehouse.upsert(
            ALERTS,
            detect_low_rul_alerts(finite_scores),
            ["engine_id"],
            replacing=affected_series,
        )

    drain(warehouse, "raise_low_life_alerts", scores, process_batch)
