"""Error metrics for stored predictions against the true remaining useful life (RUL) of test engines.

A *pair* is a valid test prediction joined to the known ground truth of its reading.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.life import capped_rul, improvement_pct, mae, rmse
from wearline.operators.blocks import block_number
from wearline.operators.joins import join_lookup
from wearline.operators.labels import build_known_ground_truth
from wearline.operators.predictions import get_valid_predictions
from wearline.operators.selection import filter_by_split, filter_by_version
from wearline.operators.sketches import compute_approx_quantiles
from wearline.schema import BASELINE_VERSION, READING_KEY, RUL_CAP, TEST
from wearline.session import checkpoint_to_shared_dir

# A model must improve on the baseline's mean absolute error by at least this percentage.
TARGET_IMPROVEMENT_PCT = 20
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Scales of the asymmetric score: the error, in cycles, over which the penalty grows by a factor of e.
_EARLY_CYCLES = 13
_LATE_CYCLES = 10


def prediction_pairs(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Join valid predictions to ground truth, adding ``error`` (predicted - true) and ``abs_error``."""
    error = F.col("pred_rul") - F.col("true_rul")
    pairs = get_valid_predictions(predictions).join(ground_truth, READING_KEY)
    return pairs.withColumns({"error": error, "abs_error": F.abs(error)})


def predicted_against_true(
    predictions: DataFrame, readings: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Return predicted and true RUL with the columns that the dashboard plots."""
    return prediction_pairs(
        predictions, build_known_ground_truth(readings, offsets)
    ).select("engine_id", "cycle", "model_version", "pred_rul", "true_rul", "abs_error")


def compute_errors_by_version(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("model_version").agg(
        F.count("*").alias("pair_count"),
        F.count_distinct("engine_id").alias("engines"),
        mae("error").alias("mae"),
        rmse("error").alias("rmse"),
        F.avg("error").alias("bias"),
    )


def compute_errors_by_band(pairs: DataFrame, band_cycles: int = 25) -> DataFrame:
    """Compute error metrics per model version and band of true RUL."""
    band_start = (F.floor(F.col("true_rul") / band_cycles) * band_cycles).cast("int")
    return pairs.groupBy("model_version", band_start.alias("band_start")).agg(
        F.count("*").alias("pair_count"),
        mae("error").alias("mae"),
        F.avg("error").alias("bias"),
        F.avg((F.col("error") > 0).cast("double")).alias("overestimate_share"),
    )


def compute_error_quantiles(pairs: DataFrame) -> DataFrame:
    """Compute the maximum and approximate quantiles of the absolute error per model version."""
    quantiles = compute_approx_quantiles(
        pairs, ["abs_error"], "measure", ["model_version"], ERROR_QUANTILES
    )
    return quantiles.select(
        "model_version",
        F.col("value_count").alias("pair_count"),
        F.col("greatest").alias("max_error"),
        *ERROR_QUANTILES,
    )


def compute_prognostic_horizons(pairs: DataFrame, tolerance: float = 15.0) -> DataFrame:
    """Compute the prognostic horizon per model version and engine.

    ``settled_cycle`` is the cycle from which every prediction stays within ``tolerance`` cycles.
    ``horizon_rul`` is the uncapped RUL at that cycle: the lead time a planner could rely on.
    Both are null if the last prediction is out of tolerance or the engine is not ``assessable``.
    That requires a pair below the cap, since otherwise always predicting the cap would be perfect.
    """
    group_cols = ["model_version", "engine_id"]
    pairs = checkpoint_to_shared_dir(
        pairs.select(*group_cols, "cycle", "uncapped_rul", "abs_error")
    )
    miss_cycle = F.when(F.col("abs_error") > tolerance, F.col("cycle"))
    engine_stats = pairs.groupBy(*group_cols).agg(
        F.max(miss_cycle).alias("last_miss"),
        (F.min("uncapped_rul") < RUL_CAP).alias("assessable"),
    )
    is_settled = F.col("last_miss").isNull() | (F.col("cycle") > F.col("last_miss"))
    settled_cycle = F.when(F.col("assessable") & is_settled, F.col("cycle"))
    return (
        join_lookup(pairs, engine_stats, group_cols, spread_by=block_number(pairs))
        .groupBy(*group_cols, "assessable")
        .agg(
            F.count("*").alias("pair_count"),
            F.count(settled_cycle).alias("settled_pairs"),
            F.min(settled_cycle).alias("settled_cycle"),
            F.min_by("uncapped_rul", settled_cycle).alias("horizon_rul"),
        )
    )


def compare_to_baseline(
    predictions: DataFrame,
    ground_truth: DataFrame,
    baseline_version: str = BASELINE_VERSION,
) -> DataFrame:
    """Compare each other model version's error to the baseline's, on readings scored by both."""
    baseline_pairs = prediction_pairs(
        filter_by_version(predictions, baseline_version), ground_truth
    ).select(*READING_KEY, "true_rul", F.col("error").alias("baseline_error"))
    shared_pairs = prediction_pairs(
        predictions.filter(F.col("model_version") != baseline_version), baseline_pairs
    )
    mae_improvement = improvement_pct(mae("baseline_error"), mae("error"))
    return shared_pairs.groupBy("model_version").agg(
        F.count("*").alias("shared_rows"),
        mae("error").alias("model_mae"),
        mae("baseline_error").alias("baseline_mae"),
        rmse("error").alias("model_rmse"),
        rmse("baseline_error").alias("baseline_rmse"),
        (mae("error") - mae("baseline_error")).alias("mae_delta"),
        (rmse("error") - rmse("baseline_error")).alias("rmse_delta"),
        mae_improvement.alias("mae_improvement_pct"),
        (mae_improvement >= TARGET_IMPROVEMENT_PCT)
        .eqNullSafe(True)
        .alias("meets_target"),
    )


def _get_last_cycle_predictions(
    predictions: DataFrame, series_ends: DataFrame
) -> DataFrame:
    known_ends = series_ends.filter(F.col("rul_offset").isNotNull()).withColumnRenamed(
        "max_cycle", "cycle"
    )
    last_cycle_df = join_lookup(
        filter_by_split(predictions, TEST),
        known_ends,
        READING_KEY,
        spread_by=F.col("id"),
    )
    return get_valid_predictions(last_cycle_df)


def compute_last_cycle_errors(
    predictions: DataFrame, series_ends: DataFrame
) -> DataFrame:
    """Compute each version's capped and uncapped error at the engines' last observed cycles."""
    capped_error = F.col("pred_rul") - capped_rul(F.col("rul_offset"))
    uncapped_error = F.col("pred_rul") - F.col("rul_offset")
    return (
        _get_last_cycle_predictions(predictions, series_ends)
        .groupBy("model_version")
        .agg(
            F.count("*").alias("engines"),
            mae(capped_error).alias("mae"),
            rmse(capped_error).alias("rmse"),
            mae(uncapped_error).alias("uncapped_mae"),
            rmse(uncapped_error).alias("uncapped_rmse"),
            F.count_if(uncapped_error > 0).alias("overestimates"),
        )
    )


def compute_asymmetric_scores(
    predictions: DataFrame, series_ends: DataFrame
) -> DataFrame:
    """Compute each version's asymmetric score (Saxena et al., 2008) at the last observed cycles.

    Overestimating RUL risks an in-service failure, while underestimating only wastes useful life.
    The penalty therefore grows exponentially with the error, and faster for late predictions.
    """
    error = F.col("pred_rul") - capped_rul(F.col("rul_offset"))
    is_late = error > 0
    penalty = F.expm1(
        F.when(is_late, error / _LATE_CYCLES).otherwise(-error / _EARLY_CYCLES)
    )
    return (
        _get_last_cycle_predictions(predictions, series_ends)
        .groupBy("model_version")
        .agg(
            F.count("*").alias("engines"),
            F.count_if(is_late).alias("late_engines"),
            F.sum(penalty).alias("score"),
            F.sum(F.when(is_late, penalty).otherwise(0.0)).alias("late_score"),
            F.avg(penalty).alias("score_per_engine"),
        )
    )
