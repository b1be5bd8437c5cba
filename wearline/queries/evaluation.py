"""Evaluation queries over the stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import evaluation
from wearline.operators.labels import build_known_ground_truth, get_test_series_ends
from wearline.operators.predictions import compute_prediction_coverage, build_watchlist
from wearline.schema import OFFSETS, PREDICTIONS
from wearline.sources.dataset import read_readings, read_table


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PREDICTIONS.name)


def _read_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_known_ground_truth(
        read_readings(spark, data_dir), read_table(spark, data_dir, OFFSETS)
    )


def _read_test_series_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_test_series_ends(
        read_readings(spark, data_dir), read_table(spark, data_dir, OFFSETS)
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_pairs(
        _read_predictions(spark, data_dir), _read_ground_truth(spark, data_dir)
    )


def model_error_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's error and bias on the test split."""
    return evaluation.compute_errors_by_version(_pairs(spark, data_dir))


def error_by_rul_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's error by remaining useful life (RUL) band."""
    return evaluation.compute_errors_by_band(_pairs(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each model version's error, both typical and tail."""
    return evaluation.compute_error_quantiles(_pairs(spark, data_dir))


def model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model version meets the target of a 20% improvement on the baseline."""
    return evaluation.compare_to_baseline(
        _read_predictions(spark, data_dir), _read_ground_truth(spark, data_dir)
    )


def last_cycle_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's error at the last observed cycle, when maintenance is decided."""
    return evaluation.compute_last_cycle_errors(
        _read_predictions(spark, data_dir), _read_test_series_ends(spark, data_dir)
    )


def asymmetric_score_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's last-cycle score, penalising late predictions more than early."""
    return evaluation.compute_asymmetric_scores(
        _read_predictions(spark, data_dir), _read_test_series_ends(spark, data_dir)
    )


def prognostic_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long before failure predictions become reliable, per model version and engine."""
    return evaluation.compute_prognostic_horizons(_pairs(spark, data_dir))


def prediction_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unscored or stale test readings and orphaned predictions per model version."""
    return compute_prediction_coverage(
        _read_predictions(spark, data_dir), read_readings(spark, data_dir)
    )


def maintenance_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 running engines with the lowest predicted RUL."""
    return build_watchlist(
        _read_predictions(spark, data_dir), read_readings(spark, data_dir)
    )
