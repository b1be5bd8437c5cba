"""Data quality checks, audits and profiles of the loaded readings."""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators import audits, profiles
from wearline.operators.suites import invalid_values, sensor_limits
from wearline.plans.validation import VALIDATION_REPORT, validate_readings
from wearline.schema import LIMITS, RAW
from wearline.sources.dataset import (
    STAGED_ROWS,
    read_readings,
    read_table,
    create_working_copy,
)


def validate_raw_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the raw readings and return the validation report."""
    warehouse = create_working_copy(spark, data_dir, RAW.name, LIMITS)
    validate_readings(warehouse, fail_on_error=False)
    return warehouse.read(VALIDATION_REPORT)


def invalid_reading_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor value that fails a null or range check, with its source file."""
    limits = sensor_limits(read_table(spark, data_dir, LIMITS))
    return invalid_values(read_readings(spark, data_dir), limits)


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, engines and source files per split for reconciliation against the source."""
    return audits.ingest_summary(read_readings(spark, data_dir))


def cycle_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycle gaps in each series and count the missing cycles that staged rows would fill."""
    staged = read_table(spark, data_dir, STAGED_ROWS)
    return audits.cycle_gaps(read_readings(spark, data_dir), staged)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive rows in which an informative sensor is constant."""
    return audits.frozen_runs(read_readings(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and delay of readings ingested after a later cycle of their series."""
    return audits.late_arrivals(read_readings(spark, data_dir))


def sensor_variance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensors whose variance on the train split exceeds the feature selection threshold."""
    return profiles.compute_sensor_variances(read_readings(spark, data_dir))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each informative sensor's distribution drift between the train and test splits."""
    return profiles.compute_split_drift(read_readings(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per sensor and split, as a basis for validation limits."""
    return profiles.compute_sensor_quantiles(read_readings(spark, data_dir))


def approx_active_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct engine counts for each load day."""
    return profiles.estimate_active_engines(read_readings(spark, data_dir))
