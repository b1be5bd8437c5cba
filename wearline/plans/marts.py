"""Full rebuilds and incremental refreshes of the feature and label tables."""

import time
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.features import (
    compute_affected_features,
    compute_rolling_features,
    stage_readings,
)
from wearline.operators.labels import build_labels, compute_label_changes
from wearline.operators.reshape import create_small_dataframe
from wearline.operators.suites import mart_suite
from wearline.plans.validation import ChecksFailed, failed_checks
from wearline.schema import FEATURES, READING_KEY, LABELS, RAW, SERIES_KEY, STAGING_VIEW
from wearline.session import checkpoint_to_shared_dir, run_concurrently
from wearline.sources.warehouse import Warehouse

MART_TESTS = "mart_tests"
MART_BUILDS = "mart_builds"


def register_staging_view(readings: DataFrame) -> DataFrame:
    """Register the cleaned readings as the ``stg_sensor_readings`` temp view and return it."""
    stage_readings(readings).createOrReplaceTempView(STAGING_VIEW)
    return readings.sparkSession.table(STAGING_VIEW)


def _format_lineage_note(warehouse: Warehouse) -> str:
    return f"built from version {warehouse.version(RAW.name)} of the readings"


def is_up_to_date(warehouse: Warehouse, mart: str) -> bool:
    """Return whether a mart was rebuilt from the current readings and is unmodified since."""
    return warehouse.has_applied(mart, _format_lineage_note(warehouse))


def build_clustered_features(warehouse: Warehouse) -> DataFrame:
    """Compute features from the stored readings, clustered so that writing them needs no shuffle.

    The features are many times larger than the readings, so the readings are shuffled instead.
    """
    engine_range = warehouse.engine_range(FEATURES.name)
    return compute_rolling_features(warehouse.read(RAW.name), engine_group=engine_range)


def rebuild_features(warehouse: Warehouse) -> DataFrame:
    lineage_note = _format_lineage_note(warehouse)
    return warehouse.overwrite(
        FEATURES.name, build_clustered_features(warehouse), lineage_note, clustered=True
    )


def rebuild_labels(warehouse: Warehouse) -> DataFrame:
    lineage_note = _format_lineage_note(warehouse)
    return warehouse.overwrite(
        LABELS.name, build_labels(warehouse.read(RAW.name)), lineage_note
    )


_REBUILD_FUNCTIONS = {FEATURES.name: rebuild_features, LABELS.name: rebuild_labels}


def ensure_marts(warehouse: Warehouse) -> None:
    """Build each of the feature and label tables if it is missing or empty."""
    jobs = [
        partial(rebuild, warehouse)
        for table, rebuild in _REBUILD_FUNCTIONS.items()
        if not warehouse.exists(table) or warehouse.read(table).isEmpty()
    ]
    run_concurrently(warehouse.spark, *jobs)


@dataclass(frozen=True)
class MartBuildResult:
    failed_tests: list[str]
    runtime_s: float


def build_marts(
    warehouse: Warehouse, fail_on_error: bool = False, skip_up_to_date: bool = False
) -> MartBuildResult:
    """Rebuild both tables, run their data tests, and record the build's outcome and runtime.

    With ``skip_up_to_date``, tables already built from the current readings are not rebuilt.
    """
    start_time = time.monotonic()
    readings = warehouse.read(RAW.name)
    staged_df = register_staging_view(readings)
    for table, rebuild in _REBUILD_FUNCTIONS.items():
        if not (skip_up_to_date and is_up_to_date(warehouse, table)):
            rebuild(warehouse)

    test_results_df = mart_suite(
        readings, staged_df, warehouse.read(FEATURES.name), warehouse.read(LABELS.name)
    )
    report_df = warehouse.overwrite(MART_TESTS, test_results_df)
    failed_tests = failed_checks(report_df, "relation_name", "test_name", "column_name")
    result = MartBuildResult(failed_tests, round(time.monotonic() - start_time, 2))
    build_log_df = create_small_dataframe(
        warehouse.spark,
        [(not failed_tests, len(failed_tests), result.runtime_s)],
        "success boolean, failed_tests int, runtime_s double",
    )
    warehouse.append(
        MART_BUILDS, build_log_df.withColumn("created_at", F.current_timestamp())
    )
    if failed_tests and fail_on_error:
        raise ChecksFailed(failed_tests)
    return result


def refresh_features(warehouse: Warehouse, new_readings: DataFrame) -> DataFrame:
    """Recompute, upsert and return only the feature rows affected by ``new_readings``."""
    readings = warehouse.read_near(RAW.name, new_readings.select(*SERIES_KEY))
    affected_df = compute_affected_features(
        readings, new_readings, warehouse.engine_range(FEATURES.name)
    )
    return warehouse.upsert(FEATURES.name, affected_df, READING_KEY, clustered=True)


def refresh_labels(warehouse: Warehouse, new_readings: DataFrame) -> DataFrame:
    """Label ``new_readings``, relabel the series they extend, and return the upserted rows."""
    labels = warehouse.read_near(LABELS.name, new_readings.select(*SERIES_KEY))
    changes_df = checkpoint_to_shared_dir(compute_label_changes(labels, new_readings))
    warehouse.upsert(LABELS.name, changes_df, READING_KEY)
    return changes_df
