"""Tests that compare approximate aggregations with exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql
from wearline.operators.evaluation import ERROR_QUANTILES
from wearline.operators.profiles import SENSOR_QUANTILES
from wearline.operators.sketches import compute_approx_quantiles
from wearline.queries import common_sql, quality_sql
from wearline.queries.evaluation import approx_error_quantiles
from wearline.queries.quality import approx_active_engines, approx_sensor_quantiles


def _assert_quantiles_within_rank_error(row, values, quantiles):
    values = np.array(values)
    for name, probability in quantiles.items():
        assert row[name] in values
        assert (values < row[name]).mean() <= probability + 0.001
        assert (values <= row[name]).mean() >= probability - 0.001


def test_sensor_quantiles(spark, fleet_dir):
    unpivot_sql = common_sql.unpivot_sensors("raw_sensor_readings", common_sql.SENSORS)
    groups = run_sql(
        f"SELECT dataset_split, sensor, list(s) AS found FROM {unpivot_sql} WHERE s IS NOT NULL "
        "GROUP BY ALL ORDER BY ALL",
        fleet_dir,
    )
    rows = sorted(approx_sensor_quantiles(spark, fleet_dir).collect())
    for row, group in zip(rows, groups.to_pylist(), strict=True):
        split, sensor, values = group.values()
        assert row[:5] == (split, sensor, len(values), min(values), max(values))
        _assert_quantiles_within_rank_error(row, values, SENSOR_QUANTILES)


def test_error_quantiles(spark, fleet_dir):
    groups = run_sql(
        f"SELECT model_version, list(abs(miss)) FROM {common_sql.PREDICTION_TRUTH_PAIRS} GROUP BY ALL ORDER BY ALL",
        fleet_dir,
    )
    rows = sorted(approx_error_quantiles(spark, fleet_dir).collect())
    for row, group in zip(rows, groups.to_pylist(), strict=True):
        version, errors = group.values()
        assert row[:3] == (version, len(errors), max(errors))
        _assert_quantiles_within_rank_error(row, errors, ERROR_QUANTILES)


def test_quantiles_when_input_exceeds_sketch_capacity(spark):
    num_rows = 2_000_000
    df = spark.range(0, num_rows, 1, 16).select(
        F.col("id").cast("double").alias("value")
    )
    (row,) = compute_approx_quantiles(
        df, ["value"], "name", [], SENSOR_QUANTILES
    ).collect()
    _assert_quantiles_within_rank_error(row, range(num_rows), SENSOR_QUANTILES)


def test_active_engines(spark, fleet_dir):
    exact_rows = (
        run_sql(quality_sql.ACTIVE_ENGINES, fleet_dir).sort_by("load_day").to_pylist()
    )
    rows = sorted(approx_active_engines(spark, fleet_dir).collect())
    for row, expected in zip(rows, exact_rows, strict=True):
        day, loaded_rows, *engine_counts = expected.values()
        assert row[:2] == (day, loaded_rows)
        assert list(row[2:]) == pytest.approx(engine_counts, rel=0.05, abs=2)
