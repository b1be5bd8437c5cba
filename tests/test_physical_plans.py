"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from wearline.operators.degradation import sensor_trends
from wearline.operators.features import (
    build_features_with_labels,
    compute_rolling_features,
)
from wearline.operators.labels import build_labels
from wearline.operators.selection import get_engine_history, get_last_rows
from wearline.session import BROADCAST_ROWS_CONF, session_settings
from wearline.sources.dataset import read_readings


@pytest.fixture
def readings(spark, awkward_dir):
    return read_readings(spark, awkward_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _shuffle_keys(plan):
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]


def test_rolling_features_shuffle_once_by_block_without_python_udfs(readings, plan_of):
    plan = plan_of(compute_rolling_features(readings))
    assert _shuffle_keys(plan) == [["engine_id", "dataset_split", "_block"]]
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|NestedLoop|Cartesian", plan
    )


def test_adding_labels_does_not_shuffle_features(readings, plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*", plan_of(build_features_with_labels(readings))
    )
    assert sum("s2#" in columns for columns in shuffle_inputs) == 1
    assert not any("rmean_" in columns for columns in shuffle_inputs)


def test_sensor_trends_prunes_unused_sensors_and_stddev_columns(readings, plan_of):
    plan = plan_of(sensor_trends(readings))
    assert set(re.findall(r"\b(s\d+):double", plan)) == {"s2", "s4", "s11"}
    assert "_squares_" not in plan


def test_engine_history_pushes_filters_down_to_scan(readings, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of(get_engine_history(readings, 1, "test", 5, 9))
    )
    for predicate in (
        "EqualTo(engine_id,1)",
        "EqualTo(dataset_split,test)",
        "OrEqual(cycle,9)",
    ):
        assert predicate in pushed_filters


def test_last_rows_applies_partial_limit_before_shuffle(readings, plan_of):
    assert "row_number(), 20, Partial" in plan_of(get_last_rows(readings, 20))


def test_max_cycle_join_is_broadcast_when_small_and_salted_otherwise(
    spark, readings, plan_of
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert _shuffle_keys(plan_of(build_labels(readings))) == []
        with session_settings(spark, {BROADCAST_ROWS_CONF: "3"}):
            plan = plan_of(build_labels(readings))
    assert "Broadcast" not in plan
    assert _shuffle_keys(plan)[0] == ["engine_id", "dataset_split", "_salt"]
