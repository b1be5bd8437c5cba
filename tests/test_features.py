import random

import numpy as np
import pytest

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    reading,
    create_readings_df,
    collect_tuples,
)
from wearline.operators.blocks import BLOCK_KEY, Lookback
from wearline.operators.features import (
    compute_affected_features,
    compute_rolling_features,
)
from wearline.schema import FEATURE_COLUMNS, READING_KEY, get_feature_names


def test_window_frames_are_row_based_and_ignore_nulls(spark):
    values = {1: 10.0, 2: 12.0, 3: None, 4: 16.0, 7: 18.0, 8: 24.0}
    readings_df = create_readings_df(
        spark, [reading(1, cycle, s2=s2) for cycle, s2 in values.items()]
    )
    actual = collect_tuples(
        compute_rolling_features(readings_df, ["s2"]),
        "cycle",
        *get_feature_names(["s2"])
    )
    assert actual == [
        pytest.approx(row, abs=1e-6)
        for row in [
            (1, 10, 10, 0, 10, 0, None),
            (2, 12, 11, 1, 11, 1, 2),
            (3, None, 11, 1, 11, 1, None),
            (4, 16, 12.666667, 2.494438, 12.666667, 2.494438, None),
            (7, 18, 14, 3.162278, 14, 3.162278, 2),
            (8, 24, 17.5, 4.330127, 16, 4.898979, 6),
        ]
    ]


def test_schema_has_84_features_in_groups_of_14():
    assert len(FEATURE_COLUMNS) == 84
    assert FEATURE_COLUMNS[::14] == get_feature_names(["s2"])
    assert FEATURE_COLUMNS[13::14] == get_feature_names(["s21"])


def _reference_features(values: list, frames: list, lag: int):
    cleaned = np.array([NAN if v is None or not np.isfinite(v) else v for v in values])
    for i, value in enumerate(cleaned):
        row = [value]
        for frame in frames:
            window = cleaned[0 if frame == "all" else max(i + 1 - frame, 0) : i + 1]
            window = window[~np.isnan(window)]
            row += [window.mean(), window.std()] if len(window) else [NAN, NAN]
        row.append(value - cleaned[i - lag] if i >= lag else NAN)
        yield [None if np.isnan(feature) else feature for feature in row]


@pytest.mark.usefixtures("cluster_sized")
@pytest.mark.parametrize(
    ("frames", "lag"),
    [([1, 2], 1), ([7, 37], 3), ([25, 126, "all"], 140), (["all"], 1)],
)
def test_rolling_features_match_reference_across_gaps_and_blocks(spark, frames, lag):
    rng = random.Random(1)
    cycles = np.cumsum([rng.choice([1] * 12 + [2, 9, 70]) for _ in range(200)]) - 150
    values = [
        rng.choice([None, NAN, INF, -9999.0, *[rng.gauss(8600, 0.01)] * 30])
        for _ in cycles
    ]
    rows = [reading(1, int(cycle), s2=value) for cycle, value in zip(cycles, values)]
    rows += [reading(1, 5, "test", s2=1.0), reading(2, 5, s2=1.0)]

    features_df = compute_rolling_features(
        create_readings_df(spark, rows), ["s2"], frames, lag
    )
    series_df = features_df.filter("engine_id = 1 AND dataset_split = 'train'")
    actual = [list(row[len(READING_KEY) :]) for row in collect_tuples(series_df)]
    assert actual == [
        pytest.approx(row, abs=1e-9) for row in _reference_features(values, frames, lag)
    ]


@pytest.mark.usefixtures("cluster_sized")
def test_constant_values_have_exactly_zero_stddev(spark):
    rows = [
        reading(1, cycle, s2=None if cycle % 7 == 0 else 2210.43)
        for cycle in range(1, 60)
    ]
    features_df = compute_rolling_features(
        create_readings_df(spark, rows), ["s2"], [5, 20, "all"]
    )
    assert set(
        collect_tuples(features_df, "rstd_s2_5", "rstd_s2_20", "rstd_s2_all")
    ) == {(0.0, 0.0, 0.0)}


@pytest.mark.usefixtures("cluster_sized")
def test_future_outlier_does_not_leak_into_earlier_rows(spark):
    rows = [
        reading(1, cycle, s2=1e30 if cycle == 6 else 640 + cycle / 7)
        for cycle in range(20)
    ]
    readings_df = create_readings_df(spark, rows)
    frames = [5, 20, "all"]
    expected_df = compute_rolling_features(
        readings_df.filter("cycle < 6"), ["s2"], frames
    )
    assert_same_rows(
        compute_rolling_features(readings_df, ["s2"], frames).filter("cycle < 6"),
        expected_df,
        0,
    )


@pytest.mark.parametrize(("frames", "lag"), [([0], 1), (["most"], 1), ([5], 0)])
def test_rejects_invalid_frames_or_lag(spark, frames, lag):
    with pytest.raises(ValueError):
        compute_rolling_features(create_readings_df(spark, []), ["s2"], frames, lag)


@pytest.mark.usefixtures("cluster_sized")
def test_window_partition_size_is_bounded_for_long_series(spark):
    history_df = create_readings_df(spark, [reading(1, cycle) for cycle in range(1000)])
    block_sizes_df = (
        Lookback.plan(history_df, 19).extend(history_df).groupBy(*BLOCK_KEY).count()
    )
    assert max(collect_tuples(block_sizes_df, "count")) == (8 + 19,)


@pytest.mark.usefixtures("cluster_sized")
def test_changed_reading_affects_twenty_rows_regardless_of_cycle_gaps(spark):
    cycles = range(0, 600, 10)
    readings_df = create_readings_df(
        spark, [reading(1, cycle, s2=float(cycle % 70)) for cycle in cycles]
    )
    affected_df = compute_affected_features(
        readings_df, readings_df.filter("cycle = 250")
    )
    expected_df = compute_rolling_features(readings_df).filter(
        "cycle BETWEEN 250 AND 440"
    )
    assert_same_rows(affected_df, expected_df, tolerance=0)
