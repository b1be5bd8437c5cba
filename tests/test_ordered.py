import random
import statistics

import pytest

from tests.support import reading, create_readings_df, collect_tuples
from wearline.operators.ordered import (
    exact_median,
    exact_percentile,
    with_row_numbers,
    compute_cumulative_counts,
)
from wearline.operators.reshape import create_small_dataframe
from wearline.operators.selection import get_engine_history

pytestmark = pytest.mark.usefixtures("cluster_sized")


def test_row_numbers_are_consecutive_across_partitions(spark):
    descending_df = spark.range(500).orderBy("id", ascending=False)
    assert collect_tuples(with_row_numbers(descending_df, "place", first=7)) == [
        (7 + n, 499 - n) for n in range(500)
    ]


def test_quantiles_are_exact_when_a_group_spans_partitions(spark):
    rng = random.Random(2)
    groups = {
        "hot": [float(rng.randrange(300)) for _ in range(1000)],
        "odd": [3.0, 1.0, 2.0],
        "even": [1.0, 2.0],
        None: [5.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    ranked_df = compute_cumulative_counts(
        create_small_dataframe(spark, rows, "name string, value double"),
        "value",
        ["name"],
    )
    result_df = ranked_df.groupBy("name").agg(
        exact_median("value"), exact_percentile("value", 95)
    )
    assert {name: quantiles for name, *quantiles in result_df.collect()} == {
        name: [statistics.median(values), sorted(values)[(95 * len(values) - 1) // 100]]
        for name, values in groups.items()
    }


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (4, 9, [4, 6, 8]),
        (None, None, range(0, 60, 2)),
        (50, None, range(50, 60, 2)),
        (9, 4, []),
    ],
)
def test_engine_history_is_numbered_in_cycle_order(spark, first, last, expected):
    rows = [reading(1, cycle) for cycle in range(58, -1, -2)] + [reading(1, 5, "test")]
    history_df = get_engine_history(
        create_readings_df(spark, rows), 1, "train", first, last
    )
    assert collect_tuples(history_df, "row_no", "cycle") == list(
        enumerate(expected, start=1)
    )
