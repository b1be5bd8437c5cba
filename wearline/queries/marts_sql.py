"""DuckDB SQL equivalents of the queries in :mod:`wearline.queries.marts`."""

from wearline.queries.common_sql import (
    KEY,
    SERIES,
    SENSOR_FEATURE_COLUMNS,
    DEDUPLICATED_STAGED_ROWS,
    TRAIN_LABELS,
    TRAIN_READINGS,
    GROUND_TRUTH,
    features,
    labels,
    unpivot_sensors,
    upsert_readings,
)
from wearline.schema import INFORMATIVE_SENSORS

_CLEANED_SENSORS = ", ".join(
    f"CASE WHEN isfinite({s}) THEN {s} END AS {s}" for s in INFORMATIVE_SENSORS
)

CLEANED_READINGS = f"SELECT {KEY}, {_CLEANED_SENSORS} FROM raw_sensor_readings"

FEATURES_BY_SENSOR = f"SELECT {KEY}, sensor, {SENSOR_FEATURE_COLUMNS} FROM {features()}"

LABELS = f"SELECT * FROM {labels()}"

_PIVOTED_FEATURES = ", ".join(
    f"max({template.format('s')}) FILTER (sensor = '{sensor}') AS {template.format(sensor)}"
    for template in (
        "{}",
        "rmean_{}_5",
        "rstd_{}_5",
        "rmean_{}_20",
        "rstd_{}_20",
        "delta_{}",
    )
    for sensor in INFORMATIVE_SENSORS
)

LABELLED_FEATURES = f"""
SELECT * FROM (SELECT {KEY}, {_PIVOTED_FEATURES} FROM {features()} GROUP BY {KEY})
JOIN {labels()} USING ({KEY})
"""

_KEY_TESTS = [
    *(("not_null", column, f"{column} IS NULL") for column in KEY.split(", ")),
    ("accepted_values", "dataset_split", "dataset_split NOT IN ('train', 'test')"),
]
_TESTS = {
    "raw_sensor_readings": _KEY_TESTS,
    "stg_sensor_readings": _KEY_TESTS,
    "features_engine_cycle": [
        *_KEY_TESTS,
        ("not_null", "s2", "s2 IS NULL"),
        ("unique", "engine_id,cycle,dataset_split", "copies > 1"),
    ],
    "labels_rul": [
        *(
            ("not_null", column, f"{column} IS NULL")
            for column in ("engine_id", "cycle", "true_rul", "failure_flag")
        ),
        ("accepted_values", "failure_flag", "failure_flag NOT IN (0, 1)"),
        ("non_negative", "true_rul", "true_rul < 0"),
    ],
}
_TEST_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}', '{test}', '{column}', count(*), count(*) FILTER ({violation}) FROM {table}"
    for table, tests in _TESTS.items()
    for test, column, violation in tests
)

MART_TESTS = f"""
WITH stg_sensor_readings AS ({CLEANED_READINGS}),
features_engine_cycle AS (
    SELECT *, count(*) OVER (PARTITION BY {KEY}) AS copies FROM stg_sensor_readings
),
labels_rul AS {labels()},
tests(relation_name, test_name, column_name, checked_rows, failed_rows) AS ({_TEST_COUNTS})
SELECT *, failed_rows = 0 AS success, max(failed_rows) OVER () = 0 AS build_success FROM tests
"""

_CUSTOM_STATISTICS = ", ".join(
    f"{aggregate}({sensor}) OVER (series ROWS {lookback} PRECEDING) AS {prefix}_{sensor}_{frame}"
    for frame, lookback in ((10, 9), (100, 99), ("all", "UNBOUNDED"))
    for prefix, aggregate in (("rmean", "avg"), ("rstd", "stddev_pop"))
    for sensor in ("s4", "s11")
)

CUSTOM_WINDOWS = f"""
SELECT {KEY}, {_CUSTOM_STATISTICS},
    s4 - lag(s4, 5) OVER series AS delta_s4_5, s11 - lag(s11, 5) OVER series AS delta_s11_5
FROM ({CLEANED_READINGS})
WINDOW series AS (PARTITION BY {SERIES} ORDER BY cycle)
"""

AFFECTED_FEATURES = f"""
WITH winners AS {DEDUPLICATED_STAGED_ROWS}, merged AS {upsert_readings("winners")}, reached AS (
    SELECT {KEY} FROM merged LEFT JOIN (SELECT {KEY}, row_id FROM winners) USING ({KEY})
    QUALIFY count(row_id) OVER (PARTITION BY {SERIES} ORDER BY cycle ROWS 19 PRECEDING) > 0
)
SELECT {KEY}, sensor, {SENSOR_FEATURE_COLUMNS} FROM {features("merged")} JOIN reached USING ({KEY})
"""

LABEL_CHANGES = f"""
WITH merged AS (SELECT {KEY} FROM raw_sensor_readings UNION SELECT {KEY} FROM {DEDUPLICATED_STAGED_ROWS})
SELECT {KEY}, CASE WHEN earlier.max_cycle IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
    later.max_cycle, later.true_rul, later.failure_flag, earlier.true_rul AS old_true_rul
FROM {labels("merged")} AS later LEFT JOIN {labels()} AS earlier USING ({KEY})
WHERE earlier.max_cycle IS DISTINCT FROM later.max_cycle
"""

TRAINING_SET = f"""
SELECT engine_id, cycle, sensor, s, rmean_s_5, rstd_s_5, rmean_s_20, rstd_s_20,
    coalesce(delta_s, 0) AS delta_s, true_rul,
    bool_and(s + rmean_s_5 + rstd_s_5 + rmean_s_20 + rstd_s_20 IS NOT NULL)
        OVER (PARTITION BY engine_id, cycle) AS is_complete
FROM {features(TRAIN_READINGS)} JOIN {TRAIN_LABELS} USING ({KEY})
"""

TRUE_REMAINING_LIFE = f"SELECT * FROM {GROUND_TRUTH}"

POINT_IN_TIME_FEATURES = f"""
WITH history AS (
    SELECT id, scored.cycle AS scored_cycle, {SERIES}, stored.cycle,
        ingested_at <= prediction_ts AS is_known,
        row_number() OVER latest AS stored_place, count_if(is_known) OVER latest AS place
    FROM model_predictions AS scored JOIN raw_sensor_readings AS stored USING ({SERIES})
    WHERE stored.cycle <= scored.cycle
    WINDOW latest AS (PARTITION BY id ORDER BY stored.cycle DESC)
    QUALIFY place <= 20
), lateness AS (
    SELECT id, CAST(count_if(NOT is_known AND stored_place <= 20) AS INTEGER) AS late_rows
    FROM history GROUP BY id HAVING bool_or(is_known AND cycle = scored_cycle)
)
SELECT id, sensor, max(s) FILTER (place = 1) AS s,
    avg(s) FILTER (place <= 5) AS rmean_s_5, stddev_pop(s) FILTER (place <= 5) AS rstd_s_5,
    avg(s) AS rmean_s_20, stddev_pop(s) AS rstd_s_20,
    max(s) FILTER (place = 1) - max(s) FILTER (place = 2) AS delta_s, late_rows
FROM history JOIN lateness USING (id) JOIN {unpivot_sensors("raw_sensor_readings")} USING ({KEY})
WHERE is_known GROUP BY id, sensor, late_rows
"""
