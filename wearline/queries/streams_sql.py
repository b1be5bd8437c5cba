"""DuckDB SQL batch queries that reproduce the final results of :mod:`wearline.queries.streams`."""

from wearline.queries.common_sql import (
    VALID_PREDICTIONS,
    VALID_LINES,
    IS_OUT_OF_LIMIT,
    KEY,
    SENSORS,
    SERIES,
    SENSOR_FEATURE_COLUMNS,
    DEDUPLICATED_STAGED_ROWS,
    GROUND_TRUTH,
    features,
    labels,
    unpivot_sensors,
    upsert_readings,
    utc_date,
)

READINGS_AFTER_LANDING = f"""
WITH winners AS (
    SELECT * FROM {VALID_LINES} WHERE length(source_file) <= 50
    QUALIFY row_number() OVER (
        PARTITION BY {KEY} ORDER BY received_at DESC, file_id DESC, line_no DESC
    ) = 1
)
SELECT * FROM {upsert_readings("winners")}
"""

MARTS_AFTER_LOAD = f"""
WITH winners AS {DEDUPLICATED_STAGED_ROWS}, merged AS {upsert_readings("winners")}
SELECT {KEY}, s AS s11, rmean_s_5 AS rmean_s11_5, rstd_s_5 AS rstd_s11_5,
    rmean_s_20 AS rmean_s11_20, rstd_s_20 AS rstd_s11_20, delta_s AS delta_s11,
    max_cycle, true_rul, failure_flag
FROM {features("merged", "s11")} JOIN {labels("merged")} USING ({KEY})
"""

HOURLY_FAULT_COUNTS = f"""
WITH faults AS (
    SELECT to_timestamp(floor(epoch_us(staged_at) / 3600e6) * 3600) AS window_start,
        engine_id IS NULL OR cycle IS NULL OR dataset_split IS NULL AS null_key,
        coalesce(dataset_split NOT IN ('train', 'test'), false) AS bad_split,
        bool_or(stored IS NULL) AS null_sensor,
        bool_or(l.sensor IS NOT NULL AND {IS_OUT_OF_LIMIT}) AS out_of_limit
    FROM {unpivot_sensors("staging_readings", SENSORS)} AS v
    LEFT JOIN sensor_limits AS l ON v.sensor = l.sensor
    GROUP BY row_id, staged_at, {KEY}
)
SELECT window_start, count(*) AS row_count,
    count(*) FILTER (null_key) AS null_key_rows,
    count(*) FILTER (bad_split) AS bad_split_rows,
    count(*) FILTER (null_sensor) AS null_sensor_rows,
    count(*) FILTER (out_of_limit) AS out_of_limit_rows,
    count(*) FILTER (NOT (null_key OR bad_split OR null_sensor OR out_of_limit)) AS clean_rows
FROM faults GROUP BY window_start
"""

CURRENT_FEATURES = f"""
SELECT {SERIES}, cycle, count(*) OVER history AS series_rows, sensor, {SENSOR_FEATURE_COLUMNS}
FROM {features()}
WINDOW history AS (PARTITION BY {SERIES}, sensor)
QUALIFY cycle = max(cycle) OVER history
"""

DAILY_ERRORS = f"""
WITH judged AS (
    SELECT model_version, {utc_date("prediction_ts")} AS score_day,
        CASE WHEN dataset_split = 'test' AND isfinite(pred_rul) THEN pred_rul - true_rul END AS miss
    FROM model_predictions LEFT JOIN {GROUND_TRUTH} USING (engine_id, cycle)
)
SELECT model_version, score_day, count(*) AS prediction_count, count(miss) AS pair_count,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM judged GROUP BY model_version, score_day
"""

LOW_RUL_ALERTS = f"""
WITH alerts AS (
    SELECT engine_id, cycle, pred_rul FROM {VALID_PREDICTIONS} WHERE model_version = 'xgb_v1'
    WINDOW history AS (PARTITION BY engine_id ORDER BY cycle)
    QUALIFY pred_rul <= 30 AND lag(pred_rul) OVER history <= 30
        AND lag(pred_rul, 2) OVER history <= 30
)
SELECT engine_id, min(cycle) AS alert_cycle, arg_min(pred_rul, cycle) AS pred_rul
FROM alerts GROUP BY engine_id
"""
