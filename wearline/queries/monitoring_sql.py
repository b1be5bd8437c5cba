"""DuckDB SQL equivalents of the queries in :mod:`wearline.queries.monitoring`."""

from wearline.queries.common_sql import (
    KEY,
    PREDICTION_TRUTH_PAIRS,
    features,
    json_field,
)

_GBT_METRICS = f"""list_filter(
    {json_field("trained", "metrics", "JSON[]")},
    lambda entry: json_extract_string(entry, '$.model') = 'xgb_v1'
)[1]"""

SUCCESS_ENTRIES = f"""
WITH counted AS (
    SELECT * FROM task_attempts WHERE task_state = 'success' AND dag_run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dag_run_id, task_id ORDER BY attempt_id DESC) = 1
), runs AS (
    SELECT dag_run_id,
        max(run_start_ts) FILTER (task_id = 'score_latest') AS start_ts,
        max(ended_at) FILTER (task_id = 'score_latest') AS end_ts,
        max(result_json) FILTER (task_id = 'load_raw') AS loaded,
        max(result_json) FILTER (task_id = 'validate') AS validated,
        max(result_json) FILTER (task_id = 'train_model') AS trained,
        max(epoch_us(ended_at) - epoch_us(started_at)) FILTER (task_id = 'transform') AS micros
    FROM counted GROUP BY dag_run_id HAVING bool_or(task_id = 'score_latest')
)
SELECT dag_run_id, start_ts, end_ts,
    {json_field("loaded", "rows_ingested", "BIGINT")} AS rows_ingested,
    coalesce({json_field("validated", "failed", "BIGINT")}, 0) AS rows_failed_validation,
    coalesce(sign(micros) * ((abs(micros) + 5000) // 10000) / 100, 0) AS transform_runtime_s,
    {json_field(_GBT_METRICS, "mae", "DOUBLE")} AS model_mae,
    'success' AS status,
    {json_field("trained", "mae_improvement_pct", "DOUBLE")} AS mae_improvement_pct,
    {json_field("validated", "success", "BOOLEAN")} AS validation_passed
FROM runs
"""

FAILURE_ENTRIES = """
SELECT DISTINCT attempt_id, coalesce(attempt.dag_run_id, 'unknown') AS dag_run_id,
    CASE WHEN attempt.dag_run_id IS NOT NULL THEN run_start_ts END AS start_ts, ended_at AS end_ts,
    CAST(NULL AS BIGINT) AS rows_ingested, CAST(NULL AS BIGINT) AS rows_failed_validation,
    CAST(NULL AS DOUBLE) AS transform_runtime_s, CAST(NULL AS DOUBLE) AS model_mae,
    'failed' AS status, 'Task failed: ' || coalesce(task_key, '') AS notes
FROM task_attempts AS attempt WHERE task_state = 'failed'
"""

TASK_RELIABILITY = """
WITH tries AS (
    SELECT DISTINCT *,
        CASE WHEN task_state = 'success' THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END
            AS duration
    FROM task_attempts
)
SELECT task_id, count(*) AS attempts,
    count(*) FILTER (task_state = 'success') AS successes,
    count(*) FILTER (task_state = 'up_for_retry') AS retries,
    count(*) FILTER (task_state = 'failed') AS failures,
    count(*) FILTER (task_state = 'success' AND try_number > 1) AS recovered,
    avg(duration) AS mean_seconds,
    list(duration ORDER BY duration NULLS LAST)[(95 * count(duration) + 99) // 100] AS p95_seconds
FROM tries GROUP BY task_id
"""

RUN_HEALTH = f"""
SELECT run_id AS last_run_id, end_ts AS last_end_ts, status AS last_status,
    rows_ingested AS last_rows_ingested, count(*) OVER () AS logged_runs,
    count(passed) OVER () AS validated_runs,
    avg(CAST(passed AS DOUBLE)) OVER () AS validation_pass_rate
FROM (SELECT *, {json_field("notes", "validation_passed", "BOOLEAN")} AS passed FROM run_log)
ORDER BY end_ts DESC NULLS LAST, run_id DESC LIMIT 1
"""

PREDICTION_VS_TRUTH = f"""
SELECT * EXCLUDE (uncapped_rul, miss), abs(miss) AS abs_error FROM {PREDICTION_TRUTH_PAIRS}
"""

MAE_HISTORY = f"""
SELECT run_id, row_number() OVER (ORDER BY run_id) AS run_no, end_ts, model_mae,
    {json_field("notes", "mae_improvement_pct", "DOUBLE")} AS mae_improvement_pct
FROM run_log WHERE isfinite(model_mae)
"""

SENSOR_TRENDS = f"""
SELECT {KEY},
    max(rmean_s_20) FILTER (sensor = 's2') AS rmean_s2_20,
    max(rmean_s_20) FILTER (sensor = 's4') AS rmean_s4_20,
    max(rmean_s_20) FILTER (sensor = 's11') AS rmean_s11_20
FROM {features(sensors="s2, s4, s11")} GROUP BY {KEY}
"""

TRANSFORM_RUNTIMES = """
SELECT run_id, start_ts, transform_runtime_s, transform_runtime_s < 30 AS within_target,
    (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS run_seconds
FROM run_log WHERE isfinite(transform_runtime_s)
"""

DASHBOARD_HEADLINES = f"""
SELECT 'kpi_run_health' AS panel, count(*) AS row_count, avg(validation_pass_rate) AS headline
FROM ({RUN_HEALTH})
UNION ALL SELECT 'kpi_prediction_vs_truth', count(*), avg(abs_error) FROM ({PREDICTION_VS_TRUTH})
UNION ALL SELECT 'kpi_mae_history', count(*), avg(model_mae) FROM ({MAE_HISTORY})
UNION ALL SELECT 'kpi_degradation_trend', count(*), avg(rmean_s11_20) FROM ({SENSOR_TRENDS})
UNION ALL
SELECT 'kpi_transform_runtime', count(*), avg(transform_runtime_s) FROM ({TRANSFORM_RUNTIMES})
"""
