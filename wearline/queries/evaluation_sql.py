"""DuckDB SQL equivalents of the queries in :mod:`wearline.queries.evaluation`."""

from wearline.queries.common_sql import (
    VALID_PREDICTIONS,
    PREDICTION_TRUTH_PAIRS,
    TEST_READINGS,
    GROUND_TRUTH,
)

ERRORS_BY_VERSION = f"""
SELECT model_version, count(*) AS pair_count, count(DISTINCT engine_id) AS engines,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
FROM {PREDICTION_TRUTH_PAIRS} GROUP BY model_version
"""

ERRORS_BY_BAND = f"""
SELECT model_version, CAST(floor(true_rul / 25) * 25 AS INTEGER) AS band_start,
    count(*) AS pair_count, avg(abs(miss)) AS mae, avg(miss) AS bias,
    avg(CAST(pred_rul > true_rul AS DOUBLE)) AS overestimate_share
FROM {PREDICTION_TRUTH_PAIRS} GROUP BY model_version, band_start
"""

ERRORS_AGAINST_BASELINE = f"""
WITH pairs AS {PREDICTION_TRUTH_PAIRS}
SELECT m.model_version, count(*) AS shared_rows,
    avg(abs(m.miss)) AS model_mae, avg(abs(b.miss)) AS baseline_mae,
    sqrt(avg(m.miss * m.miss)) AS model_rmse, sqrt(avg(b.miss * b.miss)) AS baseline_rmse,
    model_mae - baseline_mae AS mae_delta, model_rmse - baseline_rmse AS rmse_delta,
    -100 * mae_delta / nullif(baseline_mae, 0) AS mae_improvement_pct,
    coalesce(mae_improvement_pct >= 20, false) AS meets_target
FROM pairs AS m JOIN pairs AS b USING (engine_id, cycle)
WHERE b.model_version = 'baseline_mean' AND m.model_version <> 'baseline_mean'
GROUP BY m.model_version
"""

LAST_CYCLE_ERRORS = f"""
SELECT model_version, count(*) AS engines,
    avg(abs(pred_rul - true_rul)) AS mae, sqrt(avg(pow(pred_rul - true_rul, 2))) AS rmse,
    avg(abs(pred_rul - rul_offset)) AS uncapped_mae,
    sqrt(avg(pow(pred_rul - rul_offset, 2))) AS uncapped_rmse,
    count(*) FILTER (pred_rul > rul_offset) AS overestimates
FROM {VALID_PREDICTIONS} JOIN {GROUND_TRUTH} USING (engine_id, cycle)
WHERE cycle = max_cycle AND rul_offset IS NOT NULL GROUP BY model_version
"""

ASYMMETRIC_SCORES = f"""
WITH penalties AS (
    SELECT model_version, pred_rul > true_rul AS is_late,
        exp(abs(pred_rul - true_rul) / CASE WHEN is_late THEN 10 ELSE 13 END) - 1 AS penalty
    FROM {VALID_PREDICTIONS} JOIN {GROUND_TRUTH} USING (engine_id, cycle)
    WHERE cycle = max_cycle AND rul_offset IS NOT NULL
)
SELECT model_version, count(*) AS engines, count(*) FILTER (is_late) AS late_engines,
    sum(penalty) AS score, coalesce(sum(penalty) FILTER (is_late), 0) AS late_score,
    avg(penalty) AS score_per_engine
FROM penalties GROUP BY model_version
"""

PROGNOSTIC_HORIZONS = f"""
WITH judged AS (
    SELECT *, min(true_rul) OVER own < 125 AS assessable,
        assessable AND max(abs(miss)) OVER (own ORDER BY cycle DESC) <= 15 AS is_settled
    FROM {PREDICTION_TRUTH_PAIRS} WINDOW own AS (PARTITION BY model_version, engine_id)
)
SELECT model_version, engine_id, assessable, count(*) AS pair_count,
    count(*) FILTER (is_settled) AS settled_pairs, min(cycle) FILTER (is_settled) AS settled_cycle,
    max(uncapped_rul) FILTER (is_settled) AS horizon_rul
FROM judged GROUP BY ALL
"""

PREDICTION_COVERAGE = f"""
WITH readings AS {TEST_READINGS}, matched AS (
    SELECT model_version, engine_id, prediction_ts, ingested_at,
        count(ingested_at) OVER (PARTITION BY model_version, engine_id) = (
            SELECT count(*) FROM readings AS own WHERE own.engine_id = counted.engine_id
        ) AS is_complete
    FROM {VALID_PREDICTIONS} AS counted LEFT JOIN readings USING (engine_id, cycle)
)
SELECT model_version, count(ingested_at) AS scored_rows,
    (SELECT count(*) FROM readings) - count(ingested_at) AS unscored_rows,
    count(*) FILTER (ingested_at > prediction_ts) AS stale_rows,
    count(prediction_ts) - count(ingested_at) AS orphan_rows,
    count(DISTINCT engine_id) FILTER (is_complete AND ingested_at IS NOT NULL) AS complete_engines
FROM (SELECT DISTINCT model_version FROM model_predictions) LEFT JOIN matched USING (model_version)
GROUP BY model_version
"""

WATCHLIST = f"""
WITH latest AS (
    SELECT engine_id, cycle AS scored_cycle, max_cycle AS last_cycle, pred_rul
    FROM {VALID_PREDICTIONS} JOIN {GROUND_TRUTH} USING (engine_id, cycle)
    WHERE model_version = 'xgb_v1'
    QUALIFY cycle = max(cycle) OVER (PARTITION BY engine_id)
)
SELECT CAST(row_number() OVER (ORDER BY pred_rul, engine_id) AS INTEGER) AS urgency, *
FROM latest QUALIFY urgency <= 25
"""
