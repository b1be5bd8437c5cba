"""DuckDB SQL equivalents of the baseline queries in :mod:`wearline.queries.modelling`."""

from wearline.queries.common_sql import KEY, TEST_READINGS, TRAIN_LABELS, GROUND_TRUTH

BASELINE_TABLE = f"""
SELECT cycle, count(*) AS engines, avg(true_rul) AS pred_rul,
    (SELECT avg(true_rul) FROM {TRAIN_LABELS}) AS fallback_rul
FROM {TRAIN_LABELS} GROUP BY cycle
"""

BASELINE_SCORES = f"""
SELECT {KEY}, 'baseline_mean' AS model_version,
    coalesce(fitted.pred_rul, (SELECT avg(true_rul) FROM {TRAIN_LABELS})) AS pred_rul
FROM {TEST_READINGS} LEFT JOIN ({BASELINE_TABLE}) AS fitted USING (cycle)
"""

# The training job's comparison metrics that do not depend on the GBT model.
BASELINE_ERRORS = f"""
SELECT (SELECT count(*) FROM {TRAIN_LABELS}) AS train_rows, count(true_rul) AS test_rows,
    avg(abs(pred_rul - true_rul)) AS baseline_mae,
    sqrt(avg(pow(pred_rul - true_rul, 2))) AS baseline_rmse
FROM ({BASELINE_SCORES}) JOIN {GROUND_TRUTH} USING (engine_id, cycle)
"""

PREDICTIONS_AFTER_BASELINE = f"""
WITH scores AS (SELECT * FROM ({BASELINE_SCORES}) WHERE pred_rul IS NOT NULL)
SELECT {KEY}, model_version, pred_rul, id AS kept_id
FROM model_predictions ANTI JOIN scores USING ({KEY}, model_version)
UNION ALL
SELECT *, NULL FROM scores
"""

LEAVE_ONE_OUT_ERRORS = f"""
WITH predicted AS (
    SELECT *,
        avg(true_rul) OVER (
            PARTITION BY cycle
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS of_peers,
        (sum(true_rul) OVER () - sum(true_rul) OVER own)
            / nullif(count(*) OVER () - count(*) OVER own, 0) AS of_others,
        coalesce(of_peers, of_others) - true_rul AS miss
    FROM {TRAIN_LABELS} WINDOW own AS (PARTITION BY engine_id)
)
SELECT engine_id, count(*) AS reading_count, count(*) - count(of_peers) AS fallback_rows,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM predicted GROUP BY engine_id
"""
