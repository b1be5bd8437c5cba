"""DuckDB SQL equivalents of the queries in :mod:`wearline.queries.storage`."""

from wearline.queries.common_sql import CHANNELS, KEY, LATEST_PREDICTIONS, SERIES

FINITE_PREDICTIONS = "SELECT * FROM model_predictions WHERE isfinite(pred_rul)"

COMPACTED_PREDICTIONS = f"""
SELECT {KEY}, model_version, id, pred_rul, prediction_ts, times_scored FROM {LATEST_PREDICTIONS}
"""

ENGINE_HISTORY = """
SELECT row_number() OVER (ORDER BY cycle) AS row_no, *
FROM raw_sensor_readings
WHERE engine_id = 1 AND dataset_split = 'train' AND cycle BETWEEN 100 AND 250
"""

LATEST_READINGS = f"""
SELECT {SERIES}, cycle, count(*) OVER series AS series_rows, {CHANNELS}, ingested_at
FROM raw_sensor_readings
WINDOW series AS (PARTITION BY {SERIES})
QUALIFY cycle = max(cycle) OVER series
"""

# Omits the file count, which depends on the cluster.
LAYOUT_SLICES = """
SELECT table_name, slice_value, count(*) AS row_count, count(DISTINCT engine_id) AS engines,
    min(engine_id) AS min_engine_id, max(engine_id) AS max_engine_id,
    CAST(0 AS BIGINT) AS overlapping_files
FROM (
    SELECT 'raw_sensor_readings' AS table_name, dataset_split AS slice_value, engine_id
    FROM raw_sensor_readings
    UNION ALL
    SELECT 'model_predictions', model_version, engine_id FROM model_predictions
)
GROUP BY table_name, slice_value
"""
