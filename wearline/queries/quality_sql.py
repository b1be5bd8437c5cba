"""DuckDB SQL equivalents of the queries in :mod:`wearline.queries.quality`."""

from wearline.queries.common_sql import (
    IS_OUT_OF_LIMIT,
    KEY,
    SENSORS,
    SERIES,
    TRAIN_READINGS,
    unpivot_sensors,
    utc_date,
)
from wearline.schema import INFORMATIVE_SENSORS

_SENSOR_VALUES = unpivot_sensors("raw_sensor_readings", SENSORS)
_SENSOR_NAMES = "(SELECT 's' || number AS sensor FROM range(1, 22) AS numbers(number))"

RAW_SUITE = f"""
WITH observations AS (
    SELECT 'row_count' AS check_name, '*' AS column_name, count(*) AS observed FROM {TRAIN_READINGS}
    UNION ALL
    SELECT 'not_null', sensor, count(cycle) - count(stored)
    FROM {_SENSOR_NAMES} LEFT JOIN {_SENSOR_VALUES} USING (sensor) GROUP BY sensor
    UNION ALL
    SELECT 'between', sensor, count(*) FILTER ({IS_OUT_OF_LIMIT})
    FROM {_SENSOR_NAMES} JOIN sensor_limits USING (sensor) LEFT JOIN {_SENSOR_VALUES} USING (sensor)
    GROUP BY sensor
    UNION ALL
    SELECT 'unique', 'engine_id,cycle', count(*)
    FROM (SELECT 1 FROM {TRAIN_READINGS} GROUP BY engine_id, cycle HAVING count(*) > 1)
    UNION ALL
    SELECT 'min', 'engine_id', min(engine_id) FROM raw_sensor_readings
    UNION ALL
    SELECT 'min', 'cycle', min(cycle) FROM raw_sensor_readings
), outcomes AS (
    SELECT *, CASE check_name
        WHEN 'row_count' THEN observed BETWEEN 20000 AND 25000
        WHEN 'min' THEN coalesce(observed >= 1, false)
        ELSE observed = 0
    END AS success
    FROM observations
)
SELECT *, count(*) FILTER (NOT success) OVER () AS suite_failed,
    bool_and(success) OVER () AS suite_success, avg(CAST(success AS DOUBLE)) OVER () AS pass_rate
FROM outcomes
"""

INVALID_VALUES = f"""
SELECT {KEY}, v.sensor,
    CASE
        WHEN stored IS NULL THEN 'missing'
        WHEN l.sensor IS NULL THEN NULL
        WHEN NOT isfinite(stored) THEN 'not_finite'
        WHEN stored < min_value THEN 'below'
        WHEN stored > max_value THEN 'above'
    END AS problem,
    CASE WHEN problem IN ('below', 'above') THEN stored END AS reading,
    CASE problem WHEN 'below' THEN min_value WHEN 'above' THEN max_value END AS broken_limit,
    source_file
FROM {_SENSOR_VALUES} AS v LEFT JOIN sensor_limits AS l ON v.sensor = l.sensor
WHERE problem IS NOT NULL
"""

INGEST_SUMMARY = """
SELECT dataset_split, count(*) AS row_count, count(DISTINCT engine_id) AS engines,
    count(DISTINCT source_file) AS source_files, count(*) - count(source_file) AS rows_without_file,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_sensor_readings GROUP BY dataset_split
"""

CYCLE_GAPS = f"""
WITH gaps AS (
    SELECT {SERIES}, lag(cycle) OVER (PARTITION BY {SERIES} ORDER BY cycle) + 1 AS gap_start,
        cycle - 1 AS gap_end
    FROM raw_sensor_readings QUALIFY gap_end >= gap_start
)
SELECT *, gap_end - gap_start + 1 AS missing_cycles, (
    SELECT count(DISTINCT s.cycle) FROM staging_readings AS s
    WHERE s.engine_id = gaps.engine_id AND s.dataset_split = gaps.dataset_split
        AND s.cycle BETWEEN gap_start AND gap_end
) AS staged_cycles
FROM gaps
"""

STUCK_SENSOR_RUNS = f"""
WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY {SERIES}, sensor ORDER BY cycle)
        - row_number() OVER (PARTITION BY {SERIES}, sensor, s ORDER BY cycle) AS island
    FROM {unpivot_sensors("raw_sensor_readings")}
)
SELECT {SERIES}, sensor, min(cycle) AS first_cycle, max(cycle) AS last_cycle,
    count(*) AS run_rows, s AS reading
FROM islands WHERE s IS NOT NULL
GROUP BY {SERIES}, sensor, s, island HAVING count(*) >= 10
"""

LATE_ARRIVALS = f"""
WITH delays AS (
    SELECT *, (epoch_us(ingested_at) - min(epoch_us(ingested_at)) OVER (
        PARTITION BY {SERIES} ORDER BY cycle ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )) / 3600e6 AS delay
    FROM raw_sensor_readings
)
SELECT {utc_date("ingested_at")} AS load_day, count(*) AS loaded_rows,
    count(*) FILTER (delay > 0) AS late_rows,
    count(DISTINCT ({SERIES})) FILTER (delay > 0) AS late_series,
    avg(delay) FILTER (delay > 0) AS mean_delay_hours,
    max(delay) FILTER (delay > 0) AS max_delay_hours
FROM delays GROUP BY load_day
"""

SENSOR_VARIANCES = f"""
SELECT sensor, count(s) AS value_count, min(s) AS min_reading, max(s) AS max_reading,
    CASE WHEN min(s) = max(s) THEN 0 ELSE var_pop(s) END AS variance,
    coalesce(var_pop(s) > 0.0001, false) AS informative
FROM {_SENSOR_NAMES} LEFT JOIN {unpivot_sensors(TRAIN_READINGS, SENSORS)} USING (sensor)
GROUP BY sensor
"""

SPLIT_DRIFT = f"""
WITH sides AS (
    SELECT sensor, s, CASE WHEN dataset_split = 'train' THEN s END AS train,
        CASE WHEN dataset_split = 'test' THEN s END AS test
    FROM {unpivot_sensors("raw_sensor_readings")}
), shares AS (
    SELECT *,
        count(train) OVER (by_sensor ORDER BY s) / nullif(count(train) OVER by_sensor, 0)
        - count(test) OVER (by_sensor ORDER BY s) / nullif(count(test) OVER by_sensor, 0) AS gap
    FROM sides WINDOW by_sensor AS (PARTITION BY sensor)
)
SELECT sensor, count(train) AS train_values, count(test) AS test_values,
    avg(train) AS train_mean, avg(test) AS test_mean, max(abs(gap)) AS ks_distance
FROM (SELECT unnest({INFORMATIVE_SENSORS}) AS sensor) LEFT JOIN shares USING (sensor)
GROUP BY sensor
"""

# The exact counts that approx_active_engines estimates.
ACTIVE_ENGINES = f"""
WITH seen AS (
    SELECT {utc_date("ingested_at")} AS seen_day, ({SERIES}) AS engine, count(*) AS readings
    FROM raw_sensor_readings GROUP BY ALL
), days AS (
    SELECT seen_day AS load_day, CAST(sum(readings) AS BIGINT) AS loaded_rows FROM seen GROUP BY ALL
)
SELECT load_day, loaded_rows,
    count(DISTINCT engine) FILTER (seen_day = load_day) AS engines_day,
    count(DISTINCT engine) FILTER (seen_day >= load_day - 6) AS engines_week,
    count(DISTINCT engine) AS engines_to_date
FROM days JOIN seen ON seen_day <= load_day GROUP BY load_day, loaded_rows
"""
