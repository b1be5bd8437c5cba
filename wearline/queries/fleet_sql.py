"""DuckDB SQL equivalents of the queries in :mod:`wearline.queries.fleet`."""

from wearline.queries.common_sql import (
    KEY,
    SERIES,
    SENSOR_FEATURE_COLUMNS,
    TRAIN_LABELS,
    TRAIN_READINGS,
    features,
    unpivot_sensors,
)
from wearline.schema import FEATURE_COLUMNS

LABEL_CORRELATIONS = rf"""
WITH pairs AS (
    SELECT regexp_replace(kind, '(^|_)s(_|$)', '\1' || sensor || '\2') AS feature, x, true_rul
    FROM (SELECT * FROM {features(TRAIN_READINGS)} JOIN {TRAIN_LABELS} USING ({KEY}))
    UNPIVOT (x FOR kind IN ({SENSOR_FEATURE_COLUMNS}))
)
SELECT feature, count(x) AS pair_count,
    CASE WHEN max(x) - min(x) > 1e-10 AND max(true_rul) > min(true_rul) THEN corr(x, true_rul) END
        AS correlation
FROM (SELECT unnest({FEATURE_COLUMNS}) AS feature) LEFT JOIN pairs USING (feature)
GROUP BY feature
"""

FLEET_DEGRADATION_CURVE = f"""
SELECT sensor, true_rul, count(*) AS value_count, avg(s) AS mean_reading,
    stddev_pop(s) AS std_reading, median(s) AS median_reading
FROM {unpivot_sensors(TRAIN_READINGS)} JOIN {TRAIN_LABELS} USING ({KEY})
WHERE s IS NOT NULL GROUP BY sensor, true_rul
"""

DRIFT_SLOPES = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY {SERIES}, sensor ORDER BY cycle DESC) <= 20 AS recent
    FROM {unpivot_sensors("raw_sensor_readings", "s2, s4, s11")}
)
SELECT {SERIES}, sensor, count(s) AS value_count,
    CASE WHEN count(s) > 1 THEN regr_slope(s, cycle) END AS life_slope,
    CASE WHEN count(s) FILTER (recent) > 1 THEN regr_slope(s, cycle) FILTER (recent) END
        AS recent_slope
FROM marked GROUP BY {SERIES}, sensor
"""

WEAR_ONSETS = f"""
WITH histories AS (
    SELECT {SERIES}, max(cycle) AS max_cycle,
        list(s11 ORDER BY cycle) FILTER (isfinite(s11)) AS readings,
        list(cycle ORDER BY cycle) FILTER (isfinite(s11)) AS cycles
    FROM raw_sensor_readings GROUP BY {SERIES} HAVING len(readings) > 20
), steps AS (
    SELECT {SERIES}, max_cycle, list_avg(readings[:20]) AS early_mean,
        list_stddev_pop(readings[:20]) AS early_std,
        unnest(readings[21:]) AS s, unnest(cycles[21:]) AS cycle
    FROM histories
), levels AS (
    SELECT *, sum(s - early_mean - early_std) OVER (PARTITION BY {SERIES} ORDER BY cycle) AS total
    FROM steps
), sums AS (
    SELECT *, total - least(0, min(total) OVER (PARTITION BY {SERIES} ORDER BY cycle)) AS cusum
    FROM levels
)
SELECT {SERIES}, early_mean, early_std,
    min(cycle) FILTER (cusum > 8 * early_std + 0.000001) AS onset_cycle, max(cusum) AS peak_sum,
    max_cycle - onset_cycle AS warning_cycles
FROM sums GROUP BY {SERIES}, early_mean, early_std, max_cycle
"""

SURVIVAL_CURVE = f"""
WITH ends AS (
    SELECT dataset_split, max(cycle) AS cycle FROM raw_sensor_readings
    WHERE dataset_split IN ('train', 'test') GROUP BY {SERIES}
), steps AS (
    SELECT cycle, CAST(sum(count(*)) OVER (ORDER BY cycle DESC) AS BIGINT) AS at_risk,
        count(*) FILTER (dataset_split = 'train') AS failures,
        count(*) FILTER (dataset_split = 'test') AS censored
    FROM ends GROUP BY cycle
)
SELECT *, product(1 - failures / at_risk) OVER (ORDER BY cycle) AS survival FROM steps
"""
