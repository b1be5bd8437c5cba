"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour clear correctness over performance and share no logic with the Spark
implementation.
"""

from wearline import schema

KEY = ", ".join(schema.READING_KEY)
SERIES = ", ".join(schema.SERIES_KEY)
CHANNELS = ", ".join(schema.CHANNELS)
SENSORS = ", ".join(schema.SENSORS)
INFORMATIVE_SENSORS = ", ".join(schema.INFORMATIVE_SENSORS)
SENSOR_FEATURE_COLUMNS = "s, rmean_s_5, rstd_s_5, rmean_s_20, rstd_s_20, delta_s"


def utc_date(column: str) -> str:
    return f"CAST(make_timestamp(epoch_us({column})) AS DATE)"


def unpivot_sensors(table: str, sensors: str = INFORMATIVE_SENSORS) -> str:
    """Return SQL that unpivots to ``sensor`` (name), ``stored`` (value) and ``s`` (if finite)."""
    return f"""(
        SELECT *, CASE WHEN isfinite(stored) THEN stored END AS s
        FROM {table} UNPIVOT INCLUDE NULLS (stored FOR sensor IN ({sensors}))
    )"""


def features(
    table: str = "raw_sensor_readings", sensors: str = INFORMATIVE_SENSORS
) -> str:
    """Return SQL for one row per reading and sensor, with its six features."""
    return f"""(
        SELECT *,
            avg(s) OVER (series ROWS 4 PRECEDING) AS rmean_s_5,
            stddev_pop(s) OVER (series ROWS 4 PRECEDING) AS rstd_s_5,
            avg(s) OVER (series ROWS 19 PRECEDING) AS rmean_s_20,
            stddev_pop(s) OVER (series ROWS 19 PRECEDING) AS rstd_s_20,
            s - lag(s) OVER series AS delta_s
        FROM {unpivot_sensors(table, sensors)}
        WINDOW series AS (PARTITION BY {SERIES}, sensor ORDER BY cycle)
    )"""


def labels(table: str = "raw_sensor_readings") -> str:
    return f"""(
        SELECT {KEY},
            max(cycle) OVER (PARTITION BY {SERIES}) AS max_cycle,
            CAST(least(125, max_cycle - cycle) AS INTEGER) AS true_rul,
            CAST(cycle = max_cycle AS INTEGER) AS failure_flag
        FROM {table}
    )"""


def upsert_readings(updates: str) -> str:
    """Return SQL for the raw table after upserting ``updates``, excluding ingestion timestamps."""
    return f"""(
        SELECT {KEY}, {CHANNELS}, source_file FROM {updates}
        UNION ALL
        SELECT {KEY}, {CHANNELS}, source_file
        FROM raw_sensor_readings ANTI JOIN {updates} USING ({KEY})
    )"""


def json_field(document: str, name: str, sql_type: str) -> str:
    """Return SQL that extracts a top-level JSON field, or null if its type does not match."""
    json_types = {
        "BOOLEAN": "'BOOLEAN'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "JSON[]": "'ARRAY'",
    }[sql_type]
    value = f"json_extract(TRY_CAST({document} AS JSON), '$.{name}')"
    return f"if(json_type({value}) IN ({json_types}), TRY_CAST({value} AS {sql_type}), NULL)"


TRAIN_READINGS = "(SELECT * FROM raw_sensor_readings WHERE dataset_split = 'train')"
TEST_READINGS = "(SELECT * FROM raw_sensor_readings WHERE dataset_split = 'test')"
TRAIN_LABELS = labels(TRAIN_READINGS)

IS_REJECTED = """(
    engine_id IS NULL OR cycle IS NULL OR dataset_split IS NULL
    OR length(dataset_split) > 10 OR coalesce(length(source_file), 0) > 50
)"""

DEDUPLICATED_STAGED_ROWS = f"""(
    SELECT * FROM staging_readings WHERE NOT {IS_REJECTED}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY staged_at DESC, row_id DESC) = 1
)"""

IS_OUT_OF_LIMIT = (
    "(NOT isfinite(stored) OR stored < min_value OR stored > max_value) IS TRUE"
)

# Distinct telemetry lines with their file's split, their fields and the first invalid field's index.
TOKENIZED_LINES = r"""(
    SELECT *,
        nullif(regexp_extract(source_file, '(?s)^(train|test)_.*\.txt$', 1), '') AS dataset_split,
        regexp_extract_all(line_text, '[^ \t\r]+') AS fields,
        list_position(list_transform(fields, lambda field, place: CASE
            WHEN place <= 2 THEN regexp_full_match(field, '[0-9]{1,18}')
            WHEN regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN coalesce(isfinite(TRY_CAST(field AS DOUBLE)), false)
            ELSE field = 'NaN'
        END), false) AS first_bad
    FROM (SELECT DISTINCT * FROM telemetry_lines)
)"""

_PARSED_CHANNELS = ", ".join(
    f"TRY_CAST(nullif(fields[{index}], 'NaN') AS DOUBLE) AS {channel}"
    for index, channel in enumerate(schema.CHANNELS, start=3)
)

VALID_LINES = f"""(
    SELECT file_id, line_no,
        TRY_CAST(fields[1] AS BIGINT) AS engine_id, TRY_CAST(fields[2] AS BIGINT) AS cycle,
        dataset_split, {_PARSED_CHANNELS}, source_file, received_at
    FROM {TOKENIZED_LINES}
    WHERE dataset_split IS NOT NULL AND len(fields) = 26 AND first_bad IS NULL
)"""

GROUND_TRUTH = f"""(
    SELECT engine_id, cycle, max_cycle, rul_offset,
        max_cycle - cycle + rul_offset AS uncapped_rul,
        CAST(CASE WHEN rul_offset IS NOT NULL THEN least(125, uncapped_rul) END AS INTEGER)
            AS true_rul
    FROM {labels(TEST_READINGS)} LEFT JOIN rul_offsets USING (engine_id)
)"""

LATEST_PREDICTIONS = f"""(
    SELECT *, count(*) OVER grain AS times_scored
    FROM model_predictions
    WINDOW grain AS (PARTITION BY {KEY}, model_version)
    QUALIFY row_number() OVER (grain ORDER BY prediction_ts DESC, id DESC) = 1
)"""

VALID_PREDICTIONS = f"""(
    SELECT * FROM {LATEST_PREDICTIONS} WHERE dataset_split = 'test' AND isfinite(pred_rul)
)"""

PREDICTION_TRUTH_PAIRS = f"""(
    SELECT engine_id, cycle, model_version, pred_rul, true_rul, uncapped_rul,
        pred_rul - true_rul AS miss
    FROM {VALID_PREDICTIONS} JOIN {GROUND_TRUTH} USING (engine_id, cycle)
    WHERE true_rul IS NOT NULL
)"""
