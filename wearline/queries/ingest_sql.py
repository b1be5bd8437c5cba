"""DuckDB SQL equivalents of the queries in :mod:`wearline.queries.ingest`."""

from wearline.queries.common_sql import (
    CHANNELS,
    VALID_LINES,
    IS_REJECTED,
    KEY,
    TOKENIZED_LINES,
    DEDUPLICATED_STAGED_ROWS,
    upsert_readings,
    utc_date,
)

PARSED_LINES = f"SELECT * FROM {VALID_LINES}"

MALFORMED_LINES = f"""
SELECT file_id, line_no, source_file,
    CASE
        WHEN dataset_split IS NULL THEN 'file_name'
        WHEN len(fields) <> 26 THEN 'field_count'
        WHEN first_bad <= 2 THEN 'bad_key'
        WHEN first_bad > 2 THEN 'bad_number'
    END AS reason,
    CAST(len(fields) AS INTEGER) AS field_count,
    CASE WHEN reason IN ('bad_key', 'bad_number') THEN first_bad END AS bad_field,
    line_text
FROM {TOKENIZED_LINES}
WHERE len(fields) > 0 AND reason IS NOT NULL
"""

CONSTRAINT_REJECTS = """
SELECT row_id, 'engine_id' AS column_name, 'not_null' AS violation,
    CAST(NULL AS INTEGER) AS actual_length, source_file
FROM staging_readings WHERE engine_id IS NULL
UNION
SELECT row_id, 'cycle', 'not_null', NULL, source_file FROM staging_readings WHERE cycle IS NULL
UNION
SELECT row_id, 'dataset_split', 'not_null', NULL, source_file
FROM staging_readings WHERE dataset_split IS NULL
UNION
SELECT row_id, 'dataset_split', 'max_length', CAST(length(dataset_split) AS INTEGER), source_file
FROM staging_readings WHERE length(dataset_split) > 10
UNION
SELECT row_id, 'source_file', 'max_length', CAST(length(source_file) AS INTEGER), source_file
FROM staging_readings WHERE length(source_file) > 50
"""

READINGS_AFTER_LOAD = f"SELECT * FROM {upsert_readings(DEDUPLICATED_STAGED_ROWS)}"

LOAD_OUTCOMES = f"""
WITH staged AS (
    SELECT {KEY}, staged_at, [{CHANNELS}] AS new_values, {IS_REJECTED} AS is_rejected,
        row_number() OVER (PARTITION BY row_id) AS copy_no,
        dense_rank() OVER (
            PARTITION BY {KEY}, {IS_REJECTED} ORDER BY staged_at DESC, row_id DESC
        ) AS recency
    FROM staging_readings
), outcomes AS (
    SELECT {utc_date("staged_at")} AS staged_day,
        CASE
            WHEN copy_no > 1 THEN 'repeated'
            WHEN is_rejected THEN 'rejected'
            WHEN recency > 1 THEN 'superseded'
            WHEN old_values IS NULL THEN 'inserted'
            WHEN old_values IS NOT DISTINCT FROM new_values THEN 'unchanged'
            ELSE 'updated'
        END AS outcome
    FROM staged
    LEFT JOIN (SELECT {KEY}, [{CHANNELS}] AS old_values FROM raw_sensor_readings) USING ({KEY})
)
SELECT staged_day, count(*) AS staged_rows,
    count(*) FILTER (outcome = 'repeated') AS repeated_rows,
    count(*) FILTER (outcome = 'rejected') AS rejected_rows,
    count(*) FILTER (outcome = 'superseded') AS superseded_rows,
    count(*) FILTER (outcome = 'inserted') AS inserted_rows,
    count(*) FILTER (outcome = 'unchanged') AS unchanged_rows,
    count(*) FILTER (outcome = 'updated') AS updated_rows
FROM outcomes GROUP BY staged_day
"""

DUPLICATE_KEYS = f"""
SELECT {KEY}, count(*) AS row_count, count(DISTINCT row_id) AS deliveries,
    count(DISTINCT [{CHANNELS}]) AS variants, variants > 1 AS conflicting,
    min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at
FROM staging_readings
WHERE engine_id IS NOT NULL AND cycle IS NOT NULL AND dataset_split IS NOT NULL
GROUP BY {KEY} HAVING count(*) > 1
"""

MERGED_OFFSETS = """
WITH files AS (
    SELECT *, list_filter(
        list_transform(
            string_split(file_text, chr(10)), lambda line: trim(line, ' ' || chr(9) || chr(13))
        ),
        lambda line: line <> ''
    ) AS file_lines
    FROM rul_files
), placed AS (
    SELECT file_id, received_at, unnest(file_lines) AS line,
        first_engine_id + generate_subscripts(file_lines, 1) - 1 AS engine_id
    FROM files
), winners AS (
    SELECT engine_id, TRY_CAST(line AS INTEGER) AS rul_offset, file_id
    FROM placed WHERE regexp_full_match(line, '[0-9]{1,9}')
    QUALIFY row_number() OVER (PARTITION BY engine_id ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT engine_id, rul_offset, NULL FROM rul_offsets ANTI JOIN winners USING (engine_id)
"""
