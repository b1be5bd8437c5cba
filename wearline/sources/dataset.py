"""Read input tables from a dataset directory, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wearline.schema import LIMITS, OFFSETS, PREDICTIONS, RAW, RUN_LOG, STAGED_FEED
from wearline.session import new_work_dir
from wearline.sources.warehouse import ScratchWarehouse, Warehouse

# Landing tables that hold data awaiting ingestion.
STAGED_ROWS = "staging_readings"
TELEMETRY_LINES = "telemetry_lines"
ARCHIVES = "source_archives"
DATASET_ARCHIVES = "dataset_archives"
OFFSET_FILES = "rul_files"
TASK_ATTEMPTS = "task_attempts"

_ARCHIVE_SCHEMA = (
    "archive_id bigint, archive_name string, received_at timestamp, zip_bytes binary"
)

SCHEMAS = {
    RAW.name: RAW.schema,
    PREDICTIONS.name: PREDICTIONS.schema,
    RUN_LOG.name: RUN_LOG.schema,
    OFFSETS: "engine_id bigint, rul_offset int",
    LIMITS: "sensor string, min_value double, max_value double",
    STAGED_ROWS: STAGED_FEED.schema,
    TELEMETRY_LINES: (
        "file_id bigint, line_no bigint, source_file string, received_at timestamp, "
        "line_text string"
    ),
    ARCHIVES: _ARCHIVE_SCHEMA,
    DATASET_ARCHIVES: _ARCHIVE_SCHEMA,
    OFFSET_FILES: (
        "file_id bigint, source_file string, first_engine_id bigint, received_at timestamp, "
        "file_text string"
    ),
    TASK_ATTEMPTS: (
        "attempt_id bigint, dag_run_id string, run_start_ts timestamp, task_id string, "
        "task_key string, try_number int, task_state string, started_at timestamp, "
        "ended_at timestamp, result_json string"
    ),
}


def _table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(_table_path(data_dir, table))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW.name)


def create_working_copy(
    spark: SparkSession, data_dir: str, *tables: str, scratch: bool = False
) -> Warehouse:
    """Create a warehouse seeded with ``tables``. Writes never modify the source files.

    If ``scratch`` is true, return a :class:`ScratchWarehouse`, which deletes replaced partitions.
    """
    warehouse = (
        ScratchWarehouse(spark) if scratch else Warehouse(spark, new_work_dir(spark))
    )
    for table in tables:
        warehouse.adopt(table, _table_path(data_dir, table), SCHEMAS[table])
    return warehouse
