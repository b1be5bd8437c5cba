"""Queries that extract, parse and load delivered data."""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators.deliveries import delivery_audit, readings_by_dataset
from wearline.operators.loading import duplicate_keys, load_outcomes
from wearline.operators.regimes import standardise_by_regime
from wearline.plans import ingest
from wearline.schema import ARCHIVE_FEED, LANDED_FEED, OFFSETS, RAW, SPLITS, STAGED_FEED
from wearline.sources.archives import MEMBER, member_inventory, unpack_datasets
from wearline.sources.dataset import (
    ARCHIVES,
    DATASET_ARCHIVES,
    OFFSET_FILES,
    STAGED_ROWS,
    TELEMETRY_LINES,
    read_readings,
    read_table,
    create_working_copy,
)
from wearline.sources.staging import read_staging
from wearline.sources.telemetry import malformed_lines, parse_lines


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's members with their sizes and checksums, and report unreadable zips."""
    return member_inventory(read_table(spark, data_dir, ARCHIVES))


def extract_archives_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid telemetry lines from all archives to the staging CSV and read them back."""
    archives = read_table(spark, data_dir, ARCHIVES)
    staging_path = ingest.extract_archives(
        create_working_copy(spark, data_dir), archives
    )
    return read_staging(spark, staging_path, ARCHIVE_FEED.schema)


def parse_telemetry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of landed train and test files into one typed DataFrame."""
    lines = read_table(spark, data_dir, TELEMETRY_LINES).distinct()
    return parse_lines(lines).select(*LANDED_FEED.schema.names)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable landed lines with a failure reason and return the quarantine table."""
    malformed = malformed_lines(read_table(spark, data_dir, TELEMETRY_LINES)).distinct()
    warehouse = create_working_copy(spark, data_dir)
    table = ingest.malformed_table(LANDED_FEED)
    ingest.append_new(warehouse, table, malformed, LANDED_FEED.identity)
    return warehouse.read(table).drop("received_at")


def load_constraint_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that violate the raw table's constraints, one row per violation."""
    staged = read_table(spark, data_dir, STAGED_ROWS)
    rejects = ingest.quarantine_rejects(
        create_working_copy(spark, data_dir), staged, STAGED_FEED
    )
    return rejects.select(
        "row_id", "column_name", "violation", "actual_length", "source_file"
    )


def load_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged rows to CSV, upsert them into the raw table and return that table."""
    warehouse = create_working_copy(spark, data_dir, RAW.name)
    staging_path = ingest.stage(
        warehouse, read_table(spark, data_dir, STAGED_ROWS), STAGED_FEED
    )
    ingest.load_staging(warehouse, staging_path, STAGED_FEED)
    return warehouse.read(RAW.name).drop("ingested_at")


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated, rejected, superseded, inserted, unchanged and updated staged rows per day."""
    return load_outcomes(
        read_table(spark, data_dir, STAGED_ROWS), read_readings(spark, data_dir)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reading keys staged more than once, flagging those with conflicting values."""
    return duplicate_keys(read_table(spark, data_dir, STAGED_ROWS))


def load_rul_offset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed RUL offset files and return the offsets table with source file IDs."""
    warehouse = create_working_copy(spark, data_dir, OFFSETS)
    latest = ingest.load_offsets(warehouse, read_table(spark, data_dir, OFFSET_FILES))
    return warehouse.read(OFFSETS).join(
        latest.select("engine_id", "file_id"), "engine_id", "left"
    )


def load_rul_offset_archives(
    spark: SparkSession, data_dir: str, dataset: str = "fleetA"
) -> DataFrame:
    """Upsert one dataset's zipped RUL offset files and return the offsets table with lineage."""
    warehouse = create_working_copy(spark, data_dir, OFFSETS)
    archives = read_table(spark, data_dir, DATASET_ARCHIVES)
    latest = ingest.load_archived_offsets(warehouse, archives, dataset)
    return warehouse.read(OFFSETS).join(
        latest.select("engine_id", *MEMBER), "engine_id", "left"
    )


def dataset_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrupt data, missing offsets and key collisions per delivery and dataset."""
    return delivery_audit(
        unpack_datasets(read_table(spark, data_dir, DATASET_ARCHIVES))
    )


def operating_regime_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all delivered datasets and standardise their sensors per operating regime."""
    unpacked = unpack_datasets(
        read_table(spark, data_dir, DATASET_ARCHIVES), kinds=SPLITS
    )
    scaled = standardise_by_regime(readings_by_dataset(unpacked))
    return create_working_copy(spark, data_dir).overwrite("scaled_readings", scaled)
