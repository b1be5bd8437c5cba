"""Partitioning and file layout of warehouse tables.

A table is partitioned by model version and split, and by engine and cycle ranges, so that even a
single very long series spans many partitions. Each file is sorted by engine and cycle. Range
numbers wrap around, which bounds the partition count regardless of fleet size.
"""

import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearline.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    WIDE_ROW_SETTINGS,
    get_cycles_per_partition,
    get_engines_per_partition,
    session_settings,
)
from wearline.sources.folders import Folder

_ENGINE_RANGES = 4096
_CYCLE_RANGES = 4096
_VALUES_PER_FILE = 64_000_000
# Spark's partition value for both null and the empty string. Partition columns are never null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Rolling features have high cardinality and are not filtered on, so dictionary encoding and
# column statistics are disabled for them.
_ROLLING_PREFIXES = ("rmean_", "rstd_")
_PARQUET_COLUMN_OPTIONS = (
    "parquet.enable.dictionary",
    "parquet.column.statistics.enabled",
)
# Pages are compressed independently, so larger pages capture more of the few repeated values.
_ROLLING_PAGE_ROWS = 60_000


def get_partition_expressions(
    spark: SparkSession, columns: Sequence[str]
) -> dict[str, str]:
    """Map partition columns, outermost first, to the SQL that derives them from ``columns``."""
    engine_range_sql = (
        f"pmod(engine_id DIV {get_engines_per_partition(spark)}, {_ENGINE_RANGES})"
    )
    cycle_range_sql = (
        f"pmod(cycle DIV {get_cycles_per_partition(spark)}, {_CYCLE_RANGES})"
    )
    expressions = {
        "model_version": "model_version",
        "dataset_split": "dataset_split",
        "engine_id_range": engine_range_sql,
        "cycle_range": cycle_range_sql,
    }
    return {
        name: sql for name, sql in expressions.items() if source_column(name) in columns
    }


def source_column(partition_column: str) -> str:
    return partition_column.removesuffix("_range")


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse the partition values from a Hive-style ``name=value`` path."""
    segments = (segment.partition("=") for segment in path.split("/"))
    return {
        name: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, _, value in segments
    }


def write_partitions(
    data_dir: Folder, df: DataFrame, layout: Mapping[str, str], clustered: bool = False
) -> list[str]:
    """Write ``df`` to a new folder under ``data_dir`` and return the relative partition paths.

    Set ``clustered`` to skip the shuffle when each partition's rows are already in a few tasks.
    """
    folders = [f"write_id=w{uuid.uuid4().hex}"]
    rolling_columns = [
        name for name in df.columns if name.startswith(_ROLLING_PREFIXES)
    ]
    options = {
        f"{option}#{name}": "false"
        for option in _PARQUET_COLUMN_OPTIONS
        for name in rolling_columns
    }
    if rolling_columns:
        options["parquet.page.row.count.limit"] = _ROLLING_PAGE_ROWS
    options["compression"] = "zstd"
    options["maxRecordsPerFile"] = _VALUES_PER_FILE // len(df.columns)
    if layout:
        sort_columns = [name for name in ("engine_id", "cycle") if name in df.columns]
        with_partition_columns = df.withColumns(
            {name: F.expr(sql) for name, sql in layout.items()}
        )
        clustered_df = (
            with_partition_columns
            if clustered
            else with_partition_columns.hint("rebalance", *layout)
        )
        df = clustered_df.sortWithinPartitions(*layout, *sort_columns)
    with session_settings(
        df.sparkSession, SHUFFLE_CLEANUP_SETTINGS | WIDE_ROW_SETTINGS
    ):
        df.write.options(**options).partitionBy(*layout).parquet(
            (data_dir / folders[0]).path
        )
    for _ in layout:
        folders = [
            f"{folder}/{name}"
            for folder in folders
            for name in (data_dir / folder).names()
        ]
    return folders


def read_partitions(
    data_dir: Folder,
    folders: Sequence[str],
    schema: StructType,
    layout: Mapping[str, str],
) -> DataFrame:
    """Read the given partition folders under ``data_dir``, selecting the columns of ``schema``."""
    reader = data_dir.spark.read.schema(schema)
    if not folders:
        return reader.parquet()
    df = reader.option("basePath", data_dir.path).parquet(
        *((data_dir / f).path for f in folders)
    )
    null_to_empty_exprs = {
        name: f"if({name} IS NULL, '', {name}) AS {name}" for name in layout
    }
    return df.selectExpr(
        *(null_to_empty_exprs.get(name, f"`{name}`") for name in schema.names)
    )
