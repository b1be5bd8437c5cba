"""A clustered file layout that speeds up lookups through partition pruning and data skipping.

Each value of one column (a *slice*) gets its own partition, whose files hold disjoint, sorted
ranges of ``(engine_id, cycle)``. A lookup reads one partition and uses Parquet statistics to skip
non-matching data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PARTITION_COLUMN = "slice"
_SORT_COLUMNS = ["engine_id", "cycle"]


def _encode_folder_name(value: Column) -> Column:
    """Build a readable folder name, safe for empty strings and case-insensitive file systems."""
    readable_prefix = F.regexp_replace(F.substring(value, 1, 40), "[^A-Za-z0-9]", "_")
    return F.concat(readable_prefix, F.lit("-"), F.hex(F.xxhash64(value)))


@dataclass(frozen=True)
class ClusteredTable:
    """A Parquet table at ``path``, partitioned by the string column ``slice_by``."""

    spark: SparkSession
    path: str
    schema: StructType
    slice_by: str

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, slice_by: str, tie_breakers: Sequence[str] = ()
    ) -> "ClusteredTable":
        """Write ``rows`` to a new folder. ``tie_breakers`` let a hot key span multiple files."""
        (
            rows.repartitionByRange(slice_by, *_SORT_COLUMNS, *tie_breakers)
            .withColumn(_PARTITION_COLUMN, _encode_folder_name(F.col(slice_by)))
            .sortWithinPartitions(_PARTITION_COLUMN, *_SORT_COLUMNS)
            .write.partitionBy(_PARTITION_COLUMN)
            .parquet(path)
        )
        return cls(rows.sparkSession, path, rows.schema, slice_by)

    def _scan(self) -> DataFrame:
        schema = StructType(list(self.schema.fields)).add(_PARTITION_COLUMN, "string")
        return self.spark.read.schema(schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self._scan().drop(_PARTITION_COLUMN)

    def read_slice(self, value: str) -> DataFrame:
        """Read the rows where ``slice_by`` equals ``value``, pruning all other partitions."""
        partition_filter = F.col(_PARTITION_COLUMN) == _encode_folder_name(F.lit(value))
        return (
            self._scan()
            .filter(partition_filter & (F.col(self.slice_by) == value))
            .drop(_PARTITION_COLUMN)
        )

    def describe(self) -> DataFrame:
        """Count the rows, engines and files per slice, and files that overlap an earlier one."""
        cycle_ranges = (
            self._scan()
            .groupBy(
                F.col(self.slice_by).alias("slice_value"),
                "_metadata.file_path",
                "engine_id",
            )
            .agg(
                F.count("*").alias("rows"),
                F.min("cycle").alias("low"),
                F.max("cycle").alias("high"),
            )
        )
        # An engine that spans multiple files is counted only in the first.
        engine_window = Window.partitionBy("slice_value", "engine_id").orderBy("low")
        file_stats = (
            cycle_ranges.withColumn("is_first", F.row_number().over(engine_window) == 1)
            .groupBy("slice_value", "file_path")
            .agg(
                F.sum("rows").alias("rows"),
                F.count_if("is_first").alias("engines"),
                F.min(F.struct("engine_id", F.col("low").alias("cycle"))).alias("low"),
                F.max(F.struct("engine_id", F.col("high").alias("cycle"))).alias(
                    "high"
                ),
            )
        )
        preceding_window = (
            Window.partitionBy("slice_value")
            .orderBy("low", "high")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            file_stats.withColumn(
                "overlaps", F.col("low") < F.max("high").over(preceding_window)
            )
            .groupBy("slice_value")
            .agg(
                F.sum("rows").alias("row_count"),
                F.sum("engines").alias("engines"),
                F.min("low.engine_id").alias("min_engine_id"),
                F.max("high.engine_id").alias("max_engine_id"),
                F.count("*").alias("file_count"),
                F.count_if("overlaps").alias("overlapping_files"),
            )
        )
