"""Hourly data quality metrics for staged rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.limits import Limit
from wearline.functions.times import utc_hour
from wearline.plans.validation import stored_limits
from wearline.schema import READING_KEY, SENSORS, SPLITS
from wearline.sources.warehouse import Warehouse
from wearline.streaming.running import drain

HOURLY_QUALITY = "hourly_quality"


def compute_hourly_fault_counts(
    staged_df: DataFrame, limits: Sequence[Limit]
) -> DataFrame:
    """Count the distinct rows failing each check per staging hour, for batch or streaming input.

    No watermark is set because late rows must never be dropped. The state holds one id per row,
    partitioned by id, and one row of counts per hour.
    """
    fault_conditions = {
        "null_key_rows": [F.col(name).isNull() for name in READING_KEY],
        "bad_split_rows": [~F.col("dataset_split").isin(SPLITS)],
        "null_sensor_rows": [F.col(sensor).isNull() for sensor in SENSORS],
        "out_of_limit_rows": [limit.is_broken() for limit in limits],
    }
    fault_flags = [
        reduce(or_, conditions, F.lit(False)).eqNullSafe(True).alias(name)
        for name, conditions in fault_conditions.items()
    ]
    return (
        staged_df.select(
            "row_id", utc_hour("staged_at").alias("window_start"), *fault_flags
        )
        .dropDuplicates(["row_id"])
        .groupBy("window_start")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in fault_conditions),
            F.count_if(~F.greatest(*fault_conditions)).alias("clean_rows"),
        )
    )


def monitor_quality(warehouse: Warehouse, staged_df: DataFrame) -> None:
    """Update ``hourly_quality`` from a stream of staged rows."""
    hourly_counts = compute_hourly_fault_counts(staged_df, stored_limits(warehouse))
    warehouse.create(HOURLY_QUALITY, hourly_counts.schema)

    def process_batch(updated_counts: DataFrame, _token: str) -> None:
        warehouse.upsert(HOURLY_QUALITY, updated_counts, ["window_start"])

    drain(
        warehouse, "monitor_quality", hourly_counts, process_batch, output_mode="update"
    )
