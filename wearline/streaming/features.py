"""Streaming job that maintains the latest features of each series for scoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.operators.features import stage_readings
from wearline.operators.joins import broadcast_if_small
from wearline.operators.selection import ROWS_FROM_END, get_last_rows
from wearline.operators.windows import with_trailing_features
from wearline.schema import FEATURE_COLUMNS, FRAMES, INFORMATIVE_SENSORS, SERIES_KEY
from wearline.sources.warehouse import Warehouse
from wearline.streaming.running import drain

CURRENT_FEATURES = "current_features"

_READING_COLUMNS = ["cycle", *INFORMATIVE_SENSORS]
_SCHEMA = (
    "engine_id bigint, dataset_split string, cycle bigint, series_rows bigint, "
    + "".join(f"{name} double, " for name in FEATURE_COLUMNS)
    + "last_readings array<struct<cycle bigint"
    + "".join(f", {sensor} double" for sensor in INFORMATIVE_SENSORS)
    + ">>"
)


def _compute_updated_features(current_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Compute updated ``current_features`` rows for the series with new readings.

    Each row stores its series' latest readings alongside the features. These are merged with the
    new readings, so the result does not depend on arrival order.
    """
    batch_counts = broadcast_if_small(
        batch_df.groupBy(*SERIES_KEY).agg(F.count("*").alias("series_rows"))
    )
    affected_df = current_df.join(batch_counts, SERIES_KEY, "left_semi")
    total_counts = (
        affected_df.select(*batch_counts.columns)
        .unionByName(batch_counts)
        .groupBy(*SERIES_KEY)
        .agg(F.sum("series_rows").alias("series_rows"))
    )
    stored_readings = affected_df.select(*SERIES_KEY, F.inline("last_readings"))
    recent_readings = get_last_rows(
        stage_readings(batch_df).unionByName(stored_readings), max(FRAMES)
    )
    last_readings = F.collect_list(F.struct(*_READING_COLUMNS)).over(
        Window.partitionBy(*SERIES_KEY)
    )
    return (
        with_trailing_features(
            recent_readings, SERIES_KEY, INFORMATIVE_SENSORS, FRAMES, lag=1
        )
        .withColumn("last_readings", last_readings)
        .filter(F.col(ROWS_FROM_END) == 1)
        .join(total_counts, SERIES_KEY)
    )


def track_current_features(warehouse: Warehouse, readings: DataFrame) -> None:
    """Update ``current_features`` from a stream of readings, which must be deduplicated."""
    warehouse.create(CURRENT_FEATURES, _SCHEMA, partition_by=SERIES_KEY)

    def process_batch(batch_df: DataFrame, token: str) -> None:
        if not warehouse.has_applied(CURRENT_FEATURES, token):
            updated_df = _compute_updated_features(
                warehouse.read_near(CURRENT_FEATURES, batch_df), batch_df
            )
            warehouse.upsert(CURRENT_FEATURES, updated_df, SERIES_KEY, token=token)

    drain(warehouse, "track_current_features", readings, process_batch)
