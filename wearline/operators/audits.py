"""Data quality audits for issues in ingested readings that null and range checks miss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.times import hours_between, utc_date
from wearline.operators.blocks import (
    BLOCK,
    BLOCK_KEY,
    IS_OVERLAP,
    Lookback,
    block_window,
    preceding_blocks_window,
    with_block,
    with_cross_block_aggregates,
)
from wearline.operators.features import stage_readings
from wearline.schema import INFORMATIVE_SENSORS, READING_KEY, SERIES_KEY
from wearline.session import checkpoint_to_shared_dir

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


def ingest_summary(readings_df: DataFrame) -> DataFrame:
    """Summarise row, engine and source file counts and ingestion times per split."""
    file_stats_df = readings_df.groupBy(*SERIES_KEY, "source_file").agg(
        F.count("*").alias("rows"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
    )
    rows_without_file = F.when(F.col("source_file").isNull(), F.col("rows")).otherwise(
        0
    )
    return file_stats_df.groupBy("dataset_split").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("engine_id").alias("engines"),
        F.count_distinct("source_file").alias("source_files"),
        F.sum(rows_without_file).alias("rows_without_file"),
        F.min("first").alias("first_ingested_at"),
        F.max("last").alias("last_ingested_at"),
    )


def cycle_gaps(readings_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Find each range of missing cycles within a series, and count how many of them are staged.

    Staged and stored keys are unioned and sorted by cycle, so each staged key follows the stored
    cycle that precedes its gap. This avoids a range join between gaps and keys.
    """
    stored_keys_df = readings_df.select(*READING_KEY, F.col("cycle").alias("stored"))
    staged_keys_df = staged_df.select(*READING_KEY).dropna().distinct()
    all_keys_df = with_cross_block_aggregates(
        with_block(
            stored_keys_df.unionByName(staged_keys_df, allowMissingColumns=True)
        ),
        [F.max("stored").alias("last_stored")],
        {"carried": F.max("last_stored").over(preceding_blocks_window())},
    )
    cycle_window = Window.partitionBy(*BLOCK_KEY).orderBy(
        "cycle", F.asc_nulls_last("stored")
    )
    prev_stored_cycle = F.coalesce(
        F.max("stored").over(cycle_window.rowsBetween(*_PRECEDING_ROWS_FRAME)),
        "carried",
    )
    is_staged = F.col("stored").isNull()
    last_missing_cycle = F.when(is_staged, F.col("cycle")).otherwise(F.col("cycle") - 1)
    return (
        all_keys_df.withColumn("gap_start", prev_stored_cycle + 1)
        .filter(last_missing_cycle >= F.col("gap_start"))
        .groupBy(*SERIES_KEY, "gap_start")
        .agg(
            (F.max("stored") - 1).alias("gap_end"),
            (F.max("stored") - F.col("gap_start")).alias("missing_cycles"),
            F.count_if(is_staged).alias("staged_cycles"),
        )
        .filter(F.col("gap_end").isNotNull())
    )


def late_arrivals(readings_df: DataFrame) -> DataFrame:
    """Report daily counts and delays of readings ingested after a later cycle of their series."""
    later_blocks_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.desc(BLOCK))
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    later_rows_window = (
        Window.partitionBy(*BLOCK_KEY)
        .orderBy(F.desc("cycle"))
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    arrivals_df = with_cross_block_aggregates(
        with_block(readings_df.select(*READING_KEY, "ingested_at")),
        [F.min("ingested_at").alias("first_load")],
        {"carried": F.min("first_load").over(later_blocks_window)},
    ).withColumn(
        "overtaken_at", F.least(F.min("ingested_at").over(later_rows_window), "carried")
    )

    is_late = F.col("overtaken_at") < F.col("ingested_at")
    delay_hours = F.when(is_late, hours_between("overtaken_at", "ingested_at"))
    return arrivals_df.groupBy(utc_date("ingested_at").alias("load_day")).agg(
        F.count("*").alias("loaded_rows"),
        F.count_if(is_late).alias("late_rows"),
        F.count_distinct(*(F.when(is_late, F.col(name)) for name in SERIES_KEY)).alias(
            "late_series"
        ),
        F.avg(delay_hours).alias("mean_delay_hours"),
        F.max(delay_hours).alias("max_delay_hours"),
    )


def _frozen_rows(
    readings_df: DataFrame, sensors: Sequence[str], min_rows: int
) -> DataFrame:
    """Return the sensor values at position ``min_rows`` or later in a run of identical values.

    ``first_cycle``, the start of the run, is set only at position ``min_rows``. Each row has a
    bitmask with one bit per sensor, so only rows with a frozen sensor are unpivoted.
    """
    staged_df = stage_readings(readings_df, sensors)
    window = block_window()
    repeat_mask = sum(
        F.when(F.col(sensor) == F.lag(sensor).over(window), 1 << bit)
        .otherwise(0)
        .cast("bigint")
        for bit, sensor in enumerate(sensors)
    )
    frozen_mask = F.bit_and("repeats").over(window.rowsBetween(2 - min_rows, 0))
    start_cycle = F.lag("cycle", min_rows - 1).over(window)
    return (
        Lookback.plan(staged_df, min_rows)
        .extend(staged_df)
        .withColumns({"repeats": repeat_mask, "start": start_cycle})
        .withColumn("frozen", frozen_mask)
        .withColumn("was_frozen", F.lag("frozen").over(window))
        .filter((F.col("frozen") != 0) & ~F.col(IS_OVERLAP))
        .select("*", F.posexplode(F.array(*sensors)).alias("bit", "reading"))
        .filter(F.bit_get("frozen", "bit") == 1)
        .select(
            *BLOCK_KEY,
            "cycle",
            F.lit(list(sensors))[F.col("bit")].alias("sensor"),
            "reading",
            F.when(F.bit_get("was_frozen", "bit") == 0, F.col("start")).alias(
                "first_cycle"
            ),
        )
    )


def frozen_runs(
    readings_df: DataFrame,
    sensors: Sequence[str] = INFORMATIVE_SENSORS,
    min_rows: int = 10,
) -> DataFrame:
    """Find runs of at least ``min_rows`` rows in which a sensor repeats the same finite value."""
    if min_rows < 2:
        raise ValueError("A run needs at least two rows.")
    frozen_df = checkpoint_to_shared_dir(_frozen_rows(readings_df, sensors, min_rows))

    # Forward-fill the run start within each block, falling back to the latest from earlier blocks.
    sensor_block_key = [*BLOCK_KEY, "sensor"]
    preceding_window = (
        Window.partitionBy(*SERIES_KEY, "sensor")
        .orderBy(BLOCK)
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    prev_starts_df = frozen_df.groupBy(*sensor_block_key).agg(
        F.max(F.max("first_cycle")).over(preceding_window).alias("open")
    )
    latest_start = F.max("first_cycle").over(
        Window.partitionBy(*sensor_block_key).orderBy("cycle")
    )
    return (
        frozen_df.join(prev_starts_df.hint("merge"), sensor_block_key)
        .withColumn("first_cycle", F.coalesce(latest_start, "open"))
        .groupBy(*SERIES_KEY, "sensor", "first_cycle")
        .agg(
            F.max("cycle").alias("last_cycle"),
            (F.count("*") + min_rows - 1).alias("run_rows"),
            F.max("reading").alias("reading"),
        )
    )
