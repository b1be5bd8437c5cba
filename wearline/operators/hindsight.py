"""Point-in-time features: the features of a reading as of the time it was scored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.operators.blocks import (
    BLOCK,
    BLOCK_KEY,
    Lookback,
    block_window,
    attach_annotations,
    join_series,
    with_block,
)
from wearline.operators.features import LOOKBACK_ROWS, stage_readings
from wearline.operators.windows import with_trailing_features
from wearline.schema import (
    FEATURE_COLUMNS,
    FRAMES,
    INFORMATIVE_SENSORS,
    READING_KEY,
    SERIES_KEY,
)
from wearline.session import checkpoint_to_shared_dir

_MAX_FRAME_ROWS = LOOKBACK_ROWS + 1


def compute_point_in_time_features(
    predictions: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute features per prediction ``id``, using only readings ingested by prediction time.

    ``late_rows`` counts the late-arriving rows in the reading's longest window frame. Predictions
    whose own reading had not been ingested yet are omitted.
    """
    readings = join_series(readings, predictions.select(*SERIES_KEY).distinct())
    ingest_times = readings.select(*READING_KEY, "ingested_at")
    staged = stage_readings(readings)
    lookback = Lookback.plan(ingest_times, LOOKBACK_ROWS)

    def attach_predictions(
        df: DataFrame, predictions_df: DataFrame, *fields: str
    ) -> DataFrame:
        # Attach predictions before applying the windows, whose output is too wide to shuffle.
        annotations = with_block(
            predictions_df.select(*READING_KEY, F.struct(*fields).alias("asked"))
        )
        combined_df = lookback.extend(df).unionByName(
            annotations, allowMissingColumns=True
        )
        return attach_annotations(combined_df, "asked")

    preceding_ingest_times = F.collect_list("ingested_at").over(
        block_window().rowsBetween(-LOOKBACK_ROWS, -1)
    )
    late_rows = F.size(
        F.filter(
            "earlier_loads",
            lambda ingested_at: ~_is_loaded_by_prediction_time(ingested_at),
        )
    )
    scored_df = checkpoint_to_shared_dir(
        attach_predictions(ingest_times, predictions, "id", "prediction_ts")
        .withColumn("earlier_loads", preceding_ingest_times)
        .select("*", F.inline("asked"))
        .filter(_is_loaded_by_prediction_time(F.col("ingested_at")))
        .select("id", *READING_KEY, "prediction_ts", late_rows.alias("late_rows"))
    )
    annotated_df = attach_predictions(
        staged, scored_df.filter("late_rows = 0"), "id", "late_rows"
    )
    features = with_trailing_features(
        annotated_df, BLOCK_KEY, INFORMATIVE_SENSORS, FRAMES, lag=1
    )
    unchanged_features = features.select(*FEATURE_COLUMNS, F.inline("asked"))
    frame_rows = _find_point_in_time_frame_keys(
        scored_df.filter("late_rows > 0"), ingest_times
    ).join(staged, READING_KEY)
    as_of_features = with_trailing_features(
        frame_rows, ["id"], INFORMATIVE_SENSORS, FRAMES, lag=1
    )
    output_cols = ["id", *FEATURE_COLUMNS, "late_rows"]
    return unchanged_features.select(*output_cols).union(
        as_of_features.filter("is_scored").select(*output_cols)
    )


def _is_loaded_by_prediction_time(ingested_at: Column) -> Column:
    return ingested_at <= F.col("prediction_ts")


def _find_point_in_time_frame_keys(
    scored_df: DataFrame, ingest_times: DataFrame
) -> DataFrame:
    """Return the keys of the last rows available to each prediction, however far back they are.

    The prediction's own block is searched first. If it has too few rows, the search extends to the
    nearest preceding blocks that had at least one row ingested by prediction time.
    """

    def collect_descending(*fields: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(*fields)), asc=False)

    affected_series = join_series(
        ingest_times, scored_df.select(*SERIES_KEY).distinct()
    )
    block_ingest_times = collect_descending("cycle", "ingested_at")
    first_ingested_at = F.min("ingested_at")
    grouped = with_block(affected_series).groupBy(*BLOCK_KEY)
    blocks = checkpoint_to_shared_dir(
        grouped.agg(block_ingest_times.alias("loads"), first_ingested_at.alias("since"))
    )

    def find_available_cycles(candidate_blocks: DataFrame) -> DataFrame:
        available_rows = F.filter(
            "loads",
            lambda row: (row["cycle"] <= F.col("cycle"))
            & _is_loaded_by_prediction_time(row["ingested_at"]),
        )
        cycles = F.slice(available_rows["cycle"], 1, _MAX_FRAME_ROWS).alias("cycles")
        return candidate_blocks.join(blocks, BLOCK_KEY).select(
            *scored_df.columns, BLOCK, cycles
        )

    same_block_df = checkpoint_to_shared_dir(
        find_available_cycles(with_block(scored_df))
    )
    block_index = blocks.groupBy(*SERIES_KEY).agg(
        collect_descending(BLOCK, "since").alias("starts")
    )
    preceding_blocks = F.filter(
        "starts",
        lambda b: (b[BLOCK] < F.col(BLOCK)) & _is_loaded_by_prediction_time(b["since"]),
    )
    incomplete_df = same_block_df.filter(F.size("cycles") < _MAX_FRAME_ROWS).join(
        checkpoint_to_shared_dir(block_index), SERIES_KEY
    )
    candidate_block = F.explode(
        F.slice(preceding_blocks[BLOCK], 1, _MAX_FRAME_ROWS)
    ).alias(BLOCK)
    merged_cycles = F.sort_array(F.flatten(F.collect_list("cycles")), asc=False)
    return (
        same_block_df.union(
            find_available_cycles(
                incomplete_df.select(*scored_df.columns, candidate_block)
            )
        )
        .groupBy("id", *SERIES_KEY, "late_rows")
        .agg(F.slice(merged_cycles, 1, _MAX_FRAME_ROWS).alias("cycles"))
        .select(
            "id",
            *SERIES_KEY,
            "late_rows",
            F.posexplode("cycles").alias("rows_back", "cycle")
        )
        .withColumn("is_scored", F.col("rows_back") == 0)
    )
