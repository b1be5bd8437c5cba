"""The feature table: readings with their rolling means, rolling standard deviations and deltas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.values import finite_or_null
from wearline.operators.blocks import (
    BLOCK_KEY,
    IS_OVERLAP,
    Lookback,
    block_window,
    attach_annotations,
    partition_by_engine_group,
    join_series,
)
from wearline.operators.joins import semi_join_keys
from wearline.operators.labels import LABEL_COLUMNS, with_labels_by_block
from wearline.operators.selection import filter_by_split
from wearline.operators.windows import with_trailing_features, with_expanding_features
from wearline.schema import (
    FEATURE_COLUMNS,
    FRAMES,
    INFORMATIVE_SENSORS,
    READING_KEY,
    SERIES_KEY,
    TRAIN,
    EXPANDING_FRAME,
    Frame,
    get_delta_name,
    get_feature_names,
)

# Number of preceding rows that each row of the feature table depends on.
LOOKBACK_ROWS = max(FRAMES) - 1


def stage_readings(
    readings: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS
) -> DataFrame:
    """Select the key and sensor columns, replacing NaN and infinite values with null."""
    return readings.select(
        *READING_KEY, *(finite_or_null(sensor).alias(sensor) for sensor in sensors)
    )


def _compute_features_by_block(
    readings: DataFrame,
    sensors: Sequence[str],
    frames: Sequence[Frame],
    lag: int,
    engine_group: Column | None = None,
) -> DataFrame:
    trailing_frames = [frame for frame in frames if frame != EXPANDING_FRAME]
    if lag < 1 or not all(
        isinstance(frame, int) and frame >= 1 for frame in trailing_frames
    ):
        raise ValueError(
            f"Frames must be positive or 'all', and lag positive: {frames}, {lag}"
        )

    staged = stage_readings(readings, sensors)
    depth = max([lag, *(frame - 1 for frame in trailing_frames)])
    partitioned_df, block_key = partition_by_engine_group(
        Lookback.plan(staged, depth).extend(staged), engine_group
    )
    features = with_trailing_features(
        partitioned_df, block_key, sensors, trailing_frames, lag
    )
    features = features.filter(~F.col(IS_OVERLAP))
    return (
        with_expanding_features(features, sensors)
        if EXPANDING_FRAME in frames
        else features
    )


def compute_rolling_features(
    readings: DataFrame,
    sensors: Sequence[str] = INFORMATIVE_SENSORS,
    frames: Sequence[Frame] = FRAMES,
    lag: int = 1,
    engine_group: Column | None = None,
) -> DataFrame:
    """Compute rolling features for every reading; the defaults give the feature table's 84.

    Each window frame is a row count or ``"all"``. A row depends only on earlier rows of its series.
    Engines with the same ``engine_group``, an expression over ``engine_id``, are co-located.
    """
    features = _compute_features_by_block(readings, sensors, frames, lag, engine_group)
    return features.select(*READING_KEY, *get_feature_names(sensors, frames, lag))


def build_features_with_labels(readings: DataFrame) -> DataFrame:
    """Build the feature and label columns together, with a single shuffle of the readings."""
    features = _compute_features_by_block(readings, INFORMATIVE_SENSORS, FRAMES, lag=1)
    return with_labels_by_block(features, readings).select(
        *READING_KEY, *FEATURE_COLUMNS, *LABEL_COLUMNS
    )


def compute_affected_features(
    readings: DataFrame, changed_keys: DataFrame, engine_group: Column | None = None
) -> DataFrame:
    """Recompute the features of each changed reading and the ``LOOKBACK_ROWS`` rows after it.

    ``readings`` must already include the changes, and ``changed_keys`` must be unique. Only the
    changed series are processed, and only blocks that contain a changed row, including as overlap,
    are shuffled. See :func:`compute_rolling_features` for ``engine_group``.
    """
    staged = join_series(
        stage_readings(readings), changed_keys.select(*SERIES_KEY).distinct()
    )
    lookback = Lookback.plan(staged, LOOKBACK_ROWS)
    change_markers = lookback.extend(changed_keys.select(*READING_KEY)).withColumn(
        "_changes", F.lit(1)
    )
    affected_blocks = semi_join_keys(
        lookback.extend(staged), change_markers.select(*BLOCK_KEY).distinct()
    )
    combined_df = affected_blocks.unionByName(change_markers, allowMissingColumns=True)
    combined_df, block_key = partition_by_engine_group(combined_df, engine_group)

    def has_change_between(start: int, end: int) -> Column:
        return (
            F.count("_changed").over(block_window(block_key).rowsBetween(start, end))
            > 0
        )

    # Drop rows that are not near a change, since no affected row's window frame includes them.
    required_df = (
        attach_annotations(combined_df, "_changes", block_key)
        .withColumn("_changed", F.get("_changes", 0))
        .withColumns(
            {
                "_reached": has_change_between(-LOOKBACK_ROWS, 0),
                "_needed": has_change_between(1, LOOKBACK_ROWS),
            }
        )
        .filter(F.col("_reached") | F.col("_needed"))
    )
    features = with_trailing_features(
        required_df, block_key, INFORMATIVE_SENSORS, FRAMES, lag=1
    )
    return features.filter(F.col("_reached") & ~F.col(IS_OVERLAP)).select(
        *READING_KEY, *FEATURE_COLUMNS
    )


def build_labelled_train_features(readings: DataFrame) -> DataFrame:
    """Build features and ``true_rul`` for the train split, dropping columns that leak the label."""
    return build_features_with_labels(filter_by_split(readings, TRAIN)).drop(
        "max_cycle", "failure_flag"
    )


def build_training_set(readings: DataFrame) -> DataFrame:
    """Build the model training set, with ``is_complete`` flagging rows that have no null features.

    Null deltas are filled with 0 so that an engine's first reading is usable.
    """
    delta_cols = [get_delta_name(sensor) for sensor in INFORMATIVE_SENSORS]
    is_complete = F.forall(F.array(*FEATURE_COLUMNS), F.isnotnull)
    filled_df = build_labelled_train_features(readings).fillna(0.0, delta_cols)
    return filled_df.drop("dataset_split").withColumn("is_complete", is_complete)
