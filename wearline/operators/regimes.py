"""Standardisation of sensor values within each operating condition.

When a fleet operates under several conditions, the condition affects sensor values far more than
wear does. Standardising each reading within its own condition recovers the degradation signal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.operators.joins import join_lookup
from wearline.operators.ordered import with_running_totals
from wearline.schema import INFORMATIVE_SENSORS, READING_KEY, TRAIN
from wearline.session import checkpoint_to_shared_dir

# Rounding resolution of each operating setting, in steps per unit.
_ROUNDING_STEPS = {"op1": 1, "op2": 10, "op3": 1}


def _operating_condition() -> Column:
    def round_setting(setting: str) -> Column:
        # Avoid Spark's floor: it returns a 64-bit integer, which a finite setting can overflow.
        value = _ROUNDING_STEPS[setting] * F.col(setting) + 0.5
        return (F.rint(value) - (F.rint(value) > value).cast("double") + 0.0).alias(
            setting
        )

    has_all_settings = F.forall(F.array(*_ROUNDING_STEPS), F.isnotnull)
    return F.when(has_all_settings, F.struct(*map(round_setting, _ROUNDING_STEPS)))


def standardise_by_regime(
    readings: DataFrame, sensors: Sequence[str] = INFORMATIVE_SENSORS
) -> DataFrame:
    """Return each reading's ``regime`` and its z-scores ``z_<sensor>`` within that regime.

    Conditions are numbered from 1 in ascending order within each ``dataset``. Means and standard
    deviations are computed from the regime's train readings. A z-score is null if the regime has
    no train readings, and 0 if they are all equal.
    """
    regime_key = ["dataset", "condition"]
    id_columns = ["dataset", *READING_KEY]
    conditions_df = checkpoint_to_shared_dir(
        readings.select(
            *id_columns, _operating_condition().alias("condition"), *sensors
        )
    )
    aggregates, z_scores = [], []
    for sensor in sensors:
        train_value = F.when(F.col("dataset_split") == TRAIN, F.col(sensor))
        stddev = F.when(
            F.min(train_value) < F.max(train_value), F.stddev_pop(train_value)
        )
        aggregates += [
            F.avg(train_value).alias(f"mean_{sensor}"),
            stddev.alias(f"spread_{sensor}"),
        ]
        centred = F.col(sensor) - F.col(f"mean_{sensor}")
        z_score = F.zeroifnull(F.try_divide(centred, F.col(f"spread_{sensor}")))
        z_scores.append(F.when(centred.isNotNull(), z_score).alias(f"z_{sensor}"))
    valid_df = conditions_df.dropna(subset="condition")
    regime_stats_df = valid_df.groupBy(*regime_key).agg(
        F.lit(1).alias("one"), *aggregates
    )
    numbered_df = with_running_totals(
        regime_stats_df, "condition", ["one"], within=["dataset"]
    )
    joined_df = join_lookup(
        conditions_df,
        numbered_df,
        regime_key,
        spread_by=F.struct(*READING_KEY),
        how="left",
    )
    return joined_df.select(
        *id_columns, F.col("one_so_far").cast("int").alias("regime"), *z_scores
    )
