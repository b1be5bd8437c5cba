"""Prediction intervals for remaining useful life (RUL), using split conformal prediction.

Trees are fitted on most engines and calibrated on the residuals of the held-out ones. Residuals
shrink towards failure, so margins are calibrated separately for each band of predicted RUL.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.models.examples import is_small_fit
from wearline.models.supervised import (
    STUDY_TREES,
    FeatureModel,
    TreeSettings,
    fit_trees,
)
from wearline.schema import RUL_CAP
from wearline.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    WIDE_ROW_SETTINGS,
    session_settings,
)

_BAND_CYCLES = 15
_ENGINES_PER_CALIBRATION_ENGINE = 3


def _clip_to_label_range(rul: Column) -> Column:
    return F.greatest(F.lit(0.0), F.least(rul, F.lit(float(RUL_CAP))))


def _predict_with_bands(model: FeatureModel, features_df: DataFrame) -> DataFrame:
    prediction = _clip_to_label_range(F.col("pred_rul"))
    band = F.floor(prediction / _BAND_CYCLES).cast("int")
    return model.predict(features_df).withColumns(
        {"pred_rul": prediction, "band": band}
    )


def _calibrate_margins(
    predictions_df: DataFrame, coverage: float
) -> dict[int, tuple[int, int]]:
    """Return each band's lower and upper offsets from the prediction, in whole cycles.

    Engines are weighted equally, since the interval is meant for an unseen engine. Labels and
    predictions are capped, so both windows run over small histograms.
    """
    residual = F.round(F.col("true_rul") - F.col("pred_rul")).cast("int").alias("miss")
    weight = F.col("count") / F.sum("count").over(Window.partitionBy("engine_id"))
    band_window = Window.partitionBy("band")
    cdf = F.sum("weight").over(band_window.orderBy("miss")) / F.sum("weight").over(
        band_window
    )
    tail_prob = (1 - coverage) / 2
    quantiles_df = (
        predictions_df.groupBy("engine_id", "band", residual)
        .count()
        .withColumn("weight", weight)
        .groupBy("band", "miss")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("share", cdf)
        .groupBy("band")
        .agg(
            *(
                F.min(F.when(F.col("share") >= p, F.col("miss")))
                for p in (tail_prob, 1 - tail_prob)
            )
        )
    )
    # Widen by one cycle on each side to compensate for rounding.
    return {
        band: (min(low, 0) - 1, max(high, 0) + 1)
        for band, low, high in quantiles_df.collect()
    }


@dataclass(frozen=True)
class IntervalModel:
    """Gradient-boosted trees with calibrated interval margins for each band of predicted RUL."""

    trees: FeatureModel
    margins: dict[int, tuple[int, int]]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        coverage: float = 0.9,
        settings: TreeSettings = STUDY_TREES,
        materialise: Callable[[DataFrame], DataFrame] = lambda df: df,
        keys_df: DataFrame | None = None,
    ) -> "IntervalModel":
        """Split the engines into training and calibration sets, then fit and calibrate.

        The lowest engine ID is always used for training and the highest for calibration. With a
        single engine there is no calibration set, so every interval spans the full label range.

        If ``labelled_df`` is not materialised yet, pass a ``materialise`` function that writes a
        DataFrame and reads it back. For large inputs it is applied only to the training rows,
        since the calibration rows are read just once. A materialised ``keys_df``, with one key per
        labelled row, avoids computing ``labelled_df`` only to count it.
        """
        spark = labelled_df.sparkSession
        engine_id = F.col("engine_id")
        keys_df = labelled_df if keys_df is None else keys_df
        min_id, max_id, row_count = keys_df.agg(
            F.min(engine_id), F.max(engine_id), F.count("*")
        ).first()
        is_sampled = (
            F.pmod(F.xxhash64(engine_id), F.lit(_ENGINES_PER_CALIBRATION_ENGINE)) == 0
        )
        is_calibration = (engine_id != min_id) & (is_sampled | (engine_id == max_id))
        if is_small_fit(spark, row_count):
            labelled_df = materialise(labelled_df)
            train_df = labelled_df.filter(~is_calibration)
        else:
            train_df = materialise(labelled_df.filter(~is_calibration))
        model = fit_trees(train_df, settings)
        with session_settings(spark, WIDE_ROW_SETTINGS | SHUFFLE_CLEANUP_SETTINGS):
            return cls(
                model,
                _calibrate_margins(
                    _predict_with_bands(model, labelled_df.filter(is_calibration)),
                    coverage,
                ),
            )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add ``lower_rul``, ``pred_rul`` and ``upper_rul``, all clipped to the label range."""
        default_margins = (-RUL_CAP, RUL_CAP)
        bands = range(RUL_CAP // _BAND_CYCLES + 1)
        lower_margins, upper_margins = zip(
            *(self.margins.get(band, default_margins) for band in bands)
        )

        def compute_bound(margins: tuple[int, ...]) -> Column:
            return _clip_to_label_range(
                F.col("pred_rul") + F.lit(list(margins))[F.col("band")]
            )

        return _predict_with_bands(self.trees, features_df).select(
            *features_df.columns,
            compute_bound(lower_margins).alias("lower_rul"),
            "pred_rul",
            compute_bound(upper_margins).alias("upper_rul"),
        )
