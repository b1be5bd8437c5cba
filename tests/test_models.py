"""Tests for fitted models against reference solutions and ground truth for held-out engines."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import reading, create_readings_df, run_sql, collect_tuples
from wearline.models.intervals import IntervalModel
from wearline.models.supervised import (
    TreeSettings,
    fit_failure_classifier,
    fit_ridge,
    fit_trees,
)
from wearline.operators.features import build_labelled_train_features
from wearline.operators.survival import fit_weibull
from wearline.queries import marts_sql
from wearline.schema import INFORMATIVE_SENSORS, READING_KEY

SMALL_TREE_SETTINGS = TreeSettings(trees=2, depth=3)


def _load_labelled_features(data_dir) -> pd.DataFrame:
    return (
        run_sql(marts_sql.LABELLED_FEATURES, data_dir)
        .to_pandas()
        .set_index(READING_KEY)
        .sort_index()
    )


def _select_train_split(pdf):
    return pdf.xs("train", level="dataset_split")


def _standardise(pdf: pd.DataFrame, columns) -> pd.DataFrame:
    train_pdf = _select_train_split(pdf)[columns]
    return ((pdf[columns] - train_pdf.mean()) / train_pdf.std(ddof=0)).fillna(0)


def _collect_by_key(df, column) -> pd.Series:
    return df.toPandas().set_index(READING_KEY).sort_index()[column]


@pytest.fixture(scope="module")
def labelled(spark, awkward_dir):
    readings_df = spark.read.parquet(f"{awkward_dir}/raw_sensor_readings.parquet")
    return build_labelled_train_features(readings_df).checkpoint()


@pytest.mark.parametrize(("label", "fails_soon"), [(7, 1), (125, 0)])
def test_constant_features_produce_constant_predictions(spark, label, fails_soon):
    constant_df = create_readings_df(
        spark, [reading(1, cycle, s2=0.1) for cycle in range(30)]
    )
    train_df = (
        build_labelled_train_features(constant_df)
        .withColumn("true_rul", F.lit(label))
        .checkpoint()
    )
    cases = [
        (fit_trees(train_df, SMALL_TREE_SETTINGS), label),
        (fit_ridge(train_df), label),
        (fit_failure_classifier(train_df, 30), fails_soon),
    ]
    for model, expected in cases:
        assert set(collect_tuples(model.predict(train_df), "pred_rul")) == {(expected,)}
    varying_label_df = train_df.withColumn("true_rul", F.col("cycle"))
    assert fit_ridge(varying_label_df).fitted.intercept == pytest.approx(14.5)


@pytest.mark.parametrize("engines", [1, 2])
def test_interval_calibration_excludes_training_engines(spark, engines):
    rows = [
        reading(engine_id, cycle, s2=1.0 * cycle)
        for engine_id in range(engines)
        for cycle in range(9)
    ]
    labelled_df = build_labelled_train_features(
        create_readings_df(spark, rows)
    ).checkpoint()
    model = IntervalModel.fit(labelled_df, settings=SMALL_TREE_SETTINGS)
    assert model.trees.scaling.row_count == 9
    intervals = set(
        collect_tuples(model.predict(labelled_df), "lower_rul", "upper_rul")
    )
    assert (intervals == {(0, 125)}) == (engines == 1)


def test_fit_raises_on_empty_input(labelled):
    with pytest.raises(ValueError, match="no train readings"):
        fit_trees(labelled.limit(0))


def test_weibull_estimates_are_null_without_an_early_failure(spark):
    rows = [reading(1, 90), reading(2, 90), reading(3, 0), reading(1, 40, "test")]
    assert collect_tuples(fit_weibull(create_readings_df(spark, rows))) == [
        (2, 1, None, None, None, None)
    ]
    assert collect_tuples(fit_weibull(create_readings_df(spark, []))) == [
        (0, 0, None, None, None, None)
    ]
