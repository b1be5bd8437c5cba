"""Tests for histogram-based gradient boosting: parity with MLlib and resource usage."""

import gc
import tracemalloc
from time import monotonic

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from wearline.models import supervised
from wearline.models.scaling import Scaling
from wearline.models.supervised import TreeSettings, fit_trees
from wearline.schema import FEATURE_COLUMNS


def _generate_examples(spark, num_rows):
    """Generate pseudorandom examples whose label depends on three features.

    Includes nulls, a constant feature and a low-cardinality feature.
    """
    feature_exprs = {name: f"hash(id, '{name}') / 2e9d" for name in FEATURE_COLUMNS}
    feature_exprs |= {"s3": "0.1d", "s7": "double(id % 4)"}
    df = spark.range(0, num_rows, 1, 3).selectExpr(
        "id",
        "id % 50 AS engine_id",
        *(f"{sql} AS {name}" for name, sql in feature_exprs.items()),
    )
    label = F.expr("int(60 + 35 * s4 + 6 * s7 * delta_s21 + hash(id) % 3)")
    return df.withColumns(
        {"true_rul": label, "s4": F.expr("if(id % 97 = 0, NULL, s4)")}
    )


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("boosting") / "labelled")
    _generate_examples(spark, 3000).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def scaling(labelled):
    return Scaling.fit(labelled, FEATURE_COLUMNS)


def test_ranks_feature_importances_on_large_input_without_mllib_fit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("MLlib got the rows.")
    )
    columns = ["s2", "s3", "s4", "s7", "delta_s21"]
    train_df = warehouse.overwrite(
        "many", _generate_examples(spark, 60_000)[[*columns, "true_rul"]]
    )
    model = fit_trees(train_df, TreeSettings(trees=2), Scaling.fit(train_df, columns))
    ranking = [name for name, _, _ in supervised.ranked_importances(model)]
    assert ranking == ["s4", "delta_s21", "s7", "s2", "s3"]
