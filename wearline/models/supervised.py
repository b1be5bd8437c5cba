"""Supervised MLlib models on the 84 features: boosted trees, ridge and logistic regression.

All are trained on labelled feature rows. Only the declared feature columns are used as inputs,
which prevents label leakage from other columns.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.models.boosting import boost
from wearline.models.examples import condensed_examples, stored_examples
from wearline.models.scaling import Scaling
from wearline.schema import FEATURE_COLUMNS

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        GBTRegressionModel,
        LinearRegressionModel,
        LogisticRegressionModel,
    )
}
_MAX_ROWS_FOR_MLLIB_TREES = 50_000


@dataclass(frozen=True)
class TreeSettings:
    """Gradient boosting hyperparameters. Every split considers all features."""

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.05
    seed: int = 42


# Fewer trees and a higher learning rate, for comparing or explaining models rather than production.
STUDY_TREES = TreeSettings(trees=15, learning_rate=0.2)


@dataclass(frozen=True)
class FeatureModel:
    """A fitted MLlib model together with its feature scaling."""

    scaling: Scaling
    fitted: Model

    def predict(
        self, features_df: DataFrame, output_col: str = "pred_rul"
    ) -> DataFrame:
        """Add the prediction or, for a classifier, the probability of the positive class."""
        scored_df = self.fitted.transform(
            features_df.withColumn("features", self.scaling.vector())
        )
        is_classifier = "probability" in scored_df.columns
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if is_classifier
            else F.col("prediction")
        )
        return scored_df.select(*features_df.columns, prediction.alias(output_col))

    def save(self, path: str) -> dict:
        self.fitted.save(path)
        return {
            "model_class": type(self.fitted).__name__,
            "scaling": asdict(self.scaling),
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> "FeatureModel":
        reader = _MODEL_CLASSES[metadata["model_class"]].read().session(spark)
        return cls(Scaling(**metadata["scaling"]), reader.load(path))


def fit_trees(
    labelled_data: DataFrame | Sequence[DataFrame],
    settings: TreeSettings = TreeSettings(),
    scaling: Scaling | None = None,
) -> FeatureModel:
    """Fit gradient-boosted regression trees on all rows of one or more materialised DataFrames.

    Small inputs use MLlib directly. Large ones use :func:`boost`, which implements the same
    algorithm at far lower cost.
    """
    estimator = GBTRegressor(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        featureSubsetStrategy="all",
        seed=settings.seed,
    )
    train_df = (
        labelled_data
        if isinstance(labelled_data, DataFrame)
        else reduce(DataFrame.union, labelled_data)
    )
    scaling = scaling or Scaling.fit(train_df, FEATURE_COLUMNS)
    if scaling.row_count > _MAX_ROWS_FOR_MLLIB_TREES:
        return FeatureModel(
            scaling, boost(estimator, labelled_data, scaling, "true_rul")
        )
    return FeatureModel(
        scaling, estimator.fit(stored_examples(train_df, scaling, "true_rul"))
    )


def ranked_importances(model: FeatureModel) -> list[tuple[str, float, int]]:
    """Return ``(feature, importance, rank)`` tuples, by descending share of error reduction."""
    importances = zip(
        model.scaling.columns, model.fitted.featureImportances.toArray().tolist()
    )
    ranking = sorted(importances, key=lambda item: (-item[1], item[0]))
    return [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranking, start=1)
    ]


def fit_ridge(labelled_df: DataFrame, penalty: float = 0.1) -> FeatureModel:
    """Fit ridge regression on z-scores, minimising MSE plus ``penalty`` times the squared weights."""
    full_scaling = Scaling.fit(labelled_df, [*FEATURE_COLUMNS, "true_rul"])
    # A constant feature would make the normal equations singular; its weight is 0 anyway.
    non_constant_cols = [
        name for name in FEATURE_COLUMNS if full_scaling.deviations[name] > 0
    ]
    # MLlib divides regParam by the label's standard deviation.
    estimator = LinearRegression(
        regParam=penalty * full_scaling.deviations["true_rul"],
        standardization=False,
        solver="normal",
    )
    scaling = full_scaling.only(non_constant_cols or FEATURE_COLUMNS)
    condensed_df = condensed_examples(
        labelled_df, full_scaling.only([*scaling.columns, "true_rul"])
    )
    return FeatureModel(scaling, estimator.fit(condensed_df))


def coefficients(model: FeatureModel) -> dict[str, float]:
    """Return a ridge model's intercept and the coefficient of each standardised feature."""
    weights = dict(
        zip(model.scaling.columns, model.fitted.coefficients.toArray().tolist())
    )
    return (
        {"intercept": model.fitted.intercept}
        | dict.fromkeys(FEATURE_COLUMNS, 0.0)
        | weights
    )


def fit_failure_classifier(labelled_df: DataFrame, horizon: int) -> FeatureModel:
    """Fit a classifier for failure within ``horizon`` cycles, which must be below the RUL cap."""
    estimator = LogisticRegression(family="binomial", regParam=0.001, maxIter=40)
    scaling = Scaling.fit(labelled_df, FEATURE_COLUMNS)
    train_df = labelled_df.withColumn("fails_soon", F.col("true_rul") <= horizon)
    return FeatureModel(
        scaling, estimator.fit(stored_examples(train_df, scaling, "fails_soon"))
    )
