"""Unsupervised engine health models, fitted on sensor readings from the train split."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.models.examples import stored_examples
from wearline.models.scaling import Scaling
from wearline.operators.features import stage_readings
from wearline.operators.selection import filter_by_split
from wearline.schema import INFORMATIVE_SENSORS, READING_KEY, TRAIN
from wearline.session import run_concurrently

# This sensor increases with wear, so it sets the wear index's sign and the health states' order.
_RISING_SENSOR = INFORMATIVE_SENSORS.index("s11")


def _fit_sensor_scaling(readings_df: DataFrame) -> tuple[DataFrame, Scaling]:
    train_df = stage_readings(filter_by_split(readings_df, TRAIN))
    return train_df, Scaling.fit(train_df, INFORMATIVE_SENSORS)


@dataclass(frozen=True)
class WearIndex:
    """The first principal component of the informative sensors' z-scores."""

    scaling: Scaling
    weights: list[float]

    @classmethod
    def fit(cls, readings_df: DataFrame) -> "WearIndex":
        train_df, scaling = _fit_sensor_scaling(readings_df)
        scatter_matrix = np.zeros((len(scaling.columns),) * 2)
        lower_indices = np.tril_indices_from(scatter_matrix)
        product_exprs = [
            f"coalesce(sum(z[{i}] * z[{j}]), 0)" for i, j in zip(*lower_indices)
        ]
        scatter_matrix[lower_indices] = (
            train_df.select(scaling.scores().alias("z"))
            .selectExpr(*product_exprs)
            .first()
        )
        weights = np.linalg.eigh(scatter_matrix, UPLO="L").eigenvectors[:, -1]
        return cls(
            scaling, (-weights if weights[_RISING_SENSOR] < 0 else weights).tolist()
        )

    def apply(self, readings_df: DataFrame) -> DataFrame:
        """Compute the ``wear_index`` of each reading."""
        scaled_df = stage_readings(readings_df).select(
            *READING_KEY, self.scaling.scores().alias("z")
        )
        terms = (F.col("z")[i] * weight for i, weight in enumerate(self.weights))
        return scaled_df.select(
            *READING_KEY, sum(terms, F.lit(0.0)).alias("wear_index")
        )


@dataclass(frozen=True)
class HealthStates:
    """K-means clusters of the informative sensors' z-scores."""

    scaling: Scaling
    clusters: KMeansModel

    @classmethod
    def fit(
        cls, readings_df: DataFrame, num_states: int = 4, num_runs: int = 2
    ) -> "HealthStates":
        """Keep the best of ``num_runs`` k-means fits, as one can waste a centroid on outliers."""
        train_df, scaling = _fit_sensor_scaling(readings_df)
        vectors_df = stored_examples(train_df, scaling)
        estimators = [
            KMeans(k=num_states, seed=seed, maxIter=50, tol=0.02)
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            readings_df.sparkSession, *(partial(e.fit, vectors_df) for e in estimators)
        )
        return cls(scaling, min(models, key=lambda model: model.summary.trainingCost))

    def apply(self, readings_df: DataFrame) -> DataFrame:
        """Assign each reading a ``health_state``, where 1 is the least worn."""
        centroid_wear = [
            centroid[_RISING_SENSOR] for centroid in self.clusters.clusterCenters()
        ]
        state_by_cluster = F.lit((np.argsort(np.argsort(centroid_wear)) + 1).tolist())
        vectors_df = stage_readings(readings_df).select(
            *READING_KEY, self.scaling.vector().alias("features")
        )
        return self.clusters.transform(vectors_df).select(
            *READING_KEY, state_by_cluster[F.col("prediction")].alias("health_state")
        )
