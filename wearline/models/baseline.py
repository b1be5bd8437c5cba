"""Baseline for model comparison: predicts the mean training label for each cycle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.operators.joins import join_lookup
from wearline.session import checkpoint_to_shared_dir


def _aggregate_labels_by_cycle(labelled_df: DataFrame) -> DataFrame:
    return labelled_df.groupBy("cycle").agg(
        F.count("*").alias("engines"), F.sum("true_rul").alias("label_sum")
    )


def _join_by_cycle(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    # The lookup table grows with the longest series, and the join key is skewed: most readings
    # share a few hundred cycles.
    return join_lookup(
        df, lookup_df, ["cycle"], spread_by=F.col("engine_id"), how="left"
    )


@dataclass(frozen=True)
class Baseline:
    """A lookup table of ``cycle``, ``engines`` and ``pred_rul``; unseen cycles use the global mean."""

    table: DataFrame
    fallback_rul: float | None

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "Baseline":
        totals_df = checkpoint_to_shared_dir(_aggregate_labels_by_cycle(labelled_df))
        (global_mean,) = totals_df.agg(F.sum("label_sum") / F.sum("engines")).first()
        cycle_mean = (F.col("label_sum") / F.col("engines")).alias("pred_rul")
        return cls(totals_df.select("cycle", "engines", cycle_mean), global_mean)

    def predict(self, df: DataFrame, output_col: str = "pred_rul") -> DataFrame:
        """Add the prediction column. Returns no rows if the model was fitted on empty data."""
        joined_df = _join_by_cycle(
            df, self.table.select("cycle", F.col("pred_rul").alias(output_col))
        )
        prediction = F.coalesce(output_col, F.lit(self.fallback_rul)).alias(output_col)
        return joined_df.select(*df.columns, prediction).dropna(subset=output_col)

    def save(self, path: str) -> dict:
        self.table.write.parquet(path)
        return {"fallback_rul": self.fallback_rul}

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> "Baseline":
        return cls(spark.read.parquet(path), metadata["fallback_rul"])


def leave_one_engine_out(labelled_df: DataFrame) -> DataFrame:
    """Compute each engine's MAE and RMSE under a baseline fitted on all other engines.

    Avoids refitting by subtracting each engine's own labels from the fleet totals.
    """
    totals_df = checkpoint_to_shared_dir(_aggregate_labels_by_cycle(labelled_df))
    label = F.col("true_rul")
    error = (F.col("label_sum") - label) / (F.col("engines") - 1) - label
    # Readings at a cycle that no other engine has use the fallback mean. Grouping them by their
    # capped label keeps the number of rows per engine small.
    partial_sums_df = (
        _join_by_cycle(labelled_df, totals_df.filter(F.col("engines") > 1))
        .groupBy(
            "engine_id", F.when(F.col("engines").isNull(), label).alias("lone_label")
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum(label).alias("labels"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
    )

    engine_window = Window.partitionBy("engine_id")
    other_label_sum = totals_df.agg(F.sum("label_sum")).scalar() - F.sum("labels").over(
        engine_window
    )
    other_row_count = totals_df.agg(F.sum("engines")).scalar() - F.sum("rows").over(
        engine_window
    )
    row_count = F.col("rows")
    fallback_error = F.col("miss")
    uses_fallback = F.col("lone_label").isNotNull()
    return (
        partial_sums_df.withColumn(
            "miss", F.try_divide(other_label_sum, other_row_count) - F.col("lone_label")
        )
        .groupBy("engine_id")
        .agg(
            F.sum(row_count).alias("reading_count"),
            F.sum(F.when(uses_fallback, row_count).otherwise(0)).alias("fallback_rows"),
            (
                F.sum(F.coalesce("absolute", row_count * F.abs(fallback_error)))
                / F.sum(row_count)
            ).alias("mae"),
            F.sqrt(
                F.sum(
                    F.coalesce("squared", row_count * fallback_error * fallback_error)
                )
                / F.sum(row_count)
            ).alias("rmse"),
        )
    )
