"""Engine survival analysis. Train series end in failure; test series are right-censored."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.labels import compute_max_cycles
from wearline.operators.ordered import with_running_totals
from wearline.operators.reshape import create_small_dataframe
from wearline.schema import SPLITS, TRAIN

PLANNING_HORIZON = 500


def _compute_lifetimes(readings: DataFrame) -> DataFrame:
    max_cycles_df = compute_max_cycles(
        readings.filter(F.col("dataset_split").isin(SPLITS))
    )
    has_failed = F.col("dataset_split") == TRAIN
    return max_cycles_df.select(
        F.col("max_cycle").alias("cycle"), has_failed.alias("has_failed")
    )


def _count_events_by_cycle(lifetimes: DataFrame) -> DataFrame:
    return lifetimes.groupBy("cycle").agg(
        F.count_if("has_failed").alias("failures"),
        F.count_if(~F.col("has_failed")).alias("censored"),
    )


def compute_survival_curve(readings: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate at every cycle where a series fails or is censored."""
    event_count = F.col("failures") + F.col("censored")
    events_df = _count_events_by_cycle(_compute_lifetimes(readings)).withColumn(
        "ended", event_count
    )
    at_risk = F.col("ended_total") - F.col("ended_so_far") + F.col("ended")
    # Decimal addition is associative, so the curve cannot increase at range partition boundaries.
    log_conditional_survival = F.log1p(-F.col("failures") / F.col("at_risk")).cast(
        "decimal(28, 24)"
    )
    risk_table_df = (
        with_running_totals(events_df, "cycle", ["ended"])
        .select("cycle", at_risk.alias("at_risk"), "failures", "censored")
        .withColumn("log_share", log_conditional_survival)
    )
    has_survivors = F.col("failures") < F.col("at_risk")
    survival = F.when(has_survivors, F.exp("log_share_so_far")).otherwise(0.0)
    return with_running_totals(risk_table_df, "cycle", ["log_share"]).select(
        "cycle", "at_risk", "failures", "censored", survival.alias("survival")
    )


class _WeibullFit(NamedTuple):
    shape: float | None = None
    scale_cycles: float | None = None
    log_likelihood: float | None = None
    b10_cycles: float | None = None


def _solve_weibull_mle(
    ages: np.ndarray, failures: np.ndarray, event_counts: np.ndarray
) -> _WeibullFit:
    """Solve for the shape parameter by bisection, then compute the scale in closed form."""
    if not failures[ages < ages.max(initial=0)].any():
        return _WeibullFit()
    total_failures = failures.sum()
    log_ages = np.log(ages / ages.max())
    mean_log_failure_age = failures @ log_ages / total_failures

    def is_below_mle(shape: float) -> bool:
        weights = event_counts * np.exp(shape * log_ages)
        return 1 / shape + mean_log_failure_age > weights @ log_ages / weights.sum()

    low, high = 0.0, 1.0
    while is_below_mle(high):
        low, high = high, 2 * high
    while low < (shape := (low + high) / 2) < high:
        low, high = (shape, high) if is_below_mle(shape) else (low, shape)

    scale = ages.max() * (event_counts @ np.exp(shape * log_ages) / total_failures) ** (
        1 / shape
    )
    log_hazards = math.log(shape / scale) + (shape - 1) * np.log(ages / scale)
    b10 = scale * (-math.log(0.9)) ** (1 / shape)
    return _WeibullFit(
        shape, float(scale), float(failures @ log_hazards - total_failures), float(b10)
    )


def fit_weibull(readings: DataFrame, horizon: int = PLANNING_HORIZON) -> DataFrame:
    """Fit a Weibull distribution by maximum likelihood, censoring lifetimes at ``horizon``.

    The likelihood needs only event counts per age, so at most ``horizon`` rows are collected to the
    driver. The parameters are null unless at least one failure occurs before the maximum age.
    """
    age = F.col("cycle")
    capped_lifetimes_df = (
        _compute_lifetimes(readings)
        .filter(age >= 1)
        .select(
            F.least(age, F.lit(horizon)).alias("cycle"),
            (F.col("has_failed") & (age <= horizon)).alias("has_failed"),
        )
    )
    event_table = np.array(
        sorted(_count_events_by_cycle(capped_lifetimes_df).collect()), dtype=np.int64
    ).reshape(-1, 3)
    ages, failures, censored = event_table.T
    fit = _solve_weibull_mle(ages, failures, failures + censored)
    return create_small_dataframe(
        readings.sparkSession,
        [(int(failures.sum()), int(censored.sum()), *fit)],
        "failures bigint, censored bigint, "
        + ", ".join(f"{name} double" for name in fit._fields),
    )
