"""Helpers for handling NaN, infinity and floating-point rounding error in sensor values.

These functions take SQL expression strings, usually column names. They are applied to up to 84
columns at a time, and parsing one expression is much cheaper than chaining ``Column`` calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A standard deviation this small relative to the mean is rounding error on constant values.
_ROUNDING_TOLERANCE = 1e-14


def is_finite(expr: str) -> Column:
    """Return whether the value is finite, or null for null. Spark orders NaN above infinity."""
    return F.expr(f"abs({expr}) < double('inf')")


def finite_or_null(expr: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN abs({expr}) < double('inf') THEN {expr} END")


def denoised_stddev_sql(stddev: str, mean: str) -> str:
    """Return SQL for the standard deviation, set to exactly 0 if within the rounding tolerance."""
    return f"if({stddev} <= {_ROUNDING_TOLERANCE} * abs({mean}), 0d, {stddev})"


def denoised_stddev(stddev: str, mean: str) -> Column:
    return F.expr(denoised_stddev_sql(stddev, mean))


def stable_mean(expr: str) -> Column:
    """Aggregate function: return the mean, with no rounding error for constant input."""
    return F.expr(f"if(min({expr}) = max({expr}), min({expr}), avg({expr}))")


def stable_variance(expr: str) -> Column:
    """Aggregate function: return the population variance, exactly 0 for constant input."""
    return F.expr(f"if(min({expr}) = max({expr}), 0d, var_pop({expr}))")
