"""Column expressions for remaining useful life (RUL) and prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.schema import RUL_CAP


def remaining_cycles() -> Column:
    """Return the number of cycles from a reading to the last observed cycle of its series."""
    return F.col("max_cycle") - F.col("cycle")


def capped_rul(rul: Column, cap: int = RUL_CAP) -> Column:
    """Return the piecewise-linear RUL, capped at ``cap``. Unlike ``least``, this preserves nulls."""
    return F.when(rul > cap, cap).otherwise(rul).cast("int")


def failure_flag() -> Column:
    """Return 1 for the last observed cycle of a series and 0 otherwise."""
    return (F.col("cycle") == F.col("max_cycle")).cast("int")


def mae(error: Column | str) -> Column:
    """Aggregate function: return the mean absolute error."""
    return F.avg(F.abs(error))


def rmse(error: Column | str) -> Column:
    """Aggregate function: return the root mean squared error."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def improvement_pct(baseline_error: Column, model_error: Column) -> Column:
    """Return the percentage error reduction over the baseline, or null if its error is 0."""
    return F.try_divide(100 * (baseline_error - model_error), baseline_error)
