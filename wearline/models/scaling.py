"""Z-score standardisation of model inputs."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.values import denoised_stddev
from wearline.operators.reshape import summarise_columns


@dataclass(frozen=True)
class Scaling:
    """Per-column means and population standard deviations over ``row_count`` training rows.

    Nulls get a z-score of 0 (mean imputation), as do all values of a zero-variance column.
    """

    means: dict[str, float]
    deviations: dict[str, float]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute column statistics. Materialise ``df`` first: it is scanned once per 14 columns."""

        def build_aggregates(name: str) -> dict[str, Column]:
            return {
                "rows": F.expr("count(*)"),
                "mean": F.expr(f"avg({name})"),
                "deviation": denoised_stddev(f"stddev_pop({name})", f"avg({name})"),
            }

        stats_df = summarise_columns(
            df, columns, "name", build_aggregates, columns_per_scan=14
        )
        stats_by_column = {row.name: row for row in stats_df.collect()}
        return cls(
            {name: _finite_or_zero(stats_by_column[name].mean) for name in columns},
            {
                name: _finite_or_zero(stats_by_column[name].deviation)
                for name in columns
            },
            stats_by_column[columns[0]].rows,
        )

    @property
    def columns(self) -> list[str]:
        return list(self.means)

    def only(self, columns: Sequence[str]) -> "Scaling":
        return Scaling(
            {name: self.means[name] for name in columns},
            {name: self.deviations[name] for name in columns},
            self.row_count,
        )

    def scores(self) -> Column:
        """Return the z-scores as an array column.

        One expression per column would compile to a method too large for the JVM to optimise.
        """
        means, stddevs = (
            _double_array(stats.values()) for stats in (self.means, self.deviations)
        )
        return F.transform(
            F.expr(f"array({', '.join(self.columns)})"),
            lambda value, i: F.coalesce(
                F.try_divide(value - means[i], stddevs[i]), F.lit(0.0)
            ),
        )

    def vector(self) -> Column:
        """Return the z-scores as an MLlib vector column."""
        return array_to_vector(self.scores())


def _finite_or_zero(value: float | None) -> float:
    return value if value is not None and math.isfinite(value) else 0.0


def _double_array(values: Iterable[float]) -> Column:
    return F.expr(f"array({', '.join(f'{value}d' for value in values)})")
