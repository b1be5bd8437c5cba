"""Primary key, not-null and max-length constraint checks for the declared tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wearline.errors import WearlineError
from wearline.schema import RAW, Table


class Violations(NamedTuple):
    """The number of input rows in a write, and how many violate each type of constraint.

    ``clashing_rows`` counts primary key conflicts: rows whose key has no nulls and either
    already exists in the table or is duplicated in the input.
    """

    offered_rows: int
    null_rows: int = 0
    overlong_rows: int = 0
    clashing_rows: int = 0

    @classmethod
    def total(cls, counts: Sequence[Row]) -> "Violations":
        return cls(*(sum(row[name] or 0 for row in counts) for name in cls._fields))

    def refuse_if_any(self, table: str) -> None:
        if self.null_rows or self.overlong_rows or self.clashing_rows:
            raise ConstraintViolationError(table, self)


class ConstraintViolationError(WearlineError):
    """Raised when a write violates a constraint. The target table is left unchanged."""

    def __init__(self, table: str, violations: Violations):
        super().__init__(
            f"Of {violations.offered_rows} rows, some break a constraint of {table}: "
            f"{violations.null_rows} lack a required value, {violations.overlong_rows} have overlong text "
            f"and {violations.clashing_rows} repeat a key."
        )
        self.violations = violations


class _Constraint(NamedTuple):
    column: str
    violation: str
    is_broken: Column
    actual_length: Column


def _build_constraints(table: Table) -> list[_Constraint]:
    not_null = [
        _Constraint(name, "not_null", F.col(name).isNull(), F.lit(None).cast("int"))
        for name in table.required
    ]
    max_length = [
        _Constraint(
            name, "max_length", F.zeroifnull(F.length(name)) > limit, F.length(name)
        )
        for name, limit in table.max_lengths.items()
    ]
    return not_null + max_length


def violates_constraint(table: Table, violation: str | None = None) -> Column:
    """Return a non-null predicate for rows that violate a row-level constraint of ``table``.

    If ``violation`` is given, only that type of constraint is checked.
    """
    rules = (
        rule
        for rule in _build_constraints(table)
        if violation in (None, rule.violation)
    )
    return reduce(or_, (rule.is_broken for rule in rules), F.lit(False))


def enforce_constraints(df: DataFrame, table: Table) -> DataFrame:
    """Return ``df`` with a lazy check that raises if a row violates a row-level constraint."""
    if not (table.required or table.max_lengths):
        return df
    message = f"A row breaks a not-null or length constraint of {table.name}."
    first_col = df.columns[0]
    # Use a projection so that the check is not pushed down into the upstream plan.
    checked_col = F.when(violates_constraint(table), F.raise_error(message)).otherwise(
        F.col(first_col)
    )
    return df.withColumn(first_col, checked_col)


def constraint_rejects(df: DataFrame, table: Table = RAW) -> DataFrame:
    """Return each distinct rejected row, once per violated constraint.

    Adds ``column_name``, ``violation`` and, for max-length violations, ``actual_length``.
    """
    violation_details = [
        F.when(
            rule.is_broken,
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.violation).alias("violation"),
                rule.actual_length.alias("actual_length"),
            ),
        )
        for rule in _build_constraints(table)
    ]
    rejected_df = df.filter(violates_constraint(table)).distinct()
    return rejected_df.select(
        "*", F.inline(F.array_compact(F.array(*violation_details)))
    )


def violation_counts(
    df: DataFrame,
    table: Table,
    group_by: Mapping[str, Column],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Compute the :class:`Violations` fields and the ``ids`` range per ``group_by`` group.

    If ``existing_df`` is given, keys are also checked for conflicts against it. A duplicate key
    is counted in only one group.
    """
    if not table.key:
        counts = df.groupBy(
            *(expr.alias(name) for name, expr in group_by.items())
        ).count()
        return counts.withColumns(
            dict(zip(Violations._fields, [F.col("count"), *[F.lit(0)] * 3]))
        )
    key_cols = list(table.key)
    key_counts = df.groupBy(*key_cols).agg(
        F.count("*").alias("offered_rows"),
        F.count_if(violates_constraint(table, "not_null")).alias("null_rows"),
        F.count_if(violates_constraint(table, "max_length")).alias("overlong_rows"),
        *(
            F.first(name).alias(name)
            for name in table.partition_by
            if name not in key_cols
        ),
    )
    is_duplicate = F.col("offered_rows") > 1
    if existing_df is not None:
        existing_keys = (
            existing_df.select(*key_cols)
            .distinct()
            .withColumn("is_stored", F.lit(True))
        )
        key_counts = key_counts.join(existing_keys, key_cols, "left")
        is_duplicate = is_duplicate | F.col("is_stored")
    has_key = reduce(and_, (F.col(name).isNotNull() for name in key_cols))
    return (
        key_counts.withColumn(
            "clashing_rows", F.when(has_key & is_duplicate, F.col("offered_rows"))
        )
        .groupBy(*(expr.alias(name) for name, expr in group_by.items()))
        .agg(
            *(F.sum(name).alias(name) for name in Violations._fields),
            F.array(F.min(key_cols[0]), F.max(key_cols[0])).alias("ids"),
        )
    )
