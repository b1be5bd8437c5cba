"""Approximate quantiles from mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.reshape import summarise_columns

# A KLL sketch is exact up to this many values. Beyond that, its rank error is under 0.04% with
# 99% confidence.
_SKETCH_SIZE = 8192
_MERGE_BUCKETS = 256


def compute_approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count``, ``least``, ``greatest`` and quantiles per group and column.

    Columns with no values in a group are omitted. Only the quantiles are approximate, and each is
    an actual input value. Sketches are merged in two stages because a large group has one sketch
    from every task.
    """
    partial_sketches_df = summarise_columns(
        df.select(
            *by, *columns, (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")
        ),
        columns,
        name_column,
        lambda column: {
            "value_count": F.count(column),
            "least": F.min(column),
            "greatest": F.max(column),
            "sketch": F.kll_sketch_agg_double(column, _SKETCH_SIZE),
        },
        by=[*by, "_lane"],
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _SKETCH_SIZE)
    quantile_values = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(quantiles.values()))
    )
    return (
        partial_sketches_df.filter(F.col("value_count") > 0)
        .groupBy(*by, name_column)
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            *(
                quantile_values[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
