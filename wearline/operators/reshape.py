"""Helpers for unpivoting wide tables to long format and creating small result DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.schema import INFORMATIVE_SENSORS, to_struct_type, get_feature_names


def unpivot_features(
    features: DataFrame, leading: Sequence[str], trailing: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and sensor, with six features named ``s`` to ``delta_s``."""
    value_columns = get_feature_names(["s"])
    column_groups = ", ".join(
        f"({', '.join(get_feature_names([s]))}) AS {s}" for s in INFORMATIVE_SENSORS
    )
    # Unpivoting into multiple value columns is only supported in SQL.
    unpivot_clause = f"UNPIVOT INCLUDE NULLS (({', '.join(value_columns)}) FOR sensor IN ({column_groups}))"
    unpivoted_df = features.sparkSession.sql(
        f"SELECT * FROM {{features}} {unpivot_clause}", features=features
    )
    return unpivoted_df.select(*leading, "sensor", *value_columns, *trailing)


def unpivot_stored_features(
    features: DataFrame, leading: Sequence[str], trailing: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a stored table like :func:`unpivot_features`, using one scan per sensor.

    This keeps similar values together, so the output compresses better when written.
    """

    def select_sensor(sensor: str) -> DataFrame:
        feature_columns = (
            F.col(source).alias(target)
            for source, target in zip(
                get_feature_names([sensor]), get_feature_names(["s"])
            )
        )
        return features.select(
            *leading, F.lit(sensor).alias("sensor"), *feature_columns, *trailing
        )

    return reduce(DataFrame.union, map(select_sensor, INFORMATIVE_SENSORS))


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    build_aggregates: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
    columns_per_scan: int | None = None,
) -> DataFrame:
    """Return one row of aggregates per group and column, with the column name in ``name_column``.

    Only the aggregated results are unpivoted. Spark skips code generation for very wide
    aggregations, so a small ``columns_per_scan`` is several times faster on a stored columnar table.
    """
    summaries = [
        F.struct(
            F.lit(column).alias(name_column),
            *(
                aggregate.alias(name)
                for name, aggregate in build_aggregates(column).items()
            ),
        )
        for column in columns
    ]
    batch_dfs = [
        df.groupBy(*by).agg(F.array(*batch).alias("_summaries"))
        for batch in batched(summaries, columns_per_scan or len(summaries))
    ]
    return reduce(DataFrame.union, batch_dfs).select(*by, F.inline("_summaries"))


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local records, using Arrow so no Python worker is needed."""
    schema = to_struct_type(schema)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
