"""Helpers for building small test inputs and comparing results."""

import io
import warnings
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wearline.schema import CHANNELS, RAW, to_struct_type
from wearline.session import (
    BLOCK_CYCLES_CONF,
    BROADCAST_ROWS_CONF,
    PARTITION_CYCLES_CONF,
    PARTITION_ENGINES_CONF,
)
from wearline.sources.dataset import SCHEMAS

NAN = float("nan")
INF = float("inf")

# Force small inputs through the large-table code paths, with a session time zone far from UTC.
CLUSTER_SCALE_CONF = {
    BLOCK_CYCLES_CONF: "8",
    BROADCAST_ROWS_CONF: "0",
    PARTITION_ENGINES_CONF: "4",
    PARTITION_CYCLES_CONF: "256",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


def make_timestamp(**offset) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(**offset)


def reading(engine_id, cycle, split="train", **columns) -> dict:
    return {
        "engine_id": engine_id,
        "cycle": cycle,
        "dataset_split": split,
        "ingested_at": make_timestamp(),
        **columns,
    }


def telemetry_line(engine_id, cycle, **channels) -> str:
    values = (channels.get(channel, "600.5") for channel in CHANNELS)
    return " ".join(map(str, (engine_id, cycle, *values))) + "  "


def zipped(
    *members: tuple[str, str | bytes], compression=zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(name, content, compression)
    return buffer.getvalue()


def _arrow_table(table_name: str, records) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(to_struct_type(SCHEMAS[table_name]))
    )


def create_table_df(spark, table_name: str, records) -> DataFrame:
    """Create a DataFrame from dicts using an input table's schema. Missing columns are null."""
    return spark.createDataFrame(_arrow_table(table_name, records))


def create_readings_df(spark, records) -> DataFrame:
    return create_table_df(spark, RAW.name, records)


def write_tables(output_dir, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            _arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that column names, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), f"{name} differs"


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns or df.columns)
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]
