"""Intermediate tables materialized on shared storage, so they survive executor loss."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wearline.session import new_work_dir, session_settings
from wearline.sources.folders import Folder

_WRITE_CONF = {
    # Shuffle files are not read again once the table is written, so free their disk immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: they are buffered off-heap several times, and the buffers persist.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as a new Parquet table and return a DataFrame that reads it.

    Adaptive query execution splits a skewed join key only if both sides are shuffled for the join,
    so materialize an aggregate before joining skewed rows to it.
    """
    spark = df.sparkSession
    path = path or new_work_dir(spark)
    with session_settings(spark, _WRITE_CONF):
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Temporary directory for one operator's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_work_dir(spark)).absolute()

    def __enter__(self) -> "Scratch":
        self._folder.make()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return self._folder.unused_child().path

    def store(self, df: DataFrame) -> DataFrame:
        return stored(df, self.new_path())


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Split a fully qualified path into a PyArrow file system and path, for use inside tasks."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@="))


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    file_system, target_path = resolve_file_system(path)
    parent_dir = target_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, target_path)
