"""Spark session setup, library configuration, and the shared working directory."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wearline.errors import WearlineError

# Size, in cycles, of the blocks that long series are split into.
BLOCK_CYCLES_CONF = "spark.wearline.blockCycles"
# Maximum row count for the broadcast side of a join.
BROADCAST_ROWS_CONF = "spark.wearline.broadcastRows"
# Number of consecutive engine ids, and of cycles, per partition of a new table.
PARTITION_ENGINES_CONF = "spark.wearline.partitionEngines"
PARTITION_CYCLES_CONF = "spark.wearline.partitionCycles"
# Connection string of the relational database that predictions are published to.
JDBC_URL_CONF = "spark.wearline.jdbcUrl"

# The JVM does not JIT-compile methods above this size, so wide stages skip whole-stage codegen.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Spark would otherwise keep a job's shuffle files until its next garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid recompiling wide plans for every task of the daily job or every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    **WIDE_ROW_SETTINGS,
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_Result = TypeVar("_Result")


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults; other settings come from the cluster."""
    settings = {**_SESSION_DEFAULTS, **(config or {})}
    return SparkSession.builder.appName("wearline").config(map=settings).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` within a ``with`` block.

    Settings that already have the requested value are skipped, so blocks that overlap across
    threads do not leak an override.
    """
    current_values = {name: spark.conf.get(name, None) for name in settings}
    values_to_restore = {
        name: value for name, value in current_values.items() if value != settings[name]
    }
    for name in values_to_restore:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in values_to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_block_cycles(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_CYCLES_CONF, "4096"))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, "500000"))


def get_engines_per_partition(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITION_ENGINES_CONF, "256"))


def get_cycles_per_partition(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITION_CYCLES_CONF, "65536"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor reaches, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then works under its SQL warehouse folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise WearlineError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/wearline-work"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/wearline-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], _Result]
) -> list[_Result]:
    """Run independent Spark jobs concurrently to keep the cluster fully utilised."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
