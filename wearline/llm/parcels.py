"""Shuffle large numbers of small records as *parcels*, which are compressed Parquet blobs.

An operator that emits one Spark row per token would shuffle several times its input size. Instead,
each task serialises the records for a shard into a single compressed value, and Spark shuffles
those. With more than ``fanout`` shards, the shuffle runs in several rounds to avoid tiny parcels.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.arrays import run_starts

PARCEL_SCHEMA = "shard long, parcel binary"
# Config key for the bytes of text per shard, which determines the memory required per task.
SHARD_BYTES = "spark.wearline.llm.shardBytes"
# Config key for the maximum number of parcels that a task creates from one batch of records.
FANOUT = "spark.wearline.llm.fanout"

_READ_BATCH_BYTES = 10 << 20


def write_compact_parquet(
    records: pa.Table, sink: pa.NativeFile, floats: str = "PLAIN"
) -> None:
    """Write Parquet with encodings suited to nearly sorted numbers and short strings."""
    encodings = {}
    for field in records.schema:
        if pa.types.is_integer(field.type):
            encodings[field.name] = "DELTA_BINARY_PACKED"
        elif pa.types.is_floating(field.type):
            encodings[field.name] = floats
        elif field.type in (pa.string(), pa.binary()):
            encodings[field.name] = "DELTA_LENGTH_BYTE_ARRAY"
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        records, sink, compression="zstd", column_encoding=encodings, **write_options
    )


def unpack(parcels: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialise one or more parcels into a single table, including the ``shard`` column."""
    files = (pq.ParquetFile(pa.BufferReader(parcel.as_buffer())) for parcel in parcels)
    return pa.concat_tables(
        file.read(use_threads=False) for file in files
    ).combine_chunks()


@dataclass(frozen=True)
class Router:
    """Routes records to shards numbered from 0 to ``shards - 1``."""

    shards: int
    fanout: int

    @classmethod
    def sized_for(cls, texts: DataFrame) -> "Router":
        """Create a router with enough shards for each shard of ``texts`` to fit in task memory."""
        spark = texts.sparkSession
        total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
        shard_bytes = int(spark.conf.get(SHARD_BYTES, str(6 << 20)))
        min_shards = min(
            spark.sparkContext.defaultParallelism, 1 + total_bytes // (256 << 10)
        )
        fanout = max(int(spark.conf.get(FANOUT, "256")), 2)
        return cls(max(-(-total_bytes // shard_bytes), min_shards), fanout)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.shards)).astype(np.int64)

    def pack(self, records: pa.Table, shard_ids: np.ndarray) -> pa.RecordBatch:
        """Serialise records into parcels, routing each by its ``shard_ids`` entry. Runs in a task."""
        return _pack(
            records.append_column("shard", pa.array(shard_ids)), self._strides()[0]
        )

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Shuffle and repack until every parcel contains records for a single shard."""
        for stride in self._strides()[1:]:
            parcels = _partition_by_shard(parcels).mapInArrow(
                partial(_repack, stride), PARCEL_SCHEMA
            )
        return parcels

    def map_shards(
        self,
        parcels: DataFrame,
        func: Callable[[int, pa.Table], pa.RecordBatch | pa.Table],
        schema: str,
        if_empty: pa.Schema | None = None,
    ) -> DataFrame:
        """Call ``func`` once per non-empty shard with the shard id and all of its records.

        Pass the record schema as ``if_empty`` to call ``func`` for empty shards as well.
        """

        def process_shard(group: pa.Table) -> pa.Table:
            records = unpack(group["parcel"]).drop_columns("shard")
            return pa.table(func(group["shard"][0].as_py(), records))

        routed = self.deliver(parcels)
        if if_empty is not None:
            empty_parcel = _serialise_parcel(
                if_empty.append(pa.field("shard", pa.int64())).empty_table()
            )
            all_shards = parcels.sparkSession.range(
                self.shards, numPartitions=1 + self.shards // 2**16
            )
            routed = routed.union(all_shards.select("id", F.lit(empty_parcel)))
        return routed.groupBy("shard").applyInArrow(process_shard, schema)

    def map_loads(
        self,
        parcels: DataFrame,
        func: Callable[[int, Iterator[pa.Table]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with a shard id and an iterator over size-bounded chunks of its records.

        A skewed shard may be split across several tasks.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, chunks in _unpack_by_shard(batches):
                yield from func(
                    shard, (chunk.drop_columns("shard") for chunk in chunks)
                )

        return _partition_by_shard(self.deliver(parcels)).mapInArrow(
            process_partition, schema
        )

    def _strides(self) -> list[int]:
        """Return the number of consecutive shards that share a parcel in each shuffle round."""
        strides = [1]
        while strides[0] * self.fanout < self.shards:
            strides.insert(0, strides[0] * self.fanout)
        return strides


def _partition_by_shard(parcels: DataFrame) -> DataFrame:
    return parcels.hint("rebalance", "shard").sortWithinPartitions("shard")


def _serialise_parcel(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    write_compact_parquet(records, sink, floats="BYTE_STREAM_SPLIT")
    return sink.getvalue().to_pybytes()


def _pack(records: pa.Table, stride: int) -> pa.RecordBatch:
    shuffle_keys = records["shard"].to_numpy() // stride
    downcast_keys = shuffle_keys.astype(np.min_scalar_type(shuffle_keys.max(initial=0)))
    order = np.argsort(downcast_keys, kind="stable")
    starts, records = run_starts(downcast_keys[order]), records.combine_chunks()
    parcels = [
        _serialise_parcel(records.take(order[start:end]))
        for start, end in pairwise([*starts, len(order)])
    ]
    columns = {
        "shard": shuffle_keys[order[starts]],
        "parcel": pa.array(parcels, pa.binary()),
    }
    return pa.record_batch(columns)


def _repack(stride: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, chunks in _unpack_by_shard(batches):
        for chunk in chunks:
            yield _pack(chunk, stride)


def _unpack_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.Table]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["parcel"])
    )
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        yield shard, _unpack_in_batches(parcel for _, parcel in shard_rows)


def _unpack_in_batches(parcels: Iterator[pa.BinaryScalar]) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for parcel in parcels:
        buffered.append(parcel)
        buffered_bytes += parcel.as_buffer().size
        if buffered_bytes >= _READ_BATCH_BYTES:
            yield unpack(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield unpack(buffered)
