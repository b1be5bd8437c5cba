"""Write web pages as WARC archives, and read archives of any size in parallel.

Every record is its own gzip member. A read task scans its byte range for the gzip magic number,
validates each candidate by decoding it, and emits the records that start inside the range.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wearline.llm.corpus import clean_text, deduplicate_by_key
from wearline.llm.scratch import Scratch, resolve_file_system, stored, whole_file
from wearline.llm.warc_records import (
    PAGE_ID_HEADER,
    RangeScanner,
    Record,
    encode_record,
    payload_digest,
)
from wearline.sources.folders import Folder

_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new or empty ``output_dir``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page ID gets the
    response record and the others get revisit records that refer to it. Each task writes one
    file. Returns the ``path`` and record count (``records``) of each file.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Rows with a null ID
    are dropped, rows are deduplicated by ID, and other columns are ignored. Empty input produces
    no files.
    """
    target = Folder(pages_df.sparkSession, output_dir).absolute()
    if target.names():
        raise FileExistsError(f"{target.path} is not empty.")
    target.make()
    root = target.path
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        if (first_row := next(rows, None)) is None:
            return
        path = f"{root}/part-{TaskContext.get().partitionId():06}.warc.gz"
        record_count = 0
        with whole_file(path) as archive:
            for row in chain([first_row], rows):
                archive.write(
                    encode_record(*(value.as_py() for value in row), warc_date)
                )
                record_count += 1
        yield pa.record_batch({"path": [path], "records": [record_count]})

    payloads_df = deduplicate_by_key(
        pages_df.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        F.col("page_id").cast("long"),
        clean_text("url").alias("url"),
        clean_text("html").cast("binary").alias("payload"),
    )
    with Scratch(pages_df.sparkSession) as scratch:
        candidates_df = payloads_df.where(F.length("payload") >= min_revisit_bytes)
        digests_df = scratch.store(
            candidates_df.select("page_id", F.sha2("payload", 256).alias("digest"))
        )
        originals_df = digests_df.groupBy("digest").agg(
            F.min("page_id").alias("original_id")
        )
        revisits_df = digests_df.join(scratch.store(originals_df), "digest").where(
            "page_id != original_id"
        )
        records_df = payloads_df.join(revisits_df.drop("digest"), "page_id", "left")
        return stored(
            records_df.mapInArrow(write_partition, "path string, records long")
        )


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 32 << 20
) -> DataFrame:
    """Read all valid records from the ``*.warc.gz`` files at ``path``, in ``range_bytes`` splits.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to_record``, ``page_id``
    (null in third-party archives), ``url``, ``date``, ``payload`` and ``payload_digest``. The
    digest is computed from the payload. Revisit records have no payload, so they use the digest
    of the original declared in their header.

    Corrupt or truncated gzip members are skipped, and reading resumes at the next valid one. The
    result does not depend on ``range_bytes``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in _read_records(**byte_range):
                rows.append(_record_to_row(byte_range["path"], record))
                batch_bytes += len(record.block) + record.end - record.start
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    )
    files_df = (
        reader.load(path)
        .where("length > 0")
        .select("path", "length", start_offsets.alias("start"))
    )
    end_offset = F.least(F.col("start") + range_bytes, "length")
    ranges_df = stored(files_df.select("path", "start", end_offset.alias("end")))
    total_bytes = ranges_df.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    num_partitions = max(
        total_bytes // max(range_bytes, _BATCH_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    records_df = _align_byte_ranges(ranges_df, num_partitions).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df.withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "date": F.try_to_timestamp("date"),
        }
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with its size, and resolve each revisit to its original page.

    A revisit takes ``payload_bytes`` and ``refers_to`` (the page ID) from its original record.
    Both are null if the original is not in the input.
    """
    sizes_df = records_df.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    sizes_df = stored(sizes_df)
    is_revisit = F.col("record_type") == "revisit"
    originals_df = stored(
        sizes_df.where(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.min("payload_bytes").alias("payload_bytes"),
            F.min("page_id").alias("refers_to"),
        )
    )
    revisits_df = sizes_df.where(is_revisit).drop("payload_bytes")
    resolved_df = revisits_df.join(originals_df, "refers_to_record", "left")
    return sizes_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _align_byte_ranges(ranges_df: DataFrame, num_partitions: int) -> DataFrame:
    """Advance each range's start past any overlapping record that starts in an earlier range.

    Otherwise, an archive embedded uncompressed in such a record would be misread as top-level
    records of the file.
    """

    def add_max_end_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scans = (_read_records(**byte_range) for byte_range in batch.to_pylist())
            end_offsets = [
                max((record.end for record in scan), default=0) for scan in scans
            ]
            yield batch.append_column("reach", pa.array(end_offsets, pa.int64()))

    file_window = Window.partitionBy("path").orderBy("start")
    non_final_df = ranges_df.withColumn(
        "next", F.lead("start").over(file_window)
    ).where("next > 0")
    schema = "path string, start long, end long, reach long"
    end_offsets_df = (
        non_final_df.drop("next")
        .repartition(num_partitions)
        .mapInArrow(add_max_end_offsets, schema)
    )
    max_preceding_end = F.max("reach").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    joined_df = ranges_df.join(end_offsets_df, ranges_df.columns, "left")
    aligned_df = joined_df.select(
        "path", F.greatest("start", max_preceding_end).alias("start"), "end"
    )
    return stored(aligned_df).repartition(num_partitions)


def _read_records(path: str, start: int, end: int) -> Iterator[Record]:
    filesystem, file_path = resolve_file_system(path)
    with filesystem.open_input_file(file_path) as file:
        yield from RangeScanner(file).records(start, end)


def _record_to_row(path: str, record: Record) -> dict:
    fields, payload = record.fields, record.payload()
    declared_digest = (
        fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    )
    is_revisit = fields["warc-type"] == "revisit"
    return {
        "path": path,
        "offset": record.start,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": fields.get(PAGE_ID_HEADER.lower()),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": declared_digest if is_revisit else payload_digest(payload),
        "payload": payload,
    }
