"""Sort-based exact deduplication of document texts.

The normalised bytes are range-partitioned on sampled boundaries, Spark's external sort makes equal
texts adjacent, and every text is compared in full with the previous one. Hashes are only used for
partitioning, never to decide that two texts are equal.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.llm.corpus import select_unique_texts
from wearline.llm.scratch import stored

# Range boundaries use this many leading bytes plus a hash, so they stay small for long texts.
_SPLITTER_BYTES = 16
_SLICES_PER_PARTITION = 4
_MIN_SLICE_ROWS = 64


def normalise_case_and_whitespace(text: Column) -> Column:
    """Lowercase the text, collapse runs of whitespace, and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group the documents whose texts are identical after ``normalise``.

    Returns one row per document with ``doc_id``, ``keep_id`` (its group's smallest or largest id),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Null and empty texts form one group. Rows with a null id are dropped, rows that share an id
    are deduplicated, other columns are ignored, and an empty corpus returns no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    id_order = F.asc("doc_id") if keep == "smallest" else F.desc("doc_id")
    text = normalise(F.col("text")) if normalise else F.col("text")
    contents = select_unique_texts(docs).select(
        "doc_id", text.cast("binary").alias("content"), F.lit(1).alias("group_size")
    )
    is_slice_head = F.col("slice").isNotNull() & (F.col("doc_id") == F.col("keep_id"))
    runs = stored(
        _aggregate_sorted_runs(_with_skew_slices(contents), id_order, "slice").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.sha2("content", 256).alias("text_sha256"),
            F.when(is_slice_head, F.col("content")).alias("content"),
        )
    )
    # One row per slice, and there are at most eight slices per shuffle partition.
    slice_heads = runs.filter(F.col("content").isNotNull()).select(
        "doc_id", "content", "group_size"
    )
    merged_slices = _aggregate_sorted_runs(slice_heads, id_order).select(
        F.col("doc_id").alias("keep_id"),
        F.struct("keep_id", "group_size").alias("whole"),
    )
    keep_id = F.coalesce("whole.keep_id", "keep_id")
    return runs.join(F.broadcast(merged_slices), "keep_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("whole.group_size", "group_size").alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        "text_sha256",
    )


def _with_skew_slices(contents: DataFrame) -> DataFrame:
    """Add ``slice``, a salt that spreads skewed texts across partitions; null for other texts."""
    num_partitions = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_rows = max(
        contents.count() / (num_partitions * _SLICES_PER_PARTITION), _MIN_SLICE_ROWS
    )
    hashed = contents.withColumn("hash", F.xxhash64("content"))
    # Fewer than four texts per shuffle partition can be this frequent.
    hot_keys = hashed.groupBy("hash").count().filter(F.col("count") > slice_rows)
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("count") / slice_rows))
    joined = hashed.join(F.broadcast(hot_keys), "hash", "left")
    return joined.select(*contents.columns, salt.alias("slice"))


def _aggregate_sorted_runs(
    contents: DataFrame, id_order: Column, *salt_cols: str
) -> DataFrame:
    """Sort by content, and give each run of equal rows its first id and total ``group_size``."""
    keys = ["leading_bytes", "hash", *salt_cols]
    partitioned = contents.withColumns(
        {
            "leading_bytes": F.substring("content", 1, _SPLITTER_BYTES),
            "hash": F.xxhash64("content"),
        }
    ).repartitionByRange(*keys)
    sorted_window = Window.partitionBy(*keys).orderBy("content", id_order)
    running_window = sorted_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_run_start = ~F.col("content").eqNullSafe(F.lag("content").over(sorted_window))
    return (
        partitioned.withColumn("opener", F.when(is_run_start, F.col("doc_id")))
        .withColumn("keep_id", F.last("opener", ignorenulls=True).over(running_window))
        .withColumn(
            "group_size", F.sum("group_size").over(Window.partitionBy(*keys, "content"))
        )
    )
