"""Exact substring deduplication: remove passages seen in an earlier document, by suffix sorting.

A *window* is a substring of ``min_bytes`` bytes, and its *anchor* is its minimizer: the minimum
hash of its shorter substrings. Equal windows have equal anchors, so sharding the corpus by anchor
lets each shard sort its suffixes independently without missing a match:

1. Each block of documents emits its anchors and receives those that occur in multiple documents.
2. It sends its *fragments*, runs of windows with the same shared anchor, to the anchor's shard.
3. Each shard builds the Burrows-Wheeler transform and longest common prefix (LCP) array of its
   fragments. Rows with a common prefix of ``min_bytes`` are equal windows, and all except those
   from the smallest document id are duplicates.
4. Each block merges the duplicate windows of its documents into spans.

Hashes only determine where bytes are compared, so collisions do not affect the result.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    run_starts,
)
from wearline.llm.collection_bwt import MAX_DEPTH, sort_suffixes
from wearline.llm.corpus import (
    evaluate_once,
    clean_text,
    deduplicate_by_key,
    select_unique_texts,
)
from wearline.llm.parcels import PARCEL_SCHEMA, Router, unpack
from wearline.llm.scratch import Scratch, stored

_SPANS_SCHEMA = "doc_id long, spans array<struct<start: long, end: long>>"
_HASH_BATCH_SIZE = 1 << 15


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, skew_threshold: int = 16_384
) -> DataFrame:
    """Find bytes covered by a ``min_bytes`` substring that occurs in a document with a smaller id.

    Returns ``doc_id`` and ``spans`` for each document with a match. Spans are sorted, maximal
    ``[start, end)`` byte ranges in the UTF-8 text. Repeats within a single document do not count.
    An anchor with more than ``skew_threshold`` fragments is redistributed across all shards.

    Null, empty and short texts have no spans. Rows with a null id are dropped, and the rest are
    deduplicated by id. Extra columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between 1 and {MAX_DEPTH}.")
    texts = select_unique_texts(docs)
    router = Router.sized_for(texts)
    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(router.shards))
    blocks = texts.withColumn("block", block_id).groupBy("block")
    with Scratch(docs.sparkSession) as scratch:
        search = _SubstringSearch(min_bytes, skew_threshold, router, scratch.new_path())

        def emit_anchors(block: pa.Table) -> pa.Table:
            return pa.table(search.report_anchors(block))

        def emit_fragments(block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
            if not len(shared_anchors):
                return shared_anchors
            return pa.table(
                search.send_fragments(block, unpack(shared_anchors["parcel"]))
            )

        anchors = blocks.applyInArrow(emit_anchors, PARCEL_SCHEMA)
        shared_anchors = router.deliver(
            router.map_shards(anchors, search.find_shared_anchors, PARCEL_SCHEMA)
        )
        fragments = blocks.cogroup(shared_anchors.groupBy("shard")).applyInArrow(
            emit_fragments, PARCEL_SCHEMA
        )
        repeats = router.map_shards(fragments, search.find_repeats, PARCEL_SCHEMA)
        return stored(router.map_shards(repeats, search.merge_spans, _SPANS_SCHEMA))


def remove_byte_spans(content: Column, spans: Column) -> Column:
    """Remove ``spans`` from the binary ``content``. Null ``spans`` leave it unchanged."""

    def concat_gaps(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(content).cast("long"))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    return F.when(spans.isNull(), content).otherwise(
        evaluate_once(content, concat_gaps)
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all other columns.

    Characters only partly covered by a span are kept, so texts remain valid UTF-8. Fully duplicated
    documents are dropped. Texts without repeats, including nulls, are unchanged.
    """
    spans_col = f"spans_{uuid.uuid4().hex}"
    unique_docs = deduplicate_by_key(docs)
    doc_spans = find_repeated_spans(unique_docs, min_bytes).toDF(
        f"{spans_col}_id", spans_col
    )
    spans = F.col(spans_col)
    content = clean_text().cast("binary")
    remaining_text = remove_byte_spans(content, spans).cast("string")
    is_fully_covered = F.get(spans, 0)["end"] - F.get(spans, 0)["start"] == F.length(
        content
    )
    return (
        unique_docs.join(doc_spans, F.col("doc_id") == F.col(f"{spans_col}_id"), "left")
        .where(spans.isNull() | ~is_fully_covered)
        .withColumn(
            spans_col,
            evaluate_once(
                content, lambda content: _align_spans_to_characters(content, spans)
            ),
        )
        .withColumn(
            "text", F.when(spans.isNull(), F.col("text")).otherwise(remaining_text)
        )
        .drop(f"{spans_col}_id", spans_col)
    )


def _align_spans_to_characters(content: Column, spans: Column) -> Column:
    def find_boundary(position: Column, step: int) -> Column:
        def is_char_start(offset: Column) -> Column:
            return ~content.substr(offset + 1, F.lit(1)).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        return F.filter(F.sequence(position, position + 3 * step), is_char_start)[0]

    aligned_spans = F.transform(
        spans,
        lambda span: F.struct(
            find_boundary(span["start"], 1).alias("start"),
            find_boundary(span["end"], -1).alias("end"),
        ),
    )
    return F.filter(aligned_spans, lambda span: span["start"] < span["end"])


class _Fragments(NamedTuple):
    """Runs of ``windows`` consecutive windows from ``position`` in a block's concatenated texts."""

    row: np.ndarray
    position: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Fragments":
        return _Fragments(*(column[indexer] for column in self))


@dataclass(frozen=True)
class _SubstringSearch:
    """Executor-side search stages. An anchor is encoded as its shard id and 32 more hash bits."""

    min_bytes: int
    crowd: int
    router: Router
    folder: str

    def report_anchors(self, block: pa.Table) -> pa.RecordBatch:
        """Emit each distinct anchor with its fragment count and whether it spans documents."""
        fragments = self._fragments(*get_bytes_and_offsets(block["text"]))
        order = np.argsort(fragments.anchor)
        anchors = fragments.anchor[order]
        rows = fragments.row[order]
        starts = run_starts(anchors)
        anchor_stats = {
            "anchor": anchors[starts],
            "fragments": np.diff(starts, append=len(order)),
            "shared": np.minimum.reduceat(rows, starts)
            < np.maximum.reduceat(rows, starts),
            "block": np.full(len(starts), block["block"][0].as_py()),
        }
        return self.router.pack(pa.table(anchor_stats), anchors[starts] >> 32)

    def find_shared_anchors(self, shard: int, anchor_stats: pa.Table) -> pa.RecordBatch:
        """Send each block its anchors that occur in multiple documents, flagging skewed ones."""
        anchor_idx, _ = pd.factorize(anchor_stats["anchor"].to_numpy())
        is_shared = (np.bincount(anchor_idx)[anchor_idx] > 1) | anchor_stats[
            "shared"
        ].to_numpy()
        is_skewed = (
            np.bincount(anchor_idx, anchor_stats["fragments"].to_numpy())[anchor_idx]
            > self.crowd
        )
        shared_anchors = pa.table(
            {"anchor": anchor_stats["anchor"], "crowded": is_skewed}
        ).filter(is_shared)
        return self.router.pack(
            shared_anchors, anchor_stats["block"].to_numpy()[is_shared]
        )

    def send_fragments(
        self, block: pa.Table, shared_anchors: pa.Table
    ) -> pa.RecordBatch:
        """Send each distinct fragment of a shared anchor to that anchor's shard.

        Fragments of a skewed anchor are split into windows, each sharded by its own hash. Later
        occurrences of a fragment stay in the block's own shard with null content. Those in a later
        document are known duplicates. Those in the same document are back-references, with the
        distance to the first occurrence stored in ``echo``.
        """
        block = block.sort_by("doc_id")
        data, offsets = get_bytes_and_offsets(block["text"])
        fragments = self._fragments(data, offsets)
        anchor_idx = pd.Index(shared_anchors["anchor"].to_numpy()).get_indexer(
            fragments.anchor
        )
        is_skewed = shared_anchors["crowded"].to_numpy()[anchor_idx[anchor_idx >= 0]]
        fragments = fragments.take(anchor_idx >= 0)
        block_id = block["block"][0].as_py()

        contents = self._content(data, fragments)
        indices = np.arange(len(is_skewed))
        content_idx = contents.dictionary_encode().indices.to_numpy()
        first_seen = fragments.take(_min_by_group(content_idx, indices)[content_idx])
        distance = fragments.position - first_seen.position
        records = pa.table(
            {
                "content": contents.take(pa.array(indices, mask=distance > 0)),
                "first": np.zeros_like(indices),
                "last": fragments.windows - 1,
                "doc_id": block["doc_id"].to_numpy()[fragments.row],
                "start": fragments.position - offsets[fragments.row],
                "echo": np.where(first_seen.row == fragments.row, distance, 0),
                "block": np.full(len(indices), block_id),
            }
        )
        shards = np.where(distance > 0, block_id, fragments.anchor >> 32)
        needs_split = is_skewed & (distance == 0)
        windows, window_shards = self._single_windows(records.filter(needs_split))
        output = pa.concat_tables([records.filter(~needs_split), windows])
        return self.router.pack(
            output, np.concatenate([shards[~needs_split], window_shards])
        )

    def find_repeats(self, shard: int, fragments: pa.Table) -> pa.RecordBatch:
        """Trim each fragment to its ``first`` and ``last`` windows also seen under a smaller id.

        All windows of a fragment overlap, so those two cover exactly its repeated bytes.
        """
        content_rows = np.flatnonzero(fragments["content"].is_valid().to_numpy())
        contents = fragments["content"].combine_chunks().drop_null().dictionary_encode()
        content_idx = contents.indices.to_numpy()
        doc_ids = fragments["doc_id"].to_numpy()[content_rows]
        min_doc_ids = _min_by_group(content_idx, doc_ids)
        is_first_doc = doc_ids == min_doc_ids[content_idx]
        repeat_bounds = self._repeated_windows(contents.dictionary, min_doc_ids)[
            :, content_idx[is_first_doc]
        ]
        bounds = np.array([fragments["first"], fragments["last"]])
        bounds[:, content_rows[is_first_doc]] = (
            bounds[0, content_rows[is_first_doc]] + repeat_bounds
        )
        locations = {name: fragments[name] for name in ("doc_id", "start", "echo")}
        repeats = locations | {"first": bounds[0], "last": bounds[1]}
        has_repeat = bounds[0] <= bounds[1]
        block_ids = fragments["block"].to_numpy()
        return self.router.pack(
            pa.table(repeats).filter(has_repeat), block_ids[has_repeat]
        )

    def merge_spans(self, block_id: int, repeats: pa.Table) -> pa.RecordBatch:
        """Resolve back-references (``echo``), then merge overlapping or adjacent spans."""
        doc_idx, doc_ids = pd.factorize(repeats["doc_id"].to_numpy())
        start = doc_idx << 32 | repeats["start"].to_numpy()
        backref = repeats["echo"].to_numpy()
        source_idx, _ = pd.factorize(start - backref)
        first = _min_by_group(
            source_idx, np.where(backref, self.min_bytes, repeats["first"])
        )[source_idx]
        last = -_min_by_group(source_idx, -np.where(backref, -1, repeats["last"]))[
            source_idx
        ]
        starts = np.sort((start + first)[first <= last])
        ends = np.sort((start + last + self.min_bytes)[first <= last])
        is_span_start = starts > np.append(-1, ends[:-1])
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        byte_ranges = [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
        doc_starts = run_starts(starts >> 32)
        spans = pa.StructArray.from_arrays(byte_ranges, ["start", "end"])
        spans_by_doc = list_array(spans, np.append(doc_starts, len(starts)))
        return pa.record_batch(
            {"doc_id": doc_ids[starts[doc_starts] >> 32], "spans": spans_by_doc}
        )

    def _repeated_windows(self, contents: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
        """Return each content's first and last windows that also occur under a smaller id."""
        data, offsets = get_bytes_and_offsets(contents)
        suffixes = sort_suffixes(data, offsets, self.min_bytes, self.folder)
        window_idx = np.cumsum(suffixes.common[suffixes.rows] < self.min_bytes) - 1
        content_idx = np.searchsorted(offsets, suffixes.positions, "right") - 1
        is_repeat = (
            doc_ids[content_idx]
            > _min_by_group(window_idx, doc_ids[content_idx])[window_idx]
        )
        content_idx = content_idx[is_repeat]
        window_offset = suffixes.positions[is_repeat] - offsets[content_idx]
        bounds = np.full((2, len(doc_ids)), [[self.min_bytes], [-1]])
        np.minimum.at(bounds[0], content_idx, window_offset)
        np.maximum.at(bounds[1], content_idx, window_offset)
        return bounds

    def _fragments(self, data: np.ndarray, offsets: np.ndarray) -> _Fragments:
        """Split each text into runs of mutually overlapping windows with the same anchor."""
        anchor_bytes = max(self.min_bytes // 2 - 1, 1)
        max_windows = self.min_bytes - anchor_bytes + 1
        window_ends = np.maximum(offsets[1:] - self.min_bytes + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[window_ends] = True
        starts = [offsets[:0]]
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, len(data) - self.min_bytes + 1, _HASH_BATCH_SIZE):
            chunk = data[start : start + _HASH_BATCH_SIZE + self.min_bytes - 1]
            minimizers = _sliding_reduce(
                _substring_hashes(chunk, anchor_bytes), max_windows, np.minimum
            )
            is_run_start = is_boundary[start : start + len(minimizers)]
            is_run_start[run_starts(minimizers)] = True
            starts.append(start + np.flatnonzero(is_run_start))
            anchors.append(minimizers[starts[-1] - start])
        starts = np.concatenate(starts)
        anchors = self._addressed(np.concatenate(anchors))
        row = np.repeat(
            np.arange(len(window_ends)), np.diff(np.searchsorted(starts, offsets))
        )
        ends = np.minimum(np.append(starts[1:], len(data)), window_ends[row])
        fragment_counts = -(-np.maximum(ends - starts, 0) // max_windows)
        run_idx = np.repeat(np.arange(len(starts)), fragment_counts)
        position = starts[run_idx] + max_windows * concat_ranges(0, fragment_counts)
        window_counts = np.minimum(ends[run_idx] - position, max_windows)
        return _Fragments(row[run_idx], position, window_counts, anchors[run_idx])

    def _single_windows(self, records: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """Explode fragments into one record per window, and return each window's hash shard."""
        data, offsets = get_bytes_and_offsets(records["content"])
        counts = records["last"].to_numpy() + 1
        row = np.repeat(np.arange(len(counts)), counts)
        window_offset = concat_ranges(0, counts)
        position = offsets[row] + window_offset
        hashes = self._addressed(_substring_hashes(data, self.min_bytes)[position])
        contents = self._content(
            data, _Fragments(row, position, np.ones_like(row), hashes)
        )
        metadata = records.drop_columns(["content", "first", "last"]).take(row)
        return (
            pa.table(
                [contents, window_offset, window_offset, *metadata.columns],
                records.column_names,
            ),
            hashes >> 32,
        )

    def _addressed(self, hashes: np.ndarray) -> np.ndarray:
        mixed = mix64(hashes)
        return (
            self.router.shard_of(mixed >> 32) << 32 | mixed.view(np.int64) & 0xFFFFFFFF
        )

    def _content(self, data: np.ndarray, fragments: _Fragments) -> pa.BinaryArray:
        lengths = fragments.windows + self.min_bytes - 1
        width = lengths.max(initial=1)
        padded = sliding_window_view(np.pad(data, (0, width)), width)[
            fragments.position
        ]
        valid_mask = np.tri(width, dtype=bool)[lengths - 1]
        return binary_array(padded[valid_mask], lengths_to_offsets(lengths))


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    multipliers = iter(mix64(np.arange(1, 18, dtype=np.uint64)) | 1)
    hashes = _sliding_reduce(
        data.astype(np.uint64), length, lambda a, b: a * next(multipliers) + b
    )
    return hashes * GOLDEN_RATIO_64


def _min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group, given zero-based group ids."""
    minima = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima
