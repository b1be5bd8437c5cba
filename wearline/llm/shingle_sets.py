"""Executor-side operations on word shingle sets: MinHash sketches and pairwise comparisons.

Each shingle is stored as a 64-bit hash of its ASCII-lowercased words.
"""

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wearline.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_batches,
    distinct,
    hash_ngrams,
    hash_strings,
    list_array,
    mix64,
    lengths_to_offsets,
    split_words,
)

NUM_MINHASHES = 128
_MULTIPLIERS = (
    mix64(np.arange(NUM_MINHASHES, dtype=np.uint64) + GOLDEN_RATIO_64) | 1
).astype(np.uint32)
_SLICE_BYTES = 512 << 10
_MATRIX_CELLS = 4 << 20


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words, word_counts = split_words(pc.ascii_lower(texts))
    shingles, shingle_counts = hash_ngrams(
        hash_strings(words), word_counts, shingle_words
    )
    return [
        distinct(hashes)
        for hashes in np.split(shingles, lengths_to_offsets(shingle_counts)[1:-1])
    ]


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and the sorted ``shingles``, serialized as bytes."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            sets = _compute_shingle_sets(batch["text"], shingle_words)
            with_sizes = batch.drop_columns("text").append_column(
                "n_shingles", list(map(len, sets))
            )
            yield with_sizes.append_column(
                "shingles", [shingles.tobytes() for shingles in sets]
            )

    schema = texts.drop("text").schema.toNullable()
    return texts.mapInArrow(
        shingle_batches, schema.add("n_shingles", "long").add("shingles", "binary")
    )


def build_minhash_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the shingle set's ``digest`` and 16-bit ``minhashes``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            sets = _compute_shingle_sets(batch["text"], shingle_words)
            sizes = np.array(list(map(len, sets)))
            hashes, starts = (
                np.concatenate(sets).astype(np.uint32),
                lengths_to_offsets(sizes)[:-1],
            )
            signatures, non_empty = np.zeros(
                (len(sets), NUM_MINHASHES), np.uint64
            ), np.flatnonzero(sizes)
            minima = [
                np.minimum.reduceat(hashes * multiplier, starts[non_empty])
                for multiplier in _MULTIPLIERS
            ]
            signatures[non_empty] = np.transpose(minima)
            minhashes = mix64(signatures.ravel()).astype(np.int16)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        hashlib.sha256(shingles).digest()[:20] for shingles in sets
                    ],
                    "minhashes": list_array(
                        minhashes, np.arange(len(sets) + 1) * NUM_MINHASHES
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, minhashes array<smallint>"
    return texts.mapInArrow(sketch_batches, schema)


def sketches_agree(minhashes: list[np.ndarray], least: int) -> np.ndarray:
    """Return a boolean matrix of the sketch pairs with ``least`` or more matching MinHashes."""
    columns = np.array(minhashes).T.copy()
    n_sketches = len(minhashes)
    match_counts = np.zeros((n_sketches, n_sketches), np.uint8)
    for chunk in np.array_split(
        columns, 1 + columns.size * n_sketches // _MATRIX_CELLS
    ):
        match_counts += (
            (chunk[:, :, None] == chunk[:, None, :]).view(np.uint8).sum(0, np.uint8)
        )
    return match_counts >= least


def sets_are_similar(shingles: list[bytes], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix of the set pairs with exact Jaccard similarity >= ``threshold``."""
    n_sets = len(shingles)
    sizes = np.array(list(map(len, shingles))) // 8
    hashes = np.frombuffer(b"".join(shingles), np.uint64)
    order = np.argsort(hashes)
    is_duplicate = np.append(False, np.diff(hashes[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_idx = np.repeat(np.arange(n_sets), sizes)[order[is_shared]]
    col_idx = np.cumsum(~is_duplicate[is_shared]) - 1
    intersection = np.zeros((n_sets, n_sets), np.int64)
    chunk_width = _MATRIX_CELLS // n_sets
    for start in range(0, col_idx.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_width]))
        incidence = np.zeros((n_sets, col_idx[chunk][-1] - start + 1), np.float32)
        incidence[set_idx[chunk], col_idx[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def cluster_within_groups(
    members: DataFrame, compare: Callable[[list], np.ndarray]
) -> DataFrame:
    """Compare all pairs within each small group and return the connected components.

    The columns of ``members`` are a group key, a document id and the value to ``compare``. Each
    output row holds the sorted ``doc_ids`` of a component with two or more documents, so pairs are
    never materialized as rows.
    """

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        columns = (
            [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for batch in batches
        )
        for _, group in groupby(
            (row for batch in columns for row in zip(*batch)), itemgetter(0)
        ):
            values_by_id = {doc_id: value for _, doc_id, value in group}
            doc_ids = np.array(list(values_by_id))
            adjacency = compare(list(values_by_id.values()))
            np.fill_diagonal(adjacency, False)
            unvisited = adjacency.any(axis=1)
            while unvisited.any():
                component = frontier = np.arange(len(unvisited)) == unvisited.argmax()
                while (frontier := adjacency[frontier].any(axis=0) & ~component).any():
                    component = component | frontier
                unvisited &= ~component
                yield doc_ids[component]

    def cluster_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for components in batched(find_components(batches), 1024):
            yield pa.record_batch({"doc_ids": list(components)})

    partitioned = members.toDF("group", "doc_id", "value").repartition("group")
    sorted_members = partitioned.sortWithinPartitions("group", "doc_id")
    return sorted_members.mapInArrow(cluster_batches, "doc_ids array<long>")
