"""Vectorised helpers for the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Entry n keeps the first n bytes of a little-endian 64-bit word.
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds at most ``limit`` bytes and one more text."""
    for batch in filter(len, batches):
        ends = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[1:]
        cuts = np.flatnonzero(np.diff(ends // limit)) + 1
        for start, stop in pairwise([0, *cuts, len(batch)]):
            yield batch.slice(start, stop - start)
    # Workers outlive their tasks, and would keep the memory of the largest while they are idle.
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions whose value differs from the one before, the first included."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and each value's offset in them."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, bounds, data = values.buffers()
    wide = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(bounds, np.int64 if wide else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The stretches of ``data`` between neighbouring byte offsets, without copying them."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs of characters other than ASCII white space, and how many each text has."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return parts.values.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_strings(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A 64-bit hash of each whole value, read eight bytes at a time."""
    data, offsets = get_bytes_and_offsets(values)
    starts, lengths = offsets[:-1], np.diff(offsets)
    eight_bytes_at = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)

    def hash_part(position: np.ndarray, left: np.ndarray) -> np.ndarray:
        part = eight_bytes_at[position] & _BYTE_MASKS[np.minimum(left, 8)]
        return mix64(part + left.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_part(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    further_parts = (lengths[long] - 1) // 8
    owner = np.repeat(long, further_parts)
    skipped = 8 * concat_ranges(1, further_parts)
    np.add.at(
        hashes, owner, hash_part(starts[owner] + skipped, lengths[owner] - skipped)
    )
    return hashes


def hash_ngrams(
    tokens: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` tokens in a row within a text, and how many each text has.

    ``tokens`` holds the token hashes of all texts and ``counts`` their number per text. A text
    with fewer than ``size`` tokens, but at least one, gives one hash of all it has.
    """
    starts = lengths_to_offsets(counts + size - 1)
    spaced = np.zeros(starts[-1] + size, np.uint64)
    spaced[concat_ranges(starts[:-1], counts)] = tokens
    hashes = spaced[: starts[-1]].copy()
    for shift in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += spaced[shift : shift + starts[-1]]
    per_text = np.maximum(counts - size + 1, np.minimum(counts, 1))
    return mix64(hashes[concat_ranges(starts[:-1], per_text)]), per_text
