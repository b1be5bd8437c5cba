"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of many strings.

Each pass inserts one more symbol of every string, from the last column to the first. It streams
the BWT and the longest common prefix (LCP) array from one pair of files into the next, while
computing the insertion rows for the next pass (Bauer, Cox, Rosone and Sciortino, "Lightweight
LCP construction for next-generation sequencing datasets", 2012).

Rows are the suffixes in sorted order. A string's empty suffix is inserted when its last column is
reached, so end markers enter the BWT only in the final pass and need no dedicated symbol.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wearline.llm.arrays import lengths_to_offsets
from wearline.llm.scratch import resolve_file_system

MAX_DEPTH = 0xFFFF
_CHUNK_ROWS = 1 << 17
_SYMBOLS = np.arange(256, dtype=np.uint8)
_Chunk = tuple[np.ndarray, np.ndarray]


class SuffixOrder(NamedTuple):
    """The sorted suffixes of a string collection, including empty suffixes.

    ``transform`` is the BWT: the byte preceding each suffix (0 for a whole string). ``common`` is
    the LCP length with the previous row, capped at the depth. For suffixes at least that long,
    ``rows`` holds their row indices in ascending order and ``positions`` their offsets in the data.
    """

    transform: np.ndarray
    common: np.ndarray
    rows: np.ndarray
    positions: np.ndarray


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, depth: int, temp_dir: str
) -> SuffixOrder:
    """Sort the suffixes of the strings delimited by ``offsets``, spilling to ``temp_dir``."""
    lengths = np.diff(offsets)
    string_ids = rows = lcp_updates = np.empty(0, np.int64)
    symbol_counts = np.zeros(256, np.int64)
    size = 0
    long_suffixes = []
    with _PassFiles(temp_dir, np.min_scalar_type(depth)) as files:
        for column in range(lengths.max(initial=0), -1, -1):
            new_ids = np.flatnonzero(lengths == column)
            rows = np.concatenate([len(string_ids) + np.arange(len(new_ids)), rows])
            string_ids = np.concatenate([new_ids, string_ids])
            positions, size = offsets[string_ids] + column, size + len(string_ids)
            symbols = (
                data[positions - 1] if column else np.zeros(len(string_ids), np.uint8)
            )

            insertion_points = rows - np.arange(len(rows))
            for tracked_rows, _ in long_suffixes:
                tracked_rows += np.searchsorted(insertion_points, tracked_rows, "right")
            if (is_long := lengths[string_ids] - column >= depth).any() or not column:
                long_suffixes.append((rows[is_long], positions[is_long]))

            chunks = files.rewrite(size, rows, symbols, lcp_updates)
            symbol_counts += np.bincount(symbols, minlength=256)
            first_rows = (
                np.count_nonzero(lengths >= column - 1)
                + lengths_to_offsets(symbol_counts)[:-1]
            )
            rows, lcp_updates = _extend_suffixes(chunks, rows, first_rows, depth)
            string_ids = string_ids[np.argsort(symbols, kind="stable")]
        bwt, lcp = files.read_whole()
    rows, positions = map(np.concatenate, zip(*long_suffixes))
    order = np.argsort(rows, kind="stable")
    return SuffixOrder(bwt, lcp, rows[order], positions[order])


class _PassFiles:
    """Sequentially accessed BWT and LCP files, stored in a new temporary directory."""

    def __init__(self, parent_dir: str, lcp_dtype: np.dtype):
        self._system, self._folder = resolve_file_system(
            f"{parent_dir}/{uuid.uuid4().hex}"
        )
        self._types = {"transform": np.dtype(np.uint8), "common": lcp_dtype}
        self._passes = 0

    def __enter__(self) -> "_PassFiles":
        self._system.create_dir(self._folder)
        for name in self._types:
            self._system.open_output_stream(self._path(name)).close()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete_dir(self._folder)

    def _path(self, name: str, pass_offset: int = 0) -> str:
        return f"{self._folder}/{name}-{self._passes + pass_offset}"

    def rewrite(
        self, size: int, rows: np.ndarray, symbols: np.ndarray, lcp_updates: np.ndarray
    ) -> Iterator[_Chunk]:
        """Insert ``symbols`` at ``rows`` and apply ``lcp_updates``, yielding each written chunk."""
        with (
            self._system.open_input_stream(self._path("transform")) as bwt_in,
            self._system.open_input_stream(self._path("common")) as lcp_in,
            self._system.open_output_stream(self._path("transform", 1)) as bwt_out,
            self._system.open_output_stream(self._path("common", 1)) as lcp_out,
        ):
            for start in range(0, size, _CHUNK_ROWS):
                end = min(start + _CHUNK_ROWS, size)
                inserted = slice(*np.searchsorted(rows, [start, end]))
                is_old = np.ones(end - start, bool)
                is_old[rows[inserted] - start] = False
                bwt, lcp = (
                    np.zeros(end - start, dtype) for dtype in self._types.values()
                )
                for values, stream in (bwt, bwt_in), (lcp, lcp_in):
                    num_bytes = (end - start - len(rows[inserted])) * values.itemsize
                    values[is_old] = np.frombuffer(stream.read(num_bytes), values.dtype)
                bwt[rows[inserted] - start] = symbols[inserted]
                updates = lcp_updates[
                    slice(*np.searchsorted(lcp_updates, [start << 16, end << 16]))
                ]
                lcp[(updates >> 16) - start] = updates & MAX_DEPTH
                bwt_out.write(bwt)
                lcp_out.write(lcp)
                yield bwt, lcp
        for name in self._types:
            self._system.delete_file(self._path(name))
        self._passes += 1

    def read_whole(self) -> list[np.ndarray]:
        arrays = []
        for name, dtype in self._types.items():
            with self._system.open_input_stream(self._path(name)) as file:
                arrays.append(np.frombuffer(file.read(), dtype))
        return arrays


def _extend_suffixes(
    chunks: Iterator[_Chunk], rows: np.ndarray, first_rows: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the suffixes at ``rows`` by their BWT symbol; return the new rows and LCP updates.

    The k-th row with symbol c maps to row ``first_rows[c] + k`` (the LF mapping). That row's LCP
    is one more than the minimum LCP since the previous c. Only an extended suffix and its
    successor get a new LCP, and each update is packed as ``row << 16 | lcp``.
    """
    next_row = first_rows.copy()
    running_min = np.full(256, -1)
    start = 0
    new_rows = [rows[:0]]
    lcp_updates = [rows[:0]]
    for bwt, lcp in chunks:
        size = len(bwt)
        is_new = np.zeros(size, bool)
        is_new[rows[slice(*np.searchsorted(rows, [start, start + size]))] - start] = (
            True
        )
        by_symbol = np.argsort(bwt, kind="stable")
        bounds = np.append(np.searchsorted(bwt, _SYMBOLS, sorter=by_symbol), size)
        present = np.flatnonzero(np.diff(bounds))

        is_new = is_new[by_symbol]
        needs_update = is_new | np.roll(is_new, 1)
        # A symbol's first row may be the successor of a new row in an earlier chunk.
        needs_update[bounds[present]] = True
        changed = np.flatnonzero(needs_update)
        symbols = bwt[by_symbol[changed]]
        first_idx = np.searchsorted(changed, bounds[present])
        range_starts = by_symbol[changed - 1] + 1
        range_starts[first_idx] = 0
        rmq = _RangeMinimumTable(lcp, depth)
        min_lcp = rmq.between(range_starts, by_symbol[changed] + 1)
        min_lcp[first_idx] = np.minimum(min_lcp[first_idx], running_min[present])
        target_rows = (next_row - bounds[:-1])[symbols] + changed
        new_rows.append(target_rows[is_new[changed]])
        lcp_updates.append(target_rows << 16 | np.minimum(min_lcp + 1, depth))

        running_min = np.minimum(running_min, lcp.min())
        running_min[present] = rmq.between(
            by_symbol[bounds[present + 1] - 1] + 1, size + 1
        )
        next_row += np.diff(bounds)
        start += size
    return np.sort(np.concatenate(new_rows)), np.sort(np.concatenate(lcp_updates))


class _RangeMinimumTable:
    """A sparse table for range minimum queries over ``values`` with ``sentinel`` appended."""

    def __init__(self, values: np.ndarray, sentinel: int):
        self._width = len(values) + 1
        table = np.empty((self._width.bit_length(), self._width), values.dtype)
        table[0, :-1], table[0, -1] = values, sentinel
        for level in range(1, len(table)):
            half = 1 << (level - 1)
            np.minimum(
                table[level - 1, :-half],
                table[level - 1, half:],
                out=table[level, :-half],
            )
        self._table = table.ravel()

    def between(self, starts: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        level = np.frexp(ends - starts)[1].astype(np.int64) - 1
        offset = level * self._width
        minima = np.minimum(
            self._table[offset + starts], self._table[offset + ends - (1 << level)]
        )
        return minima.astype(np.int64)
