"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair that starts at symbol ``i``, and each internal
node stores the minimum of its children, so the root identifies the leftmost lowest-ranked pair. A
merge updates three leaves, each in logarithmic time. Merging stops when the root has no valid rank.

A word's last leaf is always a ``GAP`` sentinel, which is the neighbour of both ends of the word.
"""

from functools import cached_property

import numpy as np
import pandas as pd

from wearline.llm.arrays import concat_ranges

GAP = -1
# Below this many words, a per-word loop is faster than the vectorised implementation.
_MIN_ROWS = 24
_LEAVES_PER_STEP = 1 << 17


class Merges:
    """A tokenizer's merge rules in rank order, mapping each ``(left, right)`` pair to ``merged``."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._pairs = pd.Index(left << 32 | right)
        self._merged = merged
        self._no_rank = len(merged)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges within each word delimited by ``offsets``. Removed symbols become ``GAP``."""
        result = symbols.copy()
        lengths = np.diff(offsets)
        widths = np.int64(1) << np.frexp(lengths)[1]
        for width in np.unique(widths[lengths > 1]).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = max(_LEAVES_PER_STEP // width, 1)
            for word_idx in np.split(
                bucket, range(batch_size, len(bucket), batch_size)
            ):
                source_idx = concat_ranges(offsets[word_idx], lengths[word_idx])
                target_idx = concat_ranges(
                    np.arange(len(word_idx)) * width, lengths[word_idx]
                )
                rows = np.full((len(word_idx), width), GAP)
                rows.ravel()[target_idx] = symbols[source_idx]
                self._merge_rows(rows)
                result[source_idx] = rows.ravel()[target_idx]
        return result

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._no_rank, ranks)

    def _merge_rows(self, rows: np.ndarray) -> None:
        num_words, width = rows.shape
        trees = np.empty((num_words, 2 * width), np.int64)
        ranks = self._ranks(rows.ravel(), np.roll(rows.ravel(), -1))
        trees[:, width:] = ranks.reshape(num_words, width) * width + np.arange(width)
        level_size = width
        while level_size := level_size // 2:
            children = trees[:, 2 * level_size : 4 * level_size]
            trees[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        if num_words >= _MIN_ROWS:
            self._merge_in_step(rows.ravel(), trees.ravel(), width)
        else:
            rows[:] = [
                self._merge_one(*row_and_tree)
                for row_and_tree in zip(rows.tolist(), trees.tolist())
            ]

    def _merge_one(self, symbols: list[int], tree: list[int]) -> list[int]:
        width = len(symbols)
        get_rank = self._rank_by_pair.get
        next_idx = [*range(1, width), 0]
        prev_idx = [width - 1, *range(width - 1)]
        while tree[1] < self._no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_idx[left]
            symbols[left], symbols[right] = int(self._merged[rank]), GAP
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            for leaf in prev_idx[left], left, right:
                node = width + leaf
                pair = symbols[leaf] << 32 | symbols[next_idx[leaf]]
                min_key = tree[node] = get_rank(pair, self._no_rank) * width + leaf
                while node > 1:
                    min_key = min(min_key, tree[node ^ 1])
                    node >>= 1
                    tree[node] = min_key
        return symbols

    def _merge_in_step(
        self, symbols: np.ndarray, trees: np.ndarray, width: int
    ) -> None:
        """Vectorised :meth:`_merge_one`: each iteration applies one merge to every unfinished word."""
        positions = np.arange(len(symbols)).reshape(-1, width)
        next_idx = np.roll(positions, -1, 1).ravel()
        prev_idx = np.roll(positions, 1, 1).ravel()
        word_starts = positions[:, 0]
        while len(
            word_starts := word_starts[
                trees[2 * word_starts + 1] < self._no_rank * width
            ]
        ):
            tree_starts = 2 * word_starts
            rank, left = np.divmod(trees[tree_starts + 1], width)
            left += word_starts
            predecessor = prev_idx[left]
            right = next_idx[left]
            merged = self._merged[rank]
            successor = next_idx[right]
            symbols[left], symbols[right] = merged, GAP
            next_idx[left], prev_idx[successor] = successor, left
            for position, new_rank in (
                (predecessor, self._ranks(symbols[predecessor], merged)),
                (left, self._ranks(merged, symbols[successor])),
                (right, self._no_rank),
            ):
                leaf = position - word_starts
                node = width + leaf
                min_key = new_rank * width + leaf
                for _ in range(width.bit_length() - 1):
                    flat_idx = tree_starts + node
                    trees[flat_idx] = min_key
                    np.minimum(min_key, trees[flat_idx ^ 1], out=min_key)
                    node >>= 1
                trees[tree_starts + 1] = min_key
