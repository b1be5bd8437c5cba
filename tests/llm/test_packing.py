from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SLOW_TEST_SETTINGS,
    collect_by_id,
    corpus,
    prose,
)
from wearline.llm.bin_patterns import best_fit_decreasing, fix_dominant_sets, plan_bins
from wearline.llm.bpe import BytePairCodec, resolve_tokenizer_path
from wearline.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from wearline.llm.queries import WORD_TOKENIZER

CAPACITY = 30


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(resolve_tokenizer_path(WORD_TOKENIZER))


def expand_bins(patterns):
    return [
        list(Counter(dict(p.contents)).elements())
        for p in patterns
        for _ in range(p.bins)
    ]


@cache
def fewest_bins(sizes, loads=()):
    if not sizes:
        return len(loads)
    size, candidates = sizes[-1], {(*loads, sizes[-1])}
    candidates |= {
        (*loads[:i], load + size, *loads[i + 1 :]) for i, load in enumerate(loads)
    }
    return min(
        fewest_bins(sizes[:-1], tuple(sorted(c)))
        for c in candidates
        if max(c) <= CAPACITY
    )


@settings(SLOW_TEST_SETTINGS, max_examples=400)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), min_size=1, max_size=10))
def test_fixing_dominant_sets_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining_counts = fix_dominant_sets(
        np.bincount(sizes, minlength=CAPACITY + 1)
    )
    fixed_bins = expand_bins(fixed_patterns)
    remaining_sizes = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(fixed_bins, remaining_sizes)) == sorted(sizes)
    assert all(sum(items) <= CAPACITY for items in fixed_bins)
    assert len(fixed_bins) + fewest_bins(tuple(remaining_sizes)) == fewest_bins(
        tuple(sorted(sizes))
    )


@SLOW_TEST_SETTINGS
@given(st.lists(st.integers(1, CAPACITY), min_size=1, max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= CAPACITY), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = expand_bins(best_fit_decreasing(np.bincount(sizes, minlength=CAPACITY + 1)))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        sizes
    )


def test_fixes_dominant_singletons_pairs_and_triples():
    fixed_patterns, remaining_counts = fix_dominant_sets(
        np.bincount([29, 20, 10, 12, 9, 8, 7], minlength=CAPACITY + 1)
    )
    assert (
        expand_bins(fixed_patterns) == [[29], [20, 10], [12, 9, 8], [7]]
        and not remaining_counts.any()
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    counts = np.random.default_rng(0).integers(1, 10**12, 2048) // np.arange(50, 2098)
    histogram = dict(enumerate(counts.tolist(), start=1))
    patterns = plan_bins(histogram, 2048)
    assert len(patterns) <= 4 * 2048
    total_tokens = sum(size * count for size, count in histogram.items())
    assert sum(pattern.bins for pattern in patterns) <= 1.001 * total_tokens / 2048
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_bins({9: 1}, 8)


@pytest.mark.usefixtures("sharded")
def test_packs_every_token_once_and_splits_only_long_documents(spark, codec):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    capacity = 128
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (126, 127, 128, 255)),
        prose(0, 20_000),
    ]
    texts += ["hot"] * 200 + [prose(seed, seed % 50) for seed in range(200)]
    packed_df = pack_pieces(
        split_into_pieces(corpus(spark, texts), codec, capacity), capacity
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    actual = {}
    for row in packed_df.collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[
            row.offset : row.offset + row.length
        ]
        actual[row.doc_id, row.piece, row.start] = ids.tolist()
    expected_tokens = [
        [*reference_tokenizer.encode(text or "").ids, 0] for text in texts
    ]
    assert actual == {
        (doc_id, start // capacity, start): ids[start : start + capacity]
        for doc_id, ids in enumerate(expected_tokens)
        for start in range(0, len(ids), capacity)
    }
    lengths = [len(ids) // 4 for ids in sequences.values()]
    total_tokens = sum(map(len, expected_tokens))
    assert sum(lengths) == total_tokens and max(lengths) == capacity
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(lengths) <= total_tokens / capacity + 2
    )


def test_handles_duplicate_ids_null_ids_and_empty_corpus(spark, codec):
    docs = corpus(spark, [(1, "a b"), (1, "a b"), (None, "c")])
    packed_df = pack_pieces(
        split_into_pieces(docs, codec).selectExpr("*", "'x' AS rank", "7 AS offset")
    )
    assert collect_by_id(packed_df, "length", "sequence_id", "offset", "rank") == {
        1: (3, 0, 0, "x")
    }
    assert pack_pieces(split_into_pieces(corpus(spark, []), codec)).collect() == []
