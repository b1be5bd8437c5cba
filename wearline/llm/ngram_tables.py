"""Count word n-grams and store them in Parquet tables that are hash-partitioned by n-gram."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wearline.llm.arrays import (
    binary_array,
    slice_batches,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    split_words,
)
from wearline.llm.parcels import PARCEL_SCHEMA, Router, write_compact_parquet
from wearline.llm.scratch import resolve_file_system, whole_file

# N-grams are space-joined tokens. The boundary tokens are whitespace, so they never collide with words.
START, END = "\t", "\n"
_SLICE_BYTES = 9 << 20


def sum_by(records: pa.Table, *keys: str) -> pa.Table:
    """Group by ``keys`` and sum all other columns."""
    value_columns = [name for name in records.column_names if name not in keys]
    sums = records.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    return sums.rename_columns({f"{name}_sum": name for name in value_columns})


def split_ngrams(ngrams: pa.ChunkedArray, order: int) -> tuple[pa.Array, pa.Array]:
    """Return the n-grams' prefixes (last token removed) and suffixes (first token removed)."""
    data, offsets = get_bytes_and_offsets(ngrams)
    space_positions = np.flatnonzero(data == ord(" ")).reshape(-1, order - 1)

    def extract_substrings(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        boundaries = np.append(np.column_stack([starts, ends]), len(data))
        return (
            binary_array(data, boundaries)
            .take(2 * np.arange(len(starts)))
            .view(pa.string())
        )

    return extract_substrings(offsets[:-1], space_positions[:, -1]), extract_substrings(
        space_positions[:, 0] + 1, offsets[1:]
    )


def _count_ngrams(texts: pa.RecordBatch, order: int, keys: list[str]) -> pa.Table:
    """Return the ``count`` of each ``gram`` that ends in a word or ``END``, grouped by ``keys``."""
    words, word_counts = split_words(pc.ascii_lower(texts["text"]))
    encoded = words.cast(pa.string()).dictionary_encode()
    vocabulary = pa.concat_arrays([encoded.dictionary, pa.array([START, END])])
    offsets = lengths_to_offsets(word_counts + order)
    token_ids = np.full(offsets[-1], len(vocabulary) - 2, np.int32)
    token_ids[concat_ranges(offsets[:-1] + order - 1, word_counts)] = encoded.indices
    token_ids[offsets[1:] - 1] = len(vocabulary) - 1
    starts = concat_ranges(offsets[:-1], word_counts + 1)
    token_columns = {
        str(position): token_ids[starts + position] for position in range(order)
    }
    key_columns = {
        key: np.repeat(texts[key].to_numpy(), word_counts + 1) for key in keys
    }
    ngram_counts = sum_by(
        pa.table({**key_columns, **token_columns, "count": np.ones_like(starts)}),
        *keys,
        *token_columns,
    )
    ngram_strings = pc.binary_join_element_wise(
        *(vocabulary.take(ngram_counts[name]) for name in token_columns), " "
    )
    return ngram_counts.drop_columns(list(token_columns)).append_column(
        "gram", ngram_strings
    )


def pack_by_ngram(router: Router, records: pa.Table) -> pa.RecordBatch:
    return router.pack(records, router.shard_of(hash_strings(records["gram"])))


def build_ngram_parcels(
    texts: DataFrame, order: int, router: Router, per_document: bool
) -> DataFrame:
    """Pre-aggregate n-gram counts within each batch slice and pack them into parcels by shard."""

    def count_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            yield pack_by_ngram(
                router, _count_ngrams(batch, order, ["doc_id"] if per_document else [])
            )

    return texts.mapInArrow(count_and_pack, PARCEL_SCHEMA)


@dataclass(frozen=True)
class NgramTable:
    """A table with one row per ``gram`` and one Parquet file per shard.

    Lookups shuffle the input records to the matching shard; the table itself is never shuffled.
    Every shard has a file, so a missing file raises an error instead of silently dropping n-grams.
    """

    folder: str
    router: Router

    def _path(self, shard: int) -> str:
        return f"{self.folder}/shard={shard}/part.parquet"

    def write(self, shard: int, rows: pa.Table) -> None:
        with whole_file(self._path(shard)) as file:
            write_compact_parquet(rows, file)

    def read(self, shard: int) -> pa.Table:
        file_system, path = resolve_file_system(self._path(shard))
        with file_system.open_input_file(path) as file:
            return pq.ParquetFile(file).read(use_threads=False).combine_chunks()

    def look_up(
        self,
        parcels: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
        schema: str = PARCEL_SCHEMA,
    ) -> DataFrame:
        """Call ``func`` with each chunk of records and their matching rows, null where unmatched."""

        def look_up_shard(
            shard: int, chunks: Iterator[pa.Table]
        ) -> Iterator[pa.RecordBatch]:
            rows = self.read(shard)
            for records in chunks:
                yield from func(records, lookup_ngrams(records["gram"], rows))

        return self.router.map_loads(parcels, look_up_shard, schema)


def lookup_ngrams(ngrams: pa.Array | pa.ChunkedArray, rows: pa.Table) -> pa.Table:
    """Left-join ``ngrams`` to ``rows`` on ``gram`` and return the non-key columns in input order."""
    return rows.drop_columns("gram").take(
        pc.index_in(ngrams, rows["gram"].combine_chunks())
    )
