"""Pack tokenised documents into as few training sequences as possible, splitting only long ones.

Spark computes a histogram of piece lengths over the whole corpus. Bin packing is planned on that
histogram, which has at most ``capacity`` rows, and each piece is then assigned a slot by its rank
among pieces of the same length. The result is as compact as packing on a single machine.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from wearline.llm.bin_patterns import BinPattern, plan_bins
from wearline.llm.bpe import BytePairCodec
from wearline.llm.corpus import select_unique_texts
from wearline.llm.scratch import stored

SEQUENCE_TOKENS = 2048
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame,
    codec: BytePairCodec,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers, the layout a data loader memory-maps).

    A null or empty text yields one piece containing only ``end_id``. Rows with a null id are
    dropped, rows are deduplicated by id, extra columns are ignored, and an empty corpus returns
    no rows.
    """

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in codec.encode(batches):
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                np.repeat(token_counts, piece_counts) - piece_idx * capacity, capacity
            )
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), piece_counts),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": binary_array(
                        terminated_ids, 4 * lengths_to_offsets(lengths)
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_unique_texts(docs).mapInArrow(encode_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    are passed through. Ties between pieces of equal length are broken by ``doc_id`` and ``piece``.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    # Safe to broadcast: there are at most a few patterns per length, regardless of corpus size.
    slots = _build_slots(pieces.sparkSession, plan_bins(histogram, capacity))
    candidate_slots = _rank_within_length(pieces).join(F.broadcast(slots), "length")
    return candidate_slots.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting the key because lengths can be heavily skewed."""
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salts))
    salted = pieces.select(F.struct("*").alias("row"), "length", salt.alias("salt"))
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    rank_offsets = counts.select(
        "length", "salt", (cumulative_count - F.col("count")).alias("earlier")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("earlier") + F.row_number().over(salt_window) - 1
    return salted.join(rank_offsets, ["length", "salt"]).select(
        "row", "length", rank.alias("rank")
    )


def _build_slots(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Build the lookup table that maps each length's rank ranges to sequences and offsets."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for contents, num_bins in patterns:
        offset = 0
        for length, copies in contents:
            end_rank = next_rank[length] + copies * num_bins
            slots.append(
                (length, next_rank[length], end_rank, copies, sequence_id, offset)
            )
            next_rank[length] = end_rank
            offset += length * copies
        sequence_id += num_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
