"""Join helpers that broadcast based on row counts, with salting and Bloom filter fallbacks."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.session import get_broadcast_row_limit, checkpoint_to_shared_dir

_SALT = "_salt"
_SALT_BUCKETS = 1024
# Each Bloom filter slot has four 64-bit words, and every key in the slot sets one bit per word.
_WORDS_PER_SLOT = 4
_KEYS_PER_SLOT = 8


def broadcast_within_limit(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast limit."""
    return (
        F.broadcast(df) if row_count <= get_broadcast_row_limit(df.sparkSession) else df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow DataFrame, and add a broadcast hint if it is small enough.

    Adaptive query execution only learns the size after it has already shuffled the large side.
    """
    checkpointed_df = checkpoint_to_shared_dir(df)
    return broadcast_within_limit(checkpointed_df, checkpointed_df.count())


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a narrow ``lookup`` with one row per key.

    A small lookup is broadcast. Otherwise ``df`` is salted by ``spread_by``, and each lookup row
    is replicated only for the salts that occur, so non-skewed keys need very few copies.
    """
    lookup = checkpoint_to_shared_dir(lookup)
    if lookup.count() <= get_broadcast_row_limit(df.sparkSession):
        return df.join(F.broadcast(lookup), list(on), how)
    salted_df = df.withColumn(
        _SALT, F.pmod(F.xxhash64(spread_by), F.lit(_SALT_BUCKETS))
    )
    salted_lookup = salted_df.select(*on, _SALT).distinct().join(lookup, list(on))
    return salted_df.join(salted_lookup, [*on, _SALT], how).drop(_SALT)


def _build_bloom_filter(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, Column]:
    """Build a Bloom filter over ``keys``, as a broadcast table and a join condition.

    The condition matches every row of ``df`` whose key is in ``keys``, plus a few false positives.
    """
    key_cols = keys.columns
    num_slots = min(
        key_count // _KEYS_PER_SLOT, get_broadcast_row_limit(df.sparkSession)
    )
    slot = F.pmod(F.xxhash64(*key_cols), F.lit(max(num_slots, 1)))
    bit_positions = (
        F.shiftright(F.hash(*key_cols), 6 * i).bitwiseAND(63)
        for i in range(_WORDS_PER_SLOT)
    )
    bit_masks = {
        f"_word_{i}": F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for i, position in enumerate(bit_positions)
    }
    # Cast the keys to the types in df, since equal numbers of different types hash differently.
    cast_keys = keys.select(
        *(F.col(n).try_cast(df.schema[n].dataType).alias(n) for n in key_cols)
    )
    words = (F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    filter_df = checkpoint_to_shared_dir(
        cast_keys.groupBy(slot.alias("_slot")).agg(*words)
    )
    conditions = [F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()]
    conditions += [F.col(name).isNotNull() for name in key_cols]
    return F.broadcast(filter_df), reduce(and_, conditions, slot == F.col("_slot"))


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Run an exact semi join on the columns of ``keys``, shuffling little more than the result.

    A small key set is broadcast. For a large one, a broadcast Bloom filter pre-filters ``df``.
    """
    keys = checkpoint_to_shared_dir(keys)
    key_count = keys.count()
    if key_count > get_broadcast_row_limit(df.sparkSession):
        df = df.join(*_build_bloom_filter(df, keys, key_count), "left_semi")
    return df.join(broadcast_within_limit(keys, key_count), keys.columns, "left_semi")


def anti_join_keys(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Run an exact anti join on the columns of ``keys``, returning the result in two parts.

    The first part needs no shuffle. The second holds the Bloom filter's few false positives.
    Both ``df`` and ``keys`` should already be materialized.
    """
    if key_count <= get_broadcast_row_limit(df.sparkSession):
        return df.join(F.broadcast(keys), keys.columns, "left_anti"), df.limit(0)
    bloom_filter = _build_bloom_filter(df, keys, key_count)
    candidate_keys = df.select(*keys.columns).join(*bloom_filter, "left_semi")
    false_positives = candidate_keys.join(keys, keys.columns, "left_anti")
    return df.join(*bloom_filter, "left_anti"), semi_join_keys(df, false_positives)
