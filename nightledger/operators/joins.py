"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from nightledger.functions.columns import all_of

# Only keys and lookup rows of a few hundred bytes are broadcast, so this is under about 100 MB.
BROADCAST_ROW_LIMIT = 250_000

# The Bloom filter has at most 2 ** 20 64-bit words, regardless of the number of keys.
_SIEVE_ADDRESS_BITS = 20


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    lookup_size: int,
    keys: Sequence[str],
    weight: str,
) -> DataFrame:
    """Inner-join ``df`` with a narrow, materialized lookup of ``lookup_size`` rows, one per key.

    A small lookup is broadcast to avoid shuffling ``df``. For a larger one, only the hot keys are
    broadcast, based on the row counts in its ``weight`` column. The remaining keys use a
    sort-merge join, where none of them can account for more than a tiny fraction of the rows.
    """
    keys = list(keys)
    if lookup_size <= BROADCAST_ROW_LIMIT:
        return df.join(broadcast(lookup_df), keys)
    hot_keys_df = broadcast(
        find_heavy_hitters(lookup_df, weight, at_most=BROADCAST_ROW_LIMIT)
    )
    merge_joined_df = df.join(hot_keys_df, keys, "left_anti").join(
        lookup_df.hint("merge"), keys
    )
    return df.join(hot_keys_df, keys).unionByName(merge_joined_df)


def find_heavy_hitters(df: DataFrame, weight: str, at_most: int) -> DataFrame:
    """Return the rows with more than ``1 / at_most`` of the total weight (up to ``at_most`` rows)."""
    total_weight = df.agg(F.sum(weight)).scalar()
    return df.filter(col(weight) > total_weight / at_most)


def bloom_prefilter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in ``other_df``, plus some false positives, without shuffling ``df``.

    Use this before a highly selective join. The Bloom filter has a fixed size, so its false
    positive rate climbs once ``other_df`` has tens of millions of keys.
    """
    return _apply_bloom_filter(df, other_df, keys, passing=True)


def bloom_rejected_rows(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows ``bloom_prefilter`` drops, whose keys are definitely not in ``other_df``."""
    return _apply_bloom_filter(df, other_df, keys, passing=False)


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, using null-safe equality."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = [f"_other_{key}" for key in keys]
    join_condition = all_of(equal_null(key, alias) for key, alias in zip(keys, aliases))
    return df.join(other_df.select(*keys).toDF(*aliases), join_condition, how)


def _apply_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], passing: bool
) -> DataFrame:
    key_hash = xxhash64(*keys)
    word_index = shiftrightunsigned(key_hash, 64 - _SIEVE_ADDRESS_BITS)
    first_bit, second_bit = (
        call_function(
            "shiftleft", lit(1).cast("bigint"), hash_bits.bitwiseAND(63).cast("int")
        )
        for hash_bits in (key_hash, shiftright(key_hash, 6))
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter_df = other_df.groupBy(word_index.alias("_address")).agg(
        bit_or(bitmask).alias("_word")
    )
    might_contain = col("_word").bitwiseAND(bitmask).eqNullSafe(bitmask)
    probed_df = df.join(
        broadcast(bloom_filter_df), word_index == col("_address"), "left"
    )
    return probed_df.filter(might_contain if passing else ~might_contain).drop(
        "_address", "_word"
    )
