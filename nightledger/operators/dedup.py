"""Deduplication that keeps the latest row for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    equal_null,
    first,
    row_number,
    struct,
)

from nightledger.functions.columns import all_of
from nightledger.operators.joins import (
    find_heavy_hitters,
    null_safe_semi_join,
    null_safe_anti_join,
)

SURVIVOR = "survivor"

# A key is skewed if it has more than CROWDED_KEY_ROWS rows and a share of all rows that at most
# MAX_CROWDED_KEYS keys can reach.
CROWDED_KEY_ROWS = 10_000
MAX_CROWDED_KEYS = 10_000


def latest_first_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and sorted by ``order`` descending, nulls last."""
    return Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order))


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row with the greatest ``order`` values.

    Null keys compare equal. ``order`` must break ties between differing rows, or the result is
    nondeterministic. Spark also applies the rank filter map-side, so each task shuffles at most
    one row per key, regardless of skew.
    """
    rank = row_number().over(latest_first_window(keys, order))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def get_superseded_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows that ``keep_last`` drops, each with the retained row in struct ``survivor``.

    ``order`` must be unique within a key. Non-skewed keys use a single window. For skewed keys,
    the few surviving rows are broadcast to avoid shuffling the duplicates.
    """
    key_counts_df = rows.groupBy(*keys).agg(count("*").alias("_size"))
    heavy_hitters_df = find_heavy_hitters(
        key_counts_df, "_size", at_most=MAX_CROWDED_KEYS
    )
    skewed_keys_df = broadcast(heavy_hitters_df.filter(col("_size") > CROWDED_KEY_ROWS))
    row_struct = struct(*rows.columns)

    window = latest_first_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    non_skewed_df = null_safe_anti_join(rows, skewed_keys_df, keys).withColumn(
        SURVIVOR, first(row_struct).over(window)
    )

    skewed_df = null_safe_semi_join(rows, skewed_keys_df, keys)
    survivors_df = keep_last(skewed_df, keys, order).select(row_struct.alias(SURVIVOR))
    skewed_joined_df = skewed_df.join(broadcast(survivors_df), same_as_survivor(keys))

    return non_skewed_df.unionByName(skewed_joined_df).filter(~same_as_survivor(order))


def same_as_survivor(columns: Sequence[str]) -> Column:
    """Return a null-safe condition that a row equals its survivor on ``columns``."""
    return all_of(equal_null(column, f"{SURVIVOR}.{column}") for column in columns)
