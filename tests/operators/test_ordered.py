from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, length, when, zeroifnull

from nightledger.operators.frames import create_literal_df
from nightledger.operators.ordered import (
    BLOCK_COLUMN,
    forward_fill,
    with_row_number,
    find_consecutive_runs,
    with_exclusive_prefix_sums,
)
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_huge")


def make_sequence_rows(values: list) -> list[tuple]:
    """Build a long and a short sequence with non-contiguous positions, including the bigint limits."""
    rng = Random(3)
    positions = [-(2**63), *sorted(rng.sample(range(-50, 350), 300)), 2**40, 2**63 - 1]
    return [
        (rng.choice("aaab"), position, rng.choice(values)) for position in positions
    ]


def make_shuffled_df(spark, rows):
    shuffled = Random(4).sample(rows, len(rows))
    return create_literal_df(
        spark, shuffled, "key string, position bigint, value string"
    )


@pytest.mark.parametrize("include_own", [True, False])
def test_forward_fill_propagates_across_all_null_blocks(spark, include_own):
    df = make_shuffled_df(spark, make_sequence_rows([*"xyz", *[None] * 30]))
    window = Window.partitionBy("key").orderBy("position")
    fill_window = window.rowsBetween(
        Window.unboundedPreceding, 0 if include_own else -1
    )
    filled_df = forward_fill(df, ["key"], ["position"], ["value"], include_own)
    expected_df = df.withColumn(
        "value", last("value", ignorenulls=True).over(fill_window)
    )
    assert_same_rows(filled_df.drop(BLOCK_COLUMN), expected_df)


def test_row_numbers_continue_across_blocks_with_composite_sort_key(spark):
    df = make_shuffled_df(spark, make_sequence_rows([*"xy"]))
    numbered_df = with_row_number(df, ["key"], ["value", "position"], "number")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("value", "position")
    )
    assert_same_rows(
        numbered_df.drop(BLOCK_COLUMN),
        df.withColumn("number", row_number.cast("bigint")),
    )


def test_consecutive_runs_span_blocks(spark):
    rows = make_sequence_rows([*"xxxxxxxy"])
    expected = []
    for key, sequence in groupby(sorted(rows), key=lambda row: row[0]):
        for run_number, (value, run_rows) in enumerate(
            groupby(sequence, key=lambda row: row[2]), 1
        ):
            positions = [position for _, position, _ in run_rows]
            expected.append(
                (key, run_number, value, positions[0], positions[-1], len(positions))
            )
    assert_same_rows(
        find_consecutive_runs(
            make_shuffled_df(spark, rows), ["key"], "position", "value"
        ),
        expected,
    )


def test_exclusive_prefix_sums_accumulate_across_blocks(spark):
    df = make_shuffled_df(spark, make_sequence_rows(["x", "xyz", None]))
    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    totals_df = with_exclusive_prefix_sums(
        df, ["key"], ["position"], {"total": length("value")}
    )
    expected_df = df.withColumn(
        "total", zeroifnull(F.sum(length("value")).over(preceding_window))
    )
    assert_same_rows(totals_df.drop(BLOCK_COLUMN), expected_df)


@pytest.mark.parametrize("spacing", [1, 2**20])
def test_window_partitions_stay_small_for_skewed_key_regardless_of_id_spacing(
    spark, settings, spacing
):
    settings({"spark.sql.shuffle.partitions": "12"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50 + 1)
    df = spark.range(12_000).select(
        key.alias("key"), (col("id") * spacing).alias("position")
    )
    skewed_key_rows = (
        with_row_number(df, ["key"], ["position"], "number").filter("key = 0").collect()
    )
    assert all(
        row.position == 3 * spacing * (row.number - 1) for row in skewed_key_rows
    )
    # One window spans the blocks and another the rows within each, so check both sizes.
    row_counts_by_block = Counter(row[BLOCK_COLUMN] for row in skewed_key_rows)
    assert len(row_counts_by_block) <= 6
    assert max(row_counts_by_block.values()) < 1500
