from datetime import UTC, date, datetime

import pytest

from nightledger.operators.frames import create_literal_df
from nightledger.operators.sketches import (
    approximate_percentiles,
    find_frequent_keys,
    estimate_monthly_distinct,
)
from tests.compare import assert_same_rows


def test_approximate_percentile_rank_error_is_within_tolerance(spark):
    row_count = 1_000_000
    estimates_df = approximate_percentiles(
        spark.range(row_count, numPartitions=12), ["id"], range(1, 100)
    )
    for _, percentile, count, value in estimates_df.collect():
        assert count == row_count
        assert value / row_count == pytest.approx(percentile / 100, abs=0.001)


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_percentiles_are_null_for_empty_or_all_null_column(spark, rows):
    estimates_df = approximate_percentiles(
        create_literal_df(spark, rows, "x double"), ["x"], [1, 50]
    )
    assert_same_rows(estimates_df, [("x", 1, 0, None), ("x", 50, 0, None)])


def test_cumulative_distinct_count_ignores_duplicate_and_null_keys(spark):
    visits = [(1, 1), (1, 1), (1, 2), (2, None), (4, 2), (4, 3), (4, None)]
    rows = [(datetime(2025, month, 28, 23, tzinfo=UTC), key) for month, key in visits]
    monthly_df = estimate_monthly_distinct(
        create_literal_df(spark, rows, "at timestamp, key bigint"), "key", "at"
    )
    expected = [(1, 3, 2, 2), (2, 1, 0, 2), (4, 3, 2, 3)]
    assert_same_rows(
        monthly_df, [(date(2025, month, 1), *counts) for month, *counts in expected]
    )


def test_frequent_keys_are_exactly_those_above_frequency_threshold(spark):
    counts = {None: 5000, -1: 3333, -2: 101, -3: 100, -4: 99} | dict.fromkeys(
        range(6367), 1
    )
    df = create_literal_df(
        spark, [(key,) for key, n in counts.items() for _ in range(n)], "key bigint"
    )
    assert_same_rows(
        find_frequent_keys(df, "key", 0.01), [(-1, 3333, 10_000), (-2, 101, 10_000)]
    )
