from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from nightledger.operators import joins
from nightledger.operators.dedup import keep_last, get_superseded_rows
from nightledger.operators.frames import create_literal_df
from nightledger.operators.joins import (
    join_lookup,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tests.compare import assert_same_rows

KEYS, ORDER = ["shop", "item"], ["day", "id"]


@pytest.fixture
def versions() -> list[tuple]:
    rng = Random(2)
    shops = ["a"] * 5 + ["b", None]
    items = [1] * 4 + [2, 3, None]
    days = [1, 2, None]
    return [(*map(rng.choice, (shops, items, days)), id_) for id_ in range(200)]


def make_versions_df(spark, versions):
    return create_literal_df(spark, versions, "shop string, item int, day int, id int")


def get_latest_by_key(versions) -> dict[tuple, tuple]:
    return {
        row[:2]: row for row in sorted(versions, key=lambda row: (row[2] or 0, row[3]))
    }


@pytest.mark.parametrize("partitions", [1, 17])
def test_keep_last_returns_latest_row_regardless_of_partitioning(
    spark, versions, partitions
):
    latest_df = keep_last(
        make_versions_df(spark, versions).repartition(partitions), KEYS, ORDER
    )
    assert_same_rows(latest_df, list(get_latest_by_key(versions).values()))


def test_keep_last_removes_exact_duplicates(spark, versions):
    latest_df = keep_last(make_versions_df(spark, versions * 2), KEYS, ORDER)
    assert_same_rows(latest_df, list(get_latest_by_key(versions).values()))


@pytest.mark.parametrize("crowded", [False, True])
def test_all_superseded_rows_are_returned_with_their_latest_version(
    spark, request, versions, crowded
):
    if crowded:
        request.getfixturevalue("as_if_huge")
    latest_by_key = get_latest_by_key(versions)
    expected = [
        (row[3], latest_by_key[row[:2]][3])
        for row in versions
        if row != latest_by_key[row[:2]]
    ]
    superseded_df = get_superseded_rows(make_versions_df(spark, versions), KEYS, ORDER)
    assert_same_rows(
        superseded_df.select("id", col("survivor.id").alias("kept")), expected
    )


def test_skewed_key_stays_distributed_when_lookup_is_too_large_to_broadcast(
    spark, as_if_huge
):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 20).alias("key")
    df = spark.range(1000, numPartitions=4).select(key, "id")
    lookup_df = df.filter(col("key") != 19).groupBy("key").count()

    joined_df = join_lookup(df, lookup_df, lookup_df.count(), ["key"], weight="count")

    assert_same_rows(joined_df, df.join(lookup_df, "key"))
    partition_assignments = joined_df.select(
        "key", spark_partition_id().alias("task")
    ).collect()
    assert len({row.task for row in partition_assignments if row.key == 0}) == 4


def test_semi_and_anti_joins_match_null_keys(spark):
    left_df = create_literal_df(spark, [(1,), (1,), (2,), (None,)], "key int")
    right_df = create_literal_df(spark, [(1,), (None,), (None,), (3,)], "key int")
    assert_same_rows(
        null_safe_semi_join(left_df, right_df, ["key"]), [(1,), (1,), (None,)]
    )
    assert_same_rows(null_safe_anti_join(left_df, right_df, ["key"]), [(2,)])


@pytest.mark.parametrize("address_bits", [1, 20])
def test_bloom_filter_has_no_false_negatives_regardless_of_saturation(
    spark, monkeypatch, address_bits
):
    monkeypatch.setattr(joins, "_SIEVE_ADDRESS_BITS", address_bits)
    keys = [None, *range(999)]
    left_df, right_df = (
        create_literal_df(spark, zip(values), "key int")
        for values in (keys, keys[::20])
    )
    candidate_keys = {
        row.key for row in joins.bloom_prefilter(left_df, right_df, ["key"]).collect()
    }
    assert candidate_keys >= set(keys[::20])
    assert len(candidate_keys) < (55 if address_bits == 20 else 500)
    assert_same_rows(
        joins.bloom_rejected_rows(left_df, right_df, ["key"]),
        list(zip(set(keys) - candidate_keys)),
    )
