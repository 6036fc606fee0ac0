"""Profiling for very large tables that shuffles compact sketches instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from nightledger.functions.columns import struct_array
from nightledger.functions.times import utc_month
from nightledger.operators.frames import create_literal_df, union_by_name

# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
KLL_SIZE = 8192

# Per-task sketches are first merged in this many buckets, so that no task has to read them all.
MERGE_LANES = 256

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# With this many hash buckets per possible frequent key, few rare keys collide with a frequent one.
BUCKETS_PER_FREQUENT_KEY = 16


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each column using KLL sketches.

    Returns ``column_name``, ``percentile``, ``non_null_count`` and ``approx_value``.
    """
    merge_bucket = (spark_partition_id() % MERGE_LANES).alias("lane")
    sketch_aggs = struct_array(
        {
            "column_name": lit(column),
            "n": count(column),
            "sketch": kll_sketch_agg_double(col(column).cast("double"), KLL_SIZE),
        }
        for column in columns
    )
    partial_sketches_df = (
        df.select(merge_bucket, *columns).groupBy("lane").agg(inline(sketch_aggs))
    )
    all_columns_df = create_literal_df(
        df.sparkSession, zip(columns), "column_name string"
    )

    non_null_count = zeroifnull(F.sum("n"))
    probabilities = lit([percentile / 100 for percentile in percentiles])
    merged_sketch = kll_merge_agg_double("sketch", KLL_SIZE)
    estimates = when(
        non_null_count > 0, kll_sketch_get_quantile_double(merged_sketch, probabilities)
    )
    return (
        union_by_name(partial_sketches_df, all_columns_df)
        .groupBy("column_name")
        .agg(non_null_count.alias("non_null_count"), estimates.alias("estimates"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "percentile"))
        .withColumn("approx_value", get("estimates", "place"))
        .select("column_name", "percentile", "non_null_count", "approx_value")
    )


def estimate_monthly_distinct(df: DataFrame, key: str, timestamp_col: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct non-null keys, by UTC month.

    Returns ``month_start``, the exact ``row_count``, ``in_month`` and ``to_date``. Only one
    HyperLogLog sketch per task and month is shuffled, and the running union has a row per month.
    """
    monthly_df = df.groupBy(utc_month(timestamp_col).alias("month_start")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(key, HLL_REGISTER_BITS).alias("keys"),
    )
    cumulative_sketch = hll_union_agg("keys").over(Window.orderBy("month_start"))
    return monthly_df.select(
        "month_start",
        "row_count",
        hll_sketch_estimate("keys").alias("in_month"),
        hll_sketch_estimate(cumulative_sketch).alias("to_date"),
    )


def find_frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find keys that account for more than ``min_share`` of rows with a non-null key.

    The first pass counts rows in a fixed number of hash buckets. Fewer than ``1 / min_share``
    buckets can exceed the threshold, and every frequent key falls in one of them. The second pass
    counts only the keys in those buckets, so most rare keys are never shuffled. Returns the key
    with its exact ``row_count`` and ``total_rows``.
    """
    bucket = pmod(xxhash64(key), math.ceil(BUCKETS_PER_FREQUENT_KEY / min_share))
    bucketed_df = df.filter(isnotnull(key)).select(key, bucket.alias("_bucket"))
    row_count = count("*").alias("row_count")
    is_frequent = col("row_count") > col("total_rows") * min_share

    frequent_buckets_df = (
        bucketed_df.groupBy("_bucket")
        .agg(row_count)
        .withColumn("total_rows", F.sum("row_count").over(Window.partitionBy()))
        .filter(is_frequent)
        .drop("row_count")
    )
    grouped_candidates = bucketed_df.join(
        broadcast(frequent_buckets_df), "_bucket"
    ).groupBy(key, "total_rows")
    return (
        grouped_candidates.agg(row_count)
        .filter(is_frequent)
        .select(key, "row_count", "total_rows")
    )
