"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from nightledger.functions.numbers import null_if_nan
from nightledger.storage.scratch import materialize


def describe_distribution(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics of a numeric column for each non-null key.

    Returns the keys, ``row_count`` and statistics of the non-null values: ``non_null_count``,
    ``mean_value``, ``std_value``, ``min_value``, one column per named quantile and ``max_value``.
    Quantile p is linearly interpolated at index ``p * (n - 1)`` of the sorted values.

    Spark's ``percentile`` buffers all distinct values of a group in one task's memory. Here each
    task processes only a range partition of them.
    """
    value, n = col("_value"), col("_n")
    variance = try_divide(F.sum(n * (value - col("_mean")) ** 2), F.sum(n) - 1)
    return (
        _rank_distinct_values(df, list(keys), column)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(n).alias("non_null_count"),
            null_if_nan(F.max("_mean")).alias("mean_value"),
            null_if_nan(sqrt(variance)).alias("std_value"),
            F.min(value).alias("min_value"),
            *(
                _quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def _rank_distinct_values(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Return each key's distinct values with their count and first rank, plus its total and mean.

    Values are counted and then range-partitioned. The ranks in each partition are offset by the
    cumulative size of the preceding partitions.
    """
    value, n = col("_value"), col("_n")
    counts_df = df.groupBy(*keys, col(column).alias("_value")).count()
    # Range boundaries are sampled, so both consumers must read the same materialized copy.
    partitioned_df = materialize(
        counts_df.repartitionByRange(*keys, "_value").select(
            "*",
            spark_partition_id().alias("_slice"),
            when(value.isNotNull(), col("count")).otherwise(0).alias("_n"),
        )
    )

    key_window = Window.partitionBy(keys)
    partition_stats_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.sum(n).alias("size"), F.sum(value.cast("double") * n).alias("sum"))
        .select(
            *keys,
            "_slice",
            (F.sum("size").over(key_window.orderBy("_slice")) - col("size")).alias(
                "_offset"
            ),
            F.sum("size").over(key_window).alias("_total"),
            try_divide(
                F.sum("sum").over(key_window), F.sum("size").over(key_window)
            ).alias("_mean"),
        )
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(value)
    first_rank = col("_offset") + F.sum(n).over(partition_window) - n
    return partitioned_df.join(partition_stats_df, [*keys, "_slice"]).withColumn(
        "_first_rank", first_rank
    )


def _quantile(probability: float) -> Column:
    def value_at(rank: Column) -> Column:
        return F.max(when(col("_first_rank") <= rank, col("_value"))).cast("double")

    target_rank = (col("_total") - 1) * float(probability)
    lower = value_at(floor(target_rank))
    upper = value_at(ceil(target_rank))
    interpolated = lower + (upper - lower) * F.max(target_rank - floor(target_rank))
    return when(lower == upper, lower).otherwise(null_if_nan(interpolated))
