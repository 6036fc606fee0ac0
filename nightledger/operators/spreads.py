"""Numeric summary statistics that can be merged without losing precision.

A *dispersion summary* consists of the columns ``row_count``, ``n`` (the non-null count), ``mean``,
``scatter`` (the sum of squared deviations from the mean), ``low`` and ``high``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from nightledger.functions.numbers import null_if_nan


def dispersion_aggregates(column: str) -> dict[str, Column]:
    """Return the aggregate expressions for a numeric column's dispersion summary."""
    value = col(column).cast("double")
    n = count(value)
    min_value = F.min(value)
    max_value = F.max(value)
    return {
        "row_count": count("*"),
        "n": n,
        "mean": avg(value),
        "scatter": _zero_if_constant(var_pop(value) * n, min_value, max_value),
        "low": min_value,
        "high": max_value,
    }


def pool_dispersion(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial dispersion summaries into one summary per key.

    Also returns ``between``, the between-group sum of squares, and ``part_count``, the number of
    partial summaries with non-null values. The input is scanned twice and the overall means are
    broadcast, so the keys must have bounded cardinality (for example, a list of column names).
    """
    n = col("n")
    min_value = F.min("low")
    max_value = F.max("high")
    overall_means_df = partials_df.groupBy(*keys).agg(
        try_divide(F.sum(n * col("mean")), F.sum(n)).alias("overall_mean")
    )
    between_ss = F.sum(n * (col("mean") - col("overall_mean")) ** 2)
    return (
        partials_df.join(broadcast(overall_means_df), list(keys))
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(n).alias("n"),
            F.max("overall_mean").alias("mean"),
            _zero_if_constant(
                F.sum("scatter") + between_ss, min_value, max_value
            ).alias("scatter"),
            min_value.alias("low"),
            max_value.alias("high"),
            between_ss.alias("between"),
            count_if(n > 0).alias("part_count"),
        )
    )


def pool_value_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``pool_dispersion`` to a frequency table of ``value`` and ``row_count``."""
    value = col("value")
    n = when(value.isNotNull(), col("row_count")).otherwise(0)
    summary_columns = {
        "n": n,
        "mean": value,
        "scatter": lit(0.0),
        "low": value,
        "high": value,
    }
    return pool_dispersion(counts_df.withColumns(summary_columns), keys)


def sample_std() -> Column:
    """Return the sample standard deviation of a dispersion summary, or null if undefined."""
    n = col("n")
    return when(n > 1, null_if_nan(sqrt(col("scatter") / (n - 1))))


def _zero_if_constant(
    sum_of_squares: Column, min_value: Column, max_value: Column
) -> Column:
    """Return zero unless min < max, since merging partial aggregates leaves rounding error."""
    return when(min_value < max_value, sum_of_squares).otherwise(0.0)
