"""Pairwise Pearson correlations in long format."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    row_number,
    spark_partition_id,
    sqrt,
    try_divide,
)

from nightledger.functions.columns import item_at
from nightledger.functions.numbers import is_finite, round_half_even
from nightledger.operators.moments import pair_moments

DECIMALS = 4


def compute_correlations(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.0, by: str | None = None
) -> DataFrame:
    """Correlate each pair of columns over the rows where both are finite, optionally per group.

    Returns ``variable_1`` and ``variable_2`` (in the order of ``columns``), the rounded
    ``correlation`` and ``abs_correlation``, and ``pair_count``. Pairs are omitted if their rounded
    absolute correlation is below the threshold or their correlation is undefined (fewer than two
    shared rows, or a constant column).
    """
    if by is not None:
        # Range partitioning co-locates small groups and keeps large ones split by input partition.
        with_partition_id_df = df.select(
            by, *columns, spark_partition_id().alias("_task")
        )
        df = with_partition_id_df.repartitionByRange(by, "_task").sortWithinPartitions(
            by
        )
    norms = sqrt("scatter_1") * sqrt("scatter_2")
    return (
        pair_moments(df, columns, by)
        .filter((col("first") < col("second")) & (norms > 0) & is_finite(norms))
        .withColumn(
            "correlation", round_half_even(try_divide("co_scatter", norms), DECIMALS)
        )
        .select(
            *([] if by is None else [by]),
            item_at(columns, "first").alias("variable_1"),
            item_at(columns, "second").alias("variable_2"),
            "correlation",
            F.abs("correlation").alias("abs_correlation"),
            "pair_count",
        )
        .filter(col("abs_correlation") >= threshold)
    )


@dataclass(frozen=True)
class CorrelationTable:
    """The numeric columns to correlate and the minimum absolute correlation to report."""

    columns: Sequence[str]
    threshold: float = 0.0

    @property
    def schema(self) -> str:
        """The output schema of ``build``."""
        return "variable_1 string, variable_2 string, correlation double, abs_correlation double"

    def build(self, df: DataFrame) -> DataFrame:
        """Return the correlations sorted by descending absolute value, then by variable names."""
        pairs_df = compute_correlations(df, self.columns, self.threshold)
        # The limit drops no rows. It bounds the result size so Spark avoids a distributed sort.
        max_pairs = math.comb(len(self.columns), 2)
        return (
            pairs_df.drop("pair_count")
            .orderBy(_order_by_abs_correlation())
            .limit(max_pairs)
        )

    def strongest(self, df: DataFrame, top_n: int) -> DataFrame:
        """Return the first ``top_n`` rows of ``build`` with a 1-based ``position``."""
        position = row_number().over(Window.orderBy(_order_by_abs_correlation()))
        return self.build(df).limit(top_n).select(position.alias("position"), "*")


def _order_by_abs_correlation() -> list[Column]:
    return [desc("abs_correlation"), asc("variable_1"), asc("variable_2")]
