"""Outcome statistics grouped by factor level."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, NumericType, StructField

from nightledger.functions.columns import item_at, struct_array
from nightledger.functions.numbers import null_if_nan, plain_decimal, round_half_even
from nightledger.operators.frames import create_literal_df
from nightledger.operators.spreads import pool_dispersion, dispersion_aggregates
from nightledger.storage.scratch import materialize

DECIMALS = 2


def compute_group_means(
    df: DataFrame, keys: Sequence[str], outcomes: Mapping[str, str]
) -> DataFrame:
    """Compute rounded means and ``sample_count`` for each combination of non-null keys.

    ``outcomes`` maps each output column name to the input column to average.
    """
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*_rounded_means(outcomes))


@dataclass(frozen=True)
class FactorImpact:
    """Aggregates outcomes by each factor independently, in a single scan and a single shuffle.

    Attributes:
        factors: Columns to group by. Their non-null values are the factor levels.
        outcomes: Mapping from output column name to the input column to average.
        level_orders: Sort order of the levels of categorical factors.
        label: Name of the output column that holds the factor name.
    """

    factors: Sequence[str]
    outcomes: Mapping[str, str]
    level_orders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    label: str = "factor_name"

    @property
    def schema(self) -> str:
        """The output schema of ``build``, as a DDL string."""
        mean_fields = ", ".join(f"{name} double" for name in self.outcomes)
        return f"{self.label} string, factor_level string, {mean_fields}, sample_count bigint"

    def build(self, df: DataFrame) -> DataFrame:
        """Return ``compute_group_means`` for each factor in long format, sorted by factor and level.

        Factors missing from ``df`` are skipped, but at least one must be present.
        """
        present_factors = [factor for factor in self.factors if factor in df.columns]
        if not present_factors:
            raise ValueError(
                f"the table has none of the factors {', '.join(self.factors)}"
            )
        fields = [df.schema[factor] for factor in present_factors]
        level_text = coalesce(*map(_format_level, fields))
        return (
            _aggregate_by_factor(df, present_factors, self._means)
            .withColumns(
                {
                    self.label: item_at(present_factors, "factor_no"),
                    "factor_level": level_text,
                }
            )
            .orderBy(
                "factor_no", coalesce(*map(self._level_rank, fields)), "factor_level"
            )
            .select(self.label, "factor_level", *self.outcomes, "sample_count")
        )

    def variance_shares(self, df: DataFrame) -> DataFrame:
        """Compute the fraction of each outcome's variance explained by each factor.

        Returns one row per factor and ``outcome``, with ``sample_count`` and ``level_count`` over rows
        where both are non-null, and ``variance_share`` (eta squared; null for a constant outcome).
        """
        outcome_cols = list(self.outcomes.values())
        dispersion_aggs = struct_array(
            {"outcome": lit(name)} | dispersion_aggregates(name)
            for name in outcome_cols
        )
        by_level_df = _aggregate_by_factor(
            df, self.factors, [dispersion_aggs.alias("spreads")]
        )
        level_stats_df = materialize(by_level_df.select("factor_no", inline("spreads")))

        pair_keys = ["factor_no", "outcome"]
        all_pairs_df = create_literal_df(
            df.sparkSession,
            (
                (*factor, outcome)
                for factor in enumerate(self.factors)
                for outcome in outcome_cols
            ),
            f"factor_no int, {self.label} string, outcome string",
        )
        return all_pairs_df.join(
            broadcast(pool_dispersion(level_stats_df, pair_keys)), pair_keys, "left"
        ).select(
            self.label,
            "outcome",
            zeroifnull("n").alias("sample_count"),
            zeroifnull("part_count").alias("level_count"),
            null_if_nan(try_divide("between", "scatter")).alias("variance_share"),
        )

    @cached_property
    def _means(self) -> list[Column]:
        return _rounded_means(self.outcomes)

    def _level_rank(self, factor: StructField) -> Column:
        level = col(factor.name)
        if labels := self.level_orders.get(factor.name):
            return array_position(lit(list(labels)), level)
        return level if isinstance(factor.dataType, NumericType) else lit(None)


def _rounded_means(outcomes: Mapping[str, str]) -> list[Column]:
    means = (
        round_half_even(avg(column), DECIMALS).alias(name)
        for name, column in outcomes.items()
    )
    return [*means, count("*").alias("sample_count")]


def _aggregate_by_factor(
    df: DataFrame, factors: Sequence[str], agg_exprs: list[Column]
) -> DataFrame:
    """Aggregate by each factor's non-null levels; only the factor at ``factor_no`` is non-null."""
    factor_indices = (
        when(isnotnull(factor), index) for index, factor in enumerate(factors)
    )
    return (
        df.groupingSets([[factor] for factor in factors], *factors)
        .agg(*agg_exprs)
        .withColumn("factor_no", coalesce(*factor_indices))
        .filter(isnotnull("factor_no"))
    )


def _format_level(factor: StructField) -> Column:
    level = col(factor.name)
    return (
        plain_decimal(level)
        if isinstance(factor.dataType, DoubleType)
        else level.cast("string")
    )
