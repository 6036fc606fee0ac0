"""Summary statistics of numeric features for a fixed list of groups (levels)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, sqrt, try_divide, when, zeroifnull

from nightledger.functions.columns import alias_columns, index_of
from nightledger.functions.numbers import null_if_nan, round_half_even
from nightledger.operators.frames import create_literal_df, unpivot_numeric
from nightledger.operators.spreads import (
    pool_value_counts,
    sample_std,
    dispersion_aggregates,
)

DECIMALS = 2

# Identify a (level, feature) pair by its indices in the configured lists.
_CELL_KEYS = ["level_no", "column_no"]


@dataclass(frozen=True)
class GroupProfile:
    """Profiles features for each configured level of a string column; other levels are ignored.

    ``label`` is the name of the output column that holds the level.
    """

    column: str
    levels: Sequence[str]
    features: Sequence[str]
    label: str = "level"

    @property
    def schema(self) -> str:
        """The output schema of ``build``, as a DDL string."""
        stat_fields = "mean_value double, std_value double, sample_count bigint"
        return f"{self.label} string, feature string, {stat_fields}"

    def build(self, df: DataFrame) -> DataFrame:
        """Compute the rounded mean and sample standard deviation of each feature per level.

        Every level and feature is included, in the configured order. ``sample_count`` counts all
        rows of the level; an empty level has null statistics and a count of 0.
        """
        return self._present(self._spreads(df))

    def separation(self, df: DataFrame, baseline: str) -> DataFrame:
        """Compare the feature means of every other level with those of the baseline level.

        Returns the level, ``feature``, ``mean_difference`` and ``effect_size`` (Cohen's d: the
        difference in pooled standard deviations, null if the pooled variance is zero).
        """
        is_baseline = col(self.label) == baseline

        def get_baseline_stat(stat_col: str) -> Column:
            return F.max(when(is_baseline, col(stat_col))).over(
                Window.partitionBy("feature")
            )

        mean_difference = null_if_nan(col("mean") - get_baseline_stat("mean"))
        pooled_variance = try_divide(
            col("scatter") + get_baseline_stat("scatter"),
            col("n") + get_baseline_stat("n") - 2,
        )
        comparison_df = self._every_cell(self._spreads(df)).select(
            self.label,
            "feature",
            mean_difference.alias("mean_difference"),
            null_if_nan(try_divide(mean_difference, sqrt(pooled_variance))).alias(
                "effect_size"
            ),
        )
        return comparison_df.filter(~is_baseline)

    def value_counts(self, df: DataFrame, weight_col: str) -> DataFrame:
        """Count occurrences of each value, including null, per level and feature.

        Unlike floating-point sums, counts can be retracted exactly: a deleted row has weight -1.
        """
        return add_value_counts(
            self._values(df, weight_col).withColumnRenamed(weight_col, "row_count")
        )

    def from_value_counts(self, counts: DataFrame) -> DataFrame:
        """Compute the same profile as ``build`` from the output of ``value_counts``."""
        return self._present(pool_value_counts(counts, _CELL_KEYS))

    def _values(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        level = col(self.column)
        filtered_df = df.filter(level.isin(*self.levels))
        indexed_df = filtered_df.withColumn("level_no", index_of(self.levels, level))
        return unpivot_numeric(
            indexed_df, self.features, keep=["level_no", *passthrough_cols]
        )

    def _spreads(self, df: DataFrame) -> DataFrame:
        return (
            self._values(df)
            .groupBy(_CELL_KEYS)
            .agg(*alias_columns(dispersion_aggregates("value")))
        )

    def _every_cell(self, stats_df: DataFrame) -> DataFrame:
        """Add level and feature names and any missing pairs. The config bounds both join sides."""
        grid_df = create_literal_df(
            stats_df.sparkSession,
            (
                (level_no, column_no, level, feature)
                for level_no, level in enumerate(self.levels)
                for column_no, feature in enumerate(self.features)
            ),
            f"level_no int, column_no int, {self.label} string, feature string",
        )
        return grid_df.coalesce(1).join(broadcast(stats_df), _CELL_KEYS, "left")

    def _present(self, stats_df: DataFrame) -> DataFrame:
        sorted_df = self._every_cell(stats_df).sortWithinPartitions(_CELL_KEYS)
        return sorted_df.select(
            self.label,
            "feature",
            round_half_even(col("mean"), DECIMALS).alias("mean_value"),
            round_half_even(sample_std(), DECIMALS).alias("std_value"),
            zeroifnull("row_count").alias("sample_count"),
        )


def add_value_counts(counts: DataFrame) -> DataFrame:
    """Sum unioned ``value_counts`` results, dropping values whose net count is zero."""
    totals_df = counts.groupBy(*_CELL_KEYS, "value").agg(
        F.sum("row_count").alias("row_count")
    )
    return totals_df.filter(col("row_count") != 0)
