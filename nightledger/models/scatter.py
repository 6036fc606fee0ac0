"""Scatter matrices, the common input of the linear models."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from nightledger.functions.columns import all_of, sum_columns
from nightledger.functions.numbers import is_finite
from nightledger.operators.moments import pair_moments


@dataclass(frozen=True)
class ScatterStats:
    """Column means, plus row counts and sums of centred cross-products for all column pairs."""

    mean: np.ndarray
    sizes: np.ndarray
    products: np.ndarray

    @property
    def row_count(self) -> int:
        """The largest count of non-missing values in any column."""
        return int(self.sizes.max())

    @property
    def inverse_norms(self) -> np.ndarray:
        """The factors that scale each centred column to unit norm; 0 for constant columns."""
        return safe_inverse(np.sqrt(np.diag(self.products)))

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix of complete rows, with zeros for constant columns."""
        return self.products * np.outer(self.inverse_norms, self.inverse_norms)


def safe_inverse(values: np.ndarray) -> np.ndarray:
    """Return the reciprocal of each positive value, and 0 otherwise."""
    return np.divide(1.0, values, out=np.zeros(values.shape), where=values > 0)


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows where all the given columns are finite."""
    return df.filter(all_of(is_finite(col(column)) for column in columns))


def compute_scatter(df: DataFrame, columns: Sequence[str]) -> ScatterStats:
    """Compute scatter statistics for the columns in a single pass."""
    return _assemble_scatter(pair_moments(df, columns).collect(), columns)


def compute_scatter_by_level(
    df: DataFrame, columns: Sequence[str], group_col: str, levels: Sequence[str]
) -> dict[str, ScatterStats]:
    """Compute scatter statistics for each given level of ``group_col`` in a single pass."""
    pairs = pair_moments(
        df.filter(col(group_col).isin(*levels)), columns, group_col
    ).collect()
    return {
        level: _assemble_scatter(
            (pair for pair in pairs if pair[group_col] == level), columns
        )
        for level in levels
    }


def _assemble_scatter(pairs: Iterable[Row], columns: Sequence[str]) -> ScatterStats:
    n_cols = len(columns)
    mean = np.zeros(n_cols)
    counts = np.zeros((n_cols, n_cols))
    products = np.zeros((n_cols, n_cols))
    for pair in pairs:
        symmetric_indices = [pair.first, pair.second], [pair.second, pair.first]
        counts[symmetric_indices] = pair.pair_count
        products[symmetric_indices] = pair.co_scatter
        if pair.first == pair.second:
            mean[pair.first] = pair.mean_1
    for column, scatter in zip(columns, np.diag(products)):
        if not np.isfinite(scatter):
            raise OverflowError(
                f"{column} has values too large to square; give it a range rule"
            )
    return ScatterStats(mean, counts, products)


def scale_columns(
    columns: Sequence[str], centres: Iterable[float], factors: Iterable[float]
) -> dict[str, Column]:
    """Return ``(column - centre) * factor`` for each column, keyed by a temporary column name."""
    return {
        f"_z{index}": (col(column) - float(centre)) * float(factor)
        for index, (column, centre, factor) in enumerate(zip(columns, centres, factors))
    }


def weighted_sum(weights: Iterable[float], terms: Iterable[Column]) -> Column:
    """Return the dot product of constant weights and columns."""
    return sum_columns(
        term * float(weight) for weight, term in zip(weights, terms) if weight
    )
