"""Suggest validation bounds using sigma clipping."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count

from nightledger.functions.columns import item_at
from nightledger.functions.numbers import is_finite
from nightledger.operators.frames import create_literal_df, unpivot_numeric
from nightledger.operators.spreads import pool_value_counts
from nightledger.storage.scratch import materialize


@dataclass
class _ClippingState:
    """Sigma-clipping state for one column. ``floor`` is None once it has converged."""

    floor: float | None = -math.inf
    ceiling: float = math.inf
    passes: int = 0
    total: int = 0
    kept: int = 0
    low: float | None = None
    high: float | None = None

    def tighten(self, stats: Row | None, deviations: float) -> None:
        """Record the statistics of the remaining values and narrow the bounds if outliers remain."""
        self.floor = None
        if stats is None:
            return
        self.total = max(self.total, stats.n)
        self.kept, self.low, self.high = stats.n, stats.low, stats.high
        if stats.scatter == 0:
            return
        margin = deviations * math.sqrt(stats.scatter / (stats.n - 1))
        if stats.low < stats.mean - margin or stats.high > stats.mean + margin:
            # The bounds only narrow, so a dropped value stays excluded.
            self.floor = max(stats.mean - margin, stats.low)
            self.ceiling = min(stats.mean + margin, stats.high)
            self.passes += 1


def compute_sigma_clipped_ranges(
    df: DataFrame, columns: Sequence[str], deviations: float = 4.0
) -> DataFrame:
    """Suggest bounds for each column by sigma clipping its finite values until convergence.

    Each pass drops values more than ``deviations`` sample standard deviations from the mean of
    the remaining values. The input is scanned once; every pass aggregates the materialized value
    counts to one row per column.
    """
    if deviations < 1:
        raise ValueError("clipping at less than one deviation could drop every value")
    value = col("value")
    finite_df = unpivot_numeric(df, columns).filter(is_finite(value))
    counts_df = materialize(
        finite_df.groupBy("column_no", "value").agg(count("*").alias("row_count"))
    )

    states = [_ClippingState() for _ in columns]
    while any(state.floor is not None for state in states):
        lower_bound = item_at((state.floor for state in states), "column_no")
        upper_bound = item_at((state.ceiling for state in states), "column_no")
        stats_df = pool_value_counts(
            counts_df.filter(value.between(lower_bound, upper_bound)), ["column_no"]
        )
        stats_by_column = {stats.column_no: stats for stats in stats_df.collect()}
        for column_no, state in enumerate(states):
            state.tighten(stats_by_column.get(column_no), deviations)

    return create_literal_df(
        df.sparkSession,
        (
            (
                column,
                state.passes,
                state.kept,
                state.total - state.kept,
                state.low,
                state.high,
            )
            for column, state in zip(columns, states)
        ),
        "column_name string, rounds int, kept_count bigint, dropped_count bigint, "
        "proposed_min double, proposed_max double",
    )
