"""Binning of a numeric column into labelled half-open intervals."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class Bins:
    """Bins with strictly increasing ``edges``: ``[a, b)``, or ``(a, b]`` if ``right_closed``.

    Null, NaN and out-of-range values are not assigned to a bin.
    """

    column: str
    edges: tuple[float, ...]
    labels: tuple[str | None, ...]
    right_closed: bool = False

    def __post_init__(self) -> None:
        if len(self.edges) < 2 or None in self.edges:
            raise ValueError(
                f"bins of {self.column} need at least two edges, none missing"
            )
        if not all(low < high for low, high in pairwise(self.edges)):
            raise ValueError(f"bin edges of {self.column} must rise strictly")
        if len(self.labels) != len(self.edges) - 1:
            raise ValueError(f"bins of {self.column} need one label each")

    @cached_property
    def label(self) -> Column:
        """The row's bin label, or null if the value is not in any bin."""
        return self._choose(self.labels, outside=None).cast("string")

    @cached_property
    def number(self) -> Column:
        """The row's 1-based bin index, or 0 if the value is not in any bin."""
        return self._choose(range(1, len(self.edges)), outside=0)

    def _choose(self, bin_values: Iterable, outside: int | None) -> Column:
        value = col(self.column)
        is_below = operator.le if self.right_closed else operator.lt
        case_expr = when(is_below(value, self.edges[0]), outside)
        for upper_edge, bin_value in zip(self.edges[1:], bin_values):
            case_expr = case_expr.when(is_below(value, upper_edge), bin_value)
        return case_expr.otherwise(outside)
