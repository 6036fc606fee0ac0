"""General-purpose helpers for combining column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    get,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Return the logical AND of the conditions, or true if there are none."""
    return _tree_reduce(operator.and_, list(conditions) or [lit(True)])


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return _tree_reduce(operator.add, list(columns) or [lit(0)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row. Conditions must not be null."""
    return sum_columns(condition.cast("int") for condition in conditions)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def struct_array(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build an array of named structs, which ``inline`` can explode into one row per struct."""
    return array(*(struct(*alias_columns(record)) for record in records))


def item_at(items: Iterable, index: Column | str) -> Column:
    """Return the item at a 0-based index in a Python list, or null if there is none."""
    return get(lit(list(items)), index)


def index_of(items: Iterable, value: Column) -> Column:
    """Return the 0-based index of a value in a Python list, or -1 if it is not found."""
    return array_position(lit(list(items)), value).cast("int") - 1


def last_filled(column: str, position: str) -> Column:
    """Aggregate to the last non-null value of ``column``, ordered by ``position``."""
    return max_by(column, when(isnotnull(column), col(position)))


def optimization_barrier(value: Column) -> Column:
    """Wrap an expression in a single-row generator so the optimizer cannot inline it.

    Catalyst inlines a projected expression into the filters and lambdas that reference it, and each
    of them then re-evaluates it. Expressions are never inlined through a generator.
    """
    return explode(array(value))


def _tree_reduce(
    combine: Callable[[Column, Column], Column], columns: list[Column]
) -> Column:
    """Reduce columns as a balanced tree; a chain hundreds of levels deep takes minutes to plan."""
    if len(columns) == 1:
        return columns[0]
    middle = len(columns) // 2
    return combine(
        _tree_reduce(combine, columns[:middle]), _tree_reduce(combine, columns[middle:])
    )
