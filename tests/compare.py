"""Helpers for comparing Spark and DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run DuckDB SQL with a view for each Parquet table in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, in order. Timestamps are UTC regardless of session time zone."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [str(cell) for cell in row if not isinstance(cell, float)]
    return str(non_floats), str(
        [f"{cell:.6g}" for cell in row if isinstance(cell, float)]
    )


def _cells_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance.

    Unless ``expected`` is a list, column names and types must also match.
    """
    actual = _to_arrow(actual)
    if not isinstance(expected, list):
        expected = _to_arrow(expected)
        assert _columns(actual) == _columns(expected)
        expected = to_tuples(expected)
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_cells_equal, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
