"""Tests for CSV parsing. All input lines are synthetic, and many are deliberately malformed."""

import csv
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import transform
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType

from nightledger.functions.csv_text import (
    MISSING_MARKERS,
    cell_text,
    parse_cell,
    parse_cell_array,
    ends_inside_quotes,
    has_broken_quoting,
    header_names,
    parse_cell_columns,
    split_record,
)
from tests.rows import apply_column_function

ALL_SHORT_LINES = [
    "".join(line) for size in range(1, 8) for line in product('a,"', repeat=size)
]


def parse_csv_line(line: str) -> list[str] | None:
    """Parse a line with ``csv.reader``, returning None if no valid quoting round-trips to it."""
    [cells] = csv.reader([line])
    quoting_variants = (
        ['"' + cell.replace('"', '""') + '"']
        + ([] if set(cell) & set(',"') else [cell])
        for cell in cells
    )
    return cells if line in map(",".join, product(*quoting_variants)) else None


def read_cells(line):
    return transform(split_record(line), cell_text)


def test_has_broken_quoting_flags_exactly_the_malformed_lines(spark):
    actual = apply_column_function(spark, has_broken_quoting, ALL_SHORT_LINES, "string")
    assert actual == [parse_csv_line(line) is None for line in ALL_SHORT_LINES]


def test_splitting_valid_lines_matches_python_csv(spark):
    valid_lines = {
        line: cells for line in ALL_SHORT_LINES if (cells := parse_csv_line(line))
    }
    assert apply_column_function(spark, read_cells, valid_lines, "string") == [
        *valid_lines.values()
    ]


def test_ends_inside_quotes_detects_unterminated_quoted_cells(spark):
    actual = apply_column_function(spark, ends_inside_quotes, ALL_SHORT_LINES, "string")
    assert actual == [
        parse_csv_line(f'{line}a"') is not None for line in ALL_SHORT_LINES
    ]


def test_parses_very_long_line_without_truncation(spark):
    line = '"' + 'x"", ' * 100_000 + '"' + ',"y"' * 50_000
    assert apply_column_function(spark, has_broken_quoting, [line], "string") == [False]
    assert apply_column_function(spark, read_cells, [line], "string") == [
        ['x", ' * 100_000] + ["y"] * 50_000
    ]


def test_header_names_strips_bom_and_tolerates_broken_quoting(spark):
    lines = ['\N{BYTE ORDER MARK}"id", age', 'id,"age']
    assert apply_column_function(spark, header_names, lines, "string") == [
        ["id", " age"],
        ["id", '"age'],
    ]


def test_only_exact_missing_markers_parse_to_null(spark):
    non_markers = [" NA", "na", "none", " "]
    cells = [*non_markers, None, *MISSING_MARKERS]
    actual = apply_column_function(
        spark, lambda cell: parse_cell(cell, StringType()), cells, "string"
    )
    assert [text for text in actual if text is not None] == non_markers


def test_uncastable_cells_parse_to_null(spark):
    integers = apply_column_function(
        spark, lambda c: parse_cell(c, IntegerType()), ["7.0", "3e9"], "string"
    )
    dates = apply_column_function(
        spark, lambda c: parse_cell(c, DateType()), ["2025-03-01", "May"], "string"
    )
    assert (integers, dates) == ([7, None], [date(2025, 3, 1), None])


@pytest.mark.parametrize("kind", [LongType(), IntegerType(), DoubleType()])
def test_parse_cell_array_matches_parse_cell(spark, kind):
    texts = [
        None,
        "",
        "7",
        "-0",
        "007",
        "1.5",
        "7.",
        "1,5",
        "-",
        "1d",
        " 7",
        "9" * 18,
        "9" * 400,
    ]
    rows = [list(pair) for pair in product(texts, repeat=2)]
    expected_by_text = dict(
        zip(
            texts,
            apply_column_function(
                spark, lambda cell: parse_cell(cell, kind), texts, "string"
            ),
        )
    )
    actual = apply_column_function(
        spark, lambda cells: parse_cell_array(cells, kind), rows, "array<string>"
    )
    assert actual == [[expected_by_text[text] for text in row] for row in rows]


@pytest.mark.parametrize("kind", [LongType(), DoubleType(), StringType(), DateType()])
def test_parse_cell_columns_matches_parse_cell(spark, kind):
    numbers = [
        "7",
        "-0",
        "+3",
        ".5",
        " 7 ",
        "\t7",
        "3e1",
        "1,5",
        "9" * 18,
        "9" * 400,
        "Infinity",
    ]
    texts = [None, *MISSING_MARKERS, *numbers, 'a""b', '""', "é", ":", "2025-03-01"]
    rows = [list(pair) for pair in product(texts, repeat=2)]
    values = apply_column_function(
        spark, lambda cell: parse_cell(cell_text(cell), kind), texts, "string"
    )
    expected_by_text = dict(zip(texts, values))

    def parse_pair(cells):
        return parse_cell_columns([cells[0], cells[1]], kind)

    actual = apply_column_function(spark, parse_pair, rows, "array<string>")
    assert actual == [[expected_by_text[text] for text in row] for row in rows]
