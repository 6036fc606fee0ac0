"""Column functions that parse one RFC 4180 record from a line of text.

Spark's built-in CSV reader supports only one null marker, matches columns by position and silently
repairs malformed quoting. Source files need multiple null markers, matching by name and strict
quote validation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegralType, StringType

from nightledger.functions.numbers import parse_double, parse_whole

# Missing-value markers written by spreadsheets and dataframe libraries, parsed as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BYTE_ORDER_MARK = "\ufeff"

# All quantifiers are possessive, so matching takes linear time and constant stack space.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CELL = r'[^",]*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CELL})'
_RECORD = rf"\A{_CELL}(?:,{_CELL})*+\z"
_UNTERMINATED_RECORD = rf'\A(?:{_CELL},)*+"{_QUOTED_CONTENT}\z'
_NEXT_CELL = rf'\G"?((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CELL})"?,'

_PLAIN_INTEGER = "-?[0-9]{1,18}+"
_PLAIN_DECIMAL = rf"{_PLAIN_INTEGER}\.?+[0-9]{{0,18}}+"


def has_broken_quoting(line: Column) -> Column:
    """Return true if a quote is unclosed or appears unescaped in the middle of a cell."""
    return line.contains('"') & ~line.rlike(_RECORD)


def ends_inside_quotes(line: Column) -> Column:
    """Return true if the quoting is valid except for an unclosed quote in the last cell."""
    return line.contains('"') & line.rlike(_UNTERMINATED_RECORD)


def split_record(line: Column) -> Column:
    """Split a line with valid quoting into raw cells. Use ``cell_text`` to unescape them."""
    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_CELL))
    return when(line.contains('"'), raw_cells).otherwise(split(line, ","))


def cell_text(cell: Column) -> Column:
    """Unescape doubled quotes in a raw cell from ``split_record``."""
    return replace(cell, lit('""'), lit('"'))


def header_names(line: Column) -> Column:
    """The column names in a header line; one with broken quoting is cut at every comma."""
    header = regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")
    names = transform(split_record(header), cell_text)
    return when(has_broken_quoting(header), split(header, ",")).otherwise(names)


def is_missing(cell: Column) -> Column:
    """Return true if the cell is null or a missing-value marker."""
    return cell.isNull() | cell.isin(*MISSING_MARKERS)


def parse_cell(cell: Column, data_type: DataType) -> Column:
    """Parse a cell as ``data_type``, returning null if it is missing or invalid."""
    match data_type:
        case DoubleType():
            return parse_double(cell)
        case IntegralType():
            return parse_whole(cell).try_cast(data_type)
        case _:
            return when(~is_missing(cell), cell.try_cast(data_type))


def parse_cell_array(cells: Column, data_type: DataType) -> Column:
    """Apply ``parse_cell`` to each element of an array of raw cells from ``split_record``.

    Fast path: usually all numbers in a line use plain notation. One regex match detects this, and
    an array cast then gives the same result without a regex match per cell.
    """
    parsed_cells = transform(cells, lambda cell: parse_cell(cell_text(cell), data_type))
    if not isinstance(data_type, DoubleType | IntegralType):
        return parsed_cells
    pattern = _PLAIN_DECIMAL if isinstance(data_type, DoubleType) else _PLAIN_INTEGER
    all_plain = concat_ws(",", cells).rlike(rf"\A{pattern}(?:,{pattern})*+\z")
    return when(all_plain, cells.try_cast(ArrayType(data_type))).otherwise(parsed_cells)


def parse_cell_columns(cells: Sequence[Column], data_type: DataType) -> Column:
    """Parse separate cell columns like ``parse_cell_array``, avoiding a lambda in the common case.

    Spark generates code for ordinary expressions but interprets a lambda for every cell.
    """
    if isinstance(data_type, StringType):
        raw_cells = array(*cells)
        markers = [lit(marker) for marker in MISSING_MARKERS]
        parsed_cells = array(*(when(~cell.isin(markers), cell) for cell in cells))
        has_quotes = concat_ws("", raw_cells).contains('"')
        return when(has_quotes, parse_cell_array(raw_cells, data_type)).otherwise(
            parsed_cells
        )
    if isinstance(data_type, DoubleType | IntegralType):
        # Every numeric string sorts between " " and ":". Nulling out empty cells and words keeps
        # the line on the fast path.
        cells = [when(cell.between(" ", ":"), cell) for cell in cells]
    return parse_cell_array(array(*cells), data_type)
