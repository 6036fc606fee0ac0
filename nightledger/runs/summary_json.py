"""Split summary files into entries, preserving each entry's original JSON text.

Spark's JSON functions re-serialize parsed values, which reorders keys or reformats numbers, and
whether they accept duplicate keys depends on a session setting. Reading must not alter the stored
history, so this step runs in Python on Arrow batches.
"""

import json
import re
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXT_FIELDS = ("run_id", "timestamp", "source_file", "status")

_ENTRY_TYPE = pa.struct(
    [
        ("site_id", pa.int64()),
        ("position", pa.int32()),
        *((name, pa.string()) for name in _TEXT_FIELDS),
        ("elapsed_seconds", pa.float64()),
        ("layers", pa.map_(pa.string(), pa.map_(pa.string(), pa.int64()))),
        ("entry", pa.string()),
    ]
)

_WHITESPACE = " \t\n\r"
_SEPARATOR = re.compile(f"[{_WHITESPACE}]*,[{_WHITESPACE}]*(?!\\Z)|\\Z")
_ENTRIES_PER_BATCH = 10_000


def parse_entries(files: DataFrame) -> DataFrame:
    """Parse the JSON objects in ``content`` into rows, keeping the last value of duplicate keys."""
    contents = files.select("site_id", col("content").cast("binary")).dropna(
        subset="content"
    )
    return contents.mapInArrow(
        _parse_partition, from_arrow_schema(pa.schema(_ENTRY_TYPE))
    )


def _parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in zip(*batch.to_pydict().values()))
    entries = (entry for file in files for entry in _entries(*file))
    for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(entry_batch, _ENTRY_TYPE))


def _entries(site_id: int, content: bytes) -> list[tuple]:
    try:
        return [
            (site_id, position, *_extract_fields(value), raw_json)
            for position, (value, raw_json) in enumerate(
                _items(content.decode()), start=1
            )
            if isinstance(value, dict)
        ]
    except (ValueError, RecursionError):
        return []


def _items(content: str) -> Iterator[tuple[object, str]]:
    """Yield the value and raw text of each JSON array element, or of a single non-array value."""
    content = content.strip(_WHITESPACE)
    if not (content.startswith("[") and content.endswith("]")):
        yield json.loads(content), content
        return
    array_body = content[1:-1].strip(_WHITESPACE)
    decoder = json.JSONDecoder()
    start = 0
    while start < len(array_body):
        value, end = decoder.raw_decode(array_body, start)
        separator = _SEPARATOR.match(array_body, end)
        if not separator:
            raise ValueError("an item is followed by neither another nor the end")
        yield value, array_body[start:end]
        start = separator.end()


def _extract_fields(entry: dict) -> tuple:
    seconds = entry.get("elapsed_seconds")
    layers = {
        _as_string(layer): {
            _as_string(name): _as_int64(value)
            for name, value in _object_items(counters)
        }
        for layer, counters in _object_items(entry.get("layers"))
    }
    text_values = (_as_string(entry.get(name)) for name in _TEXT_FIELDS)
    return (
        *text_values,
        float(str(seconds)) if type(seconds) in (int, float) else None,
        layers,
    )


def _object_items(value: object) -> list[tuple[str, object]]:
    return list(value.items()) if isinstance(value, dict) else []


def _as_string(value: object) -> str | None:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _as_int64(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None
