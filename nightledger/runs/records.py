"""Parse raw log lines into typed records and assign each record to a run.

The input columns are ``line_id``, ``site_id`` and ``line``. Within a site, ``line_id`` gives the
write order. Clocks can move backwards, so timestamps are never used for ordering. Three log
layouts are supported:

    7 fields: time | level | run id | layer | module | function | message
    6 fields: time | level | run id | module | function | message
    5 fields: time | level | module | function | message

In the oldest layout, the message may contain ``[run_id=HEX]`` and start with the layer in square
brackets. Lines with fewer fields, such as traceback lines, are not records.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    element_at,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)

from nightledger.functions.columns import all_of, optimization_barrier
from nightledger.functions.text import contains_ignore_case, strip
from nightledger.functions.times import parse_utc_time
from nightledger.operators.ordered import forward_fill
from nightledger.storage.scratch import materialize

FIELD_SEPARATOR = " | "
CURRENT_LAYOUT = 7
OLDEST_LAYOUT = 5

LAYERS = ("bronze", "silver", "gold")
GENERAL_LAYER = "general"
LEVELS = ("debug", "info", "warning", "error")
ALL_LEVELS = "all"

# Run ids are unique only within a site.
RUN_KEY = ["site_id", "run_id"]

# Sentinel run ids: one logged between runs, and one for records before a site's first run id.
RUN_ID_PLACEHOLDER = "--------"
UNKNOWN_RUN_ID = "no-id"

# Maps message phrases to terminal run statuses. The first matching entry takes precedence.
STATUS_PHRASES = {
    "pipeline complete": "success",
    "pipeline failed": "failed",
    "[dry-run]": "dry_run",
}
STATUS_RUNNING = "running"

# Patterns for the run id and layer tags that the oldest layout embeds in the message.
RUN_ID_TAG = r"\[run_id=([0-9a-f]+)\]"
LAYER_TAG = rf"(?i)^\[({'|'.join(LAYERS)})\]"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``layout`` and the parsed fields to each line. All are null for non-record lines."""
    parts = split("line", re.escape(FIELD_SEPARATOR), CURRENT_LAYOUT)
    split_lines = lines.withColumn("pieces", optimization_barrier(parts)).withColumn(
        "fields", when(size("pieces") >= OLDEST_LAYOUT, col("pieces"))
    )

    def get_field(position: int) -> Column:
        return strip(element_at("fields", position))

    def extract_tag(pattern: str) -> Column:
        return get(regexp_extract_all(get_field(-1), lit(pattern)), 0)

    layout = array_size("fields")
    run_id = when(layout == OLDEST_LAYOUT, extract_tag(RUN_ID_TAG)).when(
        get_field(3) != "", get_field(3)
    )
    layer = (
        when(layout == CURRENT_LAYOUT, get_field(4))
        .when(
            layout == OLDEST_LAYOUT,
            coalesce(extract_tag(LAYER_TAG), lit(GENERAL_LAYER)),
        )
        .when(layout.isNotNull(), GENERAL_LAYER)
    )
    return split_lines.select(
        *lines.columns,
        layout.alias("layout"),
        get_field(1).alias("ts"),
        parse_utc_time(get_field(1)).alias("logged_at"),
        lower(get_field(2)).alias("level"),
        run_id.alias("run_id"),
        lower(layer).alias("layer"),
        get_field(-3).alias("module"),
        get_field(-2).alias("func"),
        get_field(-1).alias("msg"),
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse log records, dropping other lines and the raw text. Supports streaming DataFrames."""
    return parse_lines(lines).filter(is_record()).drop("line")


def is_record() -> Column:
    """Check whether a row from ``parse_lines`` is a log record."""
    return isnotnull("layout")


def has_run_id() -> Column:
    """Check whether ``run_id`` is a real run id rather than a sentinel value."""
    return ~col("run_id").isin(RUN_ID_PLACEHOLDER, UNKNOWN_RUN_ID)


def severity() -> Column:
    """Normalize the log level, mapping 'critical' to 'error' and unknown levels to 'other'."""
    level = col("level")
    return (
        when(level.isin(*LEVELS), level)
        .when(level == "critical", "error")
        .otherwise("other")
    )


def status_from_message() -> Column:
    """Derive the run status from the message, or null if no status phrase matches."""
    return coalesce(
        *(
            when(contains_ignore_case("msg", phrase), status)
            for phrase, status in STATUS_PHRASES.items()
        )
    )


def matches(level: str = ALL_LEVELS, text: str = "") -> Column:
    """Build a case-insensitive filter on the log level and a literal message substring.

    Passing 'all' as the level or an empty string as the text disables that part of the filter.
    """
    level_filters = (
        [] if level.lower() == ALL_LEVELS else [col("level") == level.lower()]
    )
    text_filters = [contains_ignore_case("msg", text)] if text else []
    return all_of([*level_filters, *text_filters])


def forward_fill_run_ids(
    records: DataFrame, also_carry: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill missing ``run_id`` values within each site, defaulting to 'no-id'.

    The records are materialized to avoid parsing the lines again, and then shuffled. Callers
    should drop any text that is not needed downstream first.
    """
    filled = forward_fill(
        materialize(records), ["site_id"], ["line_id"], ["run_id", *also_carry]
    )
    return filled.fillna(UNKNOWN_RUN_ID, "run_id")


def filter_with_run_ids(
    records: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Return the given columns of matching records, with run ids forward-filled over all records.

    Non-matching records contribute only their run id, if they have one.
    """
    projected = records.select(
        "line_id", *RUN_KEY, when(condition, struct(*columns)).alias("hit")
    )
    return (
        forward_fill_run_ids(projected)
        .filter(isnotnull("hit"))
        .select("line_id", *RUN_KEY, "hit.*")
    )


def search(lines: DataFrame, level: str = ALL_LEVELS, text: str = "") -> DataFrame:
    """Return the records selected by ``matches``, each with its run id."""
    return filter_with_run_ids(
        parse_records(lines), matches(level, text), ["ts", "layer", "msg"]
    )
