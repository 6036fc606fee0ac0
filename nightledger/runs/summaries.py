"""Read the run summary files stored by each site.

A ``files`` DataFrame has ``site_id`` and ``content`` columns. An ``entries`` DataFrame has one row
per JSON object, with ``site_id``, ``position``, the raw JSON as ``entry``, and its typed fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    explode,
    flatten,
    map_values,
    regexp_replace,
    size,
    substring,
    transform,
    translate,
    when,
)

from nightledger.functions.numbers import null_if_nan
from nightledger.functions.times import parse_iso_time
from nightledger.operators.dedup import keep_last
from nightledger.runs.records import RUN_KEY
from nightledger.runs.summary_json import parse_entries

# Summary status of a run that has not finished.
STARTED = "started"

# Logs truncate run ids to this length.
LOGGED_ID_LENGTH = 8


def read_entries(files: DataFrame) -> DataFrame:
    """Parse each file's JSON array into entries, treating a top-level object as a single entry.

    A file yields no entries unless its entire content is valid JSON. Fields that are missing or
    have the wrong type are null. ``layers`` maps each layer to its counters.
    """
    return parse_entries(files).select(
        *("site_id", "position", "run_id"),
        parse_iso_time(col("timestamp")).alias("started_at"),
        *("source_file", "status"),
        null_if_nan("elapsed_seconds").alias("elapsed_seconds"),
        col("layers")["silver"]["rows_valid"].alias("rows_valid"),
        *("layers", "entry"),
    )


def counter_count() -> Column:
    """Count an entry's non-null counters."""
    values = transform(map_values("layers"), lambda counters: map_values(counters))
    return size(array_compact(flatten(values)))


def latest_per_logged_id(entries: DataFrame) -> DataFrame:
    """Truncate ``run_id`` to its logged length and keep the last entry per site and run id."""
    entries_with_id = entries.filter(col("run_id") != "")
    truncated = entries_with_id.withColumn(
        "run_id", substring("run_id", 1, LOGGED_ID_LENGTH)
    )
    return keep_last(truncated, RUN_KEY, ["position"])


def layer_counters(entries: DataFrame) -> DataFrame:
    """Return one row per run, ``layer`` and ``metric``, with its display ``label`` and ``value``."""
    table_name = translate(regexp_replace("metric", "(?s)^(.*?)gold_", "$1"), "_", " ")
    return (
        latest_per_logged_id(entries)
        .select(*RUN_KEY, explode("layers").alias("layer", "counters"))
        .select(*RUN_KEY, "layer", explode("counters").alias("metric", "value"))
        .select(
            *RUN_KEY,
            "layer",
            "metric",
            when(col("layer") == "gold", table_name)
            .otherwise(col("metric"))
            .alias("label"),
            "value",
        )
    )
