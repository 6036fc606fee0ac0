"""Run summary updates that sites have sent since their summary files were stored.

A *write* is a run's summary as a typed row. Writes may be duplicated or arrive late; ``write_id``
gives the order in which they were sent.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    max_by,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from nightledger.functions.columns import alias_columns
from nightledger.functions.numbers import is_finite
from nightledger.functions.times import utc_day
from nightledger.operators.dedup import keep_last
from nightledger.operators.frames import union_with_origin
from nightledger.operators.ordered import with_row_number
from nightledger.operators.quantiles import describe_distribution
from nightledger.runs.records import RUN_KEY, STATUS_PHRASES
from nightledger.runs.summaries import read_entries
from nightledger.sources.site_files import (
    new_summary_path,
    read_summary_files,
    summary_paths,
)
from nightledger.storage import files
from nightledger.storage.scratch import materialize, scratch_scope
from nightledger.storage.whole_files import write_whole_files

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "ignoreNullFields": "false",
}

_COUNTERS = {
    "bronze": ("rows_in", "rows_out"),
    "silver": ("rows_in", "rows_valid", "rows_quarantined"),
}


def latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each run, with all of its columns."""
    return keep_last(writes, RUN_KEY, ["write_id"])


def upsert_entries(entries: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert writes into the entries, renumber from 1 and set ``origin`` to 'stored' or 'written'.

    A write replaces the site's first entry with the same run id, or is appended if there is none.
    Writes therefore need no sequential replay: a run's last write determines its content, and a
    new run's first write determines its position. All other entries keep their text. The result
    is materialized, so the source files of the entries can be overwritten.
    """
    candidates = union_with_origin(
        {"stored": entries, "written": _writes_to_entries(writes)}
    )

    # Partition by run to match each write with stored entries. Null run ids each get a partition.
    is_written = col("origin") == "written"
    position = col("position")
    run_window = Window.partitionBy(*RUN_KEY, when(isnull("run_id"), position))
    first_position = F.min(position).over(run_window)
    positioned = candidates.withColumns(
        {
            "is_replaced": bool_or(is_written).over(run_window)
            & (position == first_position),
            "is_appended": first_position.isNull(),
            "place": coalesce(position, first_position, "first_write_id"),
        }
    )
    merged = materialize(positioned.filter(is_written | ~col("is_replaced")))
    return (
        with_row_number(merged, ["site_id"], ["is_appended", "place"], "position")
        .withColumn("position", position.cast("int"))
        .select(*entries.columns, "origin")
    )


def write_entries(entries: DataFrame, folder: str) -> int:
    """Write each site's entries, numbered from 1, as one JSON array; return the number of files.

    The output path comes from the ``path`` column if set, and otherwise is the site's default.
    """
    path = coalesce(
        *(["path"] if "path" in entries.columns else []), new_summary_path()
    )
    prefix = when(col("position") == 1, "[\n  ").otherwise(",\n  ")
    fragments = entries.select(path, "position", concat(prefix, "entry"))
    return write_whole_files(
        fragments.toDF("path", "place", "text"), folder, ending="\n]\n"
    )


def update_summary_files(folder: str, writes: DataFrame) -> int:
    """Upsert writes into the sites' JSON files in a folder and return the number of files written.

    Each site with writes gets one JSON array, even if its file held a single object, was
    unreadable or was missing. Existing file names are kept, and other sites' files are untouched.
    Each file is replaced atomically and the update is idempotent, so it is safe to retry.
    """
    spark = writes.sparkSession
    files.make_folder(spark, folder)
    with scratch_scope():
        paths = summary_paths(spark, folder)
        if duplicate := paths.groupBy("site_id").count().filter("count > 1").first():
            raise ValueError(
                f"site {duplicate.site_id} has more than one JSON file in {folder}"
            )
        sites = writes.select("site_id").distinct()
        affected_files = read_summary_files(spark, folder).join(
            sites, "site_id", "left_semi"
        )
        entries = upsert_entries(read_entries(affected_files), writes)
        return write_entries(entries.join(paths, "site_id", "left"), folder)


def daily_health(writes: DataFrame) -> DataFrame:
    """Return run counts by status, median successful duration and quarantine rate per UTC day."""
    status = col("status")
    runs = latest_writes(writes).select(
        utc_day("started_at").alias("run_day"),
        status,
        when(status == "success", col("elapsed_seconds")).alias("seconds"),
        "layers.silver.rows_in",
        "layers.silver.rows_quarantined",
    )

    def sum_counter(counter: str) -> Column:
        has_both_counts = isnotnull("rows_in") & isnotnull("rows_quarantined")
        return F.sum(when(has_both_counts, col(counter).cast("double")))

    final_statuses = list(STATUS_PHRASES.values())
    counts = {
        "run_count": F.count("*"),
        **{f"{name}_count": count_if(status == name) for name in final_statuses},
        "unfinished_count": F.count("*") - count_if(status.isin(final_statuses)),
    }
    rate = try_divide(sum_counter("rows_quarantined"), sum_counter("rows_in"))
    daily_stats = runs.groupBy("run_day").agg(
        *alias_columns(counts), rate.alias("quarantine_rate")
    )
    medians = describe_distribution(
        runs, ["run_day"], "seconds", {"median_seconds": 0.5}
    )
    return daily_stats.join(medians, "run_day").select(
        "run_day", *counts, "median_seconds", "quarantine_rate"
    )


def gold_rows() -> Column:
    """Sum the non-null row counts of a write's gold tables; return null if there are none."""
    row_counts = array_compact("layers.gold.row_count")
    total = aggregate(row_counts, lit(0).cast("bigint"), lambda acc, count: acc + count)
    return when(size(row_counts) > 0, total)


def _writes_to_entries(writes: DataFrame) -> DataFrame:
    """Convert each run's latest write to a JSON entry, keeping the run's ``first_write_id``."""
    content = struct("started_at", "source_file", "layers", "status", "elapsed_seconds")
    seconds = col("elapsed_seconds")
    entry = struct(
        "run_id",
        col("started_at").alias("timestamp"),
        "source_file",
        "layers",
        "status",
        when(is_finite(seconds), seconds).alias("elapsed_seconds"),
    )
    return (
        writes.groupBy(RUN_KEY)
        .agg(
            F.min("write_id").alias("first_write_id"),
            max_by(content, "write_id").alias("last"),
        )
        .select(*RUN_KEY, "first_write_id", "last.*", "last.layers.silver.rows_valid")
        .withColumn("layers", _finished_layers())
        .withColumn("entry", to_json(entry, _JSON_OPTIONS))
    )


def _finished_layers() -> Column:
    """Return a write's non-null layers as a map from layer name to counter map."""

    def build_counter_map(layer: str) -> Column:
        names = _COUNTERS[layer]
        stats = col("layers")[layer]
        by_name = map_from_arrays(
            lit(list(names)), array(*(stats[name] for name in names))
        )
        return when(stats.isNotNull(), by_name)

    counter_maps = array(*map(build_counter_map, _COUNTERS), _gold_counters())
    layers = map_from_arrays(lit([*_COUNTERS, "gold"]), counter_maps)
    return map_filter(layers, lambda _, counters: counters.isNotNull())


def _gold_counters() -> Column:
    """Map a write's gold table names to row counts, keeping the last of any duplicate names."""
    tables = col("layers.gold")

    def is_last_occurrence(table: Column, index: Column) -> Column:
        later_names = F.slice(tables["dataset"], index + 2, size(tables))
        return array_position(later_names, table["dataset"]) == 0

    return map_from_entries(F.filter(tables, is_last_occurrence))
