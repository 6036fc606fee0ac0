"""Pipeline run reports computed from raw log lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    substring_index,
    unix_seconds,
    when,
)

from nightledger.functions.columns import last_filled, alias_columns
from nightledger.functions.text import strip
from nightledger.operators.ordered import (
    BLOCK_COLUMN,
    forward_fill,
    with_row_number,
    find_consecutive_runs,
)
from nightledger.operators.quantiles import describe_distribution
from nightledger.runs.records import (
    GENERAL_LAYER,
    LAYERS,
    LEVELS,
    UNKNOWN_RUN_ID,
    RUN_KEY,
    STATUS_RUNNING,
    status_from_message,
    filter_with_run_ids,
    forward_fill_run_ids,
    has_run_id,
    is_record,
    matches,
    parse_lines,
    parse_records,
    severity,
)
from nightledger.runs.summaries import STARTED, latest_per_logged_id
from nightledger.storage.scratch import materialize


def logged_runs(lines: DataFrame) -> DataFrame:
    """Return the first line, time span, line and error counts, and last status per site and run."""
    return _logged_runs_by_block(lines).drop(BLOCK_COLUMN)


def _logged_runs_by_block(lines: DataFrame) -> DataFrame:
    """Compute ``logged_runs``, assigning each run to the block of its first line."""
    records = parse_records(lines).withColumns(
        {"is_error": severity() == "error", "status": status_from_message()}
    )
    return (
        forward_fill_run_ids(
            records.select("line_id", *RUN_KEY, "ts", "is_error", "status")
        )
        .groupBy(RUN_KEY)
        .agg(
            F.min(BLOCK_COLUMN).alias(BLOCK_COLUMN),
            F.min("line_id").alias("first_line_id"),
            min_by("ts", "line_id").alias("first_ts"),
            max_by("ts", "line_id").alias("last_ts"),
            count("*").alias("line_count"),
            count_if("is_error").alias("error_count"),
            coalesce(last_filled("status", "line_id"), lit(STATUS_RUNNING)).alias(
                "status"
            ),
        )
    )


def run_overview(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Number the ``logged_runs`` within each site and left join their latest summary entries."""
    run_stats = materialize(_logged_runs_by_block(lines))
    numbered_runs = with_row_number(run_stats, ["site_id"], ["first_line_id"], "run_no")
    summaries = latest_per_logged_id(entries).select(
        *RUN_KEY,
        col("status").alias("summary_status"),
        "source_file",
        "elapsed_seconds",
    )
    report_columns = [
        "run_no",
        "first_ts",
        "last_ts",
        "line_count",
        "error_count",
        "status",
    ]
    return numbered_runs.select(*RUN_KEY, *report_columns).join(
        summaries, RUN_KEY, "left"
    )


def reconcile_statuses(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each run's logged status with the status in its summary entry.

    The ``verdict`` is 'agree', 'differ', 'no_summary' (a crash or a lost entry) or 'no_log'.
    """
    status = col("status")
    runs = (
        logged_runs(lines)
        .filter(has_run_id())
        .select(*RUN_KEY, status.alias("log_status"))
    )
    summaries = latest_per_logged_id(entries).select(
        *RUN_KEY, status.alias("summary_status"), "position"
    )

    log_status = col("log_status")
    summary_status = col("summary_status")
    both_unfinished = (log_status == STATUS_RUNNING) & (summary_status == STARTED)
    verdict = (
        when(isnull("position"), "no_summary")
        .when(log_status.isNull(), "no_log")
        .when((log_status == summary_status) | both_unfinished, "agree")
        .otherwise("differ")
    )
    return (
        runs.join(summaries, RUN_KEY, "full")
        .withColumn("verdict", verdict)
        .drop("position")
    )


def layer_segments(lines: DataFrame) -> DataFrame:
    """Split each run into segments at layer changes, ignoring interleaved lines from other runs."""
    records = forward_fill_run_ids(
        parse_records(lines).select("line_id", *RUN_KEY, "layer")
    )
    return find_consecutive_runs(
        records, RUN_KEY, "line_id", "layer"
    ).withColumnsRenamed(
        {
            "stretch_no": "segment_no",
            "first_position": "first_line_id",
            "last_position": "last_line_id",
            "row_count": "line_count",
        }
    )


def level_counts(lines: DataFrame) -> DataFrame:
    """Count the records at each level, the unparsed lines and the runs for each site.

    Forward-filling run ids adds no new run, except 'no-id' if the site's first record has no id.
    Two aggregations are therefore enough, and no sort is needed.
    """
    count_exprs = {
        "total_count": count_if(is_record()),
        **{f"{level}_count": count_if(col("severity") == level) for level in LEVELS},
        "unparsed_count": count_if(~is_record()),
    }
    first_record_id = F.min(when(is_record(), col("line_id")))
    counts_by_raw_id = (
        parse_lines(lines)
        .withColumn("severity", severity())
        .groupBy(RUN_KEY)
        .agg(*alias_columns(count_exprs), first_record_id.alias("first_record"))
    )

    run_id = col("run_id")
    has_unknown_run = min_by(run_id.isNull(), "first_record") | bool_or(
        run_id == UNKNOWN_RUN_ID
    )
    run_count = count_if(run_id != UNKNOWN_RUN_ID) + when(has_unknown_run, 1).otherwise(
        0
    )
    totals = (F.sum(name).alias(name) for name in count_exprs)
    return counts_by_raw_id.groupBy("site_id").agg(
        *totals, run_count.alias("run_count")
    )


def layer_durations(lines: DataFrame) -> DataFrame:
    """Summarize layer durations per site, measured from earliest to latest timestamp in a run."""
    is_pipeline_layer = col("layer").isin(*LAYERS)
    epoch_seconds = unix_seconds("logged_at")
    durations = (
        filter_with_run_ids(
            parse_records(lines), is_pipeline_layer, ["layer", "logged_at"]
        )
        .filter(epoch_seconds.isNotNull() & has_run_id())
        .groupBy(*RUN_KEY, "layer")
        .agg((F.max(epoch_seconds) - F.min(epoch_seconds)).alias("seconds"))
    )
    duration_stats = describe_distribution(
        durations, ["site_id", "layer"], "seconds", {"median_seconds": 0.5}
    )
    return duration_stats.select(
        "site_id",
        "layer",
        col("row_count").alias("run_count"),
        col("mean_value").alias("mean_seconds"),
        "median_seconds",
        col("max_value").alias("max_seconds"),
    )


def failure_causes(lines: DataFrame) -> DataFrame:
    """Return the run's active layer and the last traceback line for each failure record.

    The traceback consists of the non-blank lines between the record and the site's next record.
    """
    stripped_line = strip("line")
    entries = parse_lines(lines).select(
        "line_id",
        *RUN_KEY,
        nullif("layer", lit(GENERAL_LAYER)).alias("layer"),
        when(is_record(), col("line_id")).alias("record_id"),
        matches("error", "pipeline failed").alias("in_failure"),
        when(~is_record() & (stripped_line != ""), stripped_line).alias("trace"),
    )
    filled = forward_fill_run_ids(entries, also_carry=["record_id", "in_failure"])

    # Within a run, a record's layer is needed only just before a failure or the end of the block.
    in_failure = col("in_failure")
    run_block_window = Window.partitionBy(*RUN_KEY, BLOCK_COLUMN).orderBy("line_id")
    failure_context = materialize(
        filled.filter(in_failure | isnotnull("layer"))
        .withColumn("is_needed", lead(in_failure, default=True).over(run_block_window))
        .filter(in_failure | col("is_needed"))
    )

    cause = last_filled("trace", "line_id")
    return (
        forward_fill(
            failure_context, RUN_KEY, ["line_id"], ["layer"], include_own=False
        )
        .filter(in_failure)
        .groupBy("record_id", *RUN_KEY)
        .agg(
            min_by("layer", "line_id").alias("failed_layer"),
            count("trace").alias("trace_lines"),
            cause.alias("cause"),
            substring_index(cause, ":", 1).alias("error_type"),
        )
        .withColumnRenamed("record_id", "line_id")
    )
