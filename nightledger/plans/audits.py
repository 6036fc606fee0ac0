"""Audits and reconciliation checks for the bronze-to-silver transformation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    equal_null,
    isnotnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from nightledger.functions.columns import count_true, optimization_barrier
from nightledger.functions.times import utc_month
from nightledger.operators.dedup import (
    SURVIVOR,
    keep_last,
    same_as_survivor,
    get_superseded_rows,
)
from nightledger.operators.frames import union_by_name
from nightledger.operators.validation import QUARANTINE_FLAG, violates_any
from nightledger.plans.dataset import BATCH_ID, INGESTED_AT, Dataset
from nightledger.sources.deliveries import ROW_SEQ, SOURCE_FILE
from nightledger.storage.scratch import materialize


def check_ingestion_metadata(bronze_df: DataFrame) -> DataFrame:
    """Report whether each source file has exactly one batch id and one ingestion timestamp."""
    batch_count = count_distinct(BATCH_ID)
    min_ts = F.min(INGESTED_AT)
    max_ts = F.max(INGESTED_AT)
    return bronze_df.groupBy(SOURCE_FILE).agg(
        F.count("*").alias("row_count"),
        batch_count.alias("batch_count"),
        min_ts.alias("first_ingested_at"),
        max_ts.alias("last_ingested_at"),
        ((batch_count == 1) & (min_ts == max_ts)).alias("is_consistent"),
    )


def reconcile_batch_counts(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Break down each batch's input row count into superseded, valid and quarantined rows."""
    flagged_df = _with_quarantine_flag(bronze_df, dataset)
    input_counts_df = flagged_df.groupBy(BATCH_ID).agg(
        F.count("*").alias("rows_in"), count_if(QUARANTINE_FLAG).alias("rows_flagged")
    )
    deduped_counts_df = (
        keep_last(flagged_df, dataset.keys, dataset.recency)
        .groupBy(BATCH_ID)
        .agg(
            count_if(~col(QUARANTINE_FLAG)).alias("valid"),
            count_if(QUARANTINE_FLAG).alias("quarantined"),
        )
    )
    valid_count = zeroifnull("valid")
    quarantined_count = zeroifnull("quarantined")
    return input_counts_df.join(deduped_counts_df, BATCH_ID, "left").select(
        *input_counts_df.columns,
        (col("rows_flagged") / col("rows_in")).alias("flagged_ratio"),
        (col("rows_in") - valid_count - quarantined_count).alias("rows_superseded"),
        valid_count.alias("rows_valid"),
        quarantined_count.alias("rows_quarantined"),
    )


def find_high_failure_batches(
    bronze_df: DataFrame, dataset: Dataset, threshold_pct: int = 150
) -> DataFrame:
    """Return the ids of batches whose failure rate exceeds ``threshold_pct``% of the table's."""
    counts = (
        count.cast("decimal(15, 0)")
        for count in (F.count("*"), count_if(QUARANTINE_FLAG))
    )
    counts_df = _with_quarantine_flag(bronze_df, dataset).groupBy(BATCH_ID).agg(*counts)
    batches_df = materialize(counts_df.toDF(BATCH_ID, "rows_in", "failing"))
    total_rows, total_failed = (
        batches_df.agg(F.sum(name)).scalar() for name in ("rows_in", "failing")
    )
    # Cross-multiply to avoid rounding error, so a batch exactly at the threshold is not reported.
    exceeds_threshold = (
        col("failing") * total_rows * 100
        > total_failed * col("rows_in") * threshold_pct
    )
    return batches_df.filter(exceeds_threshold).select(BATCH_ID)


def audit_superseded_rows(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """List the rows that deduplication drops.

    Each row includes ``kept_row_seq`` (the surviving row), ``same_answers`` (whether their data
    columns match) and ``hides_valid`` (whether a valid row was superseded by an invalid one).
    """
    flagged_df = _with_quarantine_flag(bronze_df, dataset).drop(SOURCE_FILE, BATCH_ID)
    survivor = col(SURVIVOR)
    return get_superseded_rows(flagged_df, dataset.keys, dataset.recency).select(
        ROW_SEQ,
        *dataset.keys,
        survivor[ROW_SEQ].alias("kept_row_seq"),
        same_as_survivor(dataset.schema.names).alias("same_answers"),
        (survivor[QUARANTINE_FLAG] & ~col(QUARANTINE_FLAG)).alias("hides_valid"),
    )


def monthly_snapshots(
    bronze_df: DataFrame, dataset: Dataset, extra_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return silver and quarantine row counts as of the end of each month with ingested data.

    ``extra_conditions`` maps additional count names to predicates on valid rows. No snapshot is
    materialized: each key's latest row in a month contributes a delta against the row it
    supersedes, and the counts are running totals of those deltas.
    """
    is_valid = ~col(QUARANTINE_FLAG)
    conditions = {"rows_valid": is_valid, "rows_quarantined": ~is_valid}
    conditions |= {
        name: is_valid & condition for name, condition in extra_conditions.items()
    }
    indicators_df = _with_quarantine_flag(bronze_df, dataset).withColumns(
        {"month_start": utc_month(INGESTED_AT)}
        | {
            name: when(condition, 1).otherwise(0)
            for name, condition in conditions.items()
        }
    )

    key_window = Window.partitionBy(*dataset.keys).orderBy("month_start")
    deltas_df = keep_last(
        indicators_df, [*dataset.keys, "month_start"], dataset.recency
    ).select(
        "month_start",
        *(
            (col(name) - lag(name, default=0).over(key_window)).alias(name)
            for name in conditions
        ),
    )
    ingested_df = indicators_df.select("month_start", lit(1).alias("rows_in"))

    count_columns = ["rows_in", *conditions]
    cumulative_window = Window.orderBy("month_start")
    return (
        union_by_name(ingested_df, deltas_df)
        .groupBy("month_start")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in count_columns}
        )
    )


def preview_merge(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    dataset: Dataset,
    watched: Mapping[str, str],
) -> DataFrame:
    """Return the non-null keys that merging a delivery would insert, remove or update in silver.

    Both inputs are bronze rows; incoming rows take precedence on ingestion timestamp ties. Returns
    the keys, ``change_type`` ('inserted', 'removed' or 'updated') and ``changed_count``, the number
    of shared columns that differ. ``watched`` maps output names to the columns to report as
    ``<name>_before`` and ``<name>_after``.
    """
    keys = list(dataset.keys)

    def get_latest_rows(bronze_df: DataFrame) -> DataFrame:
        return keep_last(
            _with_quarantine_flag(bronze_df.dropna(subset=keys), dataset),
            keys,
            dataset.recency,
        )

    changed_count = count_true(
        ~equal_null(f"old.{name}", f"new.{name}")
        for name in dataset.schema.names
        if name in existing_df.columns
        and name in incoming_df.columns
        and name not in keys
    )
    was_valid = col(f"old.{QUARANTINE_FLAG}").eqNullSafe(False)
    is_valid = ~col(f"new.{QUARANTINE_FLAG}")
    is_stale = col(f"new.{INGESTED_AT}") < col(f"old.{INGESTED_AT}")
    change_type = (
        when(was_valid & is_valid, "updated")
        .when(was_valid, "removed")
        .when(is_valid, "inserted")
    )
    before_after_columns = (
        when(is_present, col(f"{side}.{column}")).alias(f"{name}_{suffix}")
        for name, column in watched.items()
        for suffix, side, is_present in (
            ("before", "old", was_valid),
            ("after", "new", is_valid),
        )
    )
    return (
        get_latest_rows(incoming_df)
        .alias("new")
        .join(get_latest_rows(existing_df).alias("old"), keys, "left")
        .filter(~is_stale.eqNullSafe(True))
        .select(
            *keys,
            change_type.alias("change_type"),
            optimization_barrier(when(was_valid & is_valid, changed_count)).alias(
                "changed_count"
            ),
            *before_after_columns,
        )
        .filter(isnotnull("change_type") & ~col("changed_count").eqNullSafe(0))
    )


def _with_quarantine_flag(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    return bronze_df.withColumn(QUARANTINE_FLAG, violates_any(dataset.rules))
