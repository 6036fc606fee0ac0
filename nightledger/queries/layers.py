"""Queries that run the layered job end to end, per layer or incrementally."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null

from nightledger.datasets.sleep import (
    DERIVED_COLUMNS,
    PERSON_ID_COLUMN,
    RISK_COLUMN,
    SCHEMA,
    SLEEP,
)
from nightledger.functions.columns import item_at
from nightledger.operators.books import read_rule_book, get_applicable_rules
from nightledger.operators.dedup import keep_last
from nightledger.operators.enrichment import enrich
from nightledger.operators.frames import union_with_origin
from nightledger.operators.profiling import shape
from nightledger.operators.validation import QUARANTINE_REASON, destination
from nightledger.plans.audits import (
    find_high_failure_batches,
    preview_merge,
    monthly_snapshots,
)
from nightledger.plans.dataset import DELIVERY, INGESTED_AT
from nightledger.queries.jobs import (
    csv_archive_source,
    create_job_with_silver,
    create_job,
)
from nightledger.queries.tables import read_responses, read_table, read_updates
from nightledger.sources.deliveries import ROW_SEQ

log = logging.getLogger(__name__)

# Indexed by delivery number: 0 is the stored responses and 1 is the updates.
_DELIVERIES = ("survey_responses", "survey_updates")


def all_layers_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all layers on the CSV deliveries and return the metrics from the stored run summary.

    This is the standard run for every delivery. The metrics are row counts: rows read, rows valid
    or quarantined after deduplication, and rows in each gold table.
    """
    job = create_job(spark, output)
    job.run(csv_archive_source(spark, data_dir))
    return job.counters().select("layer", "metric", "value", "status")


def bronze_ingest_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV deliveries into bronze and return the typed rows with ingestion metadata.

    Bronze is not cleaned: it retains invalid and duplicate responses so silver can be rebuilt under
    different rules without the source files. Malformed lines go to rejects and do not fail the run.
    """
    job = create_job(spark, output)
    job.run(csv_archive_source(spark, data_dir), layer="bronze")
    return job.bronze().withColumnRenamed(ROW_SEQ, "line_id")


def silver_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build silver from stored bronze and return each person's latest row, if it is valid.

    Rows are enriched with BMI, age and caffeine bins and sleep efficiency. This is the input to
    all analyses.
    """
    return create_job_with_silver(spark, data_dir, output).store.silver().drop(DELIVERY)


def silver_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build silver from stored bronze and return the quarantined rows with their failure reasons.

    All columns are retained so rows can be corrected or released later. Each person is in either
    quarantine or silver.
    """
    return (
        create_job_with_silver(spark, data_dir, output)
        .store.quarantine()
        .drop(DELIVERY)
    )


def gold_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish gold from stored silver and return all published numeric values in long format.

    Values are read back from the CSV files, so they match what analysts see. Each is identified by
    its table, its row's two string columns and its column name.
    """
    job = create_job_with_silver(spark, data_dir, output)
    unpivoted_tables = {}
    for name, row_count in job.run(layer="gold").layers["gold"].items():
        gold_df = job.gold(name)
        log.info("%s has %d rows and %d columns", name, row_count, len(gold_df.columns))
        unpivoted_df = gold_df.unpivot(gold_df.columns[:2], None, "measure", "value")
        unpivoted_tables[name] = unpivoted_df.toDF(
            "name_1", "name_2", "measure", "value"
        )
    return union_with_origin(unpivoted_tables, origin="dataset")


def stored_table_shapes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build silver and gold, and return the actual row and column counts of each stored table."""
    job = create_job_with_silver(spark, data_dir, output)
    job.run(layer="gold")
    tables = {
        "bronze": job.bronze(),
        "silver": job.store.silver().drop(DELIVERY),
        "quarantine": job.store.quarantine().drop(DELIVERY),
        **{name: job.gold(name) for name in SLEEP.gold},
    }
    return union_with_origin(
        {name: shape(df) for name, df in tables.items()}, origin="table_name"
    )


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the updates into silver and return each person's destination and quarantine reason.

    The result matches a full rebuild from both deliveries: an update with an older timestamp is
    ignored, and timestamp ties go to the later delivery.
    """
    store = create_job_with_silver(spark, data_dir, output).store
    store.merge(read_updates(spark, data_dir), delivery=1)
    origin = item_at(_DELIVERIES, DELIVERY).alias("origin")
    return store.rows().select(
        PERSON_ID_COLUMN,
        origin,
        ROW_SEQ,
        INGESTED_AT,
        "nap_duration_mins",
        destination(),
        QUARANTINE_REASON,
        *DERIVED_COLUMNS,
    )


def silver_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the updates, snapshot silver to another workspace and read it back as plain Parquet."""
    store = create_job_with_silver(spark, data_dir).store
    store.merge(read_updates(spark, data_dir), delivery=1)
    target_workspace = create_job(spark, output).workspace
    store.snapshot(target_workspace)
    return spark.read.parquet(target_workspace.silver)


def gold_refresh_after_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish gold, merge the updates, republish and return the lifestyle impact table.

    Superseded responses are excluded, and factor levels with no remaining rows are dropped.
    """
    job = create_job_with_silver(spark, data_dir, output)
    job.run(layer="gold")
    job.merge(read_updates(spark, data_dir), delivery=1, label=_DELIVERIES[1])
    return job.gold("gold_lifestyle_impact")


def quarantine_release(
    spark: SparkSession,
    data_dir: str,
    rule_set: str = "lenient",
    output: str | None = None,
) -> DataFrame:
    """Revalidate quarantined rows against a rule book set and move passing rows to silver.

    This releases rows quarantined by an overly strict rule without a rebuild. Returns all rows
    that were checked.
    """
    rules = get_applicable_rules(
        read_rule_book(read_table(spark, data_dir, "rule_book"), SCHEMA), rule_set
    )
    checked_df = create_job_with_silver(spark, data_dir, output).store.release(rules)
    is_released = (col("broken_rules") == 0).alias("released")
    old_reason = col(QUARANTINE_REASON).alias("old_reason")
    return checked_df.select(
        ROW_SEQ, PERSON_ID_COLUMN, old_reason, "broken_rules", is_released
    )


def batch_rollback(
    spark: SparkSession,
    data_dir: str,
    batch_ids: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Roll back batches in all layers and return each affected person's old and new state.

    Defaults to batches whose failure rate exceeds 1.5 times the overall rate. Each person's latest
    remaining row is restored, valid or not; if there is none, the person is marked 'removed'.
    The job runs on a copy of the stored responses because the rollback also modifies bronze.
    """
    job = create_job(spark, output)
    job.deliveries.keep(read_responses(spark, data_dir))
    job.run(layer="silver")
    removed_df = job.roll_back(
        find_high_failure_batches(job.bronze(), SLEEP)
        if batch_ids is None
        else batch_ids
    )

    def select_state(df: DataFrame, prefix: str) -> DataFrame:
        state_df = df.select(PERSON_ID_COLUMN, ROW_SEQ, destination())
        return state_df.toDF(*(f"{prefix}_{name}" for name in state_df.columns))

    join_condition = equal_null(f"old_{PERSON_ID_COLUMN}", f"new_{PERSON_ID_COLUMN}")
    return (
        select_state(removed_df, "old")
        .join(select_state(job.store.rows(), "new"), join_condition, "left")
        .withColumnRenamed(f"old_{PERSON_ID_COLUMN}", PERSON_ID_COLUMN)
        .drop(f"new_{PERSON_ID_COLUMN}")
        .fillna("removed", "new_destination")
    )


def silver_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the people the updates would add, remove or change in silver, with their risk levels.

    Nothing is written, so a delivery can be reviewed before it is merged. New rows with identical
    answers do not count as changes.
    """
    existing_df = read_responses(spark, data_dir)
    updates_df = read_updates(spark, data_dir)
    return preview_merge(existing_df, updates_df, SLEEP, watched={"risk": RISK_COLUMN})


def silver_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver, quarantine and severe-risk row counts as of each month end.

    Silver holds only the current state, so history is reconstructed from bronze timestamps.
    """
    count_conditions = {"severe_rows": col(RISK_COLUMN) == "Severe"}
    return monthly_snapshots(read_responses(spark, data_dir), SLEEP, count_conditions)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's most recently ingested row, valid or not."""
    return keep_last(read_responses(spark, data_dir), SLEEP.keys, SLEEP.recency)


def enrich_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the binned columns and sleep efficiency for every row, valid or not."""
    return enrich(read_responses(spark, data_dir), DERIVED_COLUMNS).select(
        ROW_SEQ, *DERIVED_COLUMNS
    )


def union_form_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the responses from both survey form versions by column name."""
    combined_df = union_with_origin(
        {name: read_table(spark, data_dir, name) for name in _DELIVERIES}
    )
    ordered_columns = sorted(combined_df.columns, key=lambda name: name.startswith("_"))
    return combined_df.select(ordered_columns)
