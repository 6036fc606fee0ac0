"""Data quality reports and audits for the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightledger.datasets.sleep import PERSON_ID_COLUMN, RULES, SCHEMA, SLEEP
from nightledger.operators.books import read_rule_book, dry_run_rule_book
from nightledger.operators.quality import (
    count_by_reason,
    count_rule_failures,
    sample_by_reason,
)
from nightledger.operators.validation import (
    QUARANTINE_FLAG,
    QUARANTINE_REASON,
    flag_rows,
    get_quarantined_rows,
)
from nightledger.plans.audits import (
    reconcile_batch_counts,
    check_ingestion_metadata,
    audit_superseded_rows,
)
from nightledger.queries.tables import read_responses, read_table
from nightledger.sources.deliveries import ROW_SEQ


def _flag_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_rows(read_responses(spark, data_dir), RULES)


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine flag and all failure reasons for each row."""
    return _flag_responses(spark, data_dir).select(
        ROW_SEQ, PERSON_ID_COLUMN, QUARANTINE_FLAG, QUARANTINE_REASON
    )


def validation_debug_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of failure reasons, alongside the flagged and total row counts.

    Results are sorted by descending count to show where to start debugging a high failure rate.
    """
    return count_by_reason(_flag_responses(spark, data_dir))


def flagged_sample(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` invalid rows in ingestion order for a spot check."""
    quarantined_df = get_quarantined_rows(_flag_responses(spark, data_dir))
    preview_df = quarantined_df.select(
        ROW_SEQ, PERSON_ID_COLUMN, "age", "bmi", col(QUARANTINE_REASON).alias("reason")
    )
    return preview_df.orderBy(ROW_SEQ).limit(count)


def stratified_review_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of invalid rows, stratified by reason combination."""
    sample_df = sample_by_reason(
        validate_responses(spark, data_dir), ROW_SEQ, size, seed
    )
    return sample_df.select(
        ROW_SEQ,
        PERSON_ID_COLUMN,
        col(QUARANTINE_REASON).alias("reason"),
        "stratum_rows",
    )


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per rule, distinguishing missing values from invalid ones."""
    return count_rule_failures(read_responses(spark, data_dir), RULES)


def rule_book_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that each rule and rule set in the ``rule_book`` table would flag.

    This lets analysts dry-run rules before applying them to silver. Rules with no compatible
    column are reported as unusable.
    """
    rules = read_rule_book(read_table(spark, data_dir, "rule_book"), SCHEMA)
    return dry_run_rule_book(read_responses(spark, data_dir), rules)


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts for each batch.

    Each row is superseded, valid or quarantined, so the three counts add up to the input row
    count.
    """
    return reconcile_batch_counts(read_responses(spark, data_dir), SLEEP)


def batch_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source file was ingested more than once.

    A file should have exactly one batch ID and one ingestion timestamp. Multiple values suggest a
    repeated or resumed load.
    """
    return check_ingestion_metadata(read_responses(spark, data_dir))


def superseded_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows dropped by deduplication and report whether valid data is lost.

    ``hides_valid`` flags the cases to review: a valid response superseded by an invalid one.
    """
    return audit_superseded_rows(read_responses(spark, data_dir), SLEEP)
