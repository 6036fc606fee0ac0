"""Data profiling queries over the raw responses, including invalid and duplicate rows."""

import logging

from pyspark.sql import DataFrame, SparkSession

from nightledger.datasets.sleep import (
    MEASURE_COLUMNS,
    PERSON_ID_COLUMN,
    RULES,
    SCHEMA,
    CATEGORICAL_COLUMNS,
)
from nightledger.operators.books import read_bin_book
from nightledger.operators.clipping import compute_sigma_clipped_ranges
from nightledger.operators.histograms import count_by_bin, count_by_category
from nightledger.operators.profiling import (
    profile_columns,
    compute_batch_drift,
    preview,
)
from nightledger.operators.sketches import (
    approximate_percentiles,
    find_frequent_keys,
    estimate_monthly_distinct,
)
from nightledger.plans.dataset import BATCH_ID, INGESTED_AT
from nightledger.queries.tables import read_responses, read_table
from nightledger.sources.deliveries import ROW_SEQ

log = logging.getLogger(__name__)


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows in ingestion order."""
    return preview(read_responses(spark, data_dir), ROW_SEQ)


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a preview and return each answer column's type, completeness and exact distribution."""
    for row in raw_preview(spark, data_dir).collect():
        log.info("Preview: %s", row.asDict())
    return profile_columns(read_responses(spark, data_dir).select(SCHEMA.names))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for every measure in a single pass.

    The rank error is below 0.1% of the value count. Use this for tables too large for
    ``raw_profile_report``.
    """
    percentiles = (1, 25, 50, 75, 99)
    return approximate_percentiles(
        read_responses(spark, data_dir), MEASURE_COLUMNS, percentiles
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the categorical columns and report whether it passes validation."""
    return count_by_category(
        read_responses(spark, data_dir), CATEGORICAL_COLUMNS, RULES
    )


def bin_book_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram for each valid binning scheme in the ``bin_book`` table.

    Empty bins are included. Bin 0 counts out-of-range values, which helps identify poorly chosen
    bin edges.
    """
    schemes = read_bin_book(read_table(spark, data_dir, "bin_book"), SCHEMA)
    return count_by_bin(read_responses(spark, data_dir), schemes)


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's measures with the full table to detect missing or misscaled values."""
    return compute_batch_drift(
        read_responses(spark, data_dir), BATCH_ID, MEASURE_COLUMNS
    )


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct respondent counts.

    Comparing these with the exact row count shows how many rows deduplication will remove, without
    running it.
    """
    monthly_df = estimate_monthly_distinct(
        read_responses(spark, data_dir), PERSON_ID_COLUMN, INGESTED_AT
    )
    return monthly_df.withColumnsRenamed(
        {"in_month": "approx_people", "to_date": "approx_people_to_date"}
    )


def frequent_respondents(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter IDs, which suggest shared accounts that deduplication would collapse."""
    frequent_keys_df = find_frequent_keys(
        read_responses(spark, data_dir), PERSON_ID_COLUMN, share
    )
    return frequent_keys_df.withColumnRenamed("row_count", "approx_rows")


def clipped_range_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a validation range for every measure using iterative sigma clipping."""
    return compute_sigma_clipped_ranges(
        read_responses(spark, data_dir), MEASURE_COLUMNS
    )
