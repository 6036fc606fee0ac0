"""Transformations between layers. All are lazy and perform no I/O."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from nightledger.operators.dedup import keep_last
from nightledger.operators.enrichment import enrich
from nightledger.operators.validation import flag_rows, get_valid_rows
from nightledger.plans.dataset import BATCH_ID, INGESTED_AT, Dataset
from nightledger.sources.deliveries import ROW_SEQ


def to_bronze(
    source_df: DataFrame,
    dataset: Dataset,
    ingested_at: datetime | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Add an ingestion timestamp and batch id, defaulting to the current time and a new UUID.

    Both are literals in the query plan, so retried tasks write the same values. Columns outside
    the dataset's schema are placed last.
    """
    metadata_columns = {
        INGESTED_AT: lit(ingested_at or datetime.now(UTC)),
        BATCH_ID: lit(batch_id or str(uuid.uuid4())),
    }
    schema_columns = dataset.bronze_schema.names
    extra_columns = [
        name for name in source_df.columns if name not in (*schema_columns, ROW_SEQ)
    ]
    return source_df.withColumns(metadata_columns).select(
        *schema_columns, *extra_columns
    )


def validate_and_deduplicate(
    bronze_df: DataFrame, dataset: Dataset, order_by: Sequence[str] = ()
) -> DataFrame:
    """Flag invalid rows, keep the latest row per key and add derived columns.

    The latest row is kept even if it is invalid: a bad correction must not leave the stale record
    it was meant to replace in silver.
    """
    return (
        bronze_df.transform(flag_rows, dataset.rules)
        .transform(keep_last, dataset.keys, order_by or dataset.recency)
        .transform(enrich, dataset.derived)
    )


def to_silver(bronze_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the valid rows from ``validate_and_deduplicate``."""
    return get_valid_rows(validate_and_deduplicate(bronze_df, dataset))


def to_gold(silver_df: DataFrame, dataset: Dataset) -> dict[str, DataFrame]:
    """Build all of the dataset's gold tables, keyed by name."""
    return {name: table.build(silver_df) for name, table in dataset.gold.items()}
