"""Per-dataset configuration for the medallion pipeline."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from nightledger.functions.bins import Bins
from nightledger.operators.validation import Rule
from nightledger.sources.deliveries import ROW_SEQ, SOURCE_FILE

INGESTED_AT = "_ingested_at"
BATCH_ID = "_batch_id"

# A row's delivery number: 0 for the initial load, otherwise the number assigned at merge time.
DELIVERY = "_delivery"

INGESTION_METADATA_FIELDS = (
    StructField(INGESTED_AT, TimestampType()),
    StructField(SOURCE_FILE, StringType()),
    StructField(BATCH_ID, StringType()),
)


class GoldTable(Protocol):
    """An analytical table built from the valid rows."""

    @property
    def schema(self) -> str:
        """The output schema as a DDL string, used to read the published files."""

    def build(self, silver_df: DataFrame) -> DataFrame:
        """Build the table, with rows sorted in output order."""


@dataclass(frozen=True)
class Dataset:
    """Configuration for a dataset's bronze, silver and gold layers.

    Attributes:
        schema: The source schema.
        keys: The business key columns used for deduplication.
        recency: Ordering columns for deduplication; the row with the highest values is kept.
            Defaults to ingestion order.
        rules: Validation rules, in the order their failure reasons are listed.
        derived: Derived columns added in silver, each defined by bins or a Spark SQL expression.
        gold: The tables published from silver, keyed by name.
    """

    schema: StructType
    keys: Sequence[str]
    recency: Sequence[str] = (INGESTED_AT, ROW_SEQ)
    rules: Sequence[Rule] = ()
    derived: Mapping[str, Bins | str] = field(default_factory=dict)
    gold: Mapping[str, GoldTable] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not (self.keys and self.recency):
            raise ValueError("a dataset needs key columns and recency columns")
        binned_columns = (
            spec.column for spec in self.derived.values() if isinstance(spec, Bins)
        )
        required_columns = {
            *self.keys,
            *self.recency,
            *(rule.column for rule in self.rules),
            *binned_columns,
        }
        if missing_columns := required_columns.difference(self.bronze_schema.names):
            raise ValueError(f"the schema lacks {', '.join(sorted(missing_columns))}")

    @property
    def bronze_schema(self) -> StructType:
        """The row sequence (if ``recency`` uses it), source columns and ingestion metadata."""
        sequence_fields = (
            [StructField(ROW_SEQ, LongType())] if ROW_SEQ in self.recency else []
        )
        return StructType([*sequence_fields, *self.schema, *INGESTION_METADATA_FIELDS])
