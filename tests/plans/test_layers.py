import uuid
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from nightledger.datasets.sleep import DERIVED_COLUMNS, SCHEMA, SLEEP
from nightledger.operators.validation import QUARANTINE_FLAG, NotNull
from nightledger.plans.layers import (
    validate_and_deduplicate,
    to_bronze,
    to_gold,
    to_silver,
)
from tests.compare import to_tuples
from tests.rows import LOADED_AT, bronze


def test_bronze_adds_uniform_ingestion_metadata_and_preserves_raw_rows(spark):
    raw_df = bronze(spark, {}, {"age": 999}, {"person_id": 1}).drop(
        "_ingested_at", "_batch_id"
    )
    started_at = datetime.now(UTC)
    bronze_df = to_bronze(raw_df.repartition(3), SLEEP).orderBy("row_seq")

    assert bronze_df.columns == SLEEP.bronze_schema.names
    assert to_tuples(bronze_df.select(raw_df.columns)) == to_tuples(raw_df)
    [(ingested_at, batch_id)] = set(
        to_tuples(bronze_df.select("_ingested_at", "_batch_id"))
    )
    assert started_at <= ingested_at <= datetime.now(UTC)
    assert uuid.UUID(batch_id).version == 4
    assert to_bronze(raw_df, SLEEP).first()["_batch_id"] != batch_id


def test_deduplication_keeps_latest_by_ingestion_time_then_row_seq(spark):
    earlier_load = {"_ingested_at": LOADED_AT.replace(hour=0)}
    bronze_df = bronze(spark, *[{"person_id": 1}] * 40, {"person_id": 1} | earlier_load)
    assert to_tuples(to_silver(bronze_df, SLEEP).select("row_seq")) == [(40,)]


def test_invalid_update_supersedes_valid_row_and_null_keys_are_deduplicated(spark):
    bronze_df = bronze(
        spark, {}, {"person_id": 1, "age": 200}, *[{"person_id": None}] * 2, {}
    )
    deduped_df = validate_and_deduplicate(bronze_df, SLEEP).orderBy("row_seq")
    assert to_tuples(deduped_df.select("row_seq", QUARANTINE_FLAG)) == [
        (2, True),
        (4, True),
        (5, False),
    ]


def test_valid_values_outside_all_bins_are_kept_with_null_labels(spark):
    columns = ["bmi", "age", "rem_percentage", "caffeine_mg_before_bed"]
    cases = {
        (18.49, 0, 20.0, 0): ("Underweight", "18-24", 37.0, "None"),
        (18.5, 25, 0.5, 100): ("Normal", "25-34", 17.5, "Low"),
        (25.0, 44, 20.0, 101): ("Overweight", "35-44", 37.0, "Moderate"),
        (30.0, 119, 20.0, 500): ("Obese", "55+", 37.0, "High"),
        (60.0, 120, None, 501): ("Obese", None, None, None),
    }
    silver_df = to_silver(
        bronze(spark, *(dict(zip(columns, case)) for case in cases)), SLEEP
    )
    assert to_tuples(silver_df.orderBy("row_seq").select(*DERIVED_COLUMNS)) == list(
        cases.values()
    )


def test_gold_tables_match_declared_schemas_on_empty_input(spark):
    gold_tables = to_gold(to_silver(bronze(spark), SLEEP), SLEEP)
    for name, df in gold_tables.items():
        expected_schema = StructType.fromDDL(SLEEP.gold[name].schema)
        assert df.schema.simpleString() == expected_schema.simpleString()
    assert [df.count() for df in gold_tables.values()] == [0, 0, 60]


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"keys": ()}, "key columns"),
        ({"rules": [NotNull("pulse")]}, "lacks pulse"),
        ({"schema": StructType(SCHEMA.fields[:2]), "rules": ()}, "lacks bmi, caffeine"),
    ],
)
def test_dataset_config_is_validated_against_schema(changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        replace(SLEEP, **changes)
