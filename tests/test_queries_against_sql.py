"""Check each query against its reference SQL, where available."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from nightledger.queries import layers, layers_sql
from nightledger.queries.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(get_reference_sql(name), data_dir)
    )


def test_bronze_matches_reference_sql_and_has_uniform_ingestion_metadata(
    spark, data_dir
):
    bronze_df = layers.bronze_ingest_csv(spark, data_dir)
    metadata_cols = ["_ingested_at", "_batch_id"]
    assert_same_rows(
        bronze_df.drop(*metadata_cols), run_sql(layers_sql.UNSTAMPED_BRONZE, data_dir)
    )
    [metadata] = bronze_df.select(metadata_cols).distinct().collect()
    assert None not in metadata
