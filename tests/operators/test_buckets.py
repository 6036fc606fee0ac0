import pytest

from nightledger.operators.buckets import (
    SMALL_ROW_GROUPS,
    cluster_by_bucket,
    prune_by_bucket,
    with_bucket,
)
from nightledger.storage.tables import write_parquet

STORED_ROW_COUNT = 1_500_000


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("state"))
    bucketed_df = with_bucket(spark.range(STORED_ROW_COUNT), ["id"])
    write_parquet(cluster_by_bucket(bucketed_df), path, **SMALL_ROW_GROUPS)
    return spark.read.parquet(path)


@pytest.mark.parametrize("key_count", [0, 3, 15])
def test_bucket_pruning_limits_rows_scanned_for_few_keys(
    spark, settings, stored, key_count
):
    settings({"spark.sql.adaptive.enabled": "false"})
    pruned_df = prune_by_bucket(stored, with_bucket(spark.range(key_count), ["id"]))
    assert {row.id for row in pruned_df.collect()} >= set(range(key_count))
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < STORED_ROW_COUNT / 4
