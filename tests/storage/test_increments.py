from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from nightledger.operators.frames import create_literal_df
from nightledger.storage import increments
from nightledger.storage.increments import IncrementalTable
from tests.compare import assert_same_rows


@pytest.fixture
def counters(spark, tmp_path) -> IncrementalTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return IncrementalTable(spark, str(tmp_path), sum_by_key)


def make_unit_counts_df(spark, keys):
    return create_literal_df(spark, ((key, 1) for key in keys), "key string, n bigint")


def test_read_raises_when_table_has_no_increments(counters):
    assert counters.increments() is None
    with pytest.raises(FileNotFoundError):
        counters.read()


def test_replayed_increment_is_ignored(spark, counters):
    for increment_id, keys in [(0, "ab"), (1, "b"), (1, "b"), (0, "ab")]:
        counters.add(make_unit_counts_df(spark, keys), increment_id)
    assert_same_rows(counters.read(), [("a", 1), ("b", 2)])
    assert counters.has(1) and not counters.has(2)


def test_failed_write_leaves_table_unchanged(spark, counters):
    counters.add(make_unit_counts_df(spark, "a"))
    failing_df = make_unit_counts_df(spark, "abc").repartition(3, "key")
    with pytest.raises(SparkRuntimeException):
        counters.add(
            failing_df.withColumn("check", assert_true(col("key") != "c").cast("int"))
        )
    assert_same_rows(counters.read(), [("a", 1)])
    counters.add(make_unit_counts_df(spark, "b"))
    assert_same_rows(counters.increments(), [("a", 1), ("b", 1)])


def test_increments_can_add_or_omit_columns(spark, counters):
    counters.add(make_unit_counts_df(spark, "a"))
    counters.add(create_literal_df(spark, [("new", "b")], "note string, key string"))
    assert_same_rows(counters.increments(), [("a", 1, None), ("b", None, "new")])


def test_increment_cannot_change_column_type(spark, counters):
    counters.add(make_unit_counts_df(spark, "a"))
    with pytest.raises(ValueError, match="n is stored as bigint"):
        counters.add(create_literal_df(spark, [("a", 0.5)], "key string, n double"))
    assert_same_rows(counters.read(), [("a", 1)])


def test_compaction_merges_small_parts_without_rewriting_large_part(
    spark, counters, monkeypatch
):
    monkeypatch.setattr(increments, "MAX_PARTS", 3)
    counters.add(make_unit_counts_df(spark, "abcdefgh"))
    for _ in range(5):
        counters.add(make_unit_counts_df(spark, "a"))

    assert_same_rows(counters.read(), [("a", 6), *((key, 1) for key in "bcdefgh")])
    assert counters.manifest().parts == {"part-0000000000": 8, "part-0000000005": 1}
    obsolete_names = [Path(part).name for part in counters.obsolete_parts()]
    assert obsolete_names == [
        f"part-{part_number:010d}" for part_number in (1, 2, 3, 4)
    ]
