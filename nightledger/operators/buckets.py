"""Hash bucketing for Parquet tables, so that lookups of a few keys skip most row groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

BUCKET_COLUMN = "_bucket"

# Parquet dictionary filtering skips row groups that contain none of the requested buckets.
SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": 16_384}

_NUM_BUCKETS = 1 << 16


def with_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_bucket`` column by hashing the key columns."""
    return df.withColumn(BUCKET_COLUMN, pmod(xxhash64(*keys), lit(_NUM_BUCKETS)))


def cluster_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition and sort by bucket, for writing with ``SMALL_ROW_GROUPS``."""
    return df.repartition(BUCKET_COLUMN).sortWithinPartitions(BUCKET_COLUMN)


def prune_by_bucket(table_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Prune ``table_df`` to the buckets in ``lookup_df``; rows from other buckets may remain."""
    buckets = (
        lookup_df.select(BUCKET_COLUMN).distinct().toArrow()[BUCKET_COLUMN].to_pylist()
    )
    if len(buckets) > _NUM_BUCKETS // 8:
        # With this many buckets, the filter would skip almost no row groups.
        return table_df
    return table_df.filter(
        f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets or [-1]))})"
    )
