"""Histograms and frequency counts of categorical values."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, posexplode, zeroifnull

from nightledger.functions.bins import Bins
from nightledger.functions.columns import all_of, item_at
from nightledger.operators.frames import create_literal_df, union_by_name
from nightledger.operators.validation import Rule

# Binning schemes are inlined in the query plan, so a long list is split across several scans.
_SCHEMES_PER_SCAN = 50


def count_by_bin(df: DataFrame, schemes: Mapping[int, Bins]) -> DataFrame:
    """Count the rows in every bin of every binning scheme.

    Returns ``scheme_id``, ``bin_no``, ``label`` and ``row_count``. Empty bins are included, and bin
    0 holds values that match no bin, so each scheme accounts for all rows.
    """
    all_bins_df = create_literal_df(
        df.sparkSession,
        (
            (scheme_no, scheme_id, bin_no, label)
            for scheme_no, (scheme_id, bins) in enumerate(schemes.items())
            for bin_no, label in enumerate([None, *bins.labels])
        ),
        "scheme_no int, scheme_id bigint, bin_no int, label string",
    )
    keys = ["scheme_no", "bin_no"]

    def count_batch(scheme_batch: Sequence[tuple[int, Bins]]) -> DataFrame:
        bin_numbers = array(*(bins.number for _, bins in scheme_batch)).cast(
            "array<int>"
        )
        counts_df = (
            df.select(posexplode(bin_numbers).alias(*keys)).groupBy(keys).count()
        )
        return counts_df.withColumn(
            "scheme_no", col("scheme_no") + (scheme_batch[0][0] if scheme_batch else 0)
        )

    scheme_batches = list(batched(enumerate(schemes.values()), _SCHEMES_PER_SCAN)) or [
        ()
    ]
    return all_bins_df.join(
        union_by_name(*map(count_batch, scheme_batches)), keys, "left"
    ).select("scheme_id", "bin_no", "label", zeroifnull("count").alias("row_count"))


def count_by_category(
    df: DataFrame, columns: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Count each non-null value of string columns, with its share and whether it passes the rules."""
    value = col("value")
    counts_df = (
        df.select(posexplode(array(*columns)).alias("column_no", "value"))
        .filter(value.isNotNull())
        .groupBy("column_no", "value")
        .agg(count("*").alias("row_count"))
    )
    column_totals_df = counts_df.groupBy("column_no").agg(
        F.sum("row_count").alias("total")
    )
    is_valid = all_of(
        (col("column_no") != columns.index(rule.column)) | rule.accepts(value)
        for rule in rules
        if rule.column in columns
    )
    return counts_df.join(broadcast(column_totals_df), "column_no").select(
        item_at(columns, "column_no").alias("column_name"),
        "value",
        "row_count",
        (col("row_count") / col("total")).alias("share"),
        is_valid.alias("is_legal"),
    )
