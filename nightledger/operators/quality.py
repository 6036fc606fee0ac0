"""Data quality reports on validation results. ``flagged_df`` is always output of ``flag_rows``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from nightledger.functions.columns import struct_array
from nightledger.operators.validation import (
    QUARANTINE_REASON,
    Rule,
    count_violations,
    get_quarantined_rows,
)
from nightledger.storage.scratch import materialize


def count_by_reason(flagged_df: DataFrame) -> DataFrame:
    """Count rows per combination of quarantine reasons, most frequent first; '' marks valid rows.

    The global window runs over the aggregated combinations, whose number is bounded by the rules.
    """
    row_count = col("row_count")
    global_window = Window.partitionBy()
    total_count = F.sum(row_count).over(global_window)
    failed_count = F.sum(when(col("reason") != "", row_count).otherwise(0)).over(
        global_window
    )
    return (
        flagged_df.groupBy(col(QUARANTINE_REASON).alias("reason"))
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "share": row_count / total_count,
                "flagged_rows": failed_count,
                "total_rows": total_count,
            }
        )
        .orderBy(row_count.desc(), "reason")
    )


def count_rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each rule, count rows that fail it, rows with a null value and rows that fail only it."""
    rule_metrics = struct_array(
        {
            "reason": lit(rule.reason),
            "failed_rows": count_if(~rule.holds),
            "null_rows": count_if(isnull(rule.column)),
            "sole_rows": count_if(col("_breaks_one") & ~rule.holds),
            "failure_rate": try_divide(count_if(~rule.holds), count("*")),
        }
        for rule in rules
    )
    return df.withColumn("_breaks_one", count_violations(rules) == 1).select(
        inline(rule_metrics)
    )


def sample_by_reason(
    flagged_df: DataFrame, id_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` quarantined rows per combination of reasons, adding ``stratum_rows``.

    The rows with the smallest seeded hash of their unique ID are selected, so the sample depends
    only on the data and the seed. Each map task emits at most ``size`` rows per combination.
    Quarantined rows are materialized so that counting and sampling share one table scan.
    """
    quarantined_df = materialize(get_quarantined_rows(flagged_df))
    sample_window = Window.partitionBy(QUARANTINE_REASON).orderBy(
        xxhash64(lit(seed), id_col), id_col
    )
    sampled_df = quarantined_df.withColumn(
        "_draw", row_number().over(sample_window)
    ).filter(col("_draw") <= size)
    stratum_counts_df = quarantined_df.groupBy(QUARANTINE_REASON).agg(
        count("*").alias("stratum_rows")
    )
    return sampled_df.drop("_draw").join(stratum_counts_df, QUARANTINE_REASON)
