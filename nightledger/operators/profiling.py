"""Data profiling for raw tables: shape, types, missing values, distributions and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from nightledger.functions.columns import item_at, alias_columns
from nightledger.functions.numbers import null_if_nan
from nightledger.operators.frames import (
    create_literal_df,
    unpivot_numeric,
    union_by_name,
)
from nightledger.operators.quantiles import describe_distribution
from nightledger.operators.spreads import (
    pool_dispersion,
    sample_std,
    dispersion_aggregates,
)
from nightledger.storage.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def preview(df: DataFrame, position: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by the non-null ``position`` column.

    The cutoff is computed from that column alone. Filtering on it then lets a Parquet scan skip
    all but a few row groups of the other columns.
    """
    cutoff = (
        df.select(position)
        .orderBy(position)
        .limit(num_rows)
        .agg(F.max(position))
        .scalar()
    )
    return df.filter(col(position) <= cutoff).orderBy(position).limit(num_rows)


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and counts, plus moments and exact quartiles for numeric columns."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    non_numeric_cols = [name for name in df.columns if name not in numeric_cols]
    numeric_stats_df = describe_distribution(
        unpivot_numeric(df, numeric_cols), ["column_no"], "value", QUARTILES
    )
    non_null_counts = array(*map(count, non_numeric_cols)).cast("array<bigint>")
    non_numeric_stats_df = (
        df.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("row_count", posexplode("filled").alias("column_no", "non_null_count"))
        .withColumn("column_no", col("column_no") + len(numeric_cols))
    )
    all_columns_df = create_literal_df(
        df.sparkSession,
        (
            ((numeric_cols + non_numeric_cols).index(name), name, data_type)
            for name, data_type in df.dtypes
        ),
        "column_no int, column_name string, data_type string",
    )
    column_stats_df = broadcast(union_by_name(numeric_stats_df, non_numeric_stats_df))
    return all_columns_df.join(column_stats_df, "column_no", "left").select(
        "column_name",
        "data_type",
        *(zeroifnull(name).alias(name) for name in ("row_count", "non_null_count")),
        *("mean_value", "std_value", "min_value", *QUARTILES, "max_value"),
    )


def compute_batch_drift(
    df: DataFrame, batch_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compare each batch with the whole table, column by column, in one scan.

    A high ``null_rate`` indicates a column that a batch left unpopulated. A large ``mean_shift``,
    measured in table-wide standard deviations, indicates a unit mismatch.
    """
    unpivoted_df = unpivot_numeric(df, columns, keep=[batch_col])
    batch_stats_df = materialize(
        unpivoted_df.groupBy(batch_col, "column_no").agg(
            *alias_columns(dispersion_aggregates("value"))
        )
    )
    table_stats_df = pool_dispersion(batch_stats_df, ["column_no"]).select(
        "column_no", col("mean").alias("table_mean"), sample_std().alias("table_std")
    )
    return batch_stats_df.join(broadcast(table_stats_df), "column_no").select(
        batch_col,
        item_at(columns, "column_no").alias("column_name"),
        "row_count",
        ((col("row_count") - col("n")) / col("row_count")).alias("null_rate"),
        null_if_nan("mean").alias("batch_mean"),
        try_divide(col("mean") - col("table_mean"), "table_std").alias("mean_shift"),
    )
