"""Cumulative window operations over ordered sequences that are too large for one task.

A plain window would send a whole sequence to one task. Here rows are range-partitioned into blocks
of about equal size, one per shuffle partition, however dense or sparse their positions are. Only
one summary row per block is combined across the blocks of a sequence; the rows themselves are
windowed within each block.

``order`` lists the sort columns, which together must be unique within a sequence. Results keep
the ``_block`` column: a later window or aggregation that includes it needs no extra shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
)

from nightledger.functions.columns import last_filled
from nightledger.operators.frames import union_by_name
from nightledger.storage.scratch import materialize

BLOCK_COLUMN = "_block"

_PREVIOUS_ROW = -1


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``_block``.

    Range boundaries are sampled, so materialize the result before using it. The functions below
    do this automatically for input that has no ``_block`` column.
    """
    return df.repartitionByRange(*keys, *order).withColumn(
        BLOCK_COLUMN, spark_partition_id()
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    include_own: bool = True,
) -> DataFrame:
    """Forward-fill each of ``columns`` with the last non-null value in the row's sequence.

    If ``include_own`` is false, only preceding rows are considered.
    """
    return _scan(
        df,
        keys,
        order,
        columns,
        summarize=partial(last_filled, position=order[-1]),
        accumulate=partial(last, ignorenulls=True),
        up_to=Window.currentRow if include_own else _PREVIOUS_ROW,
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each sequence."""
    ones_df = df.withColumn(name, lit(1).cast("bigint"))
    return _scan(ones_df, keys, order, [name], F.sum, F.sum, up_to=Window.currentRow)


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum of each named expression within each sequence, excluding the current row."""
    output_cols = list(value_exprs)
    prefix_sums_df = _scan(
        df.withColumns(value_exprs),
        keys,
        order,
        output_cols,
        F.sum,
        F.sum,
        _PREVIOUS_ROW,
    )
    return prefix_sums_df.fillna(0, output_cols)


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], position: str, column: str
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same value; keys and values must be non-null.

    Returns the keys, ``stretch_no`` (1-based per sequence), the value column, ``first_position``,
    ``last_position`` and ``row_count``.
    """
    block_keys = [*keys, BLOCK_COLUMN]
    block_window = Window.partitionBy(block_keys).orderBy(position)
    block_runs_df = materialize(
        _ensure_blocks(df, keys, [position])
        .withColumn("_starts", ~equal_null(column, lag(column).over(block_window)))
        .withColumn("_piece_no", count_if("_starts").over(block_window))
        .groupBy(*block_keys, "_piece_no", column)
        .agg(
            F.min(position).alias("first_position"),
            F.max(position).alias("last_position"),
            count("*").alias("row_count"),
        )
    )

    # A block's first run continues the previous block's last run if their values are equal.
    cross_block_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    continues_run = equal_null("opening", lag("closing").over(cross_block_window))
    offsets_df = (
        block_runs_df.groupBy(block_keys)
        .agg(
            count("*").alias("piece_count"),
            min_by(column, "_piece_no").alias("opening"),
            max_by(column, "_piece_no").alias("closing"),
        )
        .withColumn("started", col("piece_count") - continues_run.cast("int"))
        .withColumn(
            "_offset", F.sum("started").over(cross_block_window) - col("piece_count")
        )
        .select(*block_keys, "_offset")
    )
    return (
        block_runs_df.join(offsets_df, block_keys)
        .groupBy(*keys, (col("_offset") + col("_piece_no")).alias("stretch_no"), column)
        .agg(
            F.min("first_position").alias("first_position"),
            F.max("last_position").alias("last_position"),
            F.sum("row_count").alias("row_count"),
        )
    )


def _ensure_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return (
        df
        if BLOCK_COLUMN in df.columns
        else materialize(assign_range_blocks(df, keys, order))
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    summarize: Callable[[str], Column],
    accumulate: Callable[[str], Column],
    up_to: int,
) -> DataFrame:
    """Run a prefix scan, seeding each block with a row that aggregates all preceding blocks."""
    block_keys = [*keys, BLOCK_COLUMN]
    partitioned_df = _ensure_blocks(df, keys, order)

    def build_running_aggs(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: accumulate(name).over(frame) for name in columns}

    cross_block_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    summaries_df = partitioned_df.groupBy(block_keys).agg(
        *(summarize(name).alias(name) for name in columns)
    )
    seeds_df = summaries_df.withColumns(
        {**build_running_aggs(cross_block_window, _PREVIOUS_ROW), "_opens": lit(True)}
    )

    block_window = Window.partitionBy(block_keys).orderBy(isnull("_opens"), *order)
    combined_df = union_by_name(partitioned_df, seeds_df)
    return (
        combined_df.withColumns(build_running_aggs(block_window, up_to))
        .filter(isnull("_opens"))
        .drop("_opens")
    )
