"""Reassemble multiline CSV records whose quoted fields contain line breaks.

Spark's ``multiLine`` option reads each file in a single task; this module keeps files splittable.
Each line is classified by the quote state it ends in when starting outside and inside quotes, and
these transitions are composed block by block. A quote opens only at the start of a field, and only
if the following lines complete a well-formed record. An unmatched quote or a truncated line
therefore affects only that line, and a field may span any number of lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    rtrim,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from nightledger.functions.csv_text import ends_inside_quotes, has_broken_quoting
from nightledger.operators.joins import bloom_prefilter, bloom_rejected_rows
from nightledger.operators.ordered import (
    BLOCK_COLUMN,
    forward_fill,
    with_exclusive_prefix_sums,
)
from nightledger.storage.scratch import materialize

_FILE_KEY = ["source_file"]
_BLOCK_BITS = 16
_NO_RECORD_END = -1


def merge_multiline_records(df: DataFrame) -> DataFrame:
    """Merge each record's lines into one row, keeping embedded line endings and the first line's ID.

    The ``line_id`` values must be consecutive, as assigned by ``number_lines``. Most single-line
    records are neither shuffled nor materialized.
    """
    line_map_df = materialize(
        _find_multiline_records(df).select(
            col("line_id").alias("first_id"),
            explode(sequence("line_id", "last_id")).alias("line_id"),
        )
    )
    fragment = struct("line_id", concat("line", "ending").alias("text"))
    record = array_join(sort_array(collect_list(fragment))["text"], "")
    merged_df = materialize(
        bloom_prefilter(df, line_map_df, ["line_id"])
        .join(line_map_df, "line_id", "left")
        .groupBy("source_file", coalesce("first_id", "line_id").alias("line_id"))
        .agg(rtrim(record, lit("\r\n")).alias("line"))
    )
    return (
        bloom_rejected_rows(df, line_map_df, ["line_id"])
        .drop("ending")
        .unionByName(merged_df)
    )


def _find_multiline_records(df: DataFrame) -> DataFrame:
    """Return the first ``line_id`` and the ``last_id`` of each multiline record.

    A line that can only open a record sets the state to inside quotes, and one that can only close
    sets it to outside. A line that can do both, such as a lone quote, toggles it. The current state
    is thus the one set by the last open-only or close-only line, inverted once per later toggle.
    """
    can_open = col("last_id") != _NO_RECORD_END
    can_close = col("can_close")
    transitions_df = materialize(_with_record_ends(df).filter(can_open | can_close))
    is_toggle = can_open & can_close
    counts_df = with_exclusive_prefix_sums(
        transitions_df, _FILE_KEY, ["line_id"], {"flips": is_toggle.cast("bigint")}
    )
    base_df = counts_df.withColumn(
        "base", when(~is_toggle, can_open.cast("int") - col("flips"))
    )
    state_df = forward_fill(
        base_df, _FILE_KEY, ["line_id"], ["base"], include_own=False
    )
    return state_df.filter(can_open & ((zeroifnull("base") + col("flips")) % 2 == 0))


def _with_record_ends(df: DataFrame) -> DataFrame:
    """Return lines containing quotes, with ``can_close`` and the end of any record they could open."""
    line, line_id = col("line"), col("line_id")
    continuation = concat(lit('"'), line)
    can_close = ~has_broken_quoting(continuation)
    end_id = when(can_close, line_id).when(
        ~ends_inside_quotes(continuation), _NO_RECORD_END
    )
    reversed_df = df.filter(line.contains('"')).select(
        "source_file",
        line_id,
        (-line_id).alias("from_end"),
        (-shiftright(line_id, _BLOCK_BITS)).alias(BLOCK_COLUMN),
        ends_inside_quotes(line).alias("is_open"),
        can_close.alias("can_close"),
        end_id.alias("last_id"),
    )
    classified_df = materialize(reversed_df)
    return forward_fill(
        classified_df, _FILE_KEY, ["from_end"], ["last_id"], include_own=False
    ).select(
        "source_file",
        line_id,
        (-col(BLOCK_COLUMN)).alias(BLOCK_COLUMN),
        "can_close",
        coalesce(when(col("is_open"), col("last_id")), lit(_NO_RECORD_END)).alias(
            "last_id"
        ),
    )
