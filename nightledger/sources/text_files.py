"""Read and write text files as DataFrames of numbered lines.

A *text* DataFrame has one row per line: ``line``, its ``ending`` (LF, CRLF or CR), the URI-encoded
``path`` of its file relative to the input folder, and the ``block_start`` offset of its input
split. Large files are read as many splits in parallel.

A named file may also be a ``source_file=<name>`` folder of part files, ordered by part number.
``write_named_files`` uses this layout for files that are too large for one task.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    explode,
    instr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    split,
    substr,
    substring,
    url_decode,
    when,
    zeroifnull,
)

from nightledger.functions.columns import alias_columns
from nightledger.operators.frames import create_literal_df
from nightledger.operators.joins import join_lookup
from nightledger.storage import files
from nightledger.storage.scratch import materialize_and_count
from nightledger.storage.tables import LANDING_READ_OPTIONS
from nightledger.storage.text_parts import DEFAULT_PARTITION_NAME, write_text_parts

# Reserves an ID range for the given number of lines and returns the first ID.
IdAllocator = Callable[[int], int]

# Spark skips files and folders whose names start with a dot, or with an underscore and have no "=".
_HIDDEN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))")

# Files with more lines than this are written as part files by multiple tasks.
LINES_PER_WRITER = 500_000

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_text(
    spark: SparkSession, folder: str, names: Sequence[str] = (), pattern: str = "*"
) -> DataFrame:
    """Read the named files in a folder, or recursively read all files that match a glob."""
    paths = [f"{folder}/{name}" for name in names] or [folder]
    reader = spark.read.options(
        pathGlobFilter=pattern, recursiveFileLookup=True, lineSep="\n"
    )
    return _with_file_positions(
        reader.text([_escape_glob(path) for path in paths]), folder
    )


def stream_text(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Stream lines from files landing under a folder. Files must land by atomic rename."""
    _limit_listing_parallelism(spark)
    reader = spark.readStream.options(
        **LANDING_READ_OPTIONS, pathGlobFilter=pattern, lineSep="\n"
    )
    return _with_file_positions(reader.text(_escape_glob(folder)), folder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each ``source_file`` under a folder, with ``is_hidden`` set if Spark skips it."""
    entries = (
        (quote(path, safe="/="), is_hidden(path)) for path in files.walk(spark, folder)
    )
    paths_df = create_literal_df(spark, entries, "path string, is_hidden boolean")
    by_name = paths_df.groupBy(file_name().alias("source_file"))
    return by_name.agg(bool_and("is_hidden").alias("is_hidden"))


def is_hidden(path: str) -> bool:
    """Return whether Spark silently skips a relative path, even when explicitly requested."""
    return bool(_HIDDEN.search(path))


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the path of each row's source file, relative to ``folder``."""
    prefix = files.uri_path(spark, folder).rstrip("/") + "/"
    return substr(
        "_metadata.file_path", instr("_metadata.file_path", prefix) + len(prefix)
    )


def file_name() -> Column:
    """Derive the file name from ``path``, including subfolders so that names are unique."""
    partition_value = regexp_extract("path", "(?:^|/)source_file=([^/]+)/[^/]+$", 1)
    return (
        when(partition_value == "", _percent_decode(col("path"))).when(
            partition_value == DEFAULT_PARTITION_NAME, ""
        )
        # Decode twice: Spark escapes partition values, and the URI encodes them again.
        .otherwise(_percent_decode(_percent_decode(partition_value)))
    )


def number_lines(
    text: DataFrame,
    labels: Mapping[str, Column],
    file_order: Column,
    allocate_ids: IdAllocator | None = None,
) -> DataFrame:
    """Assign consecutive ``line_id`` values in file order, without sorting the lines.

    ``labels`` and ``file_order`` are expressions over ``path``; the labels become columns. Only the
    block list is sorted, and it is no larger than Spark's own list of input splits. IDs start at 0,
    or at the value returned by ``allocate_ids``.
    """
    # Two scans may split files differently, so record the read order once and materialize it.
    lines_df, count = materialize_and_count(
        text.withColumn("arrival", monotonically_increasing_id())
    )
    block_key = ["path", "block_start"]
    lines_before = F.sum("size").over(Window.orderBy(file_order, *block_key)) - col(
        "size"
    )
    offset = (
        lines_before
        + (allocate_ids(count) if allocate_ids else 0)
        - col("first_arrival")
    )
    offsets_df, block_count = materialize_and_count(
        lines_df.groupBy(block_key)
        .agg(F.count("*").alias("size"), F.min("arrival").alias("first_arrival"))
        .select(*block_key, "size", offset.alias("shift"), *alias_columns(labels))
    )
    return join_lookup(
        lines_df, offsets_df, block_count, block_key, weight="size"
    ).select(
        (col("arrival") + col("shift")).alias("line_id"), *labels, "line", "ending"
    )


def write_named_files(df: DataFrame, folder: str) -> None:
    """Write ``source_file``, ``line_id`` and ``line`` rows as files in a new folder."""
    sort_keys = ["source_file", "line_id"]
    counts_df = df.groupBy("source_file").count()
    max_lines, total = counts_df.agg(
        zeroifnull(F.max("count")), zeroifnull(F.sum("count"))
    ).first()
    # By default, Spark sizes partitions by bytes, so one task could get any number of small files.
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, total // LINES_PER_WRITER + 1
    )
    if max_lines > LINES_PER_WRITER:
        partitioned_df = df.repartitionByRange(num_tasks, *sort_keys)
    else:
        # Hash partitioning avoids range sampling, which would recompute every line.
        partitioned_df = df.repartition(num_tasks, "source_file")
    write_text_parts(
        partitioned_df.sortWithinPartitions(sort_keys), "source_file", folder
    )


def _with_file_positions(df: DataFrame, folder: str) -> DataFrame:
    """Split raw text into lines with their line ending, file path and block offset.

    The input is split on LF only, because Spark does not report which line ending it stripped.
    """
    terminated = concat("value", lit("\n"))
    has_bare_cr = _drop_trailing_bytes(col("value"), 1).contains("\r")
    lines = when(has_bare_cr, split(terminated, "(?<=\r)(?!\n)")).otherwise(
        array(terminated)
    )
    ends_with = col("piece").endswith
    ending = when(ends_with("\r\n"), "\r\n").when(ends_with("\r"), "\r").otherwise("\n")
    line = _drop_trailing_bytes(col("piece"), octet_length(ending))
    return df.select(
        explode(lines).alias("piece"),
        relative_file_path(df.sparkSession, folder).alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
    ).select(line.alias("line"), ending.alias("ending"), "path", "block_start")


def _drop_trailing_bytes(text: Column, byte_count: Column | int) -> Column:
    """Drop trailing bytes with a binary slice, as Spark's string functions scan every character."""
    return substring(text.cast("binary"), 1, octet_length(text) - byte_count).cast(
        "string"
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to a few tasks per core, unless already configured in the session.

    By default, each poll of a file stream starts one task per path, up to 10,000. The setting is
    not restored, because the stream keeps reading it from the session while it runs.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(LISTING_TASKS_SETTING, 4 * spark.sparkContext.defaultParallelism)
