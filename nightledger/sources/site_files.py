"""Readers for the log and summary files delivered by sites.

A site's files are stored in a folder named ``site_id=<number>``; files outside such a folder are
assigned to site 0. Log files are ordered by name, except that rotated files (``job.log.2``,
``job.log.1``) come before the active file (``job.log``).
"""

import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    raise_error,
    regexp_extract,
    when,
    zeroifnull,
)

from nightledger.operators.frames import create_literal_df
from nightledger.sources.text_files import (
    IdAllocator,
    is_hidden,
    number_lines,
    relative_file_path,
    read_text,
    stream_text,
)
from nightledger.storage import files

_LOG_FILE_GLOB = "*.{log,log.*}"
_SITE_FOLDER_PATTERN = "(?:^|/)site_id=(-?[0-9]+)/"
_ROTATION_SUFFIX_PATTERN = r"\.([0-9]+)$"


def log_lines(text_df: DataFrame, allocate_ids: IdAllocator | None = None) -> DataFrame:
    """Convert a DataFrame of raw log text to ``line_id``, ``site_id`` and ``line``."""
    site_id = _extract_number("path", _SITE_FOLDER_PATTERN)
    rotation = _extract_number("path", _ROTATION_SUFFIX_PATTERN)
    return number_lines(
        text_df, {"site_id": site_id}, rotation.desc(), allocate_ids
    ).drop("ending")


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all log files under a folder."""
    return log_lines(read_text(spark, folder, pattern=_LOG_FILE_GLOB))


def stream_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the text of log files under a folder. Each must arrive complete and uniquely named.

    A file stream would read a rotated file's lines twice, so the query fails if it encounters one.
    Use a ``LogArchive`` to tail logs that grow and rotate.
    """
    error_message = concat(
        "path", lit(" has been rotated: collect such logs in an archive")
    )
    rotation_check = when(
        col("path").rlike(_ROTATION_SUFFIX_PATTERN), raise_error(error_message)
    )
    return stream_text(spark, folder, _LOG_FILE_GLOB).filter(
        rotation_check.otherwise(True)
    )


def read_summary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files under a folder, one per site, as ``site_id`` and ``content``."""
    reader = spark.read.options(pathGlobFilter="*.json", recursiveFileLookup=True)
    text_df = reader.text(folder, wholetext=True)
    site_id = _extract_number(relative_file_path(spark, folder), _SITE_FOLDER_PATTERN)
    return text_df.select(site_id.alias("site_id"), col("value").alias("content"))


def summary_paths(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``site_id`` of the JSON files under a folder, including empty files."""
    visible_paths = (path for path in files.walk(spark, folder) if not is_hidden(path))
    paths = create_literal_df(
        spark, zip(fnmatch.filter(visible_paths, "*.json")), "path string"
    )
    return paths.withColumn("site_id", _extract_number("path", _SITE_FOLDER_PATTERN))


def new_summary_path() -> Column:
    """Build the default path for a ``site_id`` that has no summary file yet."""
    return format_string("site_id=%d/run_summary.json", "site_id")


def _extract_number(path: Column | str, pattern: str) -> Column:
    return zeroifnull(regexp_extract(path, pattern, 1).try_cast("bigint"))
