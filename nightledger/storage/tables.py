"""Read and write Parquet and CSV tables.

Readers convert NaN to null, so operators only handle one representation of missing values.
Writers overwrite the target folder, create it if it is missing, and count rows during the write.
"""

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from nightledger.functions.numbers import null_if_nan
from nightledger.storage import files

log = logging.getLogger(__name__)

# RFC 4180, with whitespace preserved and microsecond-precision timestamps.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Fields may contain line breaks, so CSV files are not splittable and must stay small.
_CSV_ROWS_PER_FILE = 500_000

# File stream options. By default, streams skip files over a week older than the newest one.
LANDING_READ_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Partition column for side output. The leading dot hides its folders from readers.
_SIDE_OUTPUT = ".aside"


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = (
        name for name, data_type in rows.dtypes if data_type in ("double", "float")
    )
    return rows.withColumns({name: _column_nan_to_null(name) for name in float_columns})


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has the ``_SUCCESS`` marker of a completed write."""
    return files.exists(spark, f"{folder}/_SUCCESS")


def is_split_incomplete(spark: SparkSession, folder: str) -> bool:
    """Return whether a ``write_split`` to a folder is in progress or was interrupted."""
    return files.exists(spark, f"{folder}/{_SIDE_OUTPUT}=false")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or folder, inferring the schema unless one is provided."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return nan_to_null(reader.parquet(path))


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files landing anywhere under a folder, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).options(**LANDING_READ_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return nan_to_null(reader.parquet(folder))


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output. Only empty fields are null: 'None' and 'NA' remain strings."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    return nan_to_null(reader.csv(folder))


def write_parquet(rows: DataFrame, folder: str, **options: str | int) -> int:
    """Overwrite a Parquet folder and return the number of rows written."""
    return _overwrite(rows, folder, "parquet", **options)


def write_split(
    rows: DataFrame,
    flag_column: str,
    folder: str,
    write_side_output: Callable[[DataFrame], int],
) -> tuple[int, int]:
    """Overwrite a Parquet folder with the unflagged rows and pass the rest to ``write_side_output``.

    The boolean ``flag_column`` marks side output rows and is not written. The input is computed
    once, and only the side output is read back. Returns the main and side output row counts.
    """
    spark = rows.sparkSession
    schema = rows.drop(flag_column).schema
    options = {
        "partitionBy": _SIDE_OUTPUT,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    flagged_df = rows.withColumnRenamed(flag_column, _SIDE_OUTPUT)
    row_count = save_and_count(
        flagged_df, folder, format="parquet", mode="overwrite", **options
    )

    main_path, side_path = (
        f"{folder}/{_SIDE_OUTPUT}={value}" for value in ("false", "true")
    )
    temp_folder = files.TempFolder(spark, folder, ".split")
    for partition_path in (main_path, side_path):
        files.make_folder(spark, partition_path)
    files.move(spark, side_path, f"{temp_folder.path}/aside")
    side_df = spark.read.schema(schema).parquet(f"{temp_folder.path}/aside")
    side_count = write_side_output(side_df)
    if side_count == row_count:
        side_df.limit(0).write.parquet(main_path, mode="append")
    for name in files.list_names(spark, main_path):
        files.move(spark, f"{main_path}/{name}", f"{folder}/{name}")
    files.move(spark, main_path, f"{temp_folder.path}/emptied")
    temp_folder.remove()
    files.write_text(spark, f"{folder}/_SUCCESS", "")
    log.info("Stored %d rows in %s", row_count - side_count, folder)
    return row_count - side_count, side_count


def write_csv(rows: DataFrame, folder: str) -> int:
    """Overwrite a folder with UTF-8 CSV files, including headers, and return the row count."""
    return _overwrite(
        rows,
        folder,
        "csv",
        **_CSV_OPTIONS,
        emptyValue="",
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
    )


def save_and_count(rows: DataFrame, folder: str, **options: str | int) -> int:
    """Save a DataFrame with the given ``DataFrameWriter`` options and return the row count."""
    observation = Observation()
    rows.observe(observation, count("*").alias("row_count")).write.save(
        folder, **options
    )
    return observation.get["row_count"]


@cache
def _column_nan_to_null(name: str) -> Column:
    return null_if_nan(f"`{name}`")


def _overwrite(
    rows: DataFrame, folder: str, file_format: str, **options: str | int
) -> int:
    row_count = save_and_count(
        rows, folder, format=file_format, mode="overwrite", **options
    )
    log.info("Stored %d rows in %s", row_count, folder)
    return row_count
