"""Queries for CSV reject reporting, schema inference and export."""

import logging

from pyspark.sql import DataFrame, SparkSession

from nightledger.datasets.sleep import SCHEMA
from nightledger.queries.tables import read_csv_lines, read_responses
from nightledger.sources.csv_lines import CsvLines
from nightledger.storage.scratch import scratch_folder
from nightledger.storage.tables import read_csv, read_parquet, write_csv, write_parquet

log = logging.getLogger(__name__)


def csv_reject_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every line and cell that fails to parse, to prevent silent data loss."""
    rejects_df = CsvLines(read_csv_lines(spark, data_dir), SCHEMA).problems()
    folder = output or scratch_folder(spark, "rejects")
    write_parquet(rejects_df, folder)
    return read_parquet(spark, folder, rejects_df.schema)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source file's columns and types from all of its lines to reveal schema drift."""
    columns_df = CsvLines(read_csv_lines(spark, data_dir), SCHEMA).inferred_columns()
    return columns_df.withColumnRenamed("is_expected", "is_survey_column")


def csv_export_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export bronze to CSV, read it back, verify the row count and return the exported rows.

    The round trip is lossless except for NaN and empty strings, which are read back as null.
    """
    bronze = read_responses(spark, data_dir)
    folder = output or scratch_folder(spark, "export")
    written_count = write_csv(bronze, folder)
    exported_df = read_csv(spark, folder, bronze.schema)
    read_count = exported_df.count()
    log.info("Read %d rows back from %s", read_count, folder)
    if read_count != written_count:
        raise OSError(
            f"{folder} holds {read_count} rows, but {written_count} were written"
        )
    return exported_df
