"""Readers for the input tables, each stored as a Parquet file or directory of the same name."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.datasets.sleep import SLEEP
from nightledger.plans.layers import to_silver
from nightledger.storage.tables import read_parquet

# Tables with evolving schemas, such as later deliveries, use the schema stored in their files.
SCHEMAS = {
    "survey_responses": SLEEP.bronze_schema,
    "survey_csv_lines": "line_id bigint, source_file string, line string",
    "run_logs": "line_id bigint, site_id bigint, line string",
    "run_summary_files": "site_id bigint, content string",
    "run_summary_writes": """
        write_id bigint, site_id bigint, run_id string, started_at timestamp_ltz,
        source_file string,
        layers struct<
            bronze: struct<rows_in: bigint, rows_out: bigint>,
            silver: struct<rows_in: bigint, rows_valid: bigint, rows_quarantined: bigint>,
            gold: array<struct<dataset: string, row_count: bigint>>
        >,
        status string, elapsed_seconds double""",
    "rule_book": """
        rule_id bigint, rule_set string, column_name string, kind string,
        min_value double, max_value double, allowed array<string>""",
    "bin_book": """
        scheme_id bigint, column_name string, edges array<double>, labels array<string>,
        right_closed boolean""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet data."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, replacing NaN with null."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS.get(name))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze layer, which contains every survey response received."""
    return read_table(spark, data_dir, "survey_responses")


def read_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silver rows from bronze without persisting them."""
    return to_silver(read_responses(spark, data_dir), SLEEP)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a later delivery of survey responses that uses a newer schema."""
    return read_table(spark, data_dir, "survey_updates")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV deliveries, one row per line."""
    return read_table(spark, data_dir, "survey_csv_lines")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logs from all sites, one row per line."""
    return read_table(spark, data_dir, "run_logs")


def summary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each site's stored summary file."""
    return read_table(spark, data_dir, "run_summary_files")


def read_summary_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run summaries that sites have sent since their summary files were stored."""
    return read_table(spark, data_dir, "run_summary_writes")
