"""Helpers for creating the layered job in a given or scratch workspace."""

from pyspark.sql import SparkSession

from nightledger.datasets.sleep import SLEEP
from nightledger.plans.dataset import Dataset
from nightledger.plans.job import LayeredJob
from nightledger.plans.workspace import Workspace
from nightledger.queries.tables import read_csv_lines, table_path
from nightledger.sources.deliveries import CsvArchive
from nightledger.storage.scratch import scratch_folder


def create_job(
    spark: SparkSession,
    output: str | None = None,
    dataset: Dataset = SLEEP,
    given_bronze: str | None = None,
) -> LayeredJob:
    """Create a job in workspace ``output``, defaulting to an application-scoped scratch folder."""
    workspace = Workspace.under(output or scratch_folder(spark, "layers"))
    return LayeredJob(spark, dataset, workspace, given_bronze)


def create_job_with_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> LayeredJob:
    """Create a job and build its silver layer from the stored responses."""
    job = create_job(
        spark, output, given_bronze=table_path(data_dir, "survey_responses")
    )
    job.run(layer="silver")
    return job


def csv_archive_source(spark: SparkSession, data_dir: str) -> CsvArchive:
    """Return the CSV deliveries as a source for the bronze layer."""
    return CsvArchive(read_csv_lines(spark, data_dir), "survey_csv_lines")
