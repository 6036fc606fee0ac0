"""Tests for the layered job. Deliveries and summaries are synthetic; some are truncated."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from nightledger import CsvFolder, LayeredJob, Workspace
from nightledger.datasets.sleep import SLEEP
from nightledger.operators.validation import QUARANTINE_FLAG, QUARANTINE_REASON, InRange
from nightledger.plans.run_record import RunSummary, recorded_run, upsert_summary
from nightledger.runs import reports
from nightledger.runs.summaries import read_entries
from nightledger.sources.site_files import read_logs, read_summary_files
from tests.compare import to_tuples, assert_same_rows
from tests.rows import bronze, make_csv_text

SURVEY_RESPONSES = [
    {"person_id": 1, "age": 99},
    {"person_id": 1, "age": 20, "bmi": 20.0, "caffeine_mg_before_bed": 0},
    {"person_id": 2, "age": 30, "bmi": 26.0, "caffeine_mg_before_bed": 0},
    {"person_id": 3, "age": 40, "bmi": 23.0, "caffeine_mg_before_bed": 50},
    {"person_id": 4, "age": 200},
]

EXPECTED_COUNTERS = {
    "bronze": {"rows_in": 5, "rows_out": 5},
    "silver": {"rows_in": 5, "rows_valid": 3, "rows_quarantined": 1},
    "gold": {
        "gold_correlation_matrix": 2,
        "gold_lifestyle_impact": 7,
        "gold_risk_profiles": 60,
    },
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> CsvFolder:
    input_dir = tmp_path_factory.mktemp("input")
    (input_dir / "march.csv").write_text(make_csv_text(*SURVEY_RESPONSES) + '5,"cut')
    return CsvFolder(spark, str(input_dir), ["march.csv"])


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory, source) -> LayeredJob:
    """Return a job that has run twice, so every output has overwritten an earlier one."""
    job = LayeredJob(
        spark, SLEEP, Workspace.under(str(tmp_path_factory.mktemp("finished")))
    )
    job.run(source)
    job.run(source)
    return job


@pytest.fixture
def job(spark, tmp_path) -> LayeredJob:
    return LayeredJob(spark, SLEEP, Workspace.under(str(tmp_path)))


def test_each_run_appends_a_summary(finished):
    first, second = json.loads(Path(finished.workspace.summary_file).read_text())
    assert first["run_id"] != second["run_id"]
    assert first["timestamp"] < second["timestamp"]
    for entry in (first, second):
        assert (entry["status"], entry["source_file"]) == ("success", "march.csv")
        assert entry["layers"] == EXPECTED_COUNTERS
        assert entry["elapsed_seconds"] > 0


def test_outputs_match_reported_row_counts(spark, finished):
    workspace = finished.workspace
    assert spark.read.parquet(workspace.bronze).count() == 5
    assert to_tuples(spark.read.parquet(workspace.rejects).select("line")) == [
        ('5,"cut',)
    ]
    silver_df, quarantine_df = map(
        spark.read.parquet, (workspace.silver, workspace.quarantine)
    )
    assert_same_rows(silver_df.select("person_id", "age"), [(1, 20), (2, 30), (3, 40)])
    assert to_tuples(quarantine_df.select(QUARANTINE_REASON)) == [("age out of range",)]
    assert set(quarantine_df.columns) - set(silver_df.columns) == {
        QUARANTINE_FLAG,
        QUARANTINE_REASON,
    }
    assert {
        name: finished.gold(name).count() for name in SLEEP.gold
    } == EXPECTED_COUNTERS["gold"]


def test_gold_csv_files_have_headers_and_sorted_rows(finished):
    def read_gold_csv(name: str) -> list[dict]:
        parts = sorted(Path(finished.workspace.gold_table(name)).glob("*.csv"))
        return [
            row
            for part in parts
            for row in csv.DictReader(part.read_text().splitlines())
        ]

    assert [row["correlation"] for row in read_gold_csv("gold_correlation_matrix")] == [
        "0.866",
        "0.5",
    ]
    levels = [row["factor_level"] for row in read_gold_csv("gold_lifestyle_impact")]
    assert levels == ["None", "Low", "1.0", "45", "0", "20", "5.5"]


def test_reports_parse_job_logs_and_summaries(spark, finished):
    logs_df = read_logs(spark, finished.workspace.logs)
    entries_df = read_entries(read_summary_files(spark, finished.workspace.logs))
    overview_df = reports.run_overview(logs_df, entries_df).orderBy("run_no")
    expected = [
        (entry["run_id"], "success", "success") for entry in finished.summaries()
    ]
    assert (
        to_tuples(overview_df.select("run_id", "status", "summary_status")) == expected
    )

    segments = reports.layer_segments(logs_df).orderBy("first_line_id").collect()
    assert [row.layer for row in segments] == [
        "general",
        "bronze",
        "silver",
        "gold",
        "general",
    ] * 2
    counts = reports.level_counts(logs_df).first()
    assert (counts.warning_count, counts.unparsed_count) == (2, 0)


def test_failed_run_is_recorded_and_can_resume_by_layer(spark, job, source):
    failing_dataset = replace(
        SLEEP, derived={"trouble": "int(raise_error('made-up outage'))"}
    )
    with pytest.raises(SparkRuntimeException, match="made-up outage"):
        LayeredJob(spark, failing_dataset, job.workspace).run(source)
    metadata_df = job.bronze().select("_ingested_at", "_batch_id").distinct()

    job.run(layer="silver")
    job.run(layer="gold")

    assert [(entry["status"], entry["layers"]) for entry in job.summaries()] == [
        ("failed", {"bronze": EXPECTED_COUNTERS["bronze"]}),
        ("success", {"silver": EXPECTED_COUNTERS["silver"]}),
        ("success", {"gold": EXPECTED_COUNTERS["gold"]}),
    ]
    assert_same_rows(
        job.store.silver().select(metadata_df.columns).distinct(), metadata_df
    )
    [failure] = reports.failure_causes(read_logs(spark, job.workspace.logs)).collect()
    assert failure.failed_layer == "silver"
    assert "made-up outage" in failure.cause


def test_silver_rerun_preserves_merged_deliveries_and_released_rows(spark, job):
    job.deliveries.keep(bronze(spark, {"age": 30}, {"age": 122}, {"age": 30}))
    job.run(layer="silver")
    job.merge(
        bronze(spark, {"age": 31}).withColumn("wearable", lit("Band")), 1, "later"
    )
    job.store.release([InRange("age", 0, 125)])

    counters = job.run(layer="silver").layers["silver"]

    assert counters == {"rows_in": 4, "rows_valid": 3, "rows_quarantined": 0}
    silver_df = spark.read.parquet(job.workspace.silver).select(
        "person_id", "age", "wearable"
    )
    assert_same_rows(silver_df, [(1, 31, "Band"), (2, 122, None), (3, 30, None)])

    job.store.merge(bronze(spark, {"person_id": 9}), delivery=2)
    with pytest.raises(FileNotFoundError, match=r"would lose deliveries \[2\]"):
        job.run(layer="silver")


def test_rollback_restores_superseded_rows_without_data_loss(spark, job):
    bad_rows = [
        {"person_id": person_id, "age": 77, "_batch_id": "faulty"}
        for person_id in (1, 2, 7)
    ]
    job.deliveries.keep(
        bronze(spark, {"age": 30}, {"age": 200}, {"age": 50}, *bad_rows)
    )
    job.run(layer="silver")
    workspace = job.workspace

    def read_ages(path: str) -> list[int]:
        return sorted(row.age for row in spark.read.parquet(path).collect())

    for batch_ids, withdrawn_count in [(["faulty", "FIRST"], 3), (["faulty"], 0)]:
        assert job.roll_back(batch_ids).count() == withdrawn_count
        assert (read_ages(workspace.bronze), read_ages(workspace.withdrawn)) == (
            [30, 50, 200],
            [77] * 3,
        )
        assert (read_ages(workspace.silver), read_ages(workspace.quarantine)) == (
            [30, 50],
            [200],
        )
    counters = job.summaries()[1]["layers"]
    assert counters["bronze"] == {"rows_in": 6, "rows_out": 3}
    assert counters["silver"] == {"rows_in": 3, "rows_valid": 2, "rows_quarantined": 1}

    job.roll_back(["first"])
    assert (
        read_ages(workspace.bronze)
        == read_ages(workspace.silver)
        == read_ages(workspace.quarantine)
        == []
    )
    assert len(read_ages(workspace.withdrawn)) == 6
    assert job.gold("gold_lifestyle_impact").isEmpty()


def test_in_progress_run_is_visible_in_summary_and_logs(spark, job):
    def assert_run_in_progress() -> dict[str, int]:
        [entry] = job.summaries()
        assert (entry["status"], entry["layers"]) == (
            "started",
            {"bronze": {"rows_in": 1}},
        )
        segments_df = reports.layer_segments(read_logs(spark, job.workspace.logs))
        assert_same_rows(
            segments_df.select("layer"), [("general",), ("bronze",), ("silver",)]
        )
        return {}

    with recorded_run(spark, job.workspace, "march.csv") as run:
        run.layer("bronze", lambda: {"rows_in": 1})
        run.layer("silver", assert_run_in_progress)
    assert [entry["status"] for entry in job.summaries()] == ["success"]


@pytest.mark.parametrize(
    ("layer", "missing"), [("silver", "bronze"), ("gold", "silver")]
)
def test_layer_fails_when_upstream_layer_is_missing(job, layer, missing):
    Path(getattr(job.workspace, missing), "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match=f"{missing} layer"):
        job.run(layer=layer)
    assert [(entry["status"], entry["layers"]) for entry in job.summaries()] == [
        ("failed", {})
    ]


def test_dry_run_reports_missing_files_without_writing_layers(
    spark, tmp_path, job, source
):
    summary = job.run(replace(source, names=["march.csv", "april.csv"]), dry_run=True)
    assert (summary.status, summary.layers) == ("dry_run", {})
    assert [path.name for path in tmp_path.iterdir()] == ["logs"]
    source_check_df = spark.read.parquet(job.workspace.source_check)
    assert_same_rows(source_check_df, [("march.csv", True), ("april.csv", False)])
    assert (
        reports.logged_runs(read_logs(spark, job.workspace.logs)).first().status
        == "dry_run"
    )


def test_external_bronze_table_is_read_only(spark, job, finished, source):
    downstream_job = LayeredJob(
        spark, SLEEP, job.workspace, given_bronze=finished.workspace.bronze
    )
    assert downstream_job.run(layer="silver").layers == {
        "silver": EXPECTED_COUNTERS["silver"]
    }
    with pytest.raises(ValueError, match="one of silver, gold"):
        downstream_job.run(source, layer="bronze")


@pytest.mark.parametrize("arguments", [{"layer": "platinum"}, {"layer": "bronze"}, {}])
def test_invalid_arguments_raise_before_run_starts(job, arguments):
    with pytest.raises(ValueError):
        job.run(**arguments)
    assert job.summaries() == []


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ('[{"run_id": "b"}, {"run_id": "a"}, {"run_id": "a"}]', ["b", "new", "a"]),
        ('{"run_id": "b"}', ["b", "new"]),
        ('[{"run_id": "b"', ["new"]),
    ],
)
def test_upsert_summary_replaces_first_run_id_match_or_appends(
    spark, tmp_path, content, expected
):
    path = tmp_path / "summary.json"
    upsert_summary(
        spark, str(path), RunSummary("z", "2025-02-01T12:00:00+00:00", "edited away")
    )
    path.write_text(content)
    upsert_summary(
        spark, str(path), RunSummary("a", "2025-03-01T12:00:00+00:00", "new")
    )
    entries = json.loads(path.read_text())
    assert [entry.get("source_file", entry["run_id"]) for entry in entries] == expected
