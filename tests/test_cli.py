"""Test the CLI commands on synthetic input files and logs."""

import json

import pytest

from nightledger.cli import find_dataset, main
from nightledger.datasets import ORDERS
from nightledger.datasets.sleep import SCHEMA
from nightledger.operators.frames import create_literal_df
from nightledger.queries.catalog import QUERIES
from nightledger.queries.tables import SCHEMAS
from tests.rows import make_csv_text, record

pytestmark = pytest.mark.usefixtures("spark")


def nightledger(*args) -> None:
    main([str(arg) for arg in args])


def read_last_run_summary(workspace) -> dict:
    return json.loads((workspace / "logs" / "run_summary.json").read_text())[-1]


def read_wearable_models(spark, workspace) -> dict[int, str | None]:
    silver_df = spark.read.parquet(str(workspace / "silver"))
    return dict(silver_df.select("person_id", "wearable_model").collect())


@pytest.fixture
def folder(tmp_path):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(
        make_csv_text({"person_id": 1}, {"person_id": 2, "age": 122})
    )
    rows = {"person_id": 1, "age": 200}, {"person_id": 3, "wearable_model": "Band\n2"}
    (input_dir / "second.csv").write_text(
        make_csv_text(*rows, columns=[*SCHEMA.names, "wearable_model"])
    )
    return input_dir


def test_run_merge_and_release_update_gold_and_logs(spark, tmp_path, folder, capsys):
    workspace = tmp_path / "workspace"
    rules_path = tmp_path / "book"
    lenient_rules = [(1, "lenient", "age", "range", 0.0, 125.0, None)]
    create_literal_df(spark, lenient_rules, SCHEMAS["rule_book"]).write.parquet(
        str(rules_path)
    )

    nightledger("run", workspace, "--input", folder, "--source", "first.csv")
    nightledger(
        "merge", workspace, "--input", folder, "--source", "second.csv", "--delivery", 1
    )
    merge_metrics = read_last_run_summary(workspace)["layers"]["silver"]
    assert merge_metrics == {"rows_in": 2, "rows_valid": 1, "rows_quarantined": 2}

    with pytest.raises(SystemExit, match="no usable rule"):
        nightledger(
            "release", workspace, "--rule-book", rules_path, "--rule-set", "misspelled"
        )
    nightledger(
        "release", workspace, "--rule-book", rules_path, "--rule-set", "lenient"
    )
    profiles_df = spark.read.csv(
        str(workspace / "gold" / "gold_risk_profiles"), header=True
    )
    assert (
        profiles_df.filter(profiles_df.risk_level == "Mild").first().sample_count == "2"
    )

    nightledger("snapshot", workspace, "--to", tmp_path / "copy")
    assert read_wearable_models(spark, workspace) == {2: None, 3: "Band\n2"}
    assert read_wearable_models(spark, tmp_path / "copy") == read_wearable_models(
        spark, workspace
    )

    nightledger("logs", "search", workspace / "logs", "--text", "pipeline complete")
    assert capsys.readouterr().out.count("Pipeline complete") == 3
    nightledger("follow", workspace / "logs", "--state", tmp_path / "progress")
    assert capsys.readouterr().out.count("success") == 3


def test_selected_dataset_uses_its_own_key_ordering_and_rules(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(
        "o_orderkey,o_custkey,o_orderstatus,o_totalprice,o_orderdate\n"
        "1,7,F,200000,2024-05-02\n"
        "2,7,O,9000,2024-05-01\n"
        "3,8,P,9000,NA\n"
    )
    workspace = tmp_path / "workspace"
    source_args = ["--input", tmp_path, "--source", "orders.csv"]
    nightledger("run", workspace, "--dataset", "orders", *source_args)
    [silver_row] = spark.read.parquet(str(workspace / "silver")).collect()
    assert (silver_row.o_orderkey, silver_row.price_band) == (1, "Medium")
    assert read_last_run_summary(workspace)["layers"]["silver"]["rows_quarantined"] == 1


def test_watch_updates_gold_across_restarts_and_supports_rollback(
    spark, tmp_path, folder
):
    workspace = tmp_path / "workspace"
    late_file = (folder / "second.csv").rename(tmp_path / "late")
    nightledger("watch", workspace, "--input", folder)
    late_file.rename(folder / "a late one.csv")
    nightledger("watch", workspace, "--input", folder)
    watch_metrics = read_last_run_summary(workspace)["layers"]
    assert watch_metrics["silver"] == {
        "rows_in": 4,
        "rows_valid": 1,
        "rows_quarantined": 2,
    }
    assert watch_metrics["gold"]["gold_lifestyle_impact"] == 6
    assert read_wearable_models(spark, workspace) == {3: "Band\n2"}

    nightledger("run", workspace, "--layer", "silver")
    assert read_last_run_summary(workspace)["layers"] == {
        "silver": watch_metrics["silver"]
    }
    assert read_wearable_models(spark, workspace) == {3: "Band\n2"}

    last_batch_id = spark.read.parquet(str(workspace / "silver")).first()["_batch_id"]
    nightledger("rollback", workspace, "--batch", last_batch_id)
    assert read_wearable_models(spark, workspace) == {1: None}


def test_follow_and_reports_read_rotating_logs_from_archive(tmp_path, capsys):
    log_dir = tmp_path / "logs"
    state_dir = tmp_path / "state"
    log_dir.mkdir()
    (log_dir / "job.log").write_text(record(run="a") + "\n")
    nightledger("archive", log_dir, "--to", state_dir / "archive")
    (log_dir / "job.log").rename(log_dir / "job.log.1")
    (log_dir / "job.log").write_text(record("Pipeline complete", run="") + "\n")
    nightledger("follow", log_dir, "--state", state_dir, "--rotating", "job.log")
    nightledger("logs", "overview", log_dir, "--archive", state_dir / "archive")
    assert capsys.readouterr().out.count("success") == 2


@pytest.mark.parametrize("report", ["overview", "counters", "levels"])
def test_log_reports_read_site_partitions(tmp_path, capsys, report):
    site_dir = tmp_path / "site_id=4711"
    site_dir.mkdir()
    (site_dir / "job.log").write_text(record(run="a"))
    (site_dir / "summary.json").write_text(
        '{"run_id": "a", "layers": {"bronze": {"rows_in": 1}}}'
    )
    nightledger("logs", report, tmp_path)
    assert capsys.readouterr().out.count("|4711") == 1


def test_query_writes_result_to_output_path(spark, tmp_path, odd_dir):
    nightledger(
        "query", "rule_failure_counts", odd_dir, "--output", tmp_path / "result"
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 13


def test_help_documents_every_query(capsys):
    with pytest.raises(SystemExit):
        nightledger("query", "--help")
    documented_names = {
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    }
    assert documented_names >= QUERIES.keys()


def test_find_dataset_accepts_name_or_import_path():
    assert (
        find_dataset("orders")
        is find_dataset("nightledger.datasets.orders:ORDERS")
        is ORDERS
    )


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["run", "workspace"],
        ["run", "workspace", "--layer", "platinum"],
        ["run", "workspace", "--layer", "gold", "--dataset", "unknown"],
        ["run", "workspace", "--layer", "gold", "--dataset", "json:loads"],
        ["query", "unknown", "tables"],
    ],
)
def test_invalid_arguments_exit_with_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        nightledger(*arguments)
    assert exc_info.value.code
