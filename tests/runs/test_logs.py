"""Tests for log parsing and reports. All log lines are synthetic."""

import pytest

from nightledger.runs import reports
from nightledger.runs.records import forward_fill_run_ids, parse_records, search
from nightledger.runs.templates import message_templates
from nightledger.sources.site_files import read_logs
from tests.compare import to_tuples, assert_same_rows
from tests.rows import log, record

pytestmark = pytest.mark.usefixtures("as_if_huge")


def test_layout_is_determined_only_by_field_count(spark):
    cases = {
        "t | INFO | ab | Gold  | m | f | x | y ": (
            7,
            "info",
            "ab",
            "gold",
            "m",
            "x | y",
        ),
        "t | WARN |  |  | m | f | ": (7, "warn", None, "", "m", ""),
        "t | info | ab | m | f | [Gold] x": (
            6,
            "info",
            "ab",
            "general",
            "m",
            "[Gold] x",
        ),
        "t | info | m | f |  [GOLD][run_id=1]": (
            5,
            "info",
            "1",
            "gold",
            "m",
            "[GOLD][run_id=1]",
        ),
        "t | info | m | f | [run_id=1F]": (
            5,
            "info",
            None,
            "general",
            "m",
            "[run_id=1F]",
        ),
        "t | info | m | f | old | message": (6, "info", "m", "general", "f", "message"),
    }
    parsed_df = parse_records(
        log(spark, [*cases, "t | info | too | short", ""])
    ).orderBy("line_id")
    actual_df = parsed_df.select("layout", "level", "run_id", "layer", "module", "msg")
    assert to_tuples(actual_df) == list(cases.values())


def test_run_ids_forward_fill_over_long_gaps_within_each_site(spark):
    run_ids = ["", "a", *[""] * 20, "b"]
    logs_df = log(
        spark, [record(run=run_id) for run_id in run_ids], [record(run="")] * 5
    )
    rows = (
        forward_fill_run_ids(parse_records(logs_df))
        .orderBy("site_id", "line_id")
        .collect()
    )
    assert [row.run_id for row in rows] == ["no-id", *"a" * 21, "b", *["no-id"] * 5]


def test_run_status_uses_last_status_line_regardless_of_timestamp(spark):
    lines = [
        record("Pipeline failed", run="a", ts="late"),
        record("Pipeline COMPLETE", run="a", ts="early"),
        record("Cleaning up", run="a", level="CRITICAL", ts="earliest"),
        record("Starting", run="b", ts="now"),
    ]
    expected = [
        (1, "a", 1, "late", "earliest", 3, 1, "success"),
        (1, "b", 4, "now", "now", 1, 0, "running"),
    ]
    assert_same_rows(reports.logged_runs(log(spark, lines)), expected)


@pytest.mark.parametrize(
    ("level", "text", "hits"),
    [
        ("ERROR", "DISK (", [2]),
        ("all", "disk", [1, 2]),
        ("error", "", [2, 3]),
        ("all", "", [1, 2, 3]),
    ],
)
def test_search_filters_by_level_and_text_and_includes_run_id(spark, level, text, hits):
    errors = [
        record(msg, run="", level="ERROR")
        for msg in ("Disk (a) is full", "Network is down")
    ]
    matches_df = search(
        log(spark, [record("disk (a) is fine", run="r"), *errors]), level, text
    )
    assert_same_rows(
        matches_df.select("line_id", "run_id"), [(line_id, "r") for line_id in hits]
    )


def test_failure_uses_layer_from_same_run_and_last_line_of_long_traceback(spark):
    lines = [
        record(run="a", layer="silver"),
        *[record(run="b", layer="gold")] * 9,
        record("Pipeline failed", run="a", level="ERROR"),
        *["  in some frame"] * 10,
        " OSError: disk: full",
        "",
        record("Pipeline failed", run="c", layer="bronze", level="ERROR"),
    ]
    expected = [
        (11, 1, "a", "silver", 11, "OSError: disk: full", "OSError"),
        (24, 1, "c", None, 0, None, None),
    ]
    assert_same_rows(reports.failure_causes(log(spark, lines)), expected)


def test_templates_mask_numbers_variable_tokens_and_free_text_but_keep_rare_messages(
    spark,
):
    messages = [
        *(f"Stored {n} rows in out/part-{n}.csv" for n in range(30)),
        *(
            f"Mixed types in column {name}"
            for name in ["age", "bmi", "season", "country"] * 5
        ),
        *(f"Door is {state}" for state in ["open", "shut"] * 4),
        "[Gold] Stored 7 rows in out/part-0.csv [run_id=ff]",
        "Stored 8 rows in out/part-0.csv |",
        *(f"Comment: {'very ' * n}tired" for n in range(20, 25)),
        *(f"Error: {cause}" for cause in ["disk on fire", "no network at all"]),
    ]
    templates_df = message_templates(log(spark, map(record, messages)), rare_share=0.02)
    expected = [
        ("Stored <*> rows in <*>", 32, False),
        ("Mixed types in column <*>", 20, False),
        ("Door is open", 4, False),
        ("Door is shut", 4, False),
        ("Comment: <*>", 5, False),
        ("Error: disk on fire", 1, True),
        ("Error: no network at all", 1, True),
    ]
    assert_same_rows(
        templates_df.select("template", "record_count", "is_rare"), expected
    )


def test_rotated_logs_are_ordered_before_active_log(spark, tmp_path):
    site_dir = tmp_path / "site_id=12"
    site_dir.mkdir()
    for name, text in {
        "job.log.10": "a\n",
        "job.log.2": "b\nc\n",
        "job.log": "d\n",
    }.items():
        (site_dir / name).write_text(text)
    (site_dir / "run_summary.json").write_text("[]")
    (tmp_path / "own.log").write_text("e\n")
    logs_df = read_logs(spark, str(tmp_path)).orderBy("site_id", "line_id")
    assert to_tuples(logs_df.select("site_id", "line")) == [
        (0, "e"),
        *((12, x) for x in "abcd"),
    ]
