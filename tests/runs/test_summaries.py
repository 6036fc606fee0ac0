"""Tests for run summaries. All data is synthetic, and some files are deliberately malformed."""

import json

import pytest

from nightledger.operators.frames import create_literal_df
from nightledger.queries.tables import SCHEMAS
from nightledger.runs.summaries import read_entries
from nightledger.runs.writes import upsert_entries, write_entries, update_summary_files
from nightledger.sources.site_files import read_summary_files
from tests.compare import to_tuples, assert_same_rows
from tests.rows import LOADED_AT

UNRELATED_SUMMARY = {"run_id": "kept", "operator": {"notes": ["é", None, 1.5]}}


def files(spark, *contents):
    return create_literal_df(
        spark, enumerate(contents, start=1), SCHEMAS["run_summary_files"]
    )


@pytest.fixture
def stored(spark):
    stale_entry = {"run_id": "a", "status": "old", "gone": 1}
    entries = [stale_entry, UNRELATED_SUMMARY, {"run_id": "a", "status": "twin"}]
    return files(
        spark, json.dumps(entries), json.dumps(UNRELATED_SUMMARY), '[{"run_id": "cut"'
    )


@pytest.fixture
def writes(spark):
    layers = {
        "silver": {"rows_valid": 3},
        "gold": [{"dataset": "gold_x", "row_count": 2}],
    }
    updates = [
        (1, "z", "first"),
        (1, "y", "one"),
        (1, "a", "new"),
        (1, "z", "last"),
        (3, "b", "one"),
    ]
    rows = [
        (write_id, site_id, run_id, LOADED_AT, "march.csv", layers, status, 1.25)
        for write_id, (site_id, run_id, status) in enumerate(updates)
    ]
    return create_literal_df(spark, rows + rows, SCHEMAS["run_summary_writes"])


def test_entries_are_read_only_from_fully_valid_json(spark):
    invalid = [
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "{},{}",
        "[{},]",
        "[{'a': 1}]",
        '"{}"',
        "",
        None,
    ]
    entries_df = read_entries(files(spark, "[7, {}, [{}], {}]", " {} ", *invalid))
    assert_same_rows(entries_df.select("site_id", "position"), [(1, 2), (1, 4), (2, 1)])


def test_fields_with_wrong_type_are_null(spark):
    content = """[
        {"run_id": "7", "elapsed_seconds": 2, "layers": {"silver": {"rows_valid": 3}}},
        {"run_id": 7, "elapsed_seconds": "2", "layers": {"silver": {"rows_valid": 3.5}}},
        {"run_id": null, "elapsed_seconds": NaN, "layers": {"silver": [3]}},
        {"elapsed_seconds": 1e-3, "layers": {"silver": {"rows_valid": 99999999999999999999}}}
    ]"""
    entries_df = read_entries(files(spark, content)).orderBy("position")
    actual_df = entries_df.select("run_id", "elapsed_seconds", "rows_valid")
    assert to_tuples(actual_df) == [
        ("7", 2.0, 3),
        (None,) * 3,
        (None,) * 3,
        (None, 0.001, None),
    ]


def test_upsert_replaces_in_place_or_appends_in_first_write_order(stored, writes):
    entries_df = upsert_entries(read_entries(stored), writes).orderBy(
        "site_id", "position"
    )
    assert to_tuples(
        entries_df.select("site_id", "position", "run_id", "status", "origin")
    ) == [
        (1, 1, "a", "new", "written"),
        (1, 2, "kept", None, "stored"),
        (1, 3, "a", "twin", "stored"),
        (1, 4, "z", "last", "written"),
        (1, 5, "y", "one", "written"),
        (2, 1, "kept", None, "stored"),
        (3, 1, "b", "one", "written"),
    ]


def test_duplicate_json_key_uses_last_value_regardless_of_session_config(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    content = '[{"x": 1, "x": 2}, {"run_id": "a", "run_id": "\\ud800b"}]'
    entries_df = read_entries(files(spark, content))
    assert_same_rows(entries_df.select("position", "run_id"), [(1, None), (2, "?b")])


def test_writes_one_array_per_site_and_preserves_fields_of_unchanged_entries(
    tmp_path, stored, writes
):
    assert (
        write_entries(upsert_entries(read_entries(stored), writes), str(tmp_path)) == 3
    )
    updated, migrated, reset = (
        json.loads(f.read_text()) for f in sorted(tmp_path.glob("*/*"))
    )
    silver_counters = {"rows_in": None, "rows_valid": 3, "rows_quarantined": None}
    assert updated[0] == {
        "run_id": "a",
        "timestamp": "2025-03-01T12:00:00.000000+00:00",
        "source_file": "march.csv",
        "layers": {"silver": silver_counters, "gold": {"gold_x": 2}},
        "status": "new",
        "elapsed_seconds": 1.25,
    }
    assert [updated[1]] == migrated == [UNRELATED_SUMMARY]
    assert [entry["run_id"] for entry in reset] == ["b"]


def test_large_history_is_written_as_single_array(spark, tmp_path):
    history = [{"run_id": str(n)} for n in range(110_000)]
    write_entries(read_entries(files(spark, json.dumps(history))), str(tmp_path))
    [summary_file] = tmp_path.glob("*/*")
    assert json.loads(summary_file.read_text()) == history


def test_update_preserves_file_names_and_is_idempotent(spark, tmp_path, writes):
    original_json = (
        '{"z": 1e2,  "layers": {"silver": {"rows_valid": 5.0}}, "z": "\\u00e9 é"}'
    )
    sites_dir = tmp_path / "sites é"
    for path in (
        sites_dir / "site_id=1" / "own name.json",
        sites_dir / "site_id=2" / "idle.json",
    ):
        path.parent.mkdir(parents=True)
        path.write_text(original_json)

    def update_and_read_files() -> dict[str, str]:
        assert update_summary_files(str(sites_dir), writes) == 2
        return {path.name: path.read_text() for path in sites_dir.glob("*/*")}

    contents = update_and_read_files()
    assert contents.keys() == {"own name.json", "idle.json", "run_summary.json"}
    assert contents["idle.json"] == original_json
    assert contents["own name.json"].startswith(f"[\n  {original_json},")
    assert update_and_read_files() == contents
    entries_df = read_entries(read_summary_files(spark, str(sites_dir))).filter(
        "site_id = 1"
    )
    assert to_tuples(entries_df.orderBy("position").select("rows_valid")) == [
        (None,),
        *[(3,)] * 3,
    ]
