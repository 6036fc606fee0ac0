"""Small test tables in which nearly every row covers an edge case.

All data is synthetic, and the malformed lines and files are intentional.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from nightledger.datasets.sleep import RISK_LEVELS, SCHEMA, SLEEP
from tests.rows import VALID_ANSWERS, make_bronze_row, make_csv_text, record

NAN = math.nan
BIG_ID = 2**53 + 1

EDGE_CASE_TEXTS = (
    "",
    " ",
    "None",
    "NA",
    " Baker ",
    "baker",
    'the "best", she says',
    "two\nlines",
    "carriage\r\nreturn\r",
    'back\\slash\\"',
    "#hash",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "long " * 2000,
)

# Timestamps around UTC month boundaries; their dates can differ in the session time zone.
EDGE_CASE_TIMESTAMPS = (
    datetime(2025, 1, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    datetime(2025, 2, 1, tzinfo=UTC),
    datetime(2025, 4, 30, 13, tzinfo=UTC),
    datetime(2025, 12, 31, 22, 0, 0, 1, tzinfo=UTC),
)

# Values at, near and far outside validation limits and bin edges.
BOUNDARY_ANSWERS = {
    "age": (-1, 0, 24, 25, 55, 119, 120, 121),
    "bmi": (-0.5, 9.99, 10.0, 18.5, 25.0, 30.0, 60.0, 60.01, 100.0),
    "caffeine_mg_before_bed": (-1, 0, 1, 100, 101, 200, 500, 501),
    "stress_score": (0.0, 10.0, 10.5),
    "alcohol_units_before_bed": (0.25, 0.0005, 25_000_000.0),
    "gender": ("male", "Male ", "", "Other"),
    "season": ("Fall", "Winter"),
    "occupation": EDGE_CASE_TEXTS,
    "country": ("", "chile", "Peru"),
}

EDGE_CASE_NUMERIC_STRINGS = (
    *(
        "30.0",
        " 30 ",
        "+3e1",
        "7.",
        ".5",
        "30.5",
        "1e400",
        "9223372036854775808",
        str(BIG_ID),
    ),
    *(
        "",
        "NA",
        "-1.#IND",
        " NA",
        "abc",
        "1d",
        "0x1p3",
        "inf",
        "1,5",
        "1_0",
        "\t7",
        "--1",
    ),
)


def write_edge_case_tables(folder: Path) -> None:
    """Write every query input table as Parquet, with rows in random order."""
    rng = Random(7)
    updates = _make_answers_table(rng, 80).drop_columns(
        ["nap_duration_mins", "room_temperature_celsius"]
    )
    updates = updates.add_column(
        31, "wearable_model", [rng.choices(["Band 2", None], k=80)]
    )
    tables = {
        "survey_responses": _make_answers_table(rng, 240),
        "survey_updates": pa.concat_tables([updates, updates.slice(0, 20)]),
        "survey_csv_lines": _make_csv_lines_table(rng),
        "run_logs": _make_log_lines_table(rng),
        "run_summary_files": _make_summary_files_table(),
        "run_summary_writes": _make_summary_writes_table(rng),
        "rule_book": _make_rules_table(),
        "bin_book": _make_bin_schemes_table(),
        **_make_tpch_tables(rng),
    }
    for name, table in tables.items():
        shuffled_indices = rng.sample(range(len(table)), len(table))
        pq.write_table(table.take(shuffled_indices), folder / f"{name}.parquet")


def _make_random_answers(rng: Random) -> dict:
    """Generate a random survey response with a few boundary or missing values."""
    answers = {
        name: value + rng.randint(0, 12) * (0.25 if isinstance(value, float) else 1)
        for name, value in VALID_ANSWERS.items()
        if not isinstance(value, str) and name != "weekend_sleep_diff_hrs"
    }
    answers["person_id"] = rng.choice(
        [7, 7, None, BIG_ID, *rng.choices(range(90), k=8)]
    )
    answers["sleep_disorder_risk"] = rng.choice(RISK_LEVELS[:-1])
    for name in rng.sample(list(BOUNDARY_ANSWERS), 2):
        answers[name] = rng.choice(BOUNDARY_ANSWERS[name])
    null_column = rng.choice(SCHEMA.names)
    answers[null_column] = (
        rng.choice([None, NAN])
        if isinstance(VALID_ANSWERS[null_column], float)
        else None
    )
    return answers


def _make_answers_table(rng: Random, row_count: int) -> pa.Table:
    rows = [
        make_bronze_row(
            3 * position,
            **_make_random_answers(rng),
            _ingested_at=rng.choice(EDGE_CASE_TIMESTAMPS),
            _source_file=rng.choice(["a.csv", "A.csv", "", f"only-{position}.csv"]),
            _batch_id=rng.choice(["x", "y", "Y", f"only-{position}"]),
        )
        for position in range(row_count)
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(SLEEP.bronze_schema))


def _make_csv_lines_table(rng: Random) -> pa.Table:
    def make_csv_lines(columns: list[str]) -> list[str]:
        responses = (
            _make_random_answers(rng) | {"occupation": 'a "b", c'} for _ in range(25)
        )
        return make_csv_text(*responses, columns=columns).splitlines()

    header, valid_line, *other_lines = make_csv_lines(SCHEMA.names)
    numeric_cases = (
        {"person_id": cell, "age": cell, "bmi": cell}
        for cell in EDGE_CASE_NUMERIC_STRINGS
    )
    files = {
        "plain.csv": [header, valid_line, valid_line, *other_lines],
        "reversed + 100%.csv": make_csv_lines(SCHEMA.names[::-1]),
        "extra=column.csv": make_csv_lines(["note", *SCHEMA.names[:-2]]),
        "numbers [1].csv": make_csv_text(*numeric_cases).splitlines(),
        "_damaged.csv": [
            *(
                "",
                "   ",
                header,
                valid_line,
                "",
                header,
                f"{valid_line},",
                f'{valid_line},"x,y"',
                "5,33",
                ",",
            ),
            *(
                '6,40,Male,"cut',
                '7,40,Ma"le',
                '8,40,"Male" ,x',
                '9,"41","NA"," x "',
                "\t",
            ),
        ],
        "marked.csv": [
            '\N{BYTE ORDER MARK}"person_id",age,age, bmi,""',
            "11,20,x,22,",
            "12,21",
        ],
        "header only.csv": [header],
        "blank.csv": ["", " "],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    file_names, texts = zip(*lines)
    return pa.table(
        {
            "line_id": range(0, 2 * len(lines), 2),
            "source_file": file_names,
            "line": texts,
        }
    )


def _make_log_line(rng: Random) -> str:
    run_id = rng.choice(
        ["0000000a", "0000000b", "0000000c", "--------", "no-id", "", ""]
    )
    level = rng.choice(
        ["INFO", "DEBUG", "Warning", "WARN", "ERROR", "ERROR", "CRITICAL", ""]
    )
    layer = rng.choice(["general", "bronze", "Silver", "gold", "", "archive"])
    ts = rng.choice(
        [f"2025-03-01 12:{rng.randrange(60):02}:07"] * 6
        + ["2025-02-30 12:00:00", "2025-03-01T12:00:00", "2025-3-1 12:00:00", "soon"]
    )
    msg = rng.choice(
        [
            "Working",
            "Pipeline failed after 2.0s",
            "PIPELINE COMPLETE, though an earlier pipeline failed",
            "[Dry-Run] nothing done",
            "Call TIMED OUT (3 tries) | giving up",
            "[gold] publishing [run_id=0000000b] [run_id=ff]",
            "\N{NO-BREAK SPACE}[Bronze] loading [run_id=XYZ]\t",
            "",
        ]
    )
    return rng.choice(
        [record(msg, run_id, layer, level, ts)] * 4
        + [
            f"{ts} | {level} | {run_id} | job | main | {msg}",
            f"{ts} | {level} | job | main | {msg}",
        ]
        + [
            "Traceback:",
            "  OSError: disk: full ",
            "Killed",
            " \t",
            f"{ts} | {level} | cut",
        ]
        + ["a | | b |  | c | | d | e | f"]
    )


def _make_log_lines_table(rng: Random) -> pa.Table:
    lines = [
        (rng.choice([1, 1, 1, 2, BIG_ID]), _make_log_line(rng)) for _ in range(500)
    ]
    lines += [
        (4, "no record at all"),
        (5, record(run="")),
        (5, record("Pipeline failed", "0f")),
    ]
    site_ids, texts = zip(*lines)
    line_ids = sorted(rng.sample(range(-100, 900), len(lines)))
    return pa.table({"line_id": line_ids, "site_id": site_ids, "line": texts})


def _make_summary_files_table() -> pa.Table:
    entry = {
        "run_id": "0000000a",
        "timestamp": "2025-03-01T12:00:00.25+05:30",
        "source_file": 'caf\N{LATIN SMALL LETTER E WITH ACUTE} "1".csv',
        "layers": {
            "silver": {"rows_valid": 5},
            "gold": {"old_gold_gold_table": 3, "a.b": "3"},
        },
        "status": "success",
        "elapsed_seconds": 2,
    }
    edge_case_entries = [
        entry,
        entry
        | {
            "status": "started",
            "layers": {"silver": {"rows_valid": 5.5}, "gold": None},
        },
        entry
        | {
            "run_id": "0000000b-1111-2222",
            "timestamp": "2025-03-01 12:00",
            "note": [1],
        },
        entry | {"run_id": 7, "status": ["x"], "elapsed_seconds": "2", "layers": 3},
        entry
        | {"run_id": "0000000c", "status": None, "timestamp": "2025-13-01T00:00:00Z"},
        entry | {"run_id": ""},
        *({}, None, 5, json.dumps(entry), [entry]),
        entry
        | {"run_id": "0000000d", "elapsed_seconds": 1.5e-3, "layers": {"bronze": {}}},
    ]
    valid_json = json.dumps([entry])
    contents = [
        json.dumps(edge_case_entries, indent=2),
        f"\n {json.dumps(entry)} ",
        valid_json[:-1],
    ]
    contents += [
        f"{valid_json} and more",
        f"{valid_json},{valid_json}",
        f"{valid_json}]",
        "{},{}",
        "[]",
        "7",
        "",
        None,
    ]
    return pa.table({"site_id": range(1, len(contents) + 1), "content": contents})


def _make_summary_writes_table(rng: Random) -> pa.Table:
    def maybe_null(value):
        return rng.choice([value, value, None])

    def make_counters(*names: str) -> dict | None:
        return maybe_null({name: maybe_null(rng.randrange(4)) for name in names})

    def make_gold_entry() -> dict:
        return {"dataset": maybe_null(rng.choice("ab")), "row_count": maybe_null(3)}

    writes = [
        {
            "write_id": 5 * i - 20,
            "site_id": rng.choice([1, 1, 2, 3, 99]),
            "run_id": rng.choice(["0000000a", "0000000b", "0000000A", "", f"{i:08}-x"]),
            "started_at": rng.choice(EDGE_CASE_TIMESTAMPS),
            "source_file": rng.choice(EDGE_CASE_TEXTS),
            "layers": maybe_null(
                {
                    "bronze": make_counters("rows_in", "rows_out"),
                    "silver": make_counters(
                        "rows_in", "rows_valid", "rows_quarantined"
                    ),
                    "gold": maybe_null(
                        [maybe_null(make_gold_entry()) for _ in range(i % 4)]
                    ),
                }
            ),
            "status": rng.choice(
                ["success", "success", "failed", "dry_run", "started", "OK"]
            ),
            "elapsed_seconds": rng.choice([None, NAN, 1.5, i / 8]),
        }
        for i in range(60)
    ]
    return pa.Table.from_pylist(writes + writes[::4])


def _make_rules_table() -> pa.Table:
    rules = [
        ("lenient", "age", "range", 0.0, 125.0, None),
        ("lenient", "age", "range", 0.0, 125.0, None),
        ("lenient", "bmi", "range", NAN, None, None),
        ("lenient", "season", "set", None, None, ["Fall", None, "Autumn", "it's ${x}"]),
        ("lenient", "gender", "range", 0.0, 1.0, None),
        ("strict", "stress_score", "range", 9.0, 1.0, None),
        ("strict", "occupation", "set", None, None, None),
        ("keys", "person_id", "not_null", None, None, []),
        ("keys", "age", "range", 24.5, None, None),
        ("unusable", "Age", "not_null", None, None, None),
        ("unusable", "row_seq", "not_null", None, None, None),
        ("unusable", "age", "set", None, None, ["41"]),
        ("unusable", None, None, None, None, None),
    ]
    columns = ["rule_set", "column_name", "kind", "min_value", "max_value", "allowed"]
    return pa.table({"rule_id": range(len(rules))} | dict(zip(columns, zip(*rules))))


def _make_bin_schemes_table() -> pa.Table:
    schemes = [
        ("age", [0.0, 25.0, 120.0], ["same", "same"], False),
        ("age", [0.0, 25.0, 120.0], ["young", None], None),
        ("bmi", [-math.inf, 18.5, 1000.0, math.inf], ["low", "high", "empty"], True),
        ("bmi", [0.0, NAN, 30.0], ["a", "b"], True),
        ("bmi", [0.0, None, 30.0], ["a", "b"], True),
        ("bmi", [0.0, 0.0, 30.0], ["a", "b"], True),
        ("bmi", [0.0, 30.0], [], True),
        ("bmi", [0.0], [], True),
        ("season", [0.0, 1.0], ["a"], True),
        (None, None, None, None),
    ]
    columns = ["column_name", "edges", "labels", "right_closed"]
    return pa.table(
        {"scheme_id": range(len(schemes))} | dict(zip(columns, zip(*schemes)))
    )


def _make_tpch_tables(rng: Random) -> dict[str, pa.Table]:
    def make_random_table(**values_by_column: list) -> pa.Table:
        return pa.table(
            {
                name: rng.choices(values, k=90)
                for name, values in values_by_column.items()
            }
        )

    timestamps = [
        None,
        datetime(2024, 1, 1),
        datetime(2024, 1, 1) + timedelta(microseconds=1),
    ]
    prices = [
        None,
        NAN,
        -1.0,
        4999.99,
        5000.0,
        100_000.0,
        300_000.0,
        450_000.0,
        450_000.01,
    ]
    orders = make_random_table(
        o_custkey=[None, *range(30)],
        o_orderstatus=["F", "O", "O", "P", "f", None],
        o_totalprice=prices,
        o_orderdate=timestamps,
        o_orderpriority=["1-URGENT", None],
    )
    return {
        "orders": orders.add_column(0, "o_orderkey", [range(90)]),
        "part": make_random_table(
            p_size=[None, 0, 1, 10, 24, 25, 50, 51], p_retailprice=prices
        ),
        "lineitem": make_random_table(
            l_partkey=[None, 1],
            l_linenumber=[None, -1, 1],
            l_quantity=[None, NAN, 0.0, 10.0, 10.5, 30.0, 50.0, 51.0],
            l_extendedprice=prices,
            l_discount=[None, 0.0, 0.08, 0.1],
            l_tax=[None, 0.07],
            l_returnflag=["A", "a", "", None],
            l_linestatus=["O", None],
        ),
        "events": make_random_table(
            event_id=[1, 2],
            ts=timestamps,
            user_id=[None, *range(6)],
            event_type=["view", "View", "click", "error", None],
            value=[None, NAN, 0.125, 0.375, -2.5],
        ),
    }
