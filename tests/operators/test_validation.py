import math
from dataclasses import dataclass

import pytest

from nightledger.datasets.sleep import RULES
from nightledger.operators.validation import (
    QUARANTINE_FLAG,
    QUARANTINE_REASON,
    InRange,
    NotNull,
    OneOf,
    Rule,
    flag_rows,
    get_quarantined_rows,
    get_valid_rows,
)
from tests.compare import to_tuples
from tests.rows import apply_column_function, bronze


def test_each_row_lists_all_failure_reasons_in_rule_order(spark):
    cases = [
        ({}, ""),
        (
            {"age": 0, "bmi": 60.0, "heart_rate_resting_bpm": 200, "stress_score": 0.0},
            "",
        ),
        ({"occupation": None, "caffeine_mg_before_bed": 9000}, ""),
        ({"age": 121}, "age out of range"),
        ({"bmi": None}, "bmi out of range"),
        ({"sleep_quality_score": math.nan}, "sleep_quality_score out of range"),
        ({"gender": "female"}, "gender invalid value"),
        ({"season": "Autumn "}, "season invalid value"),
        ({"day_type": None}, "day_type invalid value"),
        (
            {"person_id": None, "gender": "", "age": -1},
            "age out of range; gender invalid value; person_id is null",
        ),
    ]
    flagged_df = flag_rows(bronze(spark, *(overrides for overrides, _ in cases)), RULES)
    assert to_tuples(flagged_df.select(QUARANTINE_FLAG, QUARANTINE_REASON)) == [
        (bool(reason), reason) for _, reason in cases
    ]


def test_split_preserves_all_rows_and_drops_quarantine_columns_from_valid_rows(spark):
    df = bronze(spark, {}, {"age": 200}, {})
    flagged_df = flag_rows(df, RULES)
    valid_df = get_valid_rows(flagged_df)
    quarantined_df = get_quarantined_rows(flagged_df)
    assert valid_df.columns == df.columns
    assert quarantined_df.columns == [*df.columns, QUARANTINE_FLAG, QUARANTINE_REASON]
    assert to_tuples(valid_df.select("row_seq")) == [(1,), (3,)]
    assert to_tuples(quarantined_df.select("row_seq")) == [(2,)]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (InRange("value", low=1), [False, True, True, False, False]),
        (InRange("value", high=1), [True, True, False, False, False]),
        (InRange("value", 2, 0), [False] * 5),
    ],
)
def test_in_range_handles_one_sided_and_reversed_bounds(spark, rule, expected):
    values = [0.0, 1.0, math.inf, math.nan, None]
    assert (
        apply_column_function(spark, lambda _: rule.holds, values, "double") == expected
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (OneOf("value", ("a", None)), [True, False, False]),
        (OneOf("value", ()), [False, False, False]),
        (NotNull("value"), [True, True, False]),
    ],
)
def test_null_value_fails_every_rule(spark, rule, expected):
    assert (
        apply_column_function(spark, lambda _: rule.holds, ["a", "", None], "string")
        == expected
    )


def test_all_rows_are_valid_without_rules(spark):
    flagged_df = flag_rows(bronze(spark, {"age": 200}), [])
    assert to_tuples(flagged_df.select(QUARANTINE_FLAG, QUARANTINE_REASON)) == [
        (False, "")
    ]


def test_custom_rule_requires_only_reason_and_predicate(spark):
    @dataclass(frozen=True)
    class Even(Rule):
        reason = "odd number"

        def accepts(self, value):
            return value % 2 == 0

    flagged_df = flag_rows(
        bronze(spark, {"age": 40}, {"age": 41}, {"age": None}), [Even("age")]
    )
    assert to_tuples(flagged_df.select(QUARANTINE_REASON)) == [
        ("",),
        ("odd number",),
        ("odd number",),
    ]
