from collections import Counter

import pytest
from pyspark.sql.functions import desc

from nightledger.datasets.sleep import RULES, SCHEMA
from nightledger.operators import books
from nightledger.operators.frames import create_literal_df, union_with_origin
from nightledger.operators.histograms import count_by_bin
from nightledger.operators.quality import (
    count_by_reason,
    count_rule_failures,
    sample_by_reason,
)
from nightledger.operators.validation import (
    QUARANTINE_REASON,
    InRange,
    NotNull,
    OneOf,
    flag_rows,
)
from nightledger.queries.tables import SCHEMAS
from tests.compare import to_tuples, assert_same_rows
from tests.rows import bronze

TOO_OLD = "age out of range"
NO_GENDER = "gender invalid value"


@pytest.fixture
def flagged(spark):
    df = bronze(spark, *[{"age": 200}] * 6, *[{}] * 3, {"gender": None})
    return flag_rows(df, RULES)


def test_reasons_are_sorted_by_descending_count(flagged):
    assert to_tuples(count_by_reason(flagged)) == [
        (TOO_OLD, 6, 0.6, 7, 10),
        ("", 3, 0.3, 7, 10),
        (NO_GENDER, 1, 0.1, 7, 10),
    ]


def test_failure_counts_include_every_rule_for_empty_input(spark):
    expected = [(rule.reason, 0, 0, 0, None) for rule in RULES]
    assert to_tuples(count_rule_failures(bronze(spark), RULES)) == expected


def test_sample_covers_each_reason_and_is_independent_of_row_order(flagged):
    sample_df = sample_by_reason(flagged, "row_seq", size=2, seed=5)
    expected = [(TOO_OLD, 6), (TOO_OLD, 6), (NO_GENDER, 1)]
    assert_same_rows(sample_df.select(QUARANTINE_REASON, "stratum_rows"), expected)
    reordered_df = flagged.orderBy(desc("row_seq")).repartition(4)
    assert_same_rows(
        sample_by_reason(reordered_df, "row_seq", size=2, seed=5), sample_df
    )


def test_every_row_in_stratum_is_sampled_across_seeds(spark):
    invalid_df = flag_rows(spark.range(4), [InRange("id", high=-1)])
    samples = {
        str(seed): sample_by_reason(invalid_df, "id", size=2, seed=seed)
        for seed in range(12)
    }
    sample_counts = Counter(row.id for row in union_with_origin(samples).collect())
    assert len(sample_counts) == 4
    assert max(sample_counts.values()) < 12


def test_only_schema_compatible_rule_book_entries_become_rules(spark):
    entries = [
        (1, "a", "age", "range", 1.0, None, None),
        (2, "a", "gender", "set", None, None, None),
        (3, "a", "gender", "range", 0.0, 1.0, None),
        (4, "a", "pulse", "not_null", None, None, None),
        (5, "b", "bmi", "not_null", None, None, None),
    ]
    rule_book = books.read_rule_book(
        create_literal_df(spark, entries, SCHEMAS["rule_book"]), SCHEMA
    )
    assert books.get_applicable_rules(rule_book, "a") == [
        InRange("age", 1.0, None),
        OneOf("gender", ()),
    ]
    assert books.get_applicable_rules(rule_book, "b") == [NotNull("bmi")]


def test_reports_are_empty_without_rules_or_bin_schemes(spark):
    df = bronze(spark, {})
    assert books.dry_run_rule_book(df, []).isEmpty()
    assert count_by_bin(df, {}).isEmpty()


def test_dry_run_handles_a_thousand_rules(spark):
    ages = [0, 150, 700, 2000]
    entries = [
        (n, f"set {n % 3}", "age", "range", n / 10, n, None) for n in range(300, 1300)
    ]
    rule_book = books.read_rule_book(
        create_literal_df(spark, entries, SCHEMAS["rule_book"]), SCHEMA
    )
    report_df = books.dry_run_rule_book(
        bronze(spark, *({"age": age} for age in ages)), rule_book
    )
    expected = [
        (n, name, True, sum(not low <= age <= high for age in ages), 3)
        for n, name, _, _, low, high, _ in entries
    ]
    assert_same_rows(report_df, expected)


def test_count_by_bin_handles_a_thousand_schemes(spark):
    entries = [(n, "age", [n, n + 1], ["only"], False) for n in range(1000)]
    schemes = books.read_bin_book(
        create_literal_df(spark, entries, SCHEMAS["bin_book"]), SCHEMA
    )
    counts = to_tuples(count_by_bin(bronze(spark, {"age": 7}, {"age": 999}), schemes))
    assert len(counts) == 2000
    assert {row for row in counts if row[1] and row[3]} == {
        (7, 1, "only", 1),
        (999, 1, "only", 1),
    }
