"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from nightledger.datasets.sleep import RISK_PROFILE, SCHEMA
from nightledger.queries.catalog import QUERIES
from nightledger.queries.tables import read_csv_lines, read_valid_responses
from nightledger.sources.csv_lines import CsvLines

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(capsys, settings):
    """Return a function that captures a query plan, with auto-broadcast joins and AQE disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def get_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def get_shuffle_partitionings(plan: str) -> list[str]:
    """Return the partitioning of each shuffle, without expression IDs or partition counts."""
    matches = re.findall(r"\bExchange (\w+(?:\(.*?, \d+\))?)", plan)
    return [re.sub(r"#\d+L?|, \d+", "", partitioning) for partitioning in matches]


def get_max_method_size(code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


@pytest.mark.parametrize(
    "name",
    [
        "validate_responses",
        "enrich_responses",
        "union_form_versions",
        "log_parse",
        "flagged_sample",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, odd_dir, explain, name
):
    plan = explain(QUERIES[name](spark, odd_dir))
    assert get_shuffle_partitionings(plan) == []
    assert "Python" not in plan


def test_csv_lines_are_split_once_without_shuffle(spark, odd_dir, explain):
    parsed_df = CsvLines(read_csv_lines(spark, odd_dir), SCHEMA).rows()
    plan = explain(parsed_df)
    assert get_shuffle_partitionings(plan) == []
    assert plan.count("split(line") == 1
    assert get_max_method_size(explain(parsed_df, "codegen")) <= JIT_METHOD_SIZE_LIMIT


def test_deduplication_drops_rows_before_its_only_shuffle(spark, odd_dir, explain):
    plan = explain(QUERIES["dedup_keep_last"](spark, odd_dir))
    assert get_shuffle_partitionings(plan) == ["hashpartitioning(person_id)"]
    assert re.search("WindowGroupLimit .* Partial", plan.partition("Exchange")[2])


def test_gold_table_scans_bronze_once_with_column_pruning(spark, odd_dir, explain):
    plan = explain(RISK_PROFILE.build(read_valid_responses(spark, odd_dir)))
    assert plan.count("FileScan") == 1
    assert "occupation" not in plan
    assert "out of range" not in plan


def test_key_filter_is_pushed_down_through_deduplication(spark, odd_dir, explain):
    plan = explain(read_valid_responses(spark, odd_dir).filter(col("person_id") == 7))
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(person_id,7\)", plan)


def test_only_block_summaries_are_shuffled_by_site(spark, odd_dir, explain):
    plan = explain(QUERIES["log_run_attribution"](spark, odd_dir))
    by_block = "hashpartitioning(site_id, _block)"
    by_site = "hashpartitioning(site_id)"
    assert get_shuffle_partitionings(plan) == [by_block, by_site, by_block]


def test_reading_silver_does_not_scan_quarantine(spark, odd_dir, explain):
    plan = explain(QUERIES["silver_build"](spark, odd_dir))
    assert (plan.count("FileScan"), get_shuffle_partitionings(plan)) == (1, [])


@pytest.mark.parametrize(
    "name",
    [
        "log_parse",
        "bin_book_histograms",
        "rule_book_trial",
        "rule_failure_counts",
        "silver_change_report",
        "superseded_row_audit",
        "risk_level_classifier",
        "unusual_response_scores",
    ],
)
def test_wide_query_codegen_stays_within_jit_limit(spark, sample_dir, explain, name):
    code = explain(QUERIES[name](spark, sample_dir), "codegen")
    assert get_max_method_size(code) <= JIT_METHOD_SIZE_LIMIT
