"""Validation rules and bins that analysts maintain in config tables ("books") instead of code.

A book is collected, validated against the schema and compiled into expressions, so that many of
its entries share one scan of the data. There is no limit on the number of entries.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    posexplode,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from nightledger.functions.bins import Bins
from nightledger.operators.frames import create_literal_df, union_by_name
from nightledger.operators.validation import (
    RULES_PER_PASS,
    InRange,
    NotNull,
    OneOf,
    Rule,
    violates_any,
)

log = logging.getLogger(__name__)


class RuleBookEntry(NamedTuple):
    """An entry of a rule book; ``rule`` is None if the entry cannot be applied."""

    rule_id: int
    rule_set: str
    rule: Rule | None


def read_rule_book(book_df: DataFrame, schema: StructType) -> list[RuleBookEntry]:
    """Compile rules: ``not_null`` on any column, ``range`` on numerics and ``set`` on strings."""
    return [
        RuleBookEntry(entry.rule_id, entry.rule_set, _compile_rule(entry, schema))
        for entry in sorted(book_df.collect(), key=lambda entry: entry.rule_id)
    ]


def _compile_rule(entry: Row, schema: StructType) -> Rule | None:
    if entry.column_name in schema.names:
        match entry.kind, schema[entry.column_name].dataType:
            case "not_null", _:
                return NotNull(entry.column_name)
            case "range", NumericType():
                return InRange(entry.column_name, entry.min_value, entry.max_value)
            case "set", StringType():
                return OneOf(entry.column_name, tuple(entry.allowed or ()))
    log.info(
        "Rule %s is unusable: %s on %s", entry.rule_id, entry.kind, entry.column_name
    )
    return None


def get_applicable_rules(entries: Sequence[RuleBookEntry], rule_set: str) -> list[Rule]:
    """Return the rules in ``rule_set`` that can be applied."""
    return [
        entry.rule for entry in entries if entry.rule_set == rule_set and entry.rule
    ]


def dry_run_rule_book(df: DataFrame, entries: Sequence[RuleBookEntry]) -> DataFrame:
    """Count the rows that would fail each rule, and those that would fail its rule set."""
    rule_sets = defaultdict(list)
    for entry in entries:
        rule_sets[entry.rule_set] += [entry.rule] if entry.rule else []
    # A check is a tuple of rules that must all pass. Duplicate checks are evaluated once.
    check_ids: dict[tuple[Rule, ...], int] = {(): 0}
    set_check_ids = {
        name: check_ids.setdefault(_merge_rules(rule_sets[name]), len(check_ids))
        for name in rule_sets
    }
    rule_records = [
        (
            rule_id,
            rule_set,
            rule and check_ids.setdefault((rule,), len(check_ids)),
            set_check_ids[rule_set],
        )
        for rule_id, rule_set, rule in entries
    ]

    def count_failures(batch: Sequence[tuple[Rule, ...]]) -> DataFrame:
        counts_df = df.agg(
            array(*(count_if(violates_any(check)) for check in batch)).alias("all")
        )
        per_check_df = counts_df.select(posexplode("all").alias("check", "failed_rows"))
        return per_check_df.withColumn("check", col("check") + check_ids[batch[0]])

    failure_counts_df = union_by_name(
        *map(count_failures, batched(check_ids, RULES_PER_PASS))
    )
    schema = "rule_id bigint, rule_set string, own_check int, set_check int"

    def get_failure_count(check_col: str) -> Column:
        return F.max(when(col("check") == col(check_col), col("failed_rows")))

    return (
        create_literal_df(df.sparkSession, rule_records, schema)
        .withColumn("check", explode(array("own_check", "set_check")))
        .join(failure_counts_df, "check")
        .groupBy("rule_id", "rule_set", isnotnull("own_check").alias("is_usable"))
        .agg(
            get_failure_count("own_check").alias("failed_rows"),
            get_failure_count("set_check").alias("set_failed_rows"),
        )
    )


def _merge_rules(rules: Iterable[Rule]) -> tuple[Rule, ...]:
    """Merge rules into an equivalent set with at most one rule per column and rule type."""
    merged: dict[tuple, Rule] = {}
    for rule in rules:
        key = rule.column, type(rule)
        match merged.setdefault(key, rule):
            case InRange(column, low, high):
                lows = [bound for bound in (low, rule.low) if bound is not None]
                highs = [bound for bound in (high, rule.high) if bound is not None]
                merged[key] = InRange(
                    column, max(lows, default=None), min(highs, default=None)
                )
            case OneOf(column, allowed):
                merged[key] = OneOf(
                    column, tuple(value for value in allowed if value in rule.allowed)
                )
    return tuple(merged.values())


def read_bin_book(book_df: DataFrame, schema: StructType) -> dict[int, Bins]:
    """Return the valid binning schemes on numeric columns, keyed by id.

    Bins are right-closed by default.
    """
    numeric_columns = {
        field.name for field in schema if isinstance(field.dataType, NumericType)
    }
    schemes = {}
    for entry in book_df.collect():
        if entry.column_name not in numeric_columns:
            log.info(
                "Scheme %s is unusable: %s is not numeric",
                entry.scheme_id,
                entry.column_name,
            )
            continue
        try:
            schemes[entry.scheme_id] = Bins(
                entry.column_name,
                tuple(entry.edges or ()),
                tuple(entry.labels or ()),
                right_closed=entry.right_closed is not False,
            )
        except ValueError as error:
            log.info("Scheme %s is unusable: %s", entry.scheme_id, error)
    return schemes
