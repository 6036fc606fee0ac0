"""Row validation: declarative rules, failure reasons and the valid/quarantine split."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnan, lit, when

from nightledger.functions.columns import all_of, count_true

QUARANTINE_FLAG = "_is_quarantined"
QUARANTINE_REASON = "_quarantine_reason"
REASON_SEPARATOR = "; "

# Each rule adds to the query plan, so long rule lists are applied in multiple passes.
RULES_PER_PASS = 100


@dataclass(frozen=True)
class Rule(ABC):
    """A validation rule for a single column. Null values fail every rule."""

    column: str

    @property
    @abstractmethod
    def reason(self) -> str:
        """The quarantine reason for rows that violate this rule."""

    @abstractmethod
    def accepts(self, value: Column) -> Column:
        """Return the predicate that a non-null value must satisfy."""

    @cached_property
    def holds(self) -> Column:
        """True if a row passes the rule and false otherwise, never null."""
        value = col(self.column)
        return value.isNotNull() & self.accepts(value)

    @cached_property
    def complaint(self) -> Column:
        """The quarantine reason if a row violates the rule, and null otherwise."""
        return when(~self.holds, self.reason)


@dataclass(frozen=True)
class InRange(Rule):
    """Require a value within inclusive bounds; a bound of None means unbounded."""

    low: float | None = None
    high: float | None = None

    @property
    def reason(self) -> str:
        return f"{self.column} out of range"

    def accepts(self, value: Column) -> Column:
        # Spark sorts NaN above all numbers, so exclude it explicitly if there is no upper bound.
        upper_check = ~isnan(value) if self.high is None else value <= self.high
        return upper_check if self.low is None else upper_check & (value >= self.low)


@dataclass(frozen=True)
class OneOf(Rule):
    """Require an exact match with one of the allowed values."""

    allowed: tuple[str | None, ...]

    @property
    def reason(self) -> str:
        return f"{self.column} invalid value"

    def accepts(self, value: Column) -> Column:
        return value.isin([option for option in self.allowed if option is not None])


@dataclass(frozen=True)
class NotNull(Rule):
    """Require a non-null value."""

    @property
    def reason(self) -> str:
        return f"{self.column} is null"

    def accepts(self, value: Column) -> Column:
        return lit(True)


def violates_any(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true if a row violates at least one rule."""
    return ~all_of(rule.holds for rule in rules)


def count_violations(rules: Sequence[Rule]) -> Column:
    """Count the rules that each row violates."""
    return len(rules) - count_true(rule.holds for rule in rules)


def flag_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the quarantine flag and all failure reasons, in rule order, without dropping rows.

    The flag is independent of the reason string, so jobs that only need the flag skip computing it.
    """
    reasons = concat_ws(REASON_SEPARATOR, *(rule.complaint for rule in rules))
    return rows.withColumns(
        {QUARANTINE_FLAG: violates_any(rules), QUARANTINE_REASON: reasons}
    )


def mark_valid(rows: DataFrame) -> DataFrame:
    """Set the quarantine flag to false and the reason to an empty string on every row."""
    return rows.withColumns({QUARANTINE_FLAG: lit(False), QUARANTINE_REASON: lit("")})


def get_valid_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the quarantine columns."""
    return flagged_df.filter(~col(QUARANTINE_FLAG)).drop(
        QUARANTINE_FLAG, QUARANTINE_REASON
    )


def get_quarantined_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their quarantine reasons."""
    return flagged_df.filter(col(QUARANTINE_FLAG))


def destination() -> Column:
    """Return each row's target table, 'silver' or 'quarantine', based on its quarantine flag."""
    return (
        when(col(QUARANTINE_FLAG), "quarantine")
        .otherwise("silver")
        .alias("destination")
    )
