"""Rounding, formatting and strict parsing of numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    lit,
    nanvl,
    regexp_replace,
    rint,
    substring_index,
    when,
)

# The low-order bits of a floating-point sum depend on summation order. Treating near-midpoints as
# ties keeps a rounded mean deterministic regardless of partitioning.
MIDPOINT_TOLERANCE = 1e-9

# Spark's casts are lenient (they accept '1d', '0x1p3', 'inf'), so strings are validated first.
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_INTEGER_WITH_ZEROS = r"\A *+[+-]?[0-9]++(?:\.0*+)? *+\z"
_SHORT_DECIMAL = r"\A-?[0-9]{1,18}+(?:\.[0-9]*+)?\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ZERO = r"\A *+[+-]?[0.]++(?:[eE ]|\z)"
_OVER_19_SIGNIFICANT_DIGITS = r"\A *+[+-]?[0.]*+[1-9](?:\.?[0-9]){18}[0.]*+[1-9]"


def is_finite(value: Column) -> Column:
    """Return true if the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value.cast("double")) < math.inf


def null_if_nan(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties to even. Never returns NaN or -0.0."""
    scale = 10.0**decimals
    scaled = value * scale
    midpoint = rint(scaled - 0.5) + 0.5
    is_tie = F.abs(scaled - midpoint) <= MIDPOINT_TOLERANCE * scale
    rounded = rint(when(is_tie, midpoint).otherwise(scaled)) / scale + 0.0
    can_have_fraction = F.abs(scaled) < 2.0**52
    return when(can_have_fraction, rounded).otherwise(null_if_nan(value))


def plain_decimal(value: Column) -> Column:
    """Format a double in fixed-point notation with at least one decimal place: '4.0', '0.00001'."""
    fixed_point = format_string("%.330f", value)
    return when(value.isNotNull(), regexp_replace(fixed_point, r"(?<=[0-9])0++$", ""))


def parse_double(text: Column) -> Column:
    """Parse an ASCII decimal as a finite double, returning null if invalid.

    A sign, an exponent and surrounding spaces are allowed.
    """
    number = text.try_cast("double")
    return when(
        text.rlike(_SHORT_DECIMAL) | (text.rlike(_DECIMAL) & is_finite(number)), number
    )


def parse_digits(text: Column) -> Column:
    """Parse a digit string as a bigint, returning null if invalid or out of range.

    A sign and surrounding spaces are allowed.
    """
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_whole(text: Column) -> Column:
    """Parse an integer-valued decimal ('30', '30.0', '3e1') as a bigint.

    Returns null if invalid or out of range. The result is never converted through a double, so ids
    above 2**53 keep full precision.
    """
    exact = text.try_cast("decimal(38, 19)")
    return (
        when(
            text.rlike(_INTEGER_WITH_ZEROS),
            substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(~text.rlike(_DECIMAL), None)
        .when(text.rlike(_ZERO), 0)
        .when(text.rlike(_OVER_19_SIGNIFICANT_DIGITS), None)
        .when(~F.abs(text.try_cast("double")).between(1.0, 1e19), None)
        .when(exact % 1 == 0, exact.try_cast("bigint"))
    )
