import math
import re
from decimal import Decimal
from random import Random

import pytest

from nightledger.functions.numbers import (
    is_finite,
    parse_digits,
    parse_double,
    parse_whole,
    plain_decimal,
    round_half_even,
)
from tests.odd_tables import EDGE_CASE_NUMERIC_STRINGS
from tests.rows import apply_column_function


def test_rounds_midpoints_and_near_midpoints_to_even(spark):
    cases = {
        0.125: 0.12,
        0.135: 0.14,
        2.675: 2.68,
        -0.125: -0.12,
        0.125 + 5e-10: 0.12,
        0.135 - 5e-10: 0.14,
        0.125 + 5e-9: 0.13,
        1e300: 1e300,
        math.inf: math.inf,
        math.nan: None,
        None: None,
    }
    assert apply_column_function(
        spark, lambda x: round_half_even(x, 2), cases, "double"
    ) == [*cases.values()]


def test_rounding_never_returns_negative_zero(spark):
    [rounded] = apply_column_function(
        spark, lambda x: round_half_even(x, 2), [-0.001], "double"
    )
    assert str(rounded) == "0.0"


def test_is_finite_excludes_infinity_and_nan(spark):
    values = [0.0, -1e308, math.inf, -math.inf, math.nan, None]
    assert apply_column_function(spark, is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_formats_doubles_with_decimal_point_and_no_exponent(spark):
    cases = {
        4.0: "4.0",
        0.25: "0.25",
        -0.1: "-0.1",
        1e7: "10000000.0",
        1e-5: "0.00001",
        None: None,
    }
    assert apply_column_function(spark, plain_decimal, cases, "double") == [
        *cases.values()
    ]


def parse_exact_decimal(text: str) -> Decimal | None:
    is_number = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    )
    return Decimal(text) if is_number and math.isfinite(float(text)) else None


def as_double(text: str) -> float | None:
    return None if parse_exact_decimal(text) is None else float(text)


def as_whole(text: str) -> int | None:
    value = parse_exact_decimal(text)
    is_int64 = (
        value is not None
        and -(2**63) <= value < 2**63
        and value == value.to_integral_value()
    )
    return int(value) if is_int64 else None


def as_digits(text: str) -> int | None:
    return None if set(text) & set(".eE") else as_whole(text)


@pytest.mark.parametrize(
    ("parse", "expected"),
    [(parse_double, as_double), (parse_whole, as_whole), (parse_digits, as_digits)],
)
def test_parsing_matches_exact_decimal_reference(spark, parse, expected):
    rng = Random(1)
    texts = [
        *EDGE_CASE_NUMERIC_STRINGS,
        *(
            str(2**63 - 1),
            f"{2**63 - 1}.0",
            str(-(2**63)),
            "9.223372036854775807e18",
            "1e19",
        ),
        *(
            "9007199254740993.0",
            "1.000000000000000000001",
            f"7.{'0' * 60}",
            f"{'0' * 60}7",
        ),
        *(
            "0e999",
            "1e-999",
            "1200e-2",
            "-0",
            "7\n",
            "\N{FULLWIDTH DIGIT SEVEN}",
            "9" * 400,
        ),
        *(
            "".join(rng.choices("0019..+-eE ", k=rng.randint(1, 7)))
            for _ in range(3000)
        ),
    ]
    actual = dict(zip(texts, apply_column_function(spark, parse, texts, "string")))
    assert actual == {text: expected(text) for text in texts}
