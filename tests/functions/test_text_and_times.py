from datetime import UTC, date, datetime

from nightledger.functions.text import contains_ignore_case, strip
from nightledger.functions.times import (
    parse_iso_time,
    parse_utc_time,
    utc_day,
    utc_month,
)
from tests.rows import apply_column_function


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    texts = [
        "\t\N{NO-BREAK SPACE} a \n b\N{IDEOGRAPHIC SPACE}\r",
        " ",
        "\N{ZERO WIDTH SPACE}",
    ]
    assert apply_column_function(spark, strip, texts, "string") == [
        "a \n b",
        "",
        "\N{ZERO WIDTH SPACE}",
    ]


def test_substring_match_is_literal_and_case_insensitive(spark):
    texts = ["x ÉTÉ (.* y", "été (abc", None]
    actual = apply_column_function(
        spark, lambda text: contains_ignore_case(text, "Été (.*"), texts, "string"
    )
    assert actual == [True, False, None]


def test_day_and_month_truncation_uses_utc(spark):
    end_of_january = datetime(2025, 1, 31, 23, 59, 59, 999_999, UTC)
    timestamps = [end_of_january, datetime(1969, 12, 31, 23, tzinfo=UTC)]
    assert apply_column_function(spark, utc_day, timestamps, "timestamp") == [
        date(2025, 1, 31),
        date(1969, 12, 31),
    ]
    assert apply_column_function(spark, utc_month, timestamps, "timestamp") == [
        date(2025, 1, 1),
        date(1969, 12, 1),
    ]


def test_parse_utc_time_requires_valid_timestamp_in_exact_format(spark):
    dst_gap_time = "2025-09-28 02:30:00"
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "",
        "epoch",
    ]
    invalid += ["2025-1-01 00:00:00", "2025-01-01T00:00:00", "2025-01-01 00:00:00.5"]
    first, *rest = apply_column_function(
        spark, parse_utc_time, [dst_gap_time, *invalid], "string"
    )
    assert first == datetime(2025, 9, 28, 2, 30, tzinfo=UTC)
    assert rest == [None] * len(invalid)


def test_parse_iso_time_requires_utc_offset(spark):
    valid = [
        "2025-03-01T12:00:00Z",
        "2025-03-01T12:00:00.000001-03:30",
        "2025-01-01T10Z",
    ]
    valid += [
        "2025-01-01 10:00:07,25+0100",
        "20250101T100007-05",
        "2025-01-01T10:00+01:00",
    ]
    actual = apply_column_function(
        spark, parse_iso_time, [*valid, "2025-03-01T12:00:00", "today"], "string"
    )
    assert actual == [*map(datetime.fromisoformat, valid), None, None]
