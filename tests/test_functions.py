"""Edge-case tests for rounding, formatting and date expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.functions.dates import to_utc_date
from orderloom.functions.quotients import percent, ratio, rounded_percent, rounded_ratio
from orderloom.functions.text import equals_ignore_case, format_money, format_percent
from orderloom.quality.cleaning import clean_priority


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def decimal_literal(text):
    return F.lit(Decimal(text))


@pytest.mark.parametrize(
    ("dividend", "count", "expected"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("1.00", 3, "0.33"),
        ("49999999.99", 10_000_000_000, "0.00"),
    ],
)
def test_rounded_ratio_rounds_once_half_away_from_zero(
    value, dividend, count, expected
):
    assert value(rounded_ratio(decimal_literal(dividend), F.lit(count))) == Decimal(
        expected
    )


@pytest.mark.parametrize("quotient", [ratio, percent, rounded_ratio, rounded_percent])
def test_division_by_zero_returns_null(value, quotient):
    assert value(quotient(F.lit(5), F.lit(0))) is None


def test_equivalent_fractions_have_equal_ratios(value):
    assert value(ratio(decimal_literal("0.1"), decimal_literal("0.3"))) == value(
        ratio(decimal_literal("0.3"), decimal_literal("0.9"))
    )


@pytest.mark.parametrize(
    ("number", "text"),
    [("1234.125", "1,234.13"), ("-1234.495", "-1,234.50"), ("-0.001", "0.00")],
)
def test_format_money(value, number, text):
    assert value(format_money(decimal_literal(number))) == text


def test_format_percent_keeps_two_decimal_places(value):
    assert value(format_percent(rounded_percent(F.lit(1), F.lit(5)))) == "20.00%"
    assert value(format_percent(rounded_percent(F.lit(0), F.lit(5)))) == "0.00%"


@pytest.mark.parametrize(
    ("text", "matches"),
    [("yES", True), ("Yes ", False), ("Yes\n", False), ("Eyes", False)],
)
def test_equals_ignore_case_requires_full_match(value, text, matches):
    assert value(equals_ignore_case(F.lit(text), "yes")) is matches


@pytest.mark.parametrize(
    ("loaded", "clean"),
    [
        (" HI\rGH \r\n", "high"),
        ("High\t", "high\t"),
        ("\r", ""),
        ("TRÈS VITE", "très vite"),
    ],
)
def test_clean_priority_is_idempotent(value, loaded, clean):
    assert (
        value(clean_priority(F.lit(loaded)))
        == value(clean_priority(clean_priority(F.lit(loaded))))
        == clean
    )


def test_to_utc_date_ignores_session_time_zone(value):
    assert value(to_utc_date(F.timestamp_micros(F.lit(-1)))) == date(1969, 12, 31)
    assert value(to_utc_date(F.timestamp_seconds(F.lit(86_399)))) == date(1970, 1, 1)
