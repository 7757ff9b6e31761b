"""Tests for column expressions on edge cases where SQL engines and numeric types differ."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.functions.dates import extract_date_parts, days_between, seconds_between
from ordermart.functions.logic import first_matching_label, implies
from ordermart.functions.money import divide_amount
from ordermart.functions.ratios import percentage, rounded_percentage


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def timestamp_literal(text):
    return F.lit(text).cast("timestamp_ntz")


@pytest.mark.parametrize(
    ("day", "parts"),
    [
        (date(2017, 1, 1), (2017, 1, 1, 1, 52, 0)),
        (date(2018, 12, 31), (2018, 4, 12, 31, 1, 1)),
        (date(2020, 2, 29), (2020, 1, 2, 29, 9, 6)),
    ],
)
def test_date_parts_use_calendar_year_iso_week_and_sunday_as_zero(spark, day, parts):
    assert evaluate(spark, *extract_date_parts(F.lit(day)).values()) == parts


def test_days_between_ignores_time_of_day(spark):
    start = timestamp_literal("2024-01-01 23:59:00")
    end = timestamp_literal("2024-01-02 00:01:00")
    assert evaluate(spark, days_between(start, end), days_between(end, start)) == (
        1,
        -1,
    )


def test_seconds_between_ignores_dst_and_supports_full_date_range(spark):
    dst_gap = seconds_between(
        timestamp_literal("2024-03-10 02:30:00"),
        timestamp_literal("2024-03-10 03:30:00.5"),
    )
    full_range = seconds_between(
        timestamp_literal("0001-01-01"), timestamp_literal("9999-12-31")
    )
    expected = (Decimal("3600.5"), (date.max - date.min).total_seconds())
    assert evaluate(spark, dst_gap, full_range) == expected


def test_implies_passes_null_premise_and_fails_null_conclusion(spark):
    true = F.lit(True)
    false = F.lit(False)
    null = F.lit(None).cast("boolean")
    cases = [(null, false), (false, null), (true, true), (true, null), (true, false)]
    assert evaluate(spark, *(implies(*case) for case in cases)) == (
        True,
        True,
        True,
        False,
        False,
    )


def test_first_matching_label_skips_null_conditions(spark):
    labels = {"a": F.lit(None).cast("boolean"), "b": F.lit(True), "c": F.lit(True)}
    assert evaluate(spark, first_matching_label(labels), first_matching_label({})) == (
        "b",
        None,
    )


@pytest.mark.parametrize(
    ("part", "whole", "half_up", "half_even"),
    [
        (201, 20_000, 1.01, 1.0),
        (203, 20_000, 1.02, 1.02),
        (2, 3, 66.67, 66.67),
        (201 * 10**14 - 1, 20_000 * 10**14, 1.0, 1.0),
        (0, 0, None, None),
    ],
)
def test_rounded_percentage_rounds_exact_quotient(
    spark, part, whole, half_up, half_even
):
    counts = F.lit(part), F.lit(whole)
    rounded = rounded_percentage(*counts), rounded_percentage(
        *counts, ties_to_even=True
    )
    assert evaluate(spark, *rounded) == (half_up, half_even)


def test_percentage_is_null_for_zero_denominator(spark):
    assert evaluate(spark, percentage(F.lit(1), F.lit(0))) == (None,)


@pytest.mark.parametrize(
    ("total", "count", "expected"),
    [
        ("0.05", 2, "0.03"),
        ("-0.05", 2, "-0.03"),
        ("10.00", 3, "3.33"),
        ("4999999999.99", 10**12, "0.00"),
    ],
)
def test_divide_amount_rounds_once_with_ties_away_from_zero(
    spark, total, count, expected
):
    decimal_total = F.lit(total).cast("decimal(38,2)")
    assert evaluate(spark, divide_amount(decimal_total, F.lit(count))) == (
        Decimal(expected),
    )
