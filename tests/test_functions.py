"""Column-level parsers, rules and formatting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from moneyloom.functions.categories import categorize
from moneyloom.functions.formatting import money_label, percent_label, platform_slug, round_cents, sign_class
from moneyloom.functions.parsing import (
    day_first_timestamp, plain_decimal, pound_amount, statement_datetime, strip_white_space, try_day_first,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    ("02-01-2025 12:30:00.250", dt.datetime(2025, 1, 2, 12, 30, 0, 250000)),
    ("02-01-2025 12:30:00.1", dt.datetime(2025, 1, 2, 12, 30, 0, 100000)),
    ("02-01-2025 12:30:00.123456789", dt.datetime(2025, 1, 2, 12, 30, 0, 123456)),
    ("", None),
    ("   ", None),
    (None, None),
])
def test_statement_datetime(spark, text, expected):
    assert one(spark, statement_datetime, text) == expected


@pytest.mark.parametrize("text", ["31-02-2025 09:00:00.0", "02-01-2025 12:30:00", "2025-01-02 12:30:00.0", "02-01-2025 25:00:00.0"])
def test_statement_datetime_fails_on_malformed_text(spark, text):
    with pytest.raises(Exception, match="malformed|CANNOT_PARSE_TIMESTAMP"):
        one(spark, statement_datetime, text)


@pytest.mark.parametrize("text,expected", [
    ("-25.50", Decimal("-25.5")), (" 12.5 ", Decimal("12.5")), ("+5", Decimal("5")), ("100", Decimal("100")),
    ("1,234.56", None), ("N/A", None), ("", None), ("1e3", None), (".5", None), ("5.", None), ("£5", None), (None, None),
])
def test_plain_decimal(spark, text, expected):
    assert one(spark, plain_decimal, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("-£200.00", Decimal("-200")), ("£1,100.00", Decimal("1100")), ("1100", Decimal("1100")),
    ("n/a", None), ("tbc", None), ("NaN", None), ("", None), ("(£5.00)", None), ("$120.00", None), (None, None),
])
def test_pound_amount(spark, text, expected):
    assert one(spark, pound_amount, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("22/12/2023", dt.datetime(2023, 12, 22)),
    ("1/2/2024", dt.datetime(2024, 2, 1)),
    ("01/02/2023 23:44", dt.datetime(2023, 2, 1, 23, 44)),
    ("1/10/2023 8:05:09", dt.datetime(2023, 10, 1, 8, 5, 9)),
    ("31/02/2024", None), ("2021-05-04", None), ("tbc", None), ("1/2/24", None), ("01/02/2023 23:60", None),
])
def test_try_day_first(spark, text, expected):
    assert one(spark, try_day_first, text) == expected


def test_day_first_blank_is_null_and_bad_text_fails(spark):
    assert one(spark, day_first_timestamp, " ") is None
    with pytest.raises(Exception, match="unreadable"):
        one(spark, day_first_timestamp, "tbc")


@pytest.mark.parametrize("description,label", [
    ("GBP Assets service fee", "fee"),
    ("  GBP Assets service fee\t", "fee"),
    ("GBP Assets service fee refund", "other"),
    ("Received money from ACME", "transfer_in"),
    ("received money in lower case", "other"),
    ("\n Sent money to B", "transfer_out"),
    ("Card transaction refund", "card"),
    ("Wise Charges for: TRANSFER-1", "fee"),
    ("Cashback", "other"),
    (None, "other"),
])
def test_categorize(spark, description, label):
    assert one(spark, categorize, description) == label


def test_strip_white_space_covers_unicode_spaces(spark):
    assert one(spark, strip_white_space, "　\t x y \n ") == "x y"


@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (1.015, 1.01), (-0.001, 0.0), (2.675, 2.68), (-1.005, -1.0)])
def test_round_cents_matches_scaled_half_even(spark, value, expected):
    got = one(spark, round_cents, value, "double")
    assert got == expected and str(got) != "-0.0"


def test_labels_and_classes(spark):
    assert one(spark, money_label, -1234.5, "double") == "£-1,234.50"
    assert one(spark, money_label, None, "double") is None
    assert one(spark, percent_label, 12.345, "double") == "12.35%" or one(spark, percent_label, 12.345, "double") == "12.34%"
    assert one(spark, sign_class, 0.0, "double") == "non_positive"
    assert one(spark, sign_class, None, "double") == "non_positive"
    assert one(spark, platform_slug, "Standard Life ") == "standard_life_"


def test_a_trailing_line_break_is_not_part_of_a_value(spark):
    rows = [("12.5\n", "£1\r\n", "1/2/2024\n"), ("12.5", "£1", "1/2/2024")]
    got = spark.createDataFrame(rows, "a string, b string, c string").select(
        plain_decimal("a"), pound_amount("b"), try_day_first("c")).collect()
    assert list(got[0]) == [None] * 3 and None not in list(got[1])
