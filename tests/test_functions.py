"""Test column expressions on hand-picked values."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadloom.functions import dates, display, numbers, text
from leadloom.functions.cells import FlagReading, leading_int, to_flag
from leadloom.functions.csv_fields import split_fields, unquote


@pytest.fixture
def check(spark):
    """Return an assertion helper whose ``cases`` map each input (a value or argument tuple) to its expected output."""

    def assert_cases(func, arg_types: str, cases: dict):
        schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(arg_types.split()))
        input_df = spark.createDataFrame(
            [key if isinstance(key, tuple) else (key,) for key in cases], schema
        )
        results = input_df.select(func(*map(F.col, input_df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_join_key_only_removes_spaces_and_lowercases(check):
    check(
        text.join_key,
        "string",
        {" AX Pro ": "axpro", "ÉL-1": "él-1", "a\tb\xa0c": "a\tb\xa0c", None: None},
    )


def test_name_key_collapses_whitespace(check):
    check(
        text.name_key,
        "string",
        {"\n Ann \t\vLEE ": "ann lee", " ": "", "Zoë\xa0B": "zoë\xa0b"},
    )


def test_sentence_count(check):
    check(
        text.sentence_count,
        "string",
        {"": 0, " \n": 0, "A": 1, "A. ": 1, "3.5 x.y": 1, "A?\nB! C": 3, ". . .": 3},
    )


def test_lexical_flags(check):
    false_cases = dict.fromkeys(
        [None, "", " ", "false", "FALSE", "\tNo\n", "n", "F", "0"], False
    )
    check(
        to_flag,
        "string",
        false_cases
        | dict.fromkeys(["true", "1", "x", "maybe", "n/a", "0.0", "\xa0"], True),
    )


def test_truthy_flags(check):
    cases = {None: False, "": False, " ": True, "FALSE": True, "0": True}
    check(lambda cell: to_flag(cell, FlagReading.TRUTHY), "string", cases)


def test_leading_int(check):
    valid_cases = {
        "45.9": 45,
        " 45 yrs": 45,
        "\v+7": 7,
        "1e2": 1,
        "-3": -3,
        "0" * 30 + "5": 5,
        "-2147483648": -(2**31),
    }
    check(
        leading_int,
        "string",
        valid_cases | dict.fromkeys([None, "", "-", "about 45", "2147483648", "４２"]),
    )


def test_percentages_round_half_to_even(check):
    check(
        numbers.rounded_percent,
        "long long",
        {(1, 16): 6.2, (3, 16): 18.8, (2, 3): 66.7, (1, 0): None},
    )


def test_rounding_normalizes_negative_zero(check):
    check(
        lambda value: numbers.round_to_tenth(value).cast("string"),
        "double",
        {-0.04: "0.0"},
    )


def test_parse_money(check):
    valid_cases = {
        "+0012": Decimal("12.00"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
    }
    check(
        numbers.parse_money,
        "string",
        valid_cases | dict.fromkeys(["1e3", " 1", "1\n", "1,000", "$1", "9" * 17]),
    )


def test_parse_date(check):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-1-1", "2024-01-01 ", "2024-01-01T00", "0000-01-01", "2024"]
    )
    check(dates.parse_date, "string", {"2024-02-29": date(2024, 2, 29)} | invalid_cases)


def test_seconds_between_ignores_daylight_saving_time(check):
    timestamps_across_dst = (
        datetime(2024, 3, 10, 1, 30),
        datetime(2024, 3, 10, 3, 30, 0, 1),
    )
    check(
        dates.seconds_between,
        "timestamp_ntz timestamp_ntz",
        {timestamps_across_dst: Decimal("7200.000001")},
    )


def test_labels_round_half_to_even_and_leave_zero_unsigned(check):
    check(
        display.days_label,
        "double",
        {2.5: "2 days", 3.5: "4 days", -0.4: "0 days", 1234.0: "1234 days"},
    )
    dollar_cases = {
        Decimal("1234.50"): "$1,234",
        Decimal("-1235.50"): "$-1,236",
        Decimal("-0.30"): "$0",
    }
    check(
        display.dollars_label,
        "decimal(28,2)",
        dollar_cases | {Decimal(10**25 + 1): f"${10**25 + 1:,}"},
    )
    check(
        display.average_rate_label,
        "double",
        {55.65: "Avg 55.6%", 55.75: "Avg 55.8%", 0.0: "Avg 0.0%", None: None},
    )
    check(display.count_label, "long", {60_000: "60,000", 0: "0"})


def test_split_fields_enforces_strict_csv_quoting(check):
    valid_cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",""""': ["a,b", "", '"'],
        ' a ,"b",': [" a ", "b", ""],
    }
    invalid_cases = dict.fromkeys(['"a', 'a"b', '"a"b', ' "a"', '"a""'])
    check(
        lambda line: F.transform(split_fields(line), unquote),
        "string",
        valid_cases | invalid_cases,
    )
