"""Tests for column expressions on edge-case strings. All malformed inputs are synthetic."""

import csv
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.builders import create_df
from tidecast.functions import cells, dates, numbers, reporting, text


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key in ``cases`` to its value."""

    def assert_cases(expression, cases, data_type="string"):
        input_df = create_df(spark, f"x {data_type}", [(value,) for value in cases])
        results = input_df.select(expression("x")).toArrow()[0].to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_any_date_supports_extended_formats(check):
    cases = {
        "2021/4/3": datetime(2021, 4, 3),
        "3/4/21 9:05": datetime(2021, 4, 3, 9, 5),
        "2021-03-14T02:30:00.25Z": datetime(2021, 3, 14, 2, 30, 0, 250_000),
        "2021-01-01 00:00:00+05:30": datetime(2020, 12, 31, 18, 30),
        "2021-01-01 00:00:00 -0330": datetime(2021, 1, 1, 3, 30),
        "2021/2/30": None,
        "2021-01-01 25:00": None,
        "2021": None,
    }
    check(dates.parse_any_date, cases)


def test_strict_number_requires_full_match(check):
    valid = {"5": 5, "5.": 5, ".5": 0.5, " -1e3 ": -1000}
    invalid = dict.fromkeys(
        ["12 kg", "1,250", "NaN", "inf", "1e999", "5d", "0x1p3", "5\n", "", None]
    )
    check(numbers.strict_number, valid | invalid)


def test_leading_number_ignores_trailing_text(check):
    cases = {
        "12 kg": 12,
        "12est": 12,
        "1,250.5": 1,
        "2e3x": 2000,
        "$3": None,
        "-": None,
    }
    check(numbers.leading_number, cases)


def test_edited_number_strips_thousands_separators_and_percent_signs(check):
    check(numbers.edited_number, {"1,250.5%": 1250.5, "-3%": -3, "-": None})


def test_integer_parsers_return_null_on_overflow_or_invalid_input(check):
    check(
        numbers.leading_integer,
        {"2021-01-01": 2021, "+07x": 7, "2147483648": None, "x1": None},
    )
    boundary_cases = {str(-(2**63)): -(2**63), str(2**63): None}
    check(numbers.strict_integer, {"007": 7, "1.0": None} | boundary_cases)


def test_parse_date_accepts_iso_and_day_first_formats_without_rollover(check):
    valid = {
        "3/4/21": datetime(2021, 4, 3),
        "31.12 1999": datetime(1999, 12, 31),
        "1-1-99": datetime(2099, 1, 1),
        "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
    }
    invalid = dict.fromkeys(
        ["31/02/2021", "2021", "2021-01-01 10:00:60", "2021-1-1", "1/13/21"]
    )
    check(dates.parse_date, valid | invalid)


def test_parse_date_supports_month_first_format(check):
    check(
        lambda x: dates.parse_date(x, day_first=False), {"3/4/21": datetime(2021, 3, 4)}
    )


def test_split_cells_matches_csv_module_for_all_short_lines(check):
    def parse_with_stdlib(line):
        records = list(csv.reader([line + "\n", "end"]))
        return [cell.strip(" ") for cell in records[0]] if len(records) == 2 else None

    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a", ', repeat=length)
    ]
    check(cells.split_cells, {line: parse_with_stdlib(line) for line in lines})


def test_split_cells_handles_very_long_quoted_line(check):
    line = '"' + 'a"",' * 50_000 + '"' + ",b" * 20_000
    check(cells.split_cells, {line: ['a",' * 50_000, *"b" * 20_000]})


def test_to_quoted_csv_line_leaves_empty_cells_unquoted(check):
    check(
        lambda x: cells.to_quoted_csv_line(cells.split_cells(x)),
        {'a,,"b""c",': '"a",,"b""c",'},
    )


def test_terms_extracts_alphanumeric_tokens_of_at_least_two_characters(check):
    check(text.terms, {"A Café_x2, НИВУ-7": ["café", "x2", "ниву"], "- ? -": []})


def test_secondary_symbol_adds_suffix_only_to_uppercase_alphanumeric_tickers(check):
    check(
        text.secondary_symbol,
        {"AB1": "ab1.us", "AB.X": "AB.X", "ab": "ab", "AB\n": "AB\n"},
    )


def test_folder_names_are_sanitized_and_unique(spark):
    keys = ["plain-1.x", "a/b", "a b", "a_b", "é", "", "x" * 300, "y" + "x" * 300]
    df = create_df(spark, "x string", [(key,) for key in keys])
    names = df.select(text.safe_folder_name("x")).toArrow()[0].to_pylist()
    assert names[0] == keys[0] and len(set(names)) == len(keys)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 100 for name in names
    )


def test_formatters_round_half_away_from_zero_and_normalize_negative_zero(check):
    diffs = {
        -1234.5: "-1,234.5",
        1000.0: "1,000",
        0.125: "0.13",
        20.0: "20",
        -0.001: "0",
    }
    check(reporting.format_diff, diffs | {None: "-"}, "double")
    percentages = {
        16.666: "16.67%",
        -1234.5: "-1234.50%",
        -0.125: "-0.13%",
        -0.001: "0.00%",
    }
    check(reporting.format_pct, percentages | {None: "-"}, "double")


@pytest.mark.parametrize("level", [100.0, -100.0])
def test_trend_label_uses_two_percent_threshold_regardless_of_sign(check, level):
    cases = {
        level + 3: "increase",
        level + 1: "similar",
        level - 3: "decrease",
        None: None,
    }
    check(lambda x: reporting.trend_label(lit(level), x), cases, "double")
