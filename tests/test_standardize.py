"""Test column selection, type coercion and derived columns against hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from railtidy.functions.sql import literal
from railtidy.operators import features, selection, standardize
from railtidy.plans.standardization import with_rates, with_severity
from tests.support import assert_same_rows, make_single_column_df, frame, collect_rows

NBSP = "\N{NO-BREAK SPACE}"


def convert_cases(spark, cases, transform, data_type="STRING"):
    """Apply ``transform`` to the keys of ``cases`` and map each key to its last output column."""
    result = transform(
        frame(
            spark,
            f"given {data_type}, c {data_type}",
            [(value, value) for value in cases],
        )
    )
    return {row[0]: row[-1] for row in result.collect()}


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.master}",
        "\r\n%_",
        -0.1,
        1e-300,
        3,
        None,
        date.min,
    ]
    assert collect_rows(spark.range(1).selectExpr(*map(literal, values))) == [
        tuple(values)
    ]


def test_coerce_numeric_accepts_decimal_commas_and_nulls_invalid_strings(spark):
    valid = {
        " 6,5 ": 6.5,
        "1,234": 1.234,
        "7.": 7,
        ".5": 0.5,
        f"{NBSP}-2e+2\t": -200,
        "+0": 0,
    }
    invalid = [
        "1,234.5",
        "5 min",
        "1d",
        "2f",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
        "",
        ".",
        "1e",
    ]
    cases = valid | dict.fromkeys(
        [*invalid, "1\x00", "1 2", "\N{FULLWIDTH DIGIT ONE}", None]
    )
    assert (
        convert_cases(spark, cases, lambda df: standardize.coerce_numeric(df, ["c"]))
        == cases
    )


def test_coerce_numeric_nulls_only_non_finite_doubles(spark):
    df = make_single_column_df(
        spark, "c DOUBLE", [1.7e308, math.nan, math.inf, -math.inf, None, -2.5]
    )
    result = standardize.coerce_numeric(df, ["c"])
    assert [row.c for row in result.collect()] == [
        1.7e308,
        None,
        None,
        None,
        None,
        -2.5,
    ]


def test_parse_mixed_dates_uses_first_format_yielding_valid_date(spark):
    cases = {
        "2018-01": date(2018, 1, 1),
        "1/2019": date(2019, 1, 1),
        f"{NBSP}2019/3\n": date(2019, 3, 1),
        "2020-2-29": date(2020, 2, 29),
        "01/04/2025": date(2025, 1, 4),
        "28/04/2025": date(2025, 4, 28),
        "0001-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "2021-13",
        "2021-02-29",
        "31/04/2025",
        "0000-01",
        "2019",
        "19-03",
        "2019/03/01",
    ]
    cases |= dict.fromkeys([*invalid, "2019-03-01 10:00", "", None])

    def parse(df):
        return standardize.parse_mixed_dates(df, "c", on_error="null")

    assert convert_cases(spark, cases, parse) == cases


def test_parse_mixed_dates_raises_on_invalid_date_but_allows_null(spark):
    assert collect_rows(
        standardize.parse_mixed_dates(
            make_single_column_df(spark, "c STRING", [None]), "c"
        )
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable date in c: soon"):
        standardize.parse_mixed_dates(
            make_single_column_df(spark, "c STRING", ["soon"]), "c"
        ).collect()


def test_normalize_labels_trims_and_uppercases_regardless_of_locale(spark):
    cases = {f"\tlille  ville{NBSP}": "LILLE  VILLE", " ": "", None: None}
    cases["ni\N{LATIN SMALL LETTER SHARP S}"] = "NISS"
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr"))
    try:
        assert (
            convert_cases(
                spark, cases, lambda df: standardize.normalize_labels(df, ["c"])
            )
            == cases
        )
    finally:
        locale.setDefault(original_locale)


def test_selects_columns_by_name_prefix_and_type(spark):
    df = frame(
        spark, "`Pct a` DOUBLE, `Pct b` STRING, n INT, `Works comments` STRING", []
    )
    assert selection.drop_columns_matching(df, "comments$").columns == [
        "Pct a",
        "Pct b",
        "n",
    ]
    assert selection.select_columns(df, ["n", "absent", "Pct a"]).columns == [
        "n",
        "Pct a",
    ]
    assert selection.find_columns(df, prefix="Pct", numeric=True) == ["Pct a"]
    assert selection.find_columns(df, numeric=True, exclude=["Pct a"]) == ["n"]


def test_drops_only_exact_duplicates_and_null_rows(spark):
    rows = [("Lille", "5"), ("LILLE", "5"), ("Lille", "5.0"), ("", None), (None, None)]
    deduplicated_df = selection.drop_exact_duplicates(
        frame(spark, "a STRING, b STRING", rows * 2)
    )
    assert_same_rows(deduplicated_df, rows)
    assert_same_rows(selection.drop_null_rows(deduplicated_df, ["a"]), rows[:4])


def test_calendar_features(spark):
    cases = {
        date(2020, 12, 1): "winter",
        date(2020, 2, 29): "winter",
        date(2020, 3, 1): "spring",
    }
    cases |= {date(2020, 8, 1): "summer", date(2020, 11, 30): "autumn", None: None}

    def derive_season(df):
        return features.add_season(features.add_year_month(df, "c"), "month")

    assert convert_cases(spark, cases, derive_season, "DATE") == cases


def test_severity_upper_bounds_are_inclusive(spark):
    cases = {
        -1: "early",
        0: "early",
        5: "on_time",
        15: "slight",
        30: "moderate",
        30.5: "severe",
    }
    cases[None] = None
    assert (
        convert_cases(spark, cases, lambda df: with_severity(df, "c"), "DOUBLE")
        == cases
    )


def test_rates_are_neither_clamped_nor_infinite(spark):
    counts = [(200, 10, 50), (0, 0, 0), (20, 50, None), (1e-300, 1e300, 1e300)]
    rates = with_rates(
        frame(spark, "scheduled DOUBLE, cancelled DOUBLE, n_arr DOUBLE", counts)
    )
    expected = [(0.05, 0.75), (None, None), (2.5, None), (None, None)]
    assert [row[3:] for row in collect_rows(rates)] == expected
