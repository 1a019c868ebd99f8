"""Tests for column expressions, using input-to-output mappings."""

import csv
import random
from datetime import date

from pyspark.sql.functions import lit

from touchline.frames.columns import create_local_df
from touchline.functions.dates import (
    football_year,
    parse_date,
    season_from_file_name,
    season_start_year,
    week_start,
)
from touchline.functions.ratios import percent
from touchline.functions.results import parse_result
from touchline.functions.text import (
    WHITE_SPACE,
    is_blank,
    parse_count,
    parse_number,
    trim_whitespace,
)


def evaluate(spark, column_fn, values, data_type="string") -> dict:
    df = create_local_df(spark, [(value,) for value in values], f"cell {data_type}")
    # The shuffle prevents constant folding, so the test exercises Spark's generated code.
    return dict(
        map(tuple, df.repartition(2).select("cell", column_fn("cell")).collect())
    )


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert evaluate(spark, column_fn, expected, data_type) == expected


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "2.5": 2.5,
        "\t0 ": 0.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "1e2": 100.0,
        " 3": 3.0,
        "1e308": 1e308,
    }
    invalid = [
        None,
        "",
        " ",
        "-",
        ".",
        "NaN",
        "Infinity",
        "1,85",
        "7/2",
        "1d",
        "0x1p3",
        "1e999",
        "1 2",
        "٣",
    ]
    assert_maps(spark, parse_number, valid | dict.fromkeys(invalid))


def test_parse_count_accepts_only_integers_in_range(spark):
    valid = {
        "2": 2,
        " 2.0\t": 2,
        "-3.": -3,
        ".0": 0,
        "1.5e1": 15,
        "007": 7,
        "2147483647": 2**31 - 1,
    }
    assert_maps(
        spark,
        parse_count,
        valid | dict.fromkeys([None, "2.5", "2.01", "x", "2147483648", "1e30"]),
    )


def test_parse_count_preserves_bigint_precision(spark):
    assert_maps(
        spark, lambda col: parse_count(col, "bigint"), {"9007199254740993": 2**53 + 1}
    )


def test_all_whitespace_characters_are_trimmed_and_treated_as_blank(spark):
    assert_maps(
        spark, trim_whitespace, {f"{space}a b{space}": "a b" for space in WHITE_SPACE}
    )
    assert_maps(
        spark,
        is_blank,
        dict.fromkeys([None, "", WHITE_SPACE], True) | {" x": False, "​": False},
    )


def test_parse_result_accepts_case_insensitive_result_codes(spark):
    assert_maps(
        spark,
        parse_result,
        {"H": "H", " d\t": "D", "a": "A"} | dict.fromkeys([None, "", "X", "HD"]),
    )


def test_parse_date_is_day_first_with_pivot_year_69(spark):
    valid = {
        "14/08/93": date(1993, 8, 14),
        " 1/2/2021 ": date(2021, 2, 1),
        "01/01/68": date(2068, 1, 1),
        "01/01/69": date(1969, 1, 1),
        "2020-02-29": date(2020, 2, 29),
    }
    invalid = [
        None,
        "TBC",
        "31/02/93",
        "12/31/99",
        "1/1/199",
        "2021-2-1",
        "2021-02-01 15:00",
        "2021",
    ]
    assert_maps(spark, parse_date, valid | dict.fromkeys(invalid))


def test_extracts_season_from_file_name(spark):
    valid = {
        "SP1_95_96.csv": "95-96",
        "E0_0001.csv": "00-01",
        "E0_2019.csv": "20-19",
        "E0_01_02_old_copy.csv": "01-02",
    }
    invalid = [
        "E0_2019_2020.csv",
        "E0.csv",
        "E_0_0001.csv",
        "E0_0001_copy.csv",
        "E0_01_023.csv",
    ]
    assert_maps(spark, season_from_file_name, valid | dict.fromkeys(invalid))


def test_season_years_pivot_at_90(spark):
    expected = {
        "93-94": 1993,
        "90-91": 1990,
        "89-90": 2089,
        "07 of 2020/2021": 2020,
        "123": None,
        "x": None,
    }
    assert_maps(spark, season_start_year, expected)


def test_weeks_start_on_monday_and_football_years_in_july(spark):
    sunday = date(2021, 7, 4)
    monday = date(2021, 7, 5)
    assert_maps(spark, week_start, {sunday: date(2021, 6, 28), monday: monday}, "date")
    assert_maps(
        spark,
        football_year,
        {date(2021, 6, 30): 2020, date(2021, 7, 1): 2021, None: None},
        "date",
    )


def test_percentages_round_half_to_even(spark):
    assert_maps(
        spark,
        lambda total: percent(lit(1), total),
        {800: 0.12, 3: 33.33, 4000: 0.02, 0: None},
        "int",
    )
