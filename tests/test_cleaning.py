"""Tests for cleaning rule thresholds and precedence."""

import logging

from tests.builders import column, matches, sorted_tuples, make_unified_df
from tests.comparing import connect_duckdb
from touchline.operators.bookmakers import ODDS_SOURCES, merge_odds
from touchline.queries import cleaning, cleaning_sql
from touchline.schema import ODDS


def test_merge_odds_uses_first_numeric_value_per_outcome(spark):
    merged_df = merge_odds(
        make_unified_df(spark, {"bwh": "x", "whh": "2.5", "iwh": "9", "b365d": "0"}),
        sources=True,
    )
    assert sorted_tuples(merged_df, *ODDS, *ODDS_SOURCES) == [
        (2.5, 0.0, None, "whh", "b365d", None)
    ]


def test_sample_recent_league_returns_ten_eligible_matches(spark, medium_data):
    eligible_rows = set(
        connect_duckdb(medium_data).sql(cleaning_sql.RECENT_LEAGUE).fetchall()
    )
    sample = set(sorted_tuples(cleaning.sample_recent_league(spark, medium_data)))
    assert len(sample) == 10 and sample <= eligible_rows


def test_estimated_distinct_counts_are_within_five_percent(spark, medium_data):
    unpivot_sql = "unified_matches UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (season))::VARCHAR))"
    exact_counts = connect_duckdb(medium_data).sql(
        f"SELECT season, name, count(cell), count(DISTINCT cell) FROM {unpivot_sql} GROUP BY ALL"
    )
    expected = {
        (season, name): counts for season, name, *counts in exact_counts.fetchall()
    }
    estimates = cleaning.profile_columns_approx(spark, medium_data).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        non_null, distinct = expected[row.season, row.column_name]
        assert (
            row.non_null == non_null
            and min(1, non_null) <= row.distinct_estimate <= non_null
        )
        assert abs(row.distinct_estimate - distinct) <= max(2, 0.05 * distinct)
