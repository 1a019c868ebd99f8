"""Tests comparing array-based form features with the reference window implementation. All rows are synthetic."""

import random

import pytest

from tests.builders import make_match, matches
from tests.comparing import assert_same_rows
from tests.conftest import with_settings
from tests.test_plans import explain_plan
from touchline.frames.checkpoints import stored
from touchline.frames.hot_groups import find_hot_group_hashes
from touchline.operators import form_arrays
from touchline.operators.features import XG_COLUMNS, full_features


def make_edge_case_matches(num_matches: int) -> list[dict]:
    choice = random.Random(3).choice
    teams = ["Ash", "Birch", "Elm", "", None]
    goals = [0, 1, 2, 3, -1, None]
    xg = [0.1, 0.7, 1.3, 2.9, None, None, None, None, None, float("nan")]
    return [
        make_match(
            choice([*range(40), None]),
            choice(teams),
            choice(teams),
            choice(goals),
            choice(goals),
            ftr=choice([*"HDA?", None]),
        )
        | {
            "competition": choice(["north", "north", "south", None]),
            "season": choice(["20-21", "20-21", "21-22", None]),
        }
        | {name: choice(goals) for name in ("hy", "ay", "hr", "ar")}
        | {"home_xg": choice(xg), "away_xg": choice(xg)}
        for _ in range(num_matches)
    ]


@pytest.mark.parametrize("masked_venues", [True, False])
def test_array_features_match_window_features_across_batch_boundaries(
    spark, monkeypatch, masked_venues
):
    overflow_matches = [
        make_match(day, fthg=2**31 - 1, ftag=1 - day * 10**8, competition="west")
        for day in range(4)
    ]
    matches_df = stored(
        matches(
            spark,
            *make_edge_case_matches(600),
            *overflow_matches,
            make_match(competition="east"),
        ),
        "odd",
    )

    def compute_features():
        return (
            full_features(matches_df, (2, 5), masked_venues)
            .replace(float("nan"), -99.0, list(XG_COLUMNS))
            .toArrow()
        )

    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        array_result = compute_features()
    monkeypatch.setattr(form_arrays, "definitions", lambda *_: None)
    assert_same_rows(array_result, compute_features())


def test_wide_rows_are_not_sorted_without_skew(spark):
    plan_after_last_shuffle = explain_plan(
        full_features(matches(spark, make_match()))
    ).partition("Exchange")[0]
    assert (
        "Window" not in plan_after_last_shuffle
        and "Sort" not in plan_after_last_shuffle.partition("MapInArrow")[0]
    )


def test_group_too_large_for_memory_is_hot_regardless_of_partition_size(spark):
    skewed_df = spark.range(4_000_000).selectExpr("greatest(id, 350000) AS key")
    assert len(find_hot_group_hashes(skewed_df, [("group", ["key"])])["group"]) == 1
