"""Tests for bucketing by team when a season is too large for one task. All test data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import make_match, matches
from tests.comparing import assert_same_rows
from tests.conftest import with_settings
from tests.test_form_arrays import make_edge_case_matches
from tests.test_plans import explain_plan
from touchline.frames import bundles
from touchline.frames.checkpoints import stored
from touchline.frames.hot_groups import group_hash
from touchline.operators import features, form_arrays
from touchline.operators.hot_spots import HotSpots
from touchline.schema import LEAGUE_SEASON
from touchline.session import HOT_GROUP_ROWS_KEY


@pytest.fixture(autouse=True)
def small_buckets(spark, monkeypatch):
    monkeypatch.setattr(features, "_FEW_MATCHES", 100, raising=False)
    monkeypatch.setattr(form_arrays, "_MATCHES_AT_ONCE", 70, raising=False)
    monkeypatch.setattr(bundles, "_CELLS_PER_BUCKET", 20_000)
    with with_settings(spark, {HOT_GROUP_ROWS_KEY: "100"}):
        yield


def make_league_hot_spots(df: DataFrame, condition: str) -> HotSpots:
    hashes = (
        df.filter(condition).selectExpr(group_hash(LEAGUE_SEASON)).distinct().collect()
    )
    return HotSpots(leagues=[value for (value,) in hashes])


def test_computes_full_features_and_zscores_for_hot_seasons_without_window_or_sort(
    spark,
):
    zero_variance_matches = [
        make_match(day, f"Host {day % 9}", f"Guest {day % 9}", 0, 0, season="19-20")
        for day in range(18)
    ]
    matches_df = stored(
        matches(
            spark,
            *make_edge_case_matches(600),
            *zero_variance_matches,
            make_match(competition="east"),
        ),
        "odd",
    )

    def build_features(hot_spots: HotSpots) -> DataFrame:
        return features.full_features(matches_df, (2, 5), hot=hot_spots).replace(
            float("nan"), -99.0, list(features.XG_COLUMNS)
        )

    bucketed_df = build_features(
        make_league_hot_spots(matches_df, "NOT season <=> '21-22'")
    )
    expected_df = build_features(HotSpots())
    assert (
        not re.search("Window|Sort", explain_plan(bucketed_df))
        and bucketed_df.dtypes == expected_df.dtypes
    )
    assert_same_rows(bucketed_df.toArrow(), expected_df.toArrow())
