"""Tests comparing bucketed features with the reference window implementation. All rows are synthetic."""

from tests.builders import make_match, matches
from tests.comparing import assert_same_rows
from tests.test_form_arrays import make_edge_case_matches
from tests.test_plans import explain_plan
from touchline.frames import bundles
from touchline.frames.checkpoints import stored
from touchline.operators import bucketed_features, form_arrays
from touchline.operators.features import XG_COLUMNS, full_features
from touchline.operators.head_to_head import LOOK_BACK_DAYS
from touchline.operators.hot_spots import HotSpots


def test_bucketed_features_match_window_features_with_and_without_skew(
    spark, monkeypatch
):
    days = (-30_000, 0, 0, 1, LOOK_BACK_DAYS, LOOK_BACK_DAYS + 1, LOOK_BACK_DAYS + 2)
    boundary_matches = [
        make_match(day, fthg=2**31 - 1, competition="west", season=str(day))
        for day in days
    ]
    matches_df = stored(
        matches(spark, *make_edge_case_matches(500), *boundary_matches), "odd"
    )
    (league_hash,) = spark.sql("SELECT xxhash64(0, 'north', '20-21')").first()

    def compute_features(hot_spots: HotSpots):
        return (
            full_features(matches_df, hot=hot_spots)
            .replace(float("nan"), -99.0, list(XG_COLUMNS))
            .toArrow()
        )

    monkeypatch.setattr(bundles, "_CELLS_PER_BUCKET", 3000)
    monkeypatch.setattr(bucketed_features, "hot_group_rows", lambda _: 200)
    bucketed_result = compute_features(HotSpots())
    skewed_result = compute_features(HotSpots(leagues=[league_hash]))
    monkeypatch.setattr(form_arrays, "definitions", lambda *_: None)
    window_result = compute_features(HotSpots())
    assert_same_rows(bucketed_result, window_result)
    assert_same_rows(skewed_result, window_result)


def test_full_features_plan_has_no_sort_without_skew(spark):
    assert "Sort" not in explain_plan(full_features(matches(spark, make_match())))
