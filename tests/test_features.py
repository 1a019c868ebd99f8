"""Tests for match features, using small hand-computed examples and invariants that hold for any input."""

import pytest
from pyspark.sql.functions import expr, lit

from tests.awkward import generate_edge_case_rows
from tests.builders import column, make_match, matches, table, sorted_tuples
from tests.comparing import assert_same_rows, connect_duckdb
from touchline.frames.checkpoints import stored
from touchline.operators import team_form
from touchline.operators.coherence import check_feature_invariants
from touchline.operators.features import (
    ODDS_FEATURES,
    full_features,
    with_odds_features,
)
from touchline.operators.head_to_head import (
    HEAD_TO_HEAD_FEATURES,
    list_previous_meetings,
    with_head_to_head,
)
from touchline.operators.hot_spots import HotSpots
from touchline.operators.timeline import team_features
from touchline.operators.zscores import (
    ZSCORE_COLUMNS,
    compute_season_to_date_zscores,
    compute_whole_season_zscores,
)
from touchline.queries.features import check_feature_consistency
from touchline.queries.features_sql import FULL_FEATURES
from touchline.schema import MATCH_COLUMNS, MATCH_TYPES, ODDS

# One team's season as (day, is_home, goals_for, goals_against) tuples.
SEASON = [
    (0, 1, 2, 1),
    (7, 0, 0, 0),
    (14, 1, 1, 3),
    (18, 0, 4, 1),
    (22, 1, 1, 1),
    (36, 0, 0, 2),
    (43, 1, 3, 0),
]
EXPECTED = {
    "gf_last5": [None, 2, 2, 3, 7, 8, 6],
    "pts_last5": [None, 3, 4, 4, 7, 8, 5],
    "goals_for_ma_5": [None, 2.0, 1.0, 1.0, 1.75, 1.6, 1.2],
    "matches_played_5": [0, 1, 2, 3, 4, 5, 5],
    "pts_season_td": [None, 3, 4, 4, 7, 8, 8],
    "pts_away_season_td": [None, 0, 1, 1, 4, 4, 4],
    "ppg_away_season_td": [None, None, 1.0, 1.0, 2.0, 2.0, 4 / 3],
    "rest_days": [None, 7, 7, 4, 4, 14, 7],
    "goals_total_median_5": [None, 3.0, 1.5, 3.0, 3.5, 3.0, 2.0],
    "goals_total_std_5": [None, None, 2.1213, 2.0817, 2.1602, 1.9235, 1.9494],
    "gf_last5_homeonly": [None, 2, 2, 3, 3, 4, 4],
}


@pytest.fixture(scope="module")
def season(spark):
    rows = [
        (
            make_match(day, "Ash", f"FC {day}", goals_for, goals_against)
            if is_home
            else make_match(day, f"FC {day}", "Ash", goals_against, goals_for)
        )
        for day, is_home, goals_for, goals_against in SEASON
    ]
    return matches(spark, *rows)


@pytest.fixture(scope="module")
def awkward(spark):
    return table(spark, MATCH_TYPES, generate_edge_case_rows(seed=3)["match_results"])


def test_team_features_match_hand_computed_values(season, either_way):
    rows = (
        team_features(season, team_form.get_features_by_name(*EXPECTED))
        .filter("team = 'Ash'")
        .orderBy("match_id")
        .collect()
    )
    for name, values in EXPECTED.items():
        assert [row[name] for row in rows] == pytest.approx(values, abs=1e-4), name


def test_masked_home_form_sums_away_goals_when_venues_alternate(season):
    form_df = team_features(season, team_form.masked_venue_form()).filter(
        "team = 'Ash'"
    )
    assert column(form_df, "gf_last5_homeonly") == [None, 0, 0, 0, 4, 4, 4]


def test_home_form_carries_forward_across_many_away_matches(spark, either_way):
    matches_df = matches(
        spark,
        make_match(0, fthg=4),
        *[make_match(day, f"Rival {day}", "Ash") for day in range(1, 60)],
    )
    form_df = team_features(matches_df, team_form.venue_form()).filter("team = 'Ash'")
    assert column(form_df, "gf_last5_homeonly") == [None, *[4] * 59]


def test_points_use_result_column_and_null_goals_count_toward_window_size(spark):
    matches_df = matches(
        spark,
        make_match(0, fthg=5, ftr="A"),
        *[make_match(day, fthg=None) for day in range(1, 7)],
    )
    form_df = team_features(
        matches_df,
        team_form.get_features_by_name("gf_last5", "pts_last5", "gf_home_season_td"),
    ).filter("is_home")
    assert sorted_tuples(
        form_df.filter("match_id IN (1, 6)"),
        "pts_last5",
        "gf_last5",
        "gf_home_season_td",
    ) == [
        (0, 5, 5),
        (5, None, 5),
    ]


def test_null_partition_key_yields_null_features_even_within_one_match(spark):
    matches_df = matches(
        spark,
        make_match(0, "Ash", "Ash", season=None),
        make_match(1, None, None),
        make_match(2, None, None),
    )
    features = (
        team_form.recent_form()
        | team_form.season_record()
        | team_form.masked_venue_form()
    )
    assert set(sorted_tuples(team_features(matches_df, features), *features)) == {
        (None,) * len(features)
    }


def test_moving_averages_rejects_zero_window_size():
    with pytest.raises(ValueError):
        team_form.moving_averages([0])


def test_head_to_head_lookback_covers_1_to_1826_days(spark, either_way):
    matches_df = matches(
        spark,
        make_match(0),
        *[
            make_match(-days_before)
            for days_before in (0, 1, 1826, 1827)
            for _ in range(2)
        ],
    )
    assert column(with_head_to_head(matches_df), "h2h_meetings_5y")[0] == 4
    assert sorted(
        column(list_previous_meetings(matches_df).filter("match_id = 0"), "days_before")
    ) == [1, 1, 1826, 1826]


def test_head_to_head_tracks_teams_regardless_of_venue(spark):
    features_df = with_head_to_head(
        matches(
            spark,
            make_match(0, "Birch", "Ash", 3, 1, season="19-20"),
            make_match(9, "Ash", "Birch"),
        )
    )
    assert sorted_tuples(features_df, *HEAD_TO_HEAD_FEATURES) == [
        (1, 3, 0, 3, 1, 3, 1, 0, 0.0),
        (None,) * 9,
    ]


def test_head_to_head_ignores_null_dates_and_null_or_mismatched_keys(spark):
    earlier = [
        make_match(0, competition="south"),
        make_match(None),
        make_match(None),
        make_match(0, "a|b", "c"),
        make_match(0, "Ash", None),
    ]
    later = [
        make_match(5),
        make_match(5, "a", "b|c"),
        make_match(5, "Ash", "Ash"),
        make_match(5, "Ash", None),
    ]
    assert set(
        column(with_head_to_head(matches(spark, *earlier, *later)), "h2h_meetings_5y")
    ) == {None}


def test_implied_probabilities_require_all_odds_positive(spark):
    odds_cases = [(2.10, 3.5, 3.5), (2.0, None, 3.0), (0.0, 3.0, 3.0), (2.0, 3.0, -1.0)]
    features_df = with_odds_features(
        matches(spark, *[make_match(**dict(zip(ODDS, odds))) for odds in odds_cases])
    )
    valid_row, *invalid_rows = (
        features_df.orderBy("match_id").select(*ODDS_FEATURES).collect()
    )
    assert valid_row[:4] == pytest.approx(
        [0.454545, 0.272727, 0.272727, 0.047619], abs=1e-6
    )
    assert set(invalid_rows) == {(None,) * 8}


def test_zscores_are_zero_when_variance_is_zero(spark, either_way):
    zero_variance_df = matches(
        spark, *[make_match(0, f"H{n // 2}", f"A{n // 2}", 1, 1) for n in range(10)]
    )
    zscores_df = compute_whole_season_zscores(zero_variance_df)
    assert set(sorted_tuples(zscores_df, *ZSCORE_COLUMNS)) == {(0.0,) * 4}


def test_edge_case_matches_cover_every_hot_key_type_when_groups_are_split(awkward, hot):
    hot_spots = HotSpots.of(awkward)
    assert hot_spots.leagues and hot_spots.timelines and hot_spots.pairs
    assert 0 < awkward.filter(hot_spots.in_hot_league()).count() < awkward.count()


def test_full_features_match_sql_reference(awkward, either_way):
    connection = connect_duckdb("", tables=())
    connection.register("match_results", awkward.toArrow())
    features_df = full_features(awkward.repartition(5))
    assert len(features_df.columns) == 135 and features_df.columns[:23] == list(
        MATCH_COLUMNS
    )
    assert_same_rows(
        features_df,
        connection.sql(FULL_FEATURES).to_arrow_table().select(features_df.columns),
    )


def test_custom_windows_add_columns_and_extra_columns_pass_through(season):
    features_df = full_features(
        season.withColumn("Crowd.Size", lit(9)).withColumn("points", lit("x")),
        windows=(2, 6),
    )
    assert "draw_tendency_mean_5" not in features_df.columns
    last_match_df = features_df.filter("match_id = 6")
    assert sorted_tuples(
        last_match_df,
        "home_goals_for_ma_2",
        "home_matches_played_6",
        "`Crowd.Size`",
        "points",
    ) == [(0.5, 6, 9, "x")]


def test_recomputing_features_overwrites_existing_columns(season):
    features_df = stored(full_features(season), "features")
    assert_same_rows(
        full_features(features_df.withColumn("home_pts_last5", lit(99))), features_df
    )


@pytest.mark.parametrize("masked", [True, False])
def test_invariant_check_flags_only_corrupted_matches(season, masked):
    valid_df = full_features(season, masked_venues=masked)
    column_name = "home_pts_away_season_todate"
    corrupted_df = valid_df.withColumn(
        column_name, expr(f"{column_name} + int(match_id > 3)")
    )
    assert sorted_tuples(
        check_feature_invariants(corrupted_df, masked).filter("broken > 0")
    ) == [("home_venue_points_add_up", 3, 2, 4)]


def test_sample_matches_satisfy_all_invariants(spark, small_data):
    assert (
        check_feature_consistency(spark, small_data)
        .filter("broken > 0 OR checked = 0")
        .isEmpty()
    )
