"""Queries for each feature group and for the combined feature tables."""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from touchline.frames.checkpoints import new_scratch_path
from touchline.frames.columns import ensure_columns
from touchline.frames.profiling import profile, round_doubles
from touchline.operators import features, head_to_head, team_form, zscores
from touchline.operators.coherence import check_feature_invariants
from touchline.operators.fixtures import fixture_features
from touchline.operators.leakage import leakage_audit
from touchline.operators.timeline import FORM_MATCHES, team_features
from touchline.plans.engineer import engineer_lite_table, engineer_tables
from touchline.plans.export import export_team_season
from touchline.queries.inputs import load_table, load_matches, get_table_path
from touchline.schema import SIDES

MOVING_AVERAGE_WINDOWS = (3, 5, 10)
LEAKAGE_CUT_OFF = datetime.date(2025, 2, 1)
EXTRACTED_TEAM = "orvessa"
EXTRACTED_SEASON = "20-21"

TEAM_MATCH_KEYS = ("match_id", "is_home", "team")
TEAM_ROW_COLUMNS = (
    *(
        "match_id",
        "is_home",
        "match_date",
        "season",
        "division",
        "competition",
        "div_code",
        "ftr",
    ),
    *(
        "team",
        "opponent",
        "match_no",
        "goals_for",
        "goals_against",
        "red_cards",
        "yellow_cards",
        "xg",
    ),
    *("goal_diff", "points", "is_draw"),
)

# A representative subset of the full table, with a few columns from each feature group.
_OVERVIEW_SIDE_COLUMNS = (
    *(
        "goals_for_ma_5",
        "is_draw_ma_5",
        "yellow_cards_ma_5",
        "matches_played_5",
        "pts_last5",
        "xg_last5",
    ),
    *(
        "last_goal_diff",
        "gf_last5_homeonly",
        "pts_last5_awayonly",
        "gf_home_season_todate",
        "pts_away_season_todate",
    ),
    *(
        "ppg_season_td",
        "rest_days",
        "goals_total_match",
        "goals_total_std_5",
        "pts_last5_z",
    ),
)
FEATURE_OVERVIEW_COLUMNS = (
    *(
        "match_id",
        "season",
        "competition",
        "match_date",
        "home_team",
        "away_team",
        "ftr",
    ),
    *[f"{side}_{name}" for side in SIDES for name in _OVERVIEW_SIDE_COLUMNS],
    *(
        "h2h_home_gf_5y",
        "h2h_home_pts_5y",
        "h2h_away_ga_5y",
        "h2h_meetings_5y",
        "h2h_draw_rate_5y",
    ),
    *(
        "prob_d",
        "bookmaker_margin",
        "odds_draw_ratio_ha",
        "form_diff_gd5_abs",
        "draw_tendency_mean_5",
    ),
    *("pts_last5_diff", "rest_days_diff", "ppg_homeaway_ctx_diff_season_td"),
)


def _select_team_features(
    matches_df: DataFrame,
    feature_exprs: Mapping[str, str],
    *extra_columns: str,
    depth: int = FORM_MATCHES,
) -> DataFrame:
    return team_features(matches_df, feature_exprs, depth).selectExpr(
        *TEAM_MATCH_KEYS, *extra_columns, *feature_exprs
    )


def build_team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team per match, numbered sequentially within each team's season."""
    return team_features(
        load_matches(spark, data_dir), team_form.match_number()
    ).selectExpr(*TEAM_ROW_COLUMNS)


def compute_team_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's moving averages over its last 3, 5 and 10 matches."""
    feature_exprs = team_form.moving_averages(MOVING_AVERAGE_WINDOWS)
    return _select_team_features(
        load_matches(spark, data_dir), feature_exprs, depth=max(MOVING_AVERAGE_WINDOWS)
    )


def compute_team_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling sums over its last five matches and lag features from its previous match."""
    return _select_team_features(load_matches(spark, data_dir), team_form.recent_form())


def compute_masked_venue_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home and away form as stored in the full table, with the venue mask offset by one match."""
    return _select_team_features(
        load_matches(spark, data_dir), team_form.masked_venue_form()
    )


def compute_venue_form_last5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling sums over its last five home matches and its last five away matches."""
    return _select_team_features(load_matches(spark, data_dir), team_form.venue_form())


def compute_season_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season-to-date goals, points, matches played and points per game."""
    feature_exprs = (
        team_form.venue_totals()
        | team_form.season_record()
        | team_form.points_per_game()
    )
    return _select_team_features(load_matches(spark, data_dir), feature_exprs)


def compute_team_rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's previous match and the number of rest days since it."""
    return _select_team_features(
        load_matches(spark, data_dir),
        team_form.previous_match() | team_form.rest_days(),
    )


def compute_low_scoring_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and standard deviation of total goals in each team's last five matches."""
    return _select_team_features(
        load_matches(spark, data_dir), team_form.scoring_pace(), "goals_total_match"
    )


def compute_league_form_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of recent form using the competition's full-season statistics."""
    return zscores.compute_whole_season_zscores(load_matches(spark, data_dir)).select(
        *TEAM_MATCH_KEYS, *zscores.ZSCORE_COLUMNS
    )


def compute_prematch_form_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of recent form using the competition's season-to-date statistics."""
    return zscores.compute_season_to_date_zscores(load_matches(spark, data_dir)).select(
        *TEAM_MATCH_KEYS, *zscores.ZSCORE_COLUMNS
    )


def build_h2h_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each match with the two teams' head-to-head meetings from the previous five years."""
    return head_to_head.list_previous_meetings(load_matches(spark, data_dir))


def compute_h2h_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both teams' goals, points and draws over their head-to-head meetings from the previous five years."""
    matches_df = head_to_head.with_head_to_head(load_matches(spark, data_dir))
    return matches_df.select("match_id", *head_to_head.HEAD_TO_HEAD_FEATURES)


def compute_odds_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin-free implied probabilities and features measuring how evenly matched the teams are."""
    return features.with_odds_features(load_matches(spark, data_dir)).select(
        "match_id", *features.ODDS_FEATURES
    )


def compute_side_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the differences between the home and away teams in form, draw tendency, rest days and points per game."""
    return features.side_comparisons(load_matches(spark, data_dir))


def engineer_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature engineering job and return the overview columns of the full feature table."""
    output_dir = new_scratch_path(spark, "features")
    tables = engineer_tables(
        spark,
        get_table_path(data_dir, "match_results"),
        f"{output_dir}/full",
        f"{output_dir}/lite",
    )
    return ensure_columns(
        tables.full, dict.fromkeys(features.XG_COLUMNS, "double")
    ).selectExpr(*FEATURE_OVERVIEW_COLUMNS)


def engineer_lite_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the lite feature table."""
    return engineer_lite_table(
        spark,
        get_table_path(data_dir, "match_results"),
        new_scratch_path(spark, "lite"),
    )


def build_fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lite features for upcoming fixtures."""
    fixtures_df = fixture_features(
        load_table(spark, data_dir, "upcoming_fixtures"), load_matches(spark, data_dir)
    )
    return fixtures_df.selectExpr("match_id", *features.LITE_FEATURES)


def extract_team_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one team's season with all features and return the overview columns."""
    output_dir = new_scratch_path(spark, "extracts")
    team_season_df = export_team_season(
        load_matches(spark, data_dir), EXTRACTED_TEAM, EXTRACTED_SEASON, output_dir
    )
    return team_season_df.selectExpr("match_no", *FEATURE_OVERVIEW_COLUMNS)


def audit_feature_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect data leakage by checking which features of earlier matches change when later results are altered."""
    return leakage_audit(load_matches(spark, data_dir), LEAKAGE_CUT_OFF)


def check_feature_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches in the full feature table that violate each cross-feature invariant."""
    return check_feature_invariants(
        features.full_features(load_matches(spark, data_dir), keep=["match_id"])
    )


def profile_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of every column in the full feature table, before imputation."""
    return profile(round_doubles(features.full_features(load_matches(spark, data_dir))))
