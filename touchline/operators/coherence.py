"""Cross-column consistency checks for feature tables from any source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from touchline.schema import SIDES

TOLERANCE = 1e-9


def _approx_equal(left: str, right: str) -> str:
    return f"abs(({left}) - ({right})) <= {TOLERANCE} * (1 + abs({right}))"


# Invariants checked for each side; {0} is the side's column prefix.
_TEAM_INVARIANTS = {
    "form_sum_is_mean_times_matches": _approx_equal(
        "{0}_pts_last5", "{0}_points_ma_5 * {0}_matches_played_5"
    ),
    "form_window_fills_with_the_season": "{0}_matches_played_5 = least({0}_matches_played_overall_season_td, 5)",
    "form_lies_within_the_season": "{0}_pts_last5 <= {0}_pts_season_td",
    "venue_points_add_up": "{0}_pts_home_season_todate + {0}_pts_away_season_todate = {0}_pts_season_td",
    "venue_matches_add_up": (
        "{0}_matches_played_home_season_td + {0}_matches_played_away_season_td = {0}_matches_played_overall_season_td"
    ),
    "points_per_game_fit": _approx_equal(
        "{0}_ppg_season_td * {0}_matches_played_overall_season_td", "{0}_pts_season_td"
    ),
    "rest_is_not_negative": "{0}_rest_days >= 0",
}

# Masked venue form attributes each of the last five matches to exactly one venue, not always where it was played.
_MASKED_VENUE_INVARIANTS = {
    "venue_form_adds_up_to_form": "{0}_pts_last5_homeonly + {0}_pts_last5_awayonly = {0}_pts_last5"
}
_UNMASKED_VENUE_INVARIANTS = {
    "venue_form_lies_within_venue_totals": (
        "{0}_pts_last5_homeonly <= {0}_pts_home_season_todate AND {0}_pts_last5_awayonly <= {0}_pts_away_season_todate"
    ),
}

_MATCH_INVARIANTS = {
    "probabilities_add_up": _approx_equal("prob_h + prob_d + prob_a", "1"),
    "head_to_head_goals_mirror": "h2h_home_gf_5y = h2h_away_ga_5y AND h2h_home_ga_5y = h2h_away_gf_5y",
    "head_to_head_points_add_up": "h2h_home_pts_5y + h2h_away_pts_5y = 3 * h2h_meetings_5y - h2h_draws_5y",
}


def check_feature_invariants(
    features_df: DataFrame, masked_venues: bool = True
) -> DataFrame:
    """Report the matches checked, the violation count and the lowest violating match ID for each invariant.

    Matches for which an invariant evaluates to null are not counted as checked.
    ``masked_venues`` specifies which definition of venue form the table was built with.
    """
    team_invariants = _TEAM_INVARIANTS | (
        _MASKED_VENUE_INVARIANTS if masked_venues else _UNMASKED_VENUE_INVARIANTS
    )
    invariants = {
        f"{side}_{name}": expr.format(side)
        for name, expr in team_invariants.items()
        for side in SIDES
    } | _MATCH_INVARIANTS
    structs_sql = ", ".join(
        f"""struct('{name}' AS law, count({name}) AS checked, count_if(NOT {name}) AS broken,
            min(IF(NOT {name}, match_id, NULL)) AS first_match_id)"""
        for name in invariants
    )
    checks_df = features_df.selectExpr(
        "match_id", *[f"{expr} AS {name}" for name, expr in invariants.items()]
    )
    return checks_df.selectExpr(f"array({structs_sql}) AS entries").select(
        inline("entries")
    )
