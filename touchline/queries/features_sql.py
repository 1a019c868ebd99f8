"""DuckDB reference SQL for the feature queries.

Historical features use self-joins and lists to stay independent of the library's window-based implementation.
"""

from touchline.queries.cells_sql import divide_half_even, comma_join, trim
from touchline.schema import MATCH_COLUMNS

_MEASURES = (
    "goals_for",
    "goals_against",
    "goal_diff",
    "points",
    "is_draw",
    "red_cards",
    "yellow_cards",
)
_SUM_COLUMNS = {"gf": "goals_for", "ga": "goals_against", "pts": "points"}
_VENUES = {"home": "true", "away": "false"}
_STANDARDIZED_COLUMNS = ("pts_last5", "gf_last5", "ga_last5", "goals_total_median_5")


def _alias_exprs(exprs: dict[str, str]) -> str:
    return comma_join(f"{expr} AS {name}" for name, expr in exprs.items())


def with_matches_cte(
    query: str, matches_query: str = "SELECT * FROM match_results"
) -> str:
    """Wrap the query with a materialized ``matches`` CTE."""
    return f"WITH matches AS MATERIALIZED ({matches_query}) SELECT * FROM ({query})"


TEAM_APPEARANCES = """
SELECT *, goals_for - goals_against AS goal_diff, goals_for + goals_against AS goals_total_match,
    (ftr = 'D')::INT AS is_draw, (3 * (ftr = if(is_home, 'H', 'A'))::INT + is_draw)::INT AS points,
    if(competition || season || team IS NULL, NULL, row_number() OVER (
        PARTITION BY competition, season, team ORDER BY match_date NULLS LAST, match_id, is_home DESC))::INT AS match_no
FROM (
    SELECT *, true AS is_home, home_team AS team, away_team AS opponent, fthg AS goals_for, ftag AS goals_against,
        hr AS red_cards, hy AS yellow_cards, home_xg AS xg FROM matches
    UNION ALL SELECT *, false, away_team, home_team, ftag, fthg, ar, ay, away_xg FROM matches
)
"""

_MOVING_AVERAGE_EXPRS = {
    size: {
        **{
            f"{measure}_ma_{size}": f"avg(past.{measure}) FILTER (age <= {size})"
            for measure in _MEASURES
        },
        f"matches_played_{size}": f"if(own.match_no IS NULL, NULL, count(*) FILTER (age <= {size}))",
    }
    for size in (3, 5, 10)
}
_RECENT_FORM_EXPRS = {
    **{
        f"{prefix}_last5": f"(sum(past.{name}) FILTER (age <= 5))::BIGINT"
        for prefix, name in _SUM_COLUMNS.items()
    },
    "xg_last5": "sum(past.xg) FILTER (age <= 5)",
    **{
        f"last_{name}": f"max(past.{name}) FILTER (age = 1)"
        for name in ("points", "goal_diff", "is_draw")
    },
}
_VENUE_FORM_EXPRS = {
    f"{prefix}_last5_{venue}only": f"(sum(past.{name}) FILTER (past.is_home = {is_home} AND venue_age <= 5))::BIGINT"
    for venue, is_home in _VENUES.items()
    for prefix, name in _SUM_COLUMNS.items()
}
_VENUE_TOTAL_EXPRS = {
    f"{prefix}_{venue}_season_td": f"sum(if(past.is_home <> {is_home}, 0, past.{name}))::BIGINT"
    for venue, is_home in _VENUES.items()
    for prefix, name in _SUM_COLUMNS.items()
}
_SEASON_TO_DATE_EXPRS = {
    "pts_season_td": "sum(past.points)::BIGINT",
    "matches_played_overall_season_td": "own.match_no - 1::BIGINT",
    **{
        f"matches_played_{v}_season_td": f"sum((past.is_home = {is_home})::INT)::BIGINT"
        for v, is_home in _VENUES.items()
    },
    "ppg_season_td": "avg(past.points)",
    **{
        f"ppg_{v}_season_td": f"avg(past.points) FILTER (past.is_home = {is_home})"
        for v, is_home in _VENUES.items()
    },
}
_REST_DAYS_EXPRS = {
    "previous_match_id": "max(past.match_id) FILTER (age = 1)",
    "rest_days": "(own.match_date - max(past.match_date) FILTER (age = 1))::INT",
}
_SCORING_PACE_EXPRS = {
    "goals_total_median_5": "median(past.goals_total_match::DOUBLE) FILTER (age <= 5)",
    "goals_total_std_5": "stddev_samp(past.goals_total_match) FILTER (age <= 5)",
}


def _aggregate_history_sql(
    exprs: dict[str, str],
    table: str = "sides",
    history_filter: str = "past.match_no < own.match_no",
) -> str:
    return f"""
    WITH sides AS MATERIALIZED ({TEAM_APPEARANCES}),
    history AS (
        SELECT own.match_id, own.is_home, past,
            row_number() OVER (PARTITION BY own.match_id, own.is_home ORDER BY past.match_no DESC) AS age,
            row_number() OVER (
                PARTITION BY own.match_id, own.is_home, past.is_home ORDER BY past.match_no DESC) AS venue_age
        FROM {table} own JOIN sides past USING (competition, season, team)
        WHERE {history_filter}
    )
    SELECT match_id, is_home, team, competition, season, match_date, goals_total_match, {_alias_exprs(exprs)}
    FROM {table} own LEFT JOIN history USING (match_id, is_home)
    GROUP BY match_id, is_home, team, competition, season, match_date, goals_total_match, match_no"""


def _team_features_sql(exprs: dict[str, str], *measures: str) -> str:
    columns = comma_join(("match_id", "is_home", "team", *measures, *exprs))
    return with_matches_cte(f"SELECT {columns} FROM ({_aggregate_history_sql(exprs)})")


TEAM_ROWS = with_matches_cte(f"""
SELECT match_id, is_home, match_date, season, division, competition, div_code, ftr, team, opponent, match_no,
    goals_for, goals_against, red_cards, yellow_cards, xg, goal_diff, points, is_draw
FROM ({TEAM_APPEARANCES})""")

MOVING_AVERAGES = _team_features_sql(
    _MOVING_AVERAGE_EXPRS[3] | _MOVING_AVERAGE_EXPRS[5] | _MOVING_AVERAGE_EXPRS[10]
)
RECENT_FORM = _team_features_sql(_RECENT_FORM_EXPRS)
VENUE_FORM = _team_features_sql(_VENUE_FORM_EXPRS)
SEASON_TOTALS = _team_features_sql(_VENUE_TOTAL_EXPRS | _SEASON_TO_DATE_EXPRS)
REST_DAYS = _team_features_sql(_REST_DAYS_EXPRS)
SCORING_PACE = _team_features_sql(_SCORING_PACE_EXPRS, "goals_total_match")

_MASKED_TERMS = {
    f"{prefix}_last5_{venue}only": f"if(is_home = {is_home}, lag({name}) OVER timeline, 0)"
    for venue, is_home in _VENUES.items()
    for prefix, name in _SUM_COLUMNS.items()
}
_MASKED_VENUE_FORM_QUERY = f"""
SELECT match_id, is_home, team,
    {comma_join(f"if(match_no IS NULL, NULL, sum({name}) OVER recent)::BIGINT AS {name}" for name in _MASKED_TERMS)}
FROM (
    SELECT *, {_alias_exprs(_MASKED_TERMS)} FROM ({TEAM_APPEARANCES})
    WINDOW timeline AS (PARTITION BY competition, season, team ORDER BY match_no)
)
WINDOW recent AS (PARTITION BY competition, season, team ORDER BY match_no ROWS 4 PRECEDING)
"""
MASKED_VENUE_FORM = with_matches_cte(_MASKED_VENUE_FORM_QUERY)


def _zscore_expr(name: str) -> str:
    has_variance = f"min({name}) OVER league < max({name}) OVER league"
    return f"if({has_variance}, ({name} - avg({name}) OVER league) / stddev_samp({name}) OVER league, 0)"


_ZSCORE_EXPRS = {f"{name}_z": _zscore_expr(name) for name in _STANDARDIZED_COLUMNS}
_WHOLE_SEASON_WINDOW = "WINDOW league AS (PARTITION BY competition, season)"

WHOLE_SEASON_ZSCORES = with_matches_cte(
    f"SELECT match_id, is_home, team, {_alias_exprs(_ZSCORE_EXPRS)} FROM ({_aggregate_history_sql(_RECENT_FORM_EXPRS | _SCORING_PACE_EXPRS)}) {_WHOLE_SEASON_WINDOW}"
)

SEASON_TO_DATE_ZSCORES = with_matches_cte(
    f"""
SELECT match_id, is_home, team,
    {comma_join(f"if({n} IS NULL OR match_date IS NULL, NULL, {_zscore_expr(n)}) AS {n}_z" for n in _STANDARDIZED_COLUMNS)}
FROM ({_aggregate_history_sql(_RECENT_FORM_EXPRS | _SCORING_PACE_EXPRS)})
WINDOW league AS (PARTITION BY competition, season ORDER BY match_date NULLS LAST RANGE UNBOUNDED PRECEDING)"""
)


def _h2h_join_sql(table: str) -> str:
    return f"""
    {table} own JOIN matches past ON own.competition = past.competition
        AND least(own.home_team, own.away_team) = least(past.home_team, past.away_team)
        AND greatest(own.home_team, own.away_team) = greatest(past.home_team, past.away_team)
    WHERE own.match_date - past.match_date BETWEEN 1 AND 1826
        AND own.home_team || own.away_team || past.home_team || past.away_team IS NOT NULL"""


H2H_PAIRS = with_matches_cte(f"""
SELECT own.match_id, past.match_id AS past_match_id,
    least(own.home_team, own.away_team) AS team_low, greatest(own.home_team, own.away_team) AS team_high,
    (own.match_date - past.match_date)::INT AS days_before, own.home_team = past.home_team AS same_venue
FROM {_h2h_join_sql("matches")}""")

_WAS_HOME_CONDITIONS = {side: f"own.{side}_team = past.home_team" for side in _VENUES}
_H2H_METRIC_TEMPLATES = {
    "gf": "if({hosted}, past.fthg, past.ftag)",
    "ga": "if({hosted}, past.ftag, past.fthg)",
    "pts": "CASE past.ftr WHEN if({hosted}, 'H', 'A') THEN 3 WHEN 'D' THEN 1 END",
}
_H2H_EXPRS = {
    **{
        f"h2h_{side}_{metric}_5y": f"coalesce(sum({template.format(hosted=was_home)}), 0)::BIGINT"
        for side, was_home in _WAS_HOME_CONDITIONS.items()
        for metric, template in _H2H_METRIC_TEMPLATES.items()
    },
    "h2h_meetings_5y": "count(*)",
    "h2h_draws_5y": "count(*) FILTER (past.ftr = 'D')",
    "h2h_draw_rate_5y": "avg((past.ftr = 'D')::INT)",
}


def _h2h_totals_sql(table: str) -> str:
    return f"(SELECT own.match_id, {_alias_exprs(_H2H_EXPRS)} FROM {_h2h_join_sql(table)} GROUP BY own.match_id)"


HEAD_TO_HEAD = with_matches_cte(
    f"SELECT match_id, {comma_join(_H2H_EXPRS)} FROM matches LEFT JOIN {_h2h_totals_sql('matches')} USING (match_id)"
)

_IMPLIED_PROBABILITY_SUM = "if(odds_h > 0 AND odds_d > 0 AND odds_a > 0, 1 / odds_h + 1 / odds_d + 1 / odds_a, NULL)"
_HOME, _DRAW, _AWAY = (
    f"(1 / odds_{outcome} / {_IMPLIED_PROBABILITY_SUM})" for outcome in "hda"
)
ODDS_FORMULAS = {
    "prob_h": _HOME,
    "prob_d": _DRAW,
    "prob_a": _AWAY,
    "bookmaker_margin": f"{_IMPLIED_PROBABILITY_SUM} - 1",
    "odds_ha_prob_spread": f"abs({_HOME} - {_AWAY})",
    "odds_draw_over_mean_ha": f"{_DRAW} - ({_HOME} + {_AWAY}) / 2",
    "odds_draw_ratio_ha": f"2 * {_DRAW} / ({_HOME} + {_AWAY})",
    "odds_draw_vs_max_ha": f"{_DRAW} - greatest({_HOME}, {_AWAY})",
}
ODDS_PROBABILITIES = (
    f"SELECT match_id, {_alias_exprs(ODDS_FORMULAS)} FROM match_results"
)

_DIFFERENTIAL_EXPRS = {
    "form_diff_pts5_abs": "abs(home.pts_last5 - away.pts_last5)",
    "form_diff_gd5_abs": "abs(home.gf_last5 - home.ga_last5 - away.gf_last5 + away.ga_last5)",
    "goals_total_last5": "home.gf_last5 + home.ga_last5 + away.gf_last5 + away.ga_last5",
    "draw_tendency_mean_5": "(home.is_draw_ma_5 + away.is_draw_ma_5) / 2",
    "draw_tendency_diff_5": "abs(home.is_draw_ma_5 - away.is_draw_ma_5)",
    **{
        f"{name}_diff": f"home.{name} - away.{name}"
        for name in ("pts_last5", "gf_last5", "ga_last5", "rest_days")
    },
    "ppg_diff_season_td": "home.ppg_season_td - away.ppg_season_td",
    "ppg_homeaway_ctx_diff_season_td": "home.ppg_home_season_td - away.ppg_away_season_td",
}

_FORM_EXPRS = (
    _MOVING_AVERAGE_EXPRS[5]
    | _RECENT_FORM_EXPRS
    | _VENUE_TOTAL_EXPRS
    | _SEASON_TO_DATE_EXPRS
    | _SCORING_PACE_EXPRS
    | {"rest_days": _REST_DAYS_EXPRS["rest_days"]}
)
_SIDE_COLUMNS = {
    f"{side}_{name.replace('_td', '_todate') if name in _VENUE_TOTAL_EXPRS else name}": f"{side}.{name}"
    for side in _VENUES
    for name in (*_FORM_EXPRS, "goals_total_match", *_MASKED_TERMS, *_ZSCORE_EXPRS)
}
FEATURE_NAMES = (*_SIDE_COLUMNS, *_H2H_EXPRS, *ODDS_FORMULAS, *_DIFFERENTIAL_EXPRS)


def _join_both_sides_sql(table: str) -> str:
    return f"""{table} m LEFT JOIN {_h2h_totals_sql(table)} USING (match_id)
    JOIN form home ON home.match_id = m.match_id AND home.is_home
    JOIN form away ON away.match_id = m.match_id AND NOT away.is_home"""


ALL_FEATURES = f"""
WITH form AS MATERIALIZED (
    SELECT *, {_alias_exprs(_ZSCORE_EXPRS)}
    FROM ({_aggregate_history_sql(_FORM_EXPRS)}) JOIN (SELECT * EXCLUDE (team) FROM ({_MASKED_VENUE_FORM_QUERY})) USING (match_id, is_home)
    {_WHOLE_SEASON_WINDOW}
)
SELECT m.*, {_alias_exprs(_SIDE_COLUMNS)}, {comma_join(_H2H_EXPRS)}, {_alias_exprs(ODDS_FORMULAS)}, {_alias_exprs(_DIFFERENTIAL_EXPRS)}
FROM {_join_both_sides_sql("matches")}
"""
FULL_FEATURES = with_matches_cte(ALL_FEATURES)

SIDE_DIFFERENTIALS = (
    f"SELECT match_id, {comma_join(_DIFFERENTIAL_EXPRS)} FROM ({FULL_FEATURES})"
)

_OVERVIEW_SIDE_TEMPLATE = """{0}_goals_for_ma_5, {0}_is_draw_ma_5, {0}_yellow_cards_ma_5, {0}_matches_played_5,
    {0}_pts_last5, {0}_xg_last5, {0}_last_goal_diff, {0}_gf_last5_homeonly, {0}_pts_last5_awayonly,
    {0}_gf_home_season_todate, {0}_pts_away_season_todate, {0}_ppg_season_td, {0}_rest_days,
    {0}_goals_total_match, {0}_goals_total_std_5, {0}_pts_last5_z"""
_OVERVIEW_COLUMNS = f"""match_id, season, competition, match_date, home_team, away_team, ftr,
    {comma_join(map(_OVERVIEW_SIDE_TEMPLATE.format, _VENUES))},
    h2h_home_gf_5y, h2h_home_pts_5y, h2h_away_ga_5y, h2h_meetings_5y, h2h_draw_rate_5y,
    prob_d, bookmaker_margin, odds_draw_ratio_ha, form_diff_gd5_abs, draw_tendency_mean_5,
    pts_last5_diff, rest_days_diff, ppg_homeaway_ctx_diff_season_td"""

FEATURE_OVERVIEW = f"SELECT {_OVERVIEW_COLUMNS} FROM ({FULL_FEATURES})"

_LITE_FEATURES = """prob_h, prob_d, prob_a, bookmaker_margin, odds_ha_prob_spread,
    home_pts_last5, away_pts_last5, pts_last5_diff, form_diff_pts5_abs, form_diff_gd5_abs,
    home_ppg_home_season_td, away_ppg_away_season_td, ppg_homeaway_ctx_diff_season_td, rest_days_diff,
    h2h_draw_rate_5y, h2h_meetings_5y, home_goals_total_median_5, away_goals_total_median_5"""
LITE_COLUMNS = f"""season, division, competition, div_code, match_date, home_team, away_team, ftr,
    odds_h, odds_d, odds_a, {_LITE_FEATURES}"""

LITE_TABLE = f"SELECT match_id, {LITE_COLUMNS} FROM ({FULL_FEATURES})"

_FIXTURE_SIDES = """(
    SELECT *, unnest([true, false]) AS is_home, unnest([home_team, away_team]) AS team,
        0 AS match_no, NULL AS goals_total_match
    FROM upcoming_fixtures)"""

FIXTURE_FEATURES = with_matches_cte(f"""
WITH form AS MATERIALIZED ({_aggregate_history_sql(_FORM_EXPRS, _FIXTURE_SIDES, "past.match_date < own.match_date")})
SELECT match_id, {_LITE_FEATURES}
FROM (
    SELECT m.match_id, {comma_join(f"{side}.{name} AS {side}_{name}" for side in _VENUES for name in _FORM_EXPRS)},
        {comma_join(_H2H_EXPRS)}, {_alias_exprs(ODDS_FORMULAS)}, {_alias_exprs(_DIFFERENTIAL_EXPRS)}
    FROM {_join_both_sides_sql("upcoming_fixtures")}
)""")

TEAM_SEASON = f"""
SELECT (row_number() OVER (ORDER BY match_date NULLS LAST, match_id))::INT AS match_no, {_OVERVIEW_COLUMNS}
FROM ({FULL_FEATURES})
WHERE 'orvessa' IN (lower({trim("home_team")}), lower({trim("away_team")})) AND {trim("season")} = '20-21'
"""

_PERTURBED_MATCHES = """
SELECT * REPLACE (if(altered, 9, fthg) AS fthg, if(altered, 9, ftag) AS ftag, if(altered, 'D', ftr) AS ftr)
FROM (SELECT *, match_date >= DATE '2025-02-01' AS altered FROM match_results)
"""
_FEATURE_CHANGED_EXPRS = comma_join(
    f"coalesce(abs(a.{name} - b.{name}) > 1e-9, a.{name} IS DISTINCT FROM b.{name})"
    for name in FEATURE_NAMES
)

LEAKAGE_AUDIT = f"""
SELECT feature, count(*) FILTER (moved AND match_date < DATE '2025-02-01') AS changed_before,
    count(*) FILTER (moved AND match_date = DATE '2025-02-01') AS changed_on_day, changed_before > 0 AS looks_ahead
FROM (SELECT unnest({list(FEATURE_NAMES)}) AS feature) LEFT JOIN (
    SELECT a.match_date, unnest({list(FEATURE_NAMES)}) AS feature, unnest([{_FEATURE_CHANGED_EXPRS}]) AS moved
    FROM ({FULL_FEATURES}) a JOIN ({with_matches_cte(ALL_FEATURES, _PERTURBED_MATCHES)}) b USING (match_id)
) USING (feature)
GROUP BY feature
"""

_INVARIANTS_PER_SIDE = {
    "form_sum_is_mean_times_matches": "round(@points_ma_5 * @matches_played_5, 6) = @pts_last5",
    "form_window_fills_with_the_season": (
        "if(@matches_played_overall_season_td > 5, 5, @matches_played_overall_season_td) = @matches_played_5"
    ),
    "form_lies_within_the_season": "@pts_season_td - @pts_last5 >= 0",
    "venue_points_add_up": "@pts_season_td - @pts_home_season_todate = @pts_away_season_todate",
    "venue_matches_add_up": (
        "@matches_played_overall_season_td - @matches_played_home_season_td = @matches_played_away_season_td"
    ),
    "points_per_game_fit": "round(@ppg_season_td * @matches_played_overall_season_td, 6) = @pts_season_td",
    "rest_is_not_negative": "NOT @rest_days < 0",
    "venue_form_adds_up_to_form": "@pts_last5 - @pts_last5_homeonly = @pts_last5_awayonly",
}
_INVARIANTS = {
    **{
        f"{side}_{name}": condition.replace("@", f"{side}_")
        for name, condition in _INVARIANTS_PER_SIDE.items()
        for side in _VENUES
    },
    "probabilities_add_up": "round(prob_h + prob_d + prob_a, 8) = 1",
    "head_to_head_goals_mirror": "abs(h2h_home_gf_5y - h2h_away_ga_5y) + abs(h2h_away_gf_5y - h2h_home_ga_5y) = 0",
    "head_to_head_points_add_up": (
        "3 * (h2h_meetings_5y - h2h_draws_5y) + 2 * h2h_draws_5y = h2h_home_pts_5y + h2h_away_pts_5y"
    ),
}

FEATURE_CONSISTENCY = f"WITH features AS MATERIALIZED ({FULL_FEATURES})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS law, count({condition}) AS checked, count(*) FILTER (NOT ({condition})) AS broken,
        min(match_id) FILTER (NOT ({condition})) AS first_match_id
    FROM features""" for name, condition in _INVARIANTS.items()
)


def _column_profile_sql(name: str) -> str:
    rounded = f"round(try_cast({name}::TEXT AS DOUBLE) + 1e-12, 9) + 0"
    value = f"if(typeof({name}) = 'DOUBLE', ({rounded})::TEXT, {name}::TEXT)"
    return f"""SELECT '{name}' AS column_name, typeof(any_value({name})) AS kind, count({name}) AS non_null,
        count(*) AS total, count(DISTINCT {value}) AS distinct_values FROM features"""


FEATURE_PROFILE = f"""
WITH features AS MATERIALIZED ({FULL_FEATURES})
SELECT column_name, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(kind) END AS data_type,
    non_null, total - non_null AS nulls, {divide_half_even("100 * nulls", "total", 2)} AS null_pct, distinct_values
FROM ({" UNION ALL ".join(map(_column_profile_sql, (*MATCH_COLUMNS, *FEATURE_NAMES)))})
"""
