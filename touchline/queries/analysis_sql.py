"""DuckDB reference SQL that computes the expected results of the exploratory queries."""

from touchline.queries.cells_sql import divide_half_even, comma_join, result, start_year
from touchline.queries.features_sql import HEAD_TO_HEAD, ODDS_PROBABILITIES
from touchline.queries.processed_sql import IMPUTED_FEATURES, NUMERIC_COLUMNS
from touchline.schema import CARDS, GOALS

_DRAW_RATE_AGGS = f"count(*) AS matches, count(*) FILTER ({result('ftr')} = 'D') AS draws, draws / matches AS draw_rate"

RESULT_DISTRIBUTION = f"""
SELECT *, {divide_half_even("100 * matches", "sum(matches) OVER ()", 2)} AS pct
FROM (
    SELECT letter AS ftr, result_no, (SELECT count(*) FROM match_results m WHERE {result("m.ftr")} = letter) AS matches
    FROM (VALUES ('H', 1), ('D', 2), ('A', 3)) AS results(letter, result_no)
)
"""


def _highest_rates_sql(group_key: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY draw_rate DESC, {group_key} NULLS LAST))::INT AS rate_rank, *
    FROM (SELECT {group_key}, {_DRAW_RATE_AGGS} FROM match_results GROUP BY {group_key})
    QUALIFY rate_rank <= 20"""


HIGHEST_RATES_BY_DIVISION = _highest_rates_sql("div_code")
HIGHEST_RATES_BY_COMPETITION = _highest_rates_sql("competition")

RATES_BY_SEASON = f"""
SELECT season, {start_year("season")} AS start_year,
    (row_number() OVER (ORDER BY start_year NULLS LAST, season))::INT AS season_no, {_DRAW_RATE_AGGS}
FROM match_results WHERE season IS NOT NULL GROUP BY season
"""

RATES_BY_COMPETITION_SEASON = f"""
SELECT competition, season, {start_year("season")} AS start_year,
    (row_number() OVER (PARTITION BY competition ORDER BY start_year NULLS LAST, season))::INT AS season_no, {_DRAW_RATE_AGGS}
FROM match_results WHERE competition || season IS NOT NULL GROUP BY competition, season
"""

RATES_BY_SIGNAL = f"""
SELECT signal_name, band::INT AS band, {_DRAW_RATE_AGGS}, avg(prob_d) AS mean_prob_d
FROM (
    SELECT ftr, prob_d, unnest(['prob_d', 'spread', 'h2h_draws']) AS signal_name,
        unnest([floor(round(50 * prob_d, 6)), floor(round(10 * odds_ha_prob_spread, 6)), coalesce(h2h_draws_5y, 0)])
            AS band
    FROM match_results JOIN ({ODDS_PROBABILITIES}) USING (match_id) JOIN ({HEAD_TO_HEAD}) USING (match_id)
)
WHERE band IS NOT NULL
GROUP BY signal_name, band
"""

_POST_MATCH_COLUMNS = (
    *GOALS,
    *CARDS,
    "home_xg",
    "away_xg",
    "home_goals_total_match",
    "away_goals_total_match",
)
_PREMATCH_COLUMNS = [
    name for name in NUMERIC_COLUMNS if name not in _POST_MATCH_COLUMNS
]


def _unpivot_features_cte(columns: list[str]) -> str:
    return f"""
    cells AS MATERIALIZED (
        SELECT match_id, {result("ftr")} AS letter, unnest({columns}) AS feature,
            unnest([{comma_join(f"{name}::DOUBLE" for name in columns)}]) AS value
        FROM ({IMPUTED_FEATURES})
    )"""


_RANKED_CORRELATIONS_CTE = f"""
WITH {_unpivot_features_cte(_PREMATCH_COLUMNS)},
ranked AS MATERIALIZED (
    SELECT outcome, feature,
        (row_number() OVER (PARTITION BY outcome ORDER BY round(abs(r), 9) DESC, feature))::INT AS feature_rank, r
    FROM (
        SELECT outcome, feature, corr(value, (letter IS NOT DISTINCT FROM outcome)::INT) AS r
        FROM (SELECT *, unnest(['H', 'D', 'A']) AS outcome FROM cells)
        GROUP BY outcome, feature
    )
    WHERE isfinite(r)
)
"""

DRAW_CORRELATIONS = f"{_RANKED_CORRELATIONS_CTE} SELECT feature, feature_rank, r FROM ranked WHERE outcome = 'D' AND feature_rank <= 25"
WIN_CORRELATIONS = f"{_RANKED_CORRELATIONS_CTE} SELECT * FROM ranked WHERE outcome <> 'D' AND feature_rank <= 10"

DRAW_FEATURE_MATRIX = f"""{_RANKED_CORRELATIONS_CTE},
chosen AS (SELECT * FROM cells SEMI JOIN (FROM ranked WHERE outcome = 'D' AND feature_rank <= 20) USING (feature))
SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS r
FROM chosen a JOIN chosen b USING (match_id)
GROUP BY ALL
"""

# Prune candidate pairs first: only columns with nearly equal means can be duplicates.
DUPLICATE_COLUMNS = f"""
WITH {_unpivot_features_cte(list(NUMERIC_COLUMNS))},
means AS (SELECT feature, avg(value) AS mean, max(value) - min(value) <= 1e-9 AS is_constant FROM cells GROUP BY ALL),
candidates AS MATERIALIZED (
    SELECT x.feature AS column_a, y.feature AS column_b, x.is_constant
    FROM means x JOIN means y ON x.feature < y.feature AND abs(x.mean - y.mean) < 1e-6
),
firsts AS MATERIALIZED (SELECT * FROM candidates JOIN cells ON feature = column_a)
SELECT column_a, column_b, is_constant
FROM firsts a JOIN cells b ON b.feature = column_b AND b.match_id = a.match_id
GROUP BY column_a, column_b, is_constant
HAVING max(abs(a.value - b.value)) <= 1e-9
"""

ODDS_OUTLIERS = """
SELECT competition, outcome, count(*) AS odds_count, min(odds) AS min_odds,
    q[1] AS q1_odds, q[2] AS median_odds, q[3] AS q3_odds, max(odds) AS max_odds, avg(odds) AS mean_odds,
    count(*) FILTER (odds < q[1] - (1.5 * (q[3] - q[1]) + 1e-9)) AS low_outliers,
    count(*) FILTER (odds > q[3] + (1.5 * (q[3] - q[1]) + 1e-9)) AS high_outliers
FROM (
    SELECT *, quantile_cont(odds, [0.25, 0.5, 0.75]) OVER (PARTITION BY competition, outcome) AS q
    FROM (
        SELECT competition, unnest(['H', 'D', 'A']) AS outcome, unnest([odds_h, odds_d, odds_a]) AS odds
        FROM match_results
    )
    WHERE odds IS NOT NULL
)
GROUP BY competition, outcome, q
"""

_REPORT_LEVELS = {
    "overall": ("'all'", "'all'"),
    "div": ("div_code", "'all'"),
    "competition": ("competition", "'all'"),
    "season": ("'all'", "season"),
    "competition_season": ("competition", "season"),
}

RESULTS_OVERVIEW = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS report_level,
        coalesce({group_expr}, 'Unknown') AS group_name, coalesce({season_expr}, 'Unknown') AS season,
        count(*) AS matches, count(*) FILTER (letter = 'H') AS home_wins, count(*) FILTER (letter = 'D') AS draws,
        count(*) FILTER (letter = 'A') AS away_wins, draws / matches AS draw_rate
    FROM (SELECT *, {result("ftr")} AS letter FROM match_results) GROUP BY 1, 2, 3"""
    for level, (group_expr, season_expr) in _REPORT_LEVELS.items()
)
