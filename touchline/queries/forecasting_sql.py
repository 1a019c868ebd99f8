"""DuckDB reference SQL for the forecasting queries that do not fit a model."""

from touchline.queries.cells_sql import comma_join
from touchline.queries.features_sql import LITE_TABLE, ODDS_FORMULAS, VENUE_FORM
from touchline.schema import ODDS


def matches_with_odds_sql(table: str) -> str:
    """Build a subquery of matches with valid odds, adding draw probability, week start and weekly rank."""
    return f"""(
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY prob_d DESC, match_id))::INT AS pick_rank
    FROM (
        SELECT *, round({ODDS_FORMULAS["prob_d"]}, 9) AS prob_d, date_trunc('week', match_date)::DATE AS week_start
        FROM {table}
    )
    WHERE prob_d IS NOT NULL)"""


_MATCHES_WITH_ODDS = matches_with_odds_sql("match_results")
_IS_TRAIN = "match_date < DATE '2021-07-01'"

WEEKLY_PICKS = f"""
SELECT week_start, pick_rank, match_id, match_date, competition, home_team, away_team, prob_d,
    (ftr = 'D')::INT AS is_draw
FROM {_MATCHES_WITH_ODDS}
WHERE week_start IS NOT NULL AND pick_rank <= 15
"""

WEEKLY_PICK_QUALITY = f"""
SELECT year(week_start - INTERVAL 6 MONTH)::INT AS fold_year, top_k::INT AS top_k, count(DISTINCT week_start) AS weeks,
    count(*) FILTER (pick_rank <= top_k) AS picks, count(*) FILTER (pick_rank <= top_k AND ftr = 'D') AS hits,
    count(*) FILTER (ftr = 'D') AS draws, hits / picks AS draw_precision, hits / nullif(draws, 0) AS draw_recall
FROM (SELECT *, unnest(range(10, 16)) AS top_k FROM {_MATCHES_WITH_ODDS} WHERE week_start IS NOT NULL)
GROUP BY 1, 2
"""

THRESHOLD_SWEEP = f"""
SELECT threshold_pct::INT AS threshold_pct, count(match_id) AS matches, count(*) FILTER (ftr = 'D') AS draws,
    count(*) FILTER (prob_d >= threshold_pct / 100) AS picks,
    count(*) FILTER (prob_d >= threshold_pct / 100 AND ftr = 'D') AS hits,
    hits / nullif(picks, 0) AS draw_precision, hits / nullif(draws, 0) AS draw_recall,
    100 * picks / nullif(matches, 0) AS picks_per_100,
    coalesce(draw_precision > 0.36 AND picks_per_100 >= 10, false) AS meets_goal
FROM range(20, 41) AS thresholds(threshold_pct) LEFT JOIN {_MATCHES_WITH_ODDS} ON true
GROUP BY 1
"""

CHOSEN_THRESHOLDS = f"""
WITH scored AS MATERIALIZED (
    SELECT competition, prob_d, ftr = 'D' AS drawn, {_IS_TRAIN} AS is_train
    FROM {_MATCHES_WITH_ODDS} WHERE competition IS NOT NULL AND match_date IS NOT NULL
),
sizes AS (
    SELECT competition, count(*) FILTER (is_train) AS train_matches, count(*) FILTER (NOT is_train) AS test_matches
    FROM scored GROUP BY competition HAVING train_matches > 0
),
tried AS (
    SELECT competition, threshold,
        count(*) FILTER (is_train) AS train_picks, count(*) FILTER (is_train AND drawn) AS train_hits,
        count(*) FILTER (NOT is_train) AS test_picks, count(*) FILTER (NOT is_train AND drawn) AS test_hits
    FROM (SELECT DISTINCT competition, prob_d AS threshold FROM scored WHERE is_train) JOIN scored USING (competition)
    WHERE prob_d >= threshold
    GROUP BY ALL
),
chosen AS (
    SELECT tried.* FROM tried JOIN sizes USING (competition)
    WHERE 100 * train_hits > 36 * train_picks AND 10 * train_picks >= train_matches
    QUALIFY row_number() OVER (PARTITION BY competition ORDER BY threshold) = 1
)
SELECT *, test_hits / nullif(test_picks, 0) AS test_precision FROM sizes LEFT JOIN chosen USING (competition)
"""

_ODDS_FEATURES = (
    "prob_h",
    "prob_d",
    "prob_a",
    "bookmaker_margin",
    "odds_ha_prob_spread",
)
_HISTORY_FEATURES = (
    *(
        "home_pts_last5",
        "away_pts_last5",
        "pts_last5_diff",
        "form_diff_pts5_abs",
        "form_diff_gd5_abs",
    ),
    *(
        "home_ppg_home_season_td",
        "away_ppg_away_season_td",
        "ppg_homeaway_ctx_diff_season_td",
        "rest_days_diff",
    ),
    *(
        "h2h_draw_rate_5y",
        "h2h_meetings_5y",
        "home_goals_total_median_5",
        "away_goals_total_median_5",
    ),
    *("home_pts_last5_homeonly", "away_pts_last5_awayonly"),
)
_TRAIN_MEDIANS = comma_join(
    f"coalesce({odds}, median({odds}) FILTER ({_IS_TRAIN}) OVER ()) AS {odds}"
    for odds in ODDS
)

MODEL_TABLE = f"""
WITH venues AS MATERIALIZED ({VENUE_FORM})
SELECT match_id, match_date, if({_IS_TRAIN}, 'train', 'test') AS data_split, ftr, (ftr = 'D')::INT AS is_draw,
    {comma_join(f"coalesce({name}, 0) AS {name}" for name in ODDS)},
    {comma_join(f"coalesce({ODDS_FORMULAS[name]}, 0) AS {name}" for name in _ODDS_FEATURES)},
    {comma_join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in _HISTORY_FEATURES)}
FROM (SELECT * REPLACE ({_TRAIN_MEDIANS}) FROM ({LITE_TABLE}) WHERE match_date IS NOT NULL)
JOIN (SELECT match_id, pts_last5_homeonly AS home_pts_last5_homeonly FROM venues WHERE is_home) USING (match_id)
JOIN (SELECT match_id, pts_last5_awayonly AS away_pts_last5_awayonly FROM venues WHERE NOT is_home) USING (match_id)
"""
