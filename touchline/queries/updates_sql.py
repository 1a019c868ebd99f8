"""DuckDB reference SQL for the result feed queries. Each processes the whole feed as a single batch."""

from touchline.queries.cells_sql import comma_join
from touchline.queries.features_sql import (
    ALL_FEATURES,
    LITE_COLUMNS,
    TEAM_APPEARANCES,
    with_matches_cte,
)
from touchline.queries.forecasting_sql import matches_with_odds_sql
from touchline.schema import MATCH_COLUMNS

CURRENT_RESULTS = f"""
SELECT match_id, update_id, issued_at, annulled, count(DISTINCT update_id) OVER (PARTITION BY match_id) AS versions,
    {comma_join(MATCH_COLUMNS[1:])}
FROM result_updates
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY issued_at DESC, update_id DESC) = 1
"""

MERGED_MATCHES = f"""
SELECT {comma_join(MATCH_COLUMNS)}, 'kept' AS change_kind FROM match_results ANTI JOIN result_updates USING (match_id)
UNION ALL
SELECT {comma_join(MATCH_COLUMNS)}, if(match_id IN (SELECT match_id FROM match_results), 'updated', 'inserted')
FROM ({CURRENT_RESULTS}) WHERE NOT annulled
"""

REFRESHED_LITE_TABLE = f"SELECT match_id, {LITE_COLUMNS} FROM ({with_matches_cte(ALL_FEATURES, MERGED_MATCHES)})"

_LATEST_FORM = f"""
SELECT competition, season, team, count(*) AS played, sum(points)::BIGINT AS points,
    max(match_date) AS last_match_date,
    (sum(goals_for) FILTER (recent))::BIGINT AS gf_last5, (sum(goals_against) FILTER (recent))::BIGINT AS ga_last5,
    (sum(points) FILTER (recent))::BIGINT AS pts_last5, (sum(is_draw) FILTER (recent))::BIGINT AS draws_last5
FROM (
    SELECT *, match_no > count(*) OVER (PARTITION BY competition, season, team) - 5 AS recent
    FROM ({TEAM_APPEARANCES}) WHERE match_no IS NOT NULL
)
GROUP BY competition, season, team
"""
CURRENT_TEAM_FORM = with_matches_cte(_LATEST_FORM, MERGED_MATCHES)

WEEKLY_DRAW_RATES = f"""
SELECT date_trunc('week', match_date)::DATE AS week_start, competition, count(*) AS matches,
    count(*) FILTER (ftr = 'D') AS draws, count(*) FILTER (fthg IS NULL OR ftag IS NULL) AS without_goals,
    draws / matches AS draw_rate
FROM ({CURRENT_RESULTS})
WHERE NOT annulled AND match_date IS NOT NULL
GROUP BY 1, 2
"""

SETTLED_PICKS = f"""
SELECT week_start, count(*) AS picks, count(*) - count(annulled) AS pending, count(*) FILTER (annulled) AS voided,
    count(*) FILTER (NOT annulled) AS settled, count(*) FILTER (NOT annulled AND ftr = 'D') AS hits,
    hits / nullif(settled, 0) AS draw_precision
FROM {matches_with_odds_sql("upcoming_fixtures")} LEFT JOIN ({CURRENT_RESULTS}) USING (match_id)
WHERE week_start IS NOT NULL AND pick_rank <= 15
GROUP BY week_start
"""
