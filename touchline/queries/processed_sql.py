"""DuckDB reference SQL for the imputation, publishing and export queries."""

from touchline.queries.cells_sql import parse_date, divide_half_even, comma_join
from touchline.queries.cleaning_sql import build_cleaning_ctes
from touchline.queries.features_sql import (
    ALL_FEATURES,
    FEATURE_NAMES,
    FULL_FEATURES,
    LITE_COLUMNS,
    ODDS_FORMULAS,
    with_matches_cte,
)
from touchline.queries.ingest_sql import UNIFIED_RECORDS
from touchline.schema import MATCH_TYPES, ODDS

NUMERIC_COLUMNS = (
    *[name for name, dtype in MATCH_TYPES.items() if dtype in ("int", "double")],
    *FEATURE_NAMES,
)

_LEAGUE_MEDIAN_FILL_EXPRS = comma_join(
    f"coalesce({odds}, if(competition || season IS NULL, NULL, median({odds}) OVER league)) AS {odds}"
    for odds in ODDS
)
_IMPUTATION_QUERY = f"""
WITH by_league AS (
    SELECT * REPLACE ({_LEAGUE_MEDIAN_FILL_EXPRS}), odds_h + odds_d + odds_a IS NOT NULL AS odds_complete
    FROM ({ALL_FEATURES})
    WINDOW league AS (PARTITION BY competition, season)
),
priced AS (
    SELECT * REPLACE ({comma_join(f"coalesce({odds}, median({odds}) OVER ()) AS {odds}" for odds in ODDS)}) FROM by_league
),
recomputed AS (
    SELECT * REPLACE (
        {comma_join(f"{expr} AS {name}" for name, expr in ODDS_FORMULAS.items())},
        coalesce(htr, ftr) AS htr,
        coalesce(home_rest_days, 0) - coalesce(away_rest_days, 0) AS rest_days_diff,
        coalesce(home_ppg_season_td, 0) - coalesce(away_ppg_season_td, 0) AS ppg_diff_season_td,
        coalesce(home_ppg_home_season_td, 0) - coalesce(away_ppg_away_season_td, 0) AS ppg_homeaway_ctx_diff_season_td)
    FROM priced
)
SELECT * REPLACE ({comma_join(f"coalesce({name}, 0) AS {name}" for name in NUMERIC_COLUMNS)}) FROM recomputed
"""
IMPUTED_FEATURES = with_matches_cte(_IMPUTATION_QUERY)

FILLED_ODDS = f"""
SELECT match_id, odds_complete, odds_h, odds_d, odds_a, prob_h, prob_d, prob_a, bookmaker_margin
FROM ({IMPUTED_FEATURES})
"""

_PPG_TEMPLATE = "{0}_ppg_season_td, {0}_ppg_home_season_td, {0}_ppg_away_season_td"

FILLED_REST_AND_PPG = f"""
SELECT match_id, home_rest_days, away_rest_days, rest_days_diff, {_PPG_TEMPLATE.format("home")}, {_PPG_TEMPLATE.format("away")},
    ppg_diff_season_td, ppg_homeaway_ctx_diff_season_td
FROM ({IMPUTED_FEATURES})
"""

_OVERVIEW_SIDE_TEMPLATE = f"""{{0}}_goals_for_ma_5, {{0}}_pts_last5, {{0}}_gf_last5_homeonly, {{0}}_pts_away_season_todate,
    {_PPG_TEMPLATE}, {{0}}_rest_days, {{0}}_goals_total_std_5, {{0}}_pts_last5_z"""
_OVERVIEW_COLUMNS = f"""match_id, season, competition, match_date, home_team, away_team, fthg, ftag, ftr, hthg, htr, hy,
    odds_h, odds_d, odds_a, home_xg, {_OVERVIEW_SIDE_TEMPLATE.format("home")}, {_OVERVIEW_SIDE_TEMPLATE.format("away")},
    h2h_meetings_5y, h2h_draw_rate_5y, {comma_join(ODDS_FORMULAS)}, draw_tendency_mean_5,
    pts_last5_diff, rest_days_diff, ppg_diff_season_td, ppg_homeaway_ctx_diff_season_td"""

IMPUTED_OVERVIEW = (
    f"SELECT {_OVERVIEW_COLUMNS}, odds_complete FROM ({IMPUTED_FEATURES})"
)
COMPLETE_ODDS_OVERVIEW = (
    f"SELECT {_OVERVIEW_COLUMNS} FROM ({IMPUTED_FEATURES}) WHERE odds_complete"
)


def _null_counts_sql(table: str, count_column: str) -> str:
    counts_query = f"SELECT count(*) - count(COLUMNS(*)) FROM {table}"
    return f"(UNPIVOT ({counts_query}) ON COLUMNS(*) INTO NAME column_name VALUE {count_column})"


NULLS_BEFORE_AND_AFTER = f"""
WITH imputed AS MATERIALIZED ({IMPUTED_FEATURES})
SELECT column_name, nulls_before, {divide_half_even("100 * nulls_before", "total", 2)} AS null_pct_before,
    2 * nulls_before > total AS is_sparse, nulls_after, nulls_after_complete_odds
FROM (SELECT *, (SELECT count(*) FROM match_results) AS total FROM {_null_counts_sql(f"({FULL_FEATURES})", "nulls_before")})
JOIN {_null_counts_sql("imputed", "nulls_after")} USING (column_name)
JOIN {_null_counts_sql("imputed WHERE odds_complete", "nulls_after_complete_odds")} USING (column_name)
"""

LITE_VARIANTS = f"""
SELECT unnest(if(odds_complete, ['imputed', 'filtered'], ['imputed'])) AS variant, match_id, {LITE_COLUMNS}
FROM ({IMPUTED_FEATURES})
"""

_CLEANED_RECORDS = f"""{build_cleaning_ctes("numbered")}
SELECT * REPLACE ({parse_date("match_date")} AS match_date), row_id AS match_id,
    NULL::DOUBLE AS home_xg, NULL::DOUBLE AS away_xg
FROM cleaned
"""

PROCESSED_RECORDS = f"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY file_path, row_no) AS row_id FROM ({UNIFIED_RECORDS})
)
SELECT file_path, row_no, {LITE_COLUMNS}, odds_complete
FROM ({with_matches_cte(_IMPUTATION_QUERY, _CLEANED_RECORDS)}) JOIN (SELECT row_id, file_path, row_no FROM numbered) USING (row_id)
"""

CHRONOLOGICAL_EXPORT = f"""
SELECT row_number() OVER (
        ORDER BY match_date NULLS LAST, competition NULLS LAST, season NULLS LAST, div_code NULLS LAST, match_id
    ) AS export_position,
    * REPLACE ({comma_join(f"nullif({name}, '') AS {name}" for name, dtype in MATCH_TYPES.items() if dtype == "string")})
FROM match_results
"""

_EXPORT_TEXT_COLUMNS = (
    "season",
    "division",
    "competition",
    "div_code",
    "home_team",
    "away_team",
    "ftr",
    "htr",
)
_EXPORT_SIDE_TEMPLATE = (
    "{0}_pts_last5, {0}_ppg_season_td, {0}_rest_days, {0}_pts_last5_z"
)

PROCESSED_EXPORTS = f"""
SELECT * REPLACE ({comma_join(f"nullif({name}, '') AS {name}" for name in _EXPORT_TEXT_COLUMNS)})
FROM (
    SELECT dataset,
        row_number() OVER (
            PARTITION BY dataset
            ORDER BY match_date NULLS LAST, competition NULLS LAST, season NULLS LAST, div_code NULLS LAST, match_id
        ) AS export_position,
        match_id, season, division, competition, div_code, match_date, home_team, away_team, fthg, ftag, ftr, htr, hy,
        odds_h, odds_d, odds_a, {_EXPORT_SIDE_TEMPLATE.format("home")}, {_EXPORT_SIDE_TEMPLATE.format("away")},
        h2h_meetings_5y, h2h_draw_rate_5y, prob_d, bookmaker_margin, ppg_diff_season_td
    FROM (SELECT unnest(if(odds_complete, ['all', 'complete_odds'], ['all'])) AS dataset, * FROM ({IMPUTED_FEATURES}))
)
"""

_SNAPSHOT_COLUMNS = (
    *("match_id", "season", "competition", "match_date", "home_team", "away_team"),
    *("fthg", "ftag", "ftr", "odds_h", "odds_d", "odds_a"),
)
_LATEST_SNAPSHOTS_CTE = f"""
WITH runs AS (
    SELECT dataset, run_stamp FROM match_snapshots WHERE folder = 'intermediate' GROUP BY dataset, run_stamp
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY max(modified_at) DESC, run_stamp DESC NULLS LAST) = 1
),
newest AS (
    SELECT s.dataset, {comma_join(_SNAPSHOT_COLUMNS)}
    FROM match_snapshots s JOIN runs r ON s.dataset = r.dataset AND s.run_stamp IS NOT DISTINCT FROM r.run_stamp
    WHERE folder = 'intermediate'
),
published AS (SELECT dataset, {comma_join(_SNAPSHOT_COLUMNS)} FROM match_snapshots WHERE folder = 'processed')
"""

LATEST_SNAPSHOTS = (
    f"{_LATEST_SNAPSHOTS_CTE} SELECT * FROM runs JOIN newest USING (dataset)"
)

PUBLISHED_DIFFERENCES = f"""{_LATEST_SNAPSHOTS_CTE}
SELECT dataset, run_stamp,
    count(*) FILTER (part = 1) AS snapshot_rows, count(*) FILTER (part = 2) AS published_rows,
    count(*) FILTER (part = 3) AS only_in_snapshot, count(*) FILTER (part = 4) AS only_in_published,
    max(part) < 3 AS identical
FROM (
    SELECT dataset, 1 AS part FROM newest
    UNION ALL SELECT dataset, 2 FROM published
    UNION ALL SELECT dataset, 3 FROM (FROM newest EXCEPT ALL FROM published)
    UNION ALL SELECT dataset, 4 FROM (FROM published EXCEPT ALL FROM newest)
) LEFT JOIN runs USING (dataset)
GROUP BY ALL
"""

SNAPSHOT_NULLS = f"""{_LATEST_SNAPSHOTS_CTE}
SELECT dataset, column_name, run_stamp, nulls,
    (row_number() OVER (PARTITION BY dataset ORDER BY nulls DESC, column_name))::INT AS null_rank, row_count,
    (sum(nulls) OVER (PARTITION BY dataset))::BIGINT AS total_nulls, total_nulls = 0 AS passed
FROM runs JOIN (
    SELECT dataset, count(*) AS row_count, unnest({list(_SNAPSHOT_COLUMNS)}) AS column_name,
        unnest([{comma_join(f"count(*) - count({name})" for name in _SNAPSHOT_COLUMNS)}]) AS nulls
    FROM newest GROUP BY dataset
) USING (dataset)
"""
