"""DuckDB reference SQL that computes the expected results of the profiling, validation and cleaning queries."""

from touchline.queries.cells_sql import (
    parse_date,
    divide_half_even,
    comma_join,
    parse_number,
    result,
    start_year,
    trim,
    parse_integer,
)
from touchline.schema import (
    BOOKMAKER_COLUMNS,
    BOOKMAKERS,
    CARDS,
    GOALS,
    MATCH_TYPES,
    UNIFIED_TYPES,
)

_TEXT_TYPES = {**dict.fromkeys(UNIFIED_TYPES, "string"), "row_id": "bigint"}
_CONTEXT_COLUMNS = "row_id, season, competition, division, div_code, match_date, home_team, away_team, fthg, ftag, ftr"


def _coalesce_odds_expr(outcome: str) -> str:
    return f"coalesce({comma_join(parse_number(bookmaker + outcome) for bookmaker in BOOKMAKERS)})"


def _odds_source_expr(outcome: str) -> str:
    columns = [bookmaker + outcome for bookmaker in BOOKMAKERS]
    return (
        "CASE "
        + " ".join(
            f"WHEN {parse_number(name)} IS NOT NULL THEN '{name}'" for name in columns
        )
        + " END"
    )


def _mode_sql(table: str, column: str) -> str:
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _fill_nulls_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE (
        {comma_join(f"coalesce({name}, {_mode_sql(table, name)}) AS {name}" for name in CARDS)},
        coalesce(hthg, fthg) AS hthg, coalesce(htag, ftag) AS htag,
        coalesce(nullif({trim("htr")}, ''), {result("ftr")}) AS htr)
    FROM {table}"""


_MERGED_ODDS_EXPRS = comma_join(
    f"{_coalesce_odds_expr(outcome)} AS odds_{outcome}" for outcome in "hda"
)

_QUALITY_RULES = {
    "invalid_result": f"{result('ftr')} IS NULL",
    "incomplete": f"({result('ftr')} IS NULL OR {parse_integer('fthg')} IS NULL OR {parse_integer('ftag')} IS NULL)",
    "missing_teams": f"{trim('concat(home_team, away_team)')} = ''",
    "missing_away_odds": f"{_coalesce_odds_expr('a')} IS NULL",
    "excluded_season": f"""coalesce(lower({trim("competition")}) = 'superliga_griega'
        AND {trim("season")} IN ('00-01', '02-03', '03-04', '04-05'), false)""",
}
_RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, {_CONTEXT_COLUMNS} FROM unified_matches WHERE {predicate}"
    for name, predicate in _QUALITY_RULES.items()
)

TYPED_MATCHES = f"""
SELECT row_id, season, {start_year("season")} AS season_start_year, division, competition, div_code,
    {parse_date("match_date")} AS match_date, match_time, home_team, away_team, referee,
    {result("ftr")} AS ftr, {result("htr")} AS htr,
    {comma_join(f"{parse_integer(name)} AS {name}" for name, data_type in UNIFIED_TYPES.items() if data_type == "int")},
    {comma_join(f"{parse_number(name)} AS {name}" for name, data_type in UNIFIED_TYPES.items() if data_type == "double")}
FROM unified_matches
"""

_RETAINED_TEXT_COLUMNS = (
    "season",
    "division",
    "competition",
    "div_code",
    "match_date",
    "home_team",
    "away_team",
)


def build_cleaning_ctes(unified_table: str) -> str:
    """Build the CTEs that apply every cleaning step to a unified table, ending with ``cleaned``."""
    null_if_sparse_exprs = comma_join(
        f"if(2 * count({name}) OVER () >= count(*) OVER (), {name}, NULL) AS {name}"
        for name in (
            *_RETAINED_TEXT_COLUMNS,
            *GOALS,
            *CARDS,
            "ftr",
            "htr",
            *BOOKMAKER_COLUMNS,
        )
    )
    incomplete_ratio = divide_half_even(
        "count_if(fthg + ftag IS NULL OR ftr IS NULL) OVER league",
        "count(*) OVER league",
        4,
    )
    return f"""
    WITH dense AS MATERIALIZED (SELECT row_id, {null_if_sparse_exprs} FROM {unified_table}),
    parsed AS MATERIALIZED (
        SELECT row_id, {comma_join(_RETAINED_TEXT_COLUMNS)},
            {comma_join(f"{parse_integer(name)} AS {name}" for name in ("fthg", "ftag"))}, {result("ftr")} AS ftr,
            {comma_join(f"{parse_integer(name)} AS {name}" for name in ("hthg", "htag"))}, htr,
            {comma_join(f"{parse_integer(name)} AS {name}" for name in ("hy", "hr", "ay", "ar"))}, {_MERGED_ODDS_EXPRS}
        FROM dense
    ),
    reliable AS (
        SELECT * FROM parsed
        WINDOW league AS (
            PARTITION BY competition, season, if((SELECT count(division) FROM dense) > 0, division, div_code))
        QUALIFY {incomplete_ratio} <= 0.1
    ),
    with_result AS (SELECT * FROM reliable WHERE ftr IS NOT NULL),
    kept AS MATERIALIZED (SELECT * FROM with_result WHERE NOT {_QUALITY_RULES["excluded_season"]}),
    cleaned AS MATERIALIZED ({_fill_nulls_sql("kept")})
    """


CLEANED_MATCHES = f"{build_cleaning_ctes('unified_matches')} SELECT * FROM cleaned"

_AUDIT_STEPS = [
    ("incomplete_groups", "rows", "parsed", "reliable"),
    ("invalid_result", "rows", "reliable", "with_result"),
    ("excluded_seasons", "rows", "with_result", "kept"),
    *[
        (n, "nulls", f"kept WHERE {n} IS NULL", f"cleaned WHERE {n} IS NULL")
        for n in (*CARDS, "hthg", "htag")
    ],
    (
        "htr",
        "nulls",
        f"kept WHERE coalesce({trim('htr')}, '') = ''",
        "cleaned WHERE htr IS NULL",
    ),
]
_AUDIT_ROWS = comma_join(
    f"('{step}', '{measure}', (SELECT count(*) FROM {before}), (SELECT count(*) FROM {after}))"
    for step, measure, before, after in _AUDIT_STEPS
)

CLEANING_AUDIT = f"""{build_cleaning_ctes("unified_matches")}
SELECT *, count_before - count_after AS count_change
FROM (VALUES {_AUDIT_ROWS}) AS steps(step_name, measure, count_before, count_after)
"""


def _profile_sql(table: str, column_types: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
            count({name}) AS non_null, count(*) - count({name}) AS nulls,
            {divide_half_even("100 * nulls", "count(*)", 2)} AS null_pct,
            count(DISTINCT {name}) AS distinct_values FROM {table}"""
        for name, data_type in column_types.items()
    )


COLUMN_PROFILES = f"{_profile_sql('unified_matches', _TEXT_TYPES)} UNION ALL {_profile_sql('match_results', MATCH_TYPES)}"

NULL_RATES = f"""
SELECT column_name, nulls, 100 * nulls / nullif(nulls + non_null, 0) AS null_pct, nulls > non_null AS is_sparse,
    (row_number() OVER (ORDER BY nulls DESC, column_name))::INT AS null_rank
FROM ({_profile_sql("unified_matches", _TEXT_TYPES)})
WHERE column_name <> 'row_id'
"""

INCOMPLETE_GROUPS = f"""
SELECT *, {divide_half_even("uninformed_count", "total", 4)} AS uninformed_ratio, uninformed_ratio > 0.1 AS removed
FROM (
    SELECT division, competition, season, count(*) AS total,
        count(*) FILTER ({_QUALITY_RULES["incomplete"]}) AS uninformed_count
    FROM unified_matches GROUP BY ALL
)
WHERE uninformed_count > 0
"""

REMOVED_SEASONS = f"""
SELECT reason, competition, season, count(DISTINCT [division]) AS divisions, count(*) AS rows_removed
FROM (
    SELECT m.*, CASE WHEN g.removed THEN 'incomplete' WHEN m.excluded THEN 'excluded' END AS reason
    FROM (SELECT *, {_QUALITY_RULES["excluded_season"]} AND NOT {_QUALITY_RULES["invalid_result"]} AS excluded FROM unified_matches) m
    LEFT JOIN ({INCOMPLETE_GROUPS}) g ON m.division IS NOT DISTINCT FROM g.division
        AND m.competition IS NOT DISTINCT FROM g.competition AND m.season IS NOT DISTINCT FROM g.season
)
WHERE reason IS NOT NULL
GROUP BY ALL
"""

VIOLATIONS_BY_GROUP = f"""
SELECT rule_name, division, competition, season, count(*) AS offending_rows,
    (row_number() OVER (
        PARTITION BY rule_name ORDER BY count(*) DESC, division NULLS LAST, competition NULLS LAST, season NULLS LAST
    ))::INT AS group_rank
FROM ({_RULE_VIOLATIONS})
WHERE rule_name <> 'incomplete'
GROUP BY rule_name, division, competition, season
"""

INVALID_ROWS_PREVIEW = f"""
SELECT rule_name, (row_number() OVER (PARTITION BY rule_name ORDER BY row_id))::INT AS preview_no, {_CONTEXT_COLUMNS}
FROM ({_RULE_VIOLATIONS})
WHERE rule_name <> 'excluded_season'
QUALIFY preview_no <= CASE rule_name WHEN 'incomplete' THEN 30 WHEN 'missing_away_odds' THEN 5 ELSE 50 END
"""

ROWS_WITHOUT_TEAMS = f"SELECT {_CONTEXT_COLUMNS} FROM unified_matches WHERE {_QUALITY_RULES['missing_teams']}"

CONSISTENCY_ISSUES = """
SELECT match_id, issue, competition, season, if(issue = 'repeated_match', first_id, NULL) AS first_match_id
FROM (
    SELECT *, unnest([
        if(ftr <> ['A', 'D', 'H'][sign(fthg::BIGINT - ftag) + 2], 'result_against_goals', NULL),
        if(hthg > fthg OR htag > ftag, 'half_time_above_full_time', NULL),
        if(home_team = away_team, 'same_team', NULL),
        if(odds_h <= 1 OR odds_d <= 1 OR odds_a <= 1, 'impossible_odds', NULL),
        if(first_id < match_id, 'repeated_match', NULL)]) AS issue
    FROM match_results LEFT JOIN (
        SELECT competition, match_date, home_team, away_team, min(match_id) AS first_id FROM match_results GROUP BY ALL
    ) USING (competition, match_date, home_team, away_team)
)
WHERE issue IS NOT NULL
"""

MERGED_ODDS = f"""
SELECT row_id, {_MERGED_ODDS_EXPRS}, {comma_join(f"{_odds_source_expr(outcome)} AS odds_source_{outcome}" for outcome in "hda")}
FROM unified_matches
"""

_BOOKMAKER_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{outcome.upper()}' AS outcome, '{bookmaker}' AS bookmaker, {priority} AS place, count(*) AS total,
        count(*) - count({parse_number(bookmaker + outcome)}) AS rows_missing, count(odds_{outcome}) AS covered,
        count(*) FILTER (odds_source_{outcome} = '{bookmaker}{outcome}') AS rows_supplied FROM merged"""
    for outcome in "hda"
    for priority, bookmaker in enumerate(BOOKMAKERS)
)
_MERGED_ODDS_CTE = f"WITH merged AS MATERIALIZED (SELECT * FROM unified_matches JOIN ({MERGED_ODDS}) USING (row_id))"

ODDS_COVERAGE = f"""{_MERGED_ODDS_CTE}
SELECT outcome, bookmaker, rows_missing, rows_supplied,
    (row_number() OVER (PARTITION BY outcome ORDER BY rows_supplied DESC, place))::INT AS source_rank,
    total - covered AS merged_missing, {divide_half_even("100 * covered", "total", 2)} AS coverage_pct
FROM ({_BOOKMAKER_COVERAGE})
"""

FALLBACK_ODDS_PREVIEW = _MERGED_ODDS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{outcome.upper()}' AS outcome, (row_number() OVER (ORDER BY row_id))::INT AS preview_no,
        row_id, season, competition, match_date, home_team, away_team,
        b365{outcome} AS cell_before, odds_{outcome} AS odds_after, odds_source_{outcome} AS odds_source
    FROM merged WHERE odds_source <> 'b365{outcome}' QUALIFY preview_no <= 10"""
    for outcome in "hda"
)

FILLED_CARDS_AND_HALF_TIME = f"SELECT match_id, hy, ay, hr, ar, hthg, htag, htr FROM ({_fill_nulls_sql('match_results')})"

RECENT_LEAGUE = f"""
SELECT row_id, season, {start_year("season")} AS start_year, match_date, competition, div_code,
    home_team, away_team, fthg, ftag, ftr, {_MERGED_ODDS_EXPRS}
FROM unified_matches
WHERE start_year >= 2018 AND (regexp_matches(lower(competition), 'la[ _]?liga') OR upper(div_code) = 'SP1')
"""

REMOVED_ROWS_BY_GROUP = f"""{build_cleaning_ctes("unified_matches")},
fates AS (
    SELECT season, competition, group_division,
        CASE WHEN row_id NOT IN (SELECT row_id FROM reliable) THEN 'incomplete'
            WHEN row_id NOT IN (SELECT row_id FROM with_result) THEN 'invalid_result'
            WHEN row_id NOT IN (SELECT row_id FROM kept) THEN 'excluded' END AS reason,
        count(*) OVER league AS total,
        count(*) FILTER (fthg IS NULL OR ftag IS NULL OR ftr IS NULL) OVER league AS uninformed_count
    FROM (SELECT *, if((SELECT count(division) FROM dense) > 0, division, div_code) AS group_division FROM parsed)
    WINDOW league AS (PARTITION BY competition, season, group_division)
)
SELECT reason, season, competition, group_division AS division, total, uninformed_count,
    {divide_half_even("uninformed_count", "total", 4)} AS uninformed_ratio, count(*) AS rows_removed
FROM fates WHERE reason IS NOT NULL GROUP BY ALL
"""
