"""Small extracts of the large tables for manual inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, upper

from touchline.frames.checkpoints import stored
from touchline.frames.joins import join_null_safe
from touchline.frames.ordering import nulls_last, number_rows
from touchline.functions.dates import season_start_year
from touchline.functions.text import quote_identifier, trim_whitespace
from touchline.operators.features import full_features
from touchline.schema import LEAGUE_SEASON

# Competition name variants and division code for Spain's top division.
LEAGUE_NAMES = ("la liga", "laliga", "la_liga")
LEAGUE_CODES = ("SP1",)
RECENT_FROM_YEAR = 2018


def extract_recent_league(
    matches: DataFrame,
    league_names: Sequence[str] = LEAGUE_NAMES,
    league_codes: Sequence[str] = LEAGUE_CODES,
    from_year: int = RECENT_FROM_YEAR,
) -> DataFrame:
    """Return a league's matches for seasons starting in ``from_year`` or later, adding ``start_year``.

    The league is identified by competition name substring or by division code.
    """
    in_league = upper("div_code").isin(*[code.upper() for code in league_codes])
    for name in league_names:
        in_league |= lower("competition").contains(name.lower())
    league_df = matches.filter(in_league).withColumn(
        "start_year", season_start_year("season")
    )
    return league_df.filter(col("start_year") >= from_year)


def extract_team_season(matches: DataFrame, team: str, season: str) -> DataFrame:
    """Return a team's matches for one season with the full features, numbered by date in ``match_no``.

    Team names are trimmed and compared case-insensitively. Only the rows the features depend on are processed:
    the competition seasons the team played in, plus its matches from other seasons for head-to-head history.
    """
    team_key = team.strip().lower()
    has_team = lower(trim_whitespace("home_team")).eqNullSafe(team_key) | lower(
        trim_whitespace("away_team")
    ).eqNullSafe(team_key)
    in_season = trim_whitespace("season").eqNullSafe(season)
    league_keys_df = (
        matches.filter(in_season & has_team).select(*LEAGUE_SEASON).distinct()
    )
    league_matches_df = join_null_safe(
        matches.filter(in_season), league_keys_df, LEAGUE_SEASON, "left_semi"
    )
    relevant_df = stored(
        league_matches_df.unionByName(matches.filter(~in_season & has_team)),
        "team-matches",
    )

    extract_df = full_features(relevant_df).filter(in_season & has_team)
    numbered_df = number_rows(
        extract_df, [], nulls_last("match_date", "match_id"), "match_no"
    )
    return numbered_df.selectExpr(
        "match_no", *map(quote_identifier, extract_df.columns)
    )
