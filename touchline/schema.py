"""Column names and types of the match tables."""

from collections.abc import Mapping

RESULTS = ("H", "D", "A")
SIDES = ("home", "away")
ODDS = ("odds_h", "odds_d", "odds_a")
GOALS = ("fthg", "ftag", "hthg", "htag")
CARDS = ("hy", "ay", "hr", "ar")
LEAGUE_SEASON = ("competition", "season")

# Sort order for exported tables, with nulls last.
CHRONOLOGICAL_SORT_KEYS = (
    "match_date",
    "competition",
    "season",
    "div_code",
    "match_id",
)

# Column prefixes of the bookmakers whose odds are merged, in order of preference.
BOOKMAKERS = ("b365", "bw", "wh", "vc", "iw")
BOOKMAKER_COLUMNS = tuple(
    f"{bookmaker}{outcome}" for bookmaker in BOOKMAKERS for outcome in "hda"
)

# Match schema: one row per played match.
MATCH_TYPES = {
    "match_id": "bigint",
    "season": "string",
    "division": "string",
    "competition": "string",
    "div_code": "string",
    "match_date": "date",
    "home_team": "string",
    "away_team": "string",
    "fthg": "int",
    "ftag": "int",
    "ftr": "string",
    "hthg": "int",
    "htag": "int",
    "htr": "string",
    "hy": "int",
    "hr": "int",
    "ay": "int",
    "ar": "int",
    "odds_h": "double",
    "odds_d": "double",
    "odds_a": "double",
    "home_xg": "double",
    "away_xg": "double",
}
MATCH_COLUMNS = tuple(MATCH_TYPES)

# Fixture columns: one row per upcoming match.
FIXTURE_COLUMNS = (*MATCH_COLUMNS[: MATCH_COLUMNS.index("fthg")], *ODDS)

# Result feed schema: each message carries a full version of a match record.
UPDATE_TYPES = {
    "update_id": "bigint",
    "match_id": "bigint",
    "issued_at": "timestamp",
    "annulled": "boolean",
    **MATCH_TYPES,
}

# Season file schema: one row per file in the download folder.
SEASON_FILE_TYPES = {
    "file_path": "string",
    "modified_at": "timestamp",
    "file_bytes": "binary",
}

# Logical column types of the unified table, which stores every value as a string.
UNIFIED_TYPES = {
    "row_id": "bigint",
    **dict.fromkeys(("season", "division", "competition", "div_code"), "string"),
    "match_date": "date",
    **dict.fromkeys(
        ("match_time", "home_team", "away_team", "referee", "ftr", "htr"), "string"
    ),
    **dict.fromkeys((*GOALS, *CARDS), "int"),
    **dict.fromkeys(
        (
            "home_shots",
            "away_shots",
            "hst",
            "ast",
            "hc",
            "ac",
            "hf",
            "af",
            "attendance",
        ),
        "int",
    ),
    **dict.fromkeys(("hxg", "axg", *BOOKMAKER_COLUMNS, "psh", "psd", "psa"), "double"),
    **dict.fromkeys(("b365_over25", "b365_under25", "ahh"), "double"),
}

# Header aliases for expected goals, in order of preference.
XG_HEADERS = {
    "home": ("xG_home", "xg_home", "home_xg", "HXG", "HXg", "HXG_total"),
    "away": ("xG_away", "xg_away", "away_xg", "AXG", "AXg", "AXG_total"),
}

# Source headers of the eight columns that identify a match, in unified table order.
IDENTIFYING_HEADERS = {
    "season": "Season",
    "division": "Division",
    "competition": "Competition",
    "div_code": "Div",
    "match_date": "Date",
    "match_time": "Time",
    "home_team": "HomeTeam",
    "away_team": "AwayTeam",
}

# Maps each column to its season file header. Defaults to the uppercase column name.
SOURCE_HEADERS = {
    **{name: name.upper() for name in (*UNIFIED_TYPES, *ODDS) if name != "row_id"},
    **IDENTIFYING_HEADERS,
    "home_shots": "HS",
    "away_shots": "AS",
    "attendance": "Attendance",
    "referee": "Referee",
    "b365_over25": "B365>2.5",
    "b365_under25": "B365<2.5",
    "ahh": "AHh",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
