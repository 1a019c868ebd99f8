"""Builders for small test DataFrames. All teams, results and odds are synthetic."""

import datetime
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from touchline.frames.columns import create_local_df
from touchline.schema import (
    MATCH_TYPES,
    SEASON_FILE_TYPES,
    UNIFIED_TYPES,
    UPDATE_TYPES,
    to_ddl,
)

FIRST_DAY = datetime.date(2020, 9, 12)
NOON = datetime.datetime(2025, 10, 1, 12, tzinfo=datetime.timezone.utc)
UNIFIED_TEXT_TYPES = {**dict.fromkeys(UNIFIED_TYPES, "string"), "row_id": "bigint"}

_DEFAULT_FIELDS = {
    "season": "20-21",
    "division": "1",
    "competition": "north",
    "div_code": "N1",
}


def day(offset: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(days=offset)


def table(spark: SparkSession, types: Mapping[str, str], rows: list[dict]) -> DataFrame:
    return create_local_df(
        spark, [tuple(map(row.get, types)) for row in rows], to_ddl(types)
    )


def make_match(
    offset: int | None = 0, home="Ash", away="Birch", fthg=1, ftag=0, **overrides
) -> dict:
    """Build a match record ``offset`` days into the season, deriving the result from the goals."""
    result = (
        "D" if fthg == ftag or None in (fthg, ftag) else "H" if fthg > ftag else "A"
    )
    date = None if offset is None else day(offset)
    fields = {
        "match_date": date,
        "home_team": home,
        "away_team": away,
        "fthg": fthg,
        "ftag": ftag,
        "ftr": result,
    }
    return {**_DEFAULT_FIELDS, **fields, **overrides}


def matches(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a matches DataFrame. ``match_id`` defaults to the zero-based row index."""
    return table(
        spark,
        MATCH_TYPES,
        [{"match_id": index, **row} for index, row in enumerate(rows)],
    )


def make_unified_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a string-typed unified DataFrame. Each row overrides the defaults for a valid home win."""
    defaults = {
        **_DEFAULT_FIELDS,
        "match_date": "12/09/20",
        "home_team": "Ash",
        "away_team": "Birch",
    }
    defaults |= {"fthg": "1", "ftag": "0", "ftr": "H"}
    return table(
        spark,
        UNIFIED_TEXT_TYPES,
        [{"row_id": index, **defaults, **row} for index, row in enumerate(rows)],
    )


def make_update(
    update_id: int,
    match_id: int,
    hour_offset: int,
    record: dict,
    annulled: bool = False,
) -> dict:
    issued_at = NOON + datetime.timedelta(hours=hour_offset)
    return {
        **record,
        "update_id": update_id,
        "match_id": match_id,
        "issued_at": issued_at,
        "annulled": annulled,
    }


def make_updates_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, UPDATE_TYPES, list(rows))


def season_files(spark: SparkSession, contents: Mapping[str, bytes]) -> DataFrame:
    return create_local_df(
        spark,
        [(path, NOON, content) for path, content in contents.items()],
        to_ddl(SEASON_FILE_TYPES),
    )


def write_tree(root: Path, contents: Mapping[str, bytes]) -> str:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def column(df: DataFrame, name: str, order: str = "match_id") -> list:
    return [value for (value,) in df.orderBy(order).select(name).collect()]


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )
