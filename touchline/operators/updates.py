"""Process the result feed: deduplicate match versions, build a changelog and find the affected seasons.

Every message contains a full match record. The version with the latest ``issued_at`` is current, with ties
broken by the highest ``update_id``, so out-of-order and duplicate deliveries do not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, lit, max_by, struct

from touchline.frames.columns import ensure_columns
from touchline.frames.joins import join_null_safe, semi_join_null_safe
from touchline.operators.head_to_head import (
    LOOK_BACK_DAYS,
    PAIR_KEYS,
    HAS_PAIR_AND_DATE,
    with_pair,
)
from touchline.schema import (
    LEAGUE_SEASON,
    MATCH_COLUMNS,
    MATCH_TYPES,
    UPDATE_TYPES,
    to_ddl,
)

# Columns retained from a superseded version, so that downstream tables can retract it.
_PREVIOUS_VALUE_COLUMNS = (
    "competition",
    "season",
    "match_date",
    "home_team",
    "away_team",
    "fthg",
    "ftag",
    "ftr",
)
_PREVIOUS_TYPE = (
    f"struct<{to_ddl({name: MATCH_TYPES[name] for name in _PREVIOUS_VALUE_COLUMNS})}>"
)

STORED_TYPES = {**UPDATE_TYPES, "change_kind": "string", "previous": _PREVIOUS_TYPE}


def _to_stored_schema(versions: DataFrame) -> DataFrame:
    return ensure_columns(versions, STORED_TYPES).selectExpr(*STORED_TYPES)


def get_latest_versions(updates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest version of each match, with any extra aggregates. Supports batch and streaming input."""
    value_columns = [name for name in UPDATE_TYPES if name != "match_id"]
    latest_version = max_by(
        struct(*value_columns), struct("issued_at", "update_id")
    ).alias("_newest")
    return (
        updates.groupBy("match_id")
        .agg(latest_version, *extra_aggs)
        .select("*", "_newest.*")
        .drop("_newest")
    )


def build_initial_versions(matches: DataFrame) -> DataFrame:
    """Convert matches to their initial stored versions. ``issued_at`` is null, so any update supersedes them."""
    return _to_stored_schema(
        matches.selectExpr(*MATCH_COLUMNS, "false AS annulled", "'kept' AS change_kind")
    )


def filter_newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming versions that are new or supersede stored ones, with ``change_kind`` and ``previous`` values."""
    existing = stored.selectExpr(
        "match_id",
        "struct(issued_at, update_id) AS _held_version",
        "change_kind AS _held_kind",
        f"IF(annulled, NULL, struct({', '.join(_PREVIOUS_VALUE_COLUMNS)})) AS previous",
    )
    is_newer = "_held_version IS NULL OR struct(issued_at, update_id) > _held_version"
    change_kind = expr("IF(_held_kind IN ('kept', 'updated'), 'updated', 'inserted')")
    newer_versions = incoming.join(existing, "match_id", "left").filter(is_newer)
    return _to_stored_schema(newer_versions.withColumn("change_kind", change_kind))


def build_changelog(versions: DataFrame) -> DataFrame:
    """Build a changelog from stored versions. ``sign`` marks after images (1), before images (-1) and annulments (0)."""
    images = versions.selectExpr(
        "match_id",
        f"stack(2, IF(annulled, 0, 1), struct({', '.join(_PREVIOUS_VALUE_COLUMNS)}), -1, previous) AS (sign, image)",
    )
    return images.filter("image IS NOT NULL").select("match_id", "sign", "image.*")


def find_affected_seasons(
    changes: DataFrame, matches: DataFrame, lookback_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Return the competition seasons whose features may be affected by :func:`build_changelog` changes.

    These are the old and new seasons of the changed matches, plus any season in which the same two
    teams meet again within the head-to-head lookback period.
    """
    changes = changes.filter("sign <> 0")
    # Collect distinct dates, so the set size is bounded by the date range no matter how many matches changed.
    changed_dates = (
        with_pair(changes.filter(HAS_PAIR_AND_DATE))
        .groupBy(*PAIR_KEYS)
        .agg(collect_set("match_date").alias("_days"))
    )
    rematches = join_null_safe(
        with_pair(matches.filter(HAS_PAIR_AND_DATE)), changed_dates, PAIR_KEYS
    ).filter(
        f"exists(_days, day -> datediff(match_date, day) BETWEEN 1 AND {lookback_days})"
    )
    return (
        changes.select(*LEAGUE_SEASON)
        .union(rematches.select(*LEAGUE_SEASON))
        .distinct()
    )


def select_seasons_with_h2h(
    matches: DataFrame, seasons: DataFrame, flag_column: str
) -> DataFrame:
    """Return the matches in ``seasons`` (``flag_column`` true) and their head-to-head matches in other seasons (false)."""
    season_matches = join_null_safe(matches, seasons, LEAGUE_SEASON, "left_semi")
    pairs = (
        with_pair(season_matches.filter(HAS_PAIR_AND_DATE))
        .select(*PAIR_KEYS)
        .distinct()
    )
    other_matches = with_pair(
        join_null_safe(
            matches.filter(HAS_PAIR_AND_DATE), seasons, LEAGUE_SEASON, "left_anti"
        )
    )
    h2h_matches = semi_join_null_safe(other_matches, pairs, PAIR_KEYS).select(
        *matches.columns
    )
    return season_matches.withColumn(flag_column, lit(True)).union(
        h2h_matches.withColumn(flag_column, lit(False))
    )
