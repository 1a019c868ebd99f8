"""Incrementally refresh the lite table from the match store."""

from pyspark.sql import DataFrame, SparkSession

from touchline.frames.checkpoints import stored
from touchline.frames.columns import cast_columns
from touchline.operators.features import (
    LITE_COLUMNS,
    LITE_MATCH,
    lite_features,
    with_lite_features,
)
from touchline.operators.head_to_head import with_head_to_head
from touchline.operators.hot_spots import HotSpots
from touchline.operators.updates import find_affected_seasons, select_seasons_with_h2h
from touchline.schema import LEAGUE_SEASON, UPDATE_TYPES
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.match_store import MatchStore
from touchline.sources.matches import read_matches
from touchline.sources.tables import read_table


def refresh_lite_table(
    spark: SparkSession, store: MatchStore, table_path: str
) -> DataFrame:
    """Refresh the lite table at ``table_path`` to the store's current version, and return it.

    The first call does a full build. Later calls recompute and overwrite only the competition seasons
    that may be affected by merges since the last refresh.
    """
    lite_table = KeyedTable(spark, table_path, LEAGUE_SEASON)
    if lite_table.version() is None:
        lite_table.create(lite_features(store.matches()), store.version())

    def recompute_affected_seasons(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        # Materialize the matches: they are read several times, and each read would otherwise repeat the merge.
        matches = stored(store.matches(), "merged-matches")
        seasons = stored(find_affected_seasons(changes, matches), "affected-seasons")
        input_matches = stored(
            select_seasons_with_h2h(matches, seasons, "_affected"), "affected-matches"
        )
        hot_spots = HotSpots.of(input_matches)
        affected_matches = with_head_to_head(input_matches, hot=hot_spots).filter(
            "_affected"
        )
        return (
            with_lite_features(affected_matches, LITE_MATCH, hot_spots).selectExpr(
                *LITE_COLUMNS
            ),
            seasons,
        )

    store.bring_up_to_date(lite_table, recompute_affected_seasons)
    return lite_table.read()


def apply_updates(
    spark: SparkSession, source: str, messages: str, folder: str
) -> DataFrame:
    """Upsert stored result messages into the match store in ``folder``, and return the refreshed lite table.

    The first run initializes the store and the lite table from the matches at ``source``.
    """
    store = MatchStore(spark, f"{folder}/matches")
    if store.version() is None:
        refresh_lite_table(
            spark, store.start_from(read_matches(spark, source)), f"{folder}/lite"
        )
    store.merge(
        cast_columns(
            read_table(spark, messages, "table of result messages"), UPDATE_TYPES
        )
    )
    return refresh_lite_table(spark, store, f"{folder}/lite")
