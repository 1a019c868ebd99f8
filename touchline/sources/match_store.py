"""A persistent match table that supports merging new, corrected and annulled results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.frames.columns import create_local_df
from touchline.frames.hot_groups import group_hash
from touchline.operators import updates
from touchline.schema import LEAGUE_SEASON, MATCH_COLUMNS, MATCH_TYPES, to_ddl
from touchline.sources.keyed_table import KeyedTable, range_bucket_expr

# Maps a changelog to a derived table's new rows and the keys they replace.
RefreshFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


class MatchStore:
    """Stores each match's current version. Annulled matches remain as tombstones, so stale updates cannot restore them.

    Matches are bucketed by ID range, so a merge reads only the buckets its updates affect. ``by_league``
    maintains a second copy, bucketed by competition and season, for :meth:`matches_around`.
    """

    def __init__(self, spark: SparkSession, location: str, by_league: bool = False):
        self._spark = spark
        layouts = [
            range_bucket_expr("match_id"),
            *([group_hash(LEAGUE_SEASON)] if by_league else []),
        ]
        self._table = KeyedTable(spark, location, ["match_id"], layouts)

    def version(self) -> int | None:
        """Return the number of committed merges, or None if the store does not exist."""
        return self._table.version()

    def start_from(self, matches_df: DataFrame | None = None) -> "MatchStore":
        """Initialize the store from ``matches_df``, or as empty if omitted. Does nothing if the store exists."""
        if self.version() is None:
            initial_df = (
                create_local_df(self._spark, [], to_ddl(MATCH_TYPES))
                if matches_df is None
                else matches_df
            )
            self._table.create(updates.build_initial_versions(initial_df))
        return self

    def merge(self, updates_df: DataFrame) -> None:
        """Atomically upsert the latest update for each match, if it is newer than the stored version."""
        newer_df = updates.filter_newer_versions(
            updates.get_latest_versions(updates_df), self._table.read(only=updates_df)
        )
        self._table.replace(newer_df, self.version() + 1)

    def versions(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current version of every match, or of those in ``only``, including annulled matches."""
        return self._table.read(only)

    def matches(self, *extra_columns: str) -> DataFrame:
        """Return the current matches, excluding annulled ones."""
        return (
            self.versions()
            .filter("NOT annulled")
            .selectExpr(*MATCH_COLUMNS, *extra_columns)
        )

    def matches_around(self, lookup_df: DataFrame) -> DataFrame:
        """Return non-annulled matches, pruning buckets by the competition seasons in ``lookup_df``."""
        return (
            self._table.read_around(lookup_df, layout=1)
            .filter("NOT annulled")
            .select(*MATCH_COLUMNS)
        )

    def bring_up_to_date(
        self, derived_table: KeyedTable, refresh_fn: RefreshFn
    ) -> None:
        """Incrementally refresh a derived table with the merges it has not yet processed.

        The store's version number is committed together with the data, so each merge is applied
        exactly once, even if a run is interrupted.
        """
        applied_version = derived_table.version()
        latest_version = self.version()
        if applied_version < latest_version:
            refreshed_df, stale_keys_df = refresh_fn(
                updates.build_changelog(
                    self._table.written_between(applied_version, latest_version)
                )
            )
            derived_table.replace(refreshed_df, latest_version, cleared=stale_keys_df)
