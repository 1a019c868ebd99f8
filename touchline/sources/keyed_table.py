"""A merge-on-read Parquet table that supports upserts, deletes and lookups by key.

The table is stored in generations. Each is a folder with a bucketed base and a few deltas, and only the
latest is listed. A base is either a full snapshot or a compaction of all deltas since the last snapshot.
A write is visible only after Spark commits it, so readers never see a partial change and an interrupted
job can safely be rerun. Files are never deleted; generations older than the latest full snapshot
may be expired by the storage system's retention policy.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from touchline.errors import MissingInputError
from touchline.frames.hot_groups import group_hash
from touchline.frames.joins import (
    join_null_safe,
    union_all,
    semi_join_null_safe,
    anti_join_null_safe,
)
from touchline.session import estimate_input_bytes, get_shuffle_partitions
from touchline.sources.storage import child_names, complete_children

CHANGES_PER_GENERATION = 20

# Compaction writes a full snapshot once the deltas reach this fraction of the last snapshot's size.
CHANGED_SHARE_PER_COPY = 0.1

# Target stored size of a base's buckets. The bucket count is capped at the number of shuffle partitions.
BUCKET_BYTES = 16 << 20

_CHANGE_NAME = "change"
_VERSION = "_version"
_REMOVED = "_removed"
_BUCKET = "_bucket"


def range_bucket_expr(column: str) -> str:
    """Return a bucketing expression that co-locates adjacent IDs, so a batch of recent IDs touches few buckets."""
    return f"shiftright({column}, 12)"


@dataclass(frozen=True, order=True)
class _Generation:
    """A generation that begins at version ``start`` and builds on the full snapshot at version ``copy``."""

    start: int
    copy: int

    @property
    def name(self) -> str:
        return f"{self.start:010d}-{self.copy:010d}"


class KeyedTable:
    """A keyed table stored at ``location``. ``keys`` need not be unique: all rows for a key are replaced together.

    Each base is stored once per entry in ``layouts``. A layout is an integer SQL expression, taken modulo the
    bucket count to assign rows to buckets. The first must depend only on the keys and defaults to their hash.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        layouts: Sequence[str] = (),
        changes_per_generation: int = CHANGES_PER_GENERATION,
    ):
        self._spark = spark
        self._location = location
        self._keys = list(keys)
        self._layouts = list(layouts) or [group_hash(keys)]
        self._changes_per_generation = changes_per_generation
        self._newest: _Generation | None = None
        self._schema: StructType | None = None
        self._bases: dict[tuple[_Generation, int], tuple[DataFrame, int]] = {}

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table does not exist."""
        if self._newest is None:
            self._newest = next(
                filter(self._is_complete, reversed(self._generations())), None
            )
        if self._newest is None:
            return None
        generation, delta_versions = self._state()
        return max(delta_versions, default=generation.start)

    def create(self, rows: DataFrame, version: int = 0) -> None:
        """Write a full snapshot."""
        self._begin(_Generation(version, version), self._stamped(rows, version))

    def replace(
        self, rows: DataFrame, version: int, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key and delete any keys that appear only in ``cleared``."""
        if len(self._state()[1]) >= self._changes_per_generation:
            self._fold_changes()
        delta_df = self._stamped(rows, version)
        if cleared is not None:
            delta_df = union_all(
                [
                    delta_df,
                    self._stamped(cleared.select(self._keys), version, removed=True),
                ]
            )
        delta_df.write.parquet(
            self._folder(self._newest, _CHANGE_NAME, version), mode="overwrite"
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``only`` using bucket pruning."""
        return self._current(
            0, only, None if only is None else only.select(self._keys).distinct()
        )

    def read_around(self, rows: DataFrame, layout: int) -> DataFrame:
        """Return at least the current rows that share a bucket with any of ``rows`` under the given layout index."""
        return self._current(layout, rows, None)

    def written_between(self, after_version: int, end_version: int) -> DataFrame:
        """Return all rows written by deltas in the version range ``(after_version, end_version]``."""
        latest_generation = self._state()[0]
        generations = (
            [latest_generation]
            if latest_generation.start <= after_version
            else self._generations()
        )
        delta_paths = [
            self._folder(generation, _CHANGE_NAME, version)
            for generation in generations
            for version in self._numbers(generation, _CHANGE_NAME)
            if after_version < version <= end_version
        ]
        return self._rows_of(self._read_folders(delta_paths))

    def _folder(self, generation: _Generation, kind: str, number: int) -> str:
        return f"{self._location}/{generation.name}/{kind}-{number:010d}"

    def _numbers(self, generation: _Generation, kind: str) -> list[int]:
        names = complete_children(
            self._spark, f"{self._location}/{generation.name}", f"{kind}-*"
        )
        return sorted(int(name.partition("-")[2]) for name in names)

    def _generations(self) -> list[_Generation]:
        names = child_names(self._spark, self._location, "[0-9]*-[0-9]*")
        return sorted(_Generation(*map(int, name.split("-"))) for name in names)

    def _is_complete(self, generation: _Generation) -> bool:
        return bool(self._numbers(generation, "buckets"))

    def _state(self) -> tuple[_Generation, list[int]]:
        """Return the latest generation and its delta versions."""
        if self._newest is None and self.version() is None:
            raise MissingInputError(f"There is no complete table at {self._location}")
        generation = self._newest
        delta_versions = self._numbers(generation, _CHANGE_NAME)
        # If another writer has compacted the table, its new generation starts at the last delta version.
        for successor in [
            _Generation(start, snapshot)
            for start in delta_versions[-1:]
            for snapshot in (start, generation.copy)
        ]:
            if self._is_complete(successor):
                self._newest = successor
                return self._state()
        return generation, delta_versions

    def _begin(self, generation: _Generation, base_df: DataFrame) -> None:
        num_buckets = max(
            1,
            min(
                math.ceil(estimate_input_bytes(base_df) / BUCKET_BYTES),
                get_shuffle_partitions(self._spark),
            ),
        )
        for index, bucket_expr in enumerate(self._layouts):
            bucketed_df = base_df.withColumn(
                _BUCKET, expr(f"pmod({bucket_expr}, {num_buckets})")
            )
            rebalanced_df = (
                bucketed_df.hint("rebalance", _BUCKET)
                if num_buckets > 1
                else bucketed_df
            )
            rebalanced_df.write.parquet(
                self._folder(generation, "layout", index),
                mode="overwrite",
                partitionBy=_BUCKET,
            )
        # This empty table commits the generation and records its schema and bucket count.
        base_df.limit(0).write.parquet(
            self._folder(generation, "buckets", num_buckets), mode="overwrite"
        )
        self._newest, self._schema = generation, base_df.schema
        self._bases = {
            key: entry
            for key, entry in self._bases.items()
            if key[0].start == generation.copy
        }

    def _fold_changes(self) -> None:
        generation, delta_versions = self._state()
        deltas_df = union_all(self._changes(0, None))
        snapshot_df = self._base(_Generation(generation.copy, generation.copy), 0)
        if estimate_input_bytes(
            deltas_df
        ) >= CHANGED_SHARE_PER_COPY * estimate_input_bytes(snapshot_df):
            self.create(self.read(), delta_versions[-1])
        else:
            self._begin(
                _Generation(delta_versions[-1], generation.copy),
                self._latest(deltas_df).drop(_BUCKET),
            )

    def _read_folders(self, paths: Iterable[str]) -> DataFrame:
        if self._schema is None:
            num_buckets = self._numbers(self._newest, "buckets")[0]
            self._schema = self._spark.read.parquet(
                self._folder(self._newest, "buckets", num_buckets)
            ).schema
        return self._spark.read.schema(
            StructType([*self._schema]).add(_BUCKET, "integer")
        ).parquet(*paths)

    def _base(
        self, generation: _Generation, layout: int, lookup_df: DataFrame | None = None
    ) -> DataFrame:
        # A committed base is immutable, so its files only need to be listed once.
        if (generation, layout) not in self._bases:
            base_df = self._read_folders([self._folder(generation, "layout", layout)])
            self._bases[generation, layout] = (
                base_df,
                self._numbers(generation, "buckets")[0],
            )
        base_df, num_buckets = self._bases[generation, layout]
        if lookup_df is None or num_buckets == 1:
            return base_df
        matching_buckets = (
            lookup_df.selectExpr(f"int(pmod({self._layouts[layout]}, {num_buckets}))")
            .distinct()
            .collect()
        )
        return base_df.filter(
            col(_BUCKET).isin([bucket for (bucket,) in matching_buckets])
        )

    def _changes(self, layout: int, lookup_df: DataFrame | None) -> list[DataFrame]:
        """Return any deltas written since the last full snapshot: compacted ones first, then newer ones."""
        generation, delta_versions = self._state()
        compacted_dfs = (
            [self._base(generation, layout, lookup_df)]
            if generation.start > generation.copy
            else []
        )
        delta_paths = [
            self._folder(generation, _CHANGE_NAME, version)
            for version in delta_versions
        ]
        return compacted_dfs + (
            [self._read_folders(delta_paths)] if delta_paths else []
        )

    def _last_versions(self, deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy(self._keys).agg(F.max(_VERSION).alias(_VERSION))

    def _latest(self, deltas_df: DataFrame) -> DataFrame:
        return join_null_safe(
            deltas_df,
            self._last_versions(deltas_df),
            [*self._keys, _VERSION],
            "left_semi",
        )

    def _current(
        self, layout: int, lookup_df: DataFrame | None, keys: DataFrame | None
    ) -> DataFrame:
        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return rows if keys is None else semi_join_null_safe(rows, keys, self._keys)

        delta_dfs = self._changes(layout, lookup_df)
        snapshot_df = filter_by_keys(
            self._base(
                _Generation(self._newest.copy, self._newest.copy), layout, lookup_df
            )
        )
        if not delta_dfs:
            return self._rows_of(snapshot_df)
        changed_df = filter_by_keys(union_all(delta_dfs))
        unchanged_df = anti_join_null_safe(
            snapshot_df, self._last_versions(changed_df), self._keys
        )
        return self._rows_of(unchanged_df.unionByName(self._latest(changed_df)))

    @staticmethod
    def _stamped(rows: DataFrame, version: int, removed: bool = False) -> DataFrame:
        return rows.withColumns({_REMOVED: lit(removed), _VERSION: lit(version)})

    @staticmethod
    def _rows_of(versioned_df: DataFrame) -> DataFrame:
        return versioned_df.filter(f"NOT {_REMOVED}").drop(_REMOVED, _VERSION, _BUCKET)
