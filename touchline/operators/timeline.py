"""Window functions over team timelines. A timeline is one team's ordered matches in a competition season.

A feature is a SQL window expression built from :data:`EXCLUDE_CURRENT` or :data:`INCLUDE_CURRENT`.
Partitioning depends on data skew:

* A non-skewed competition season is processed in a single partition. After the initial shuffle,
  its timelines, league statistics and home/away pairing need only sorts within the partition.
* A skewed (hot) competition season is repartitioned by team.
* A skewed timeline is split into segments. Each receives the history its windows need from earlier segments:
  overlap rows copied from the last few matches, and a carry-forward row with the season-to-date totals.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    expr,
    lead,
    lit,
)

from touchline.frames.checkpoints import stored
from touchline.frames.columns import with_sql_columns
from touchline.frames.hot_groups import (
    SEGMENT_COLUMN,
    split_into_segments,
    group_hash,
    in_groups,
    partition_count,
)
from touchline.frames.joins import union_all
from touchline.frames.ordering import top_n_per_group
from touchline.operators.hot_spots import HotSpots
from touchline.schema import LEAGUE_SEASON

TIMELINE_KEYS = (*LEAGUE_SEASON, "team")
FORM_MATCHES = 5

# Hash columns for the competition season, the timeline, and whichever of the two is the leading sort key.
LEAGUE_HASH = "_league"
_TIMELINE_HASH = "_timeline"
_LEADING_HASH = "_leading"

HAS_TIMELINE_KEYS = " AND ".join(f"{key} IS NOT NULL" for key in TIMELINE_KEYS)

# Match columns from one team's perspective. Points are derived from the stored result, never from the goals.
_APPEARANCE_FORMULAS = {
    "team": "IF(is_home, home_team, away_team)",
    "opponent": "IF(is_home, away_team, home_team)",
    "goals_for": "IF(is_home, fthg, ftag)",
    "goals_against": "IF(is_home, ftag, fthg)",
    "red_cards": "IF(is_home, hr, ar)",
    "yellow_cards": "IF(is_home, hy, ay)",
    "xg": "IF(is_home, home_xg, away_xg)",
    "goal_diff": "IF(is_home, try_subtract(fthg, ftag), try_subtract(ftag, fthg))",
    "goals_total_match": "try_add(fthg, ftag)",
    "points": "CASE ftr WHEN IF(is_home, 'H', 'A') THEN 3 WHEN 'D' THEN 1 ELSE 0 END",
    "is_draw": "IF(ftr = 'D', 1, 0)",
}

# Each appearance's contribution to the season's running totals.
_MEASURES = {
    "gf_home": "IF(is_home, goals_for, 0)",
    "ga_home": "IF(is_home, goals_against, 0)",
    "pts_home": "IF(is_home, points, 0)",
    "played_home": "IF(is_home, 1, 0)",
    "gf_away": "IF(is_home, 0, goals_for)",
    "ga_away": "IF(is_home, 0, goals_against)",
    "pts_away": "IF(is_home, 0, points)",
    "played_away": "IF(is_home, 0, 1)",
    "pts": "points",
    "played": "1",
}
_MEASURE_COLUMNS = {f"_tally_{name}": formula for name, formula in _MEASURES.items()}

# Row types within a segment, in sort order: carry-forward, overlap, original.
_ROLE = "_role"
_OPENING, _BORROWED, _OWN = range(3)

# An unsplit timeline is a single segment, with a hashed ID to distribute timelines across partitions. A row
# with a null key belongs to no timeline: it gets its own window partition and therefore has no history.
_PARTITION_FORMULAS = {
    _TIMELINE_HASH: f"IF({HAS_TIMELINE_KEYS}, {group_hash(TIMELINE_KEYS)}, match_id)",
    SEGMENT_COLUMN: f"hash({_TIMELINE_HASH}) ^ IF({HAS_TIMELINE_KEYS}, 0, int(is_home))",
    _ROLE: str(_OWN),
}

LEAGUE_PARTITION = (
    f"PARTITION BY {_LEADING_HASH}, {LEAGUE_HASH}, {', '.join(LEAGUE_SEASON)}"
)
_TIMELINE_PARTITION = f"{LEAGUE_PARTITION}, {_TIMELINE_HASH}, team, {SEGMENT_COLUMN}"
_TIMELINE_ORDER = f"ORDER BY {_ROLE}, match_date NULLS LAST, match_id, is_home DESC"


@dataclass(frozen=True)
class HistoryWindow:
    """Builder for SQL windows over a timeline that end ``gap`` rows before the current row."""

    gap: int

    def _frame(self, start: int | str) -> str:
        return f"({_TIMELINE_PARTITION} {_TIMELINE_ORDER} ROWS BETWEEN {start} PRECEDING AND {self.gap} PRECEDING)"

    def last(self, matches: int) -> str:
        """Return the window specification for the latest ``matches`` rows, for use after ``OVER``."""
        return self._frame(matches - 1 + self.gap)

    def latest(self, column: str) -> str:
        """Return SQL for the column's value in the window's latest row, even if it is null."""
        return (
            f"lag({column}, {self.gap}) OVER ({_TIMELINE_PARTITION} {_TIMELINE_ORDER})"
        )

    def total(self, measure: str) -> str:
        """Return SQL for a measure's season-to-date sum, which is null until the first non-null value."""
        return f"sum(_tally_{measure}) OVER {self._frame('UNBOUNDED')}"

    def venue_sum(self, column: str, venue_condition: str, matches: int) -> str:
        """Return SQL for the column's sum over the latest ``matches`` rows at one venue, with unbounded lookback."""
        rolling_sum = f"sum({column}) OVER ({_TIMELINE_PARTITION}, is_home {_TIMELINE_ORDER} ROWS {matches - 1} PRECEDING)"
        # Wrap the sum in an array so that last() does not skip a null sum and return an older one.
        return f"(last(IF({venue_condition}, array({rolling_sum}), NULL), true) OVER {self._frame('UNBOUNDED')})[0]"


EXCLUDE_CURRENT = HistoryWindow(gap=1)
INCLUDE_CURRENT = HistoryWindow(gap=0)


def to_appearances(matches: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode each match into two appearances, one per team, and add any extra SQL expressions."""
    exploded = matches.withColumn("is_home", expr("explode(array(true, false))"))
    return exploded.selectExpr(
        *(
            "match_id",
            "is_home",
            "match_date",
            "season",
            "division",
            "competition",
            "div_code",
            "ftr",
        ),
        *[f"{formula} AS {name}" for name, formula in _APPEARANCE_FORMULAS.items()],
        *extra_exprs,
    )


def oldest_first() -> list[Column]:
    """Return the timeline sort order: date with nulls last, then match ID, then home before away."""
    return [asc_nulls_last("match_date"), asc("match_id"), desc("is_home")]


def newest_first() -> list[Column]:
    """Return the reverse sort order of :func:`oldest_first`."""
    return [desc_nulls_first("match_date"), desc("match_id"), asc("is_home")]


def _get_overlap_rows(segments: DataFrame, depth: int) -> DataFrame:
    """Return the last ``depth`` home rows and the last ``depth`` away rows preceding each segment."""
    tails = top_n_per_group(
        segments,
        [*TIMELINE_KEYS, SEGMENT_COLUMN, "is_home"],
        newest_first(),
        depth,
        "_age",
    )
    # Replicate each row up to and including the segment in which it drops out of the window.
    expiry_segment = lead(SEGMENT_COLUMN, depth).over(
        Window.partitionBy(*TIMELINE_KEYS, "is_home").orderBy(*oldest_first())
    )
    end_segment = coalesce(
        expiry_segment, F.max(SEGMENT_COLUMN).over(Window.partitionBy(*TIMELINE_KEYS))
    )
    return (
        tails.withColumn("_until", end_segment)
        .filter(f"_until > {SEGMENT_COLUMN}")
        .withColumn(
            SEGMENT_COLUMN, expr(f"explode(sequence({SEGMENT_COLUMN} + 1, _until))")
        )
        .withColumn(_ROLE, lit(_BORROWED))
        .drop("_age", "_until", *_MEASURE_COLUMNS)
    )


def _build_carry_forward_rows(segments: DataFrame) -> DataFrame:
    """Build one row per segment, containing only its keys and the totals of all earlier segments."""
    prior_window = (
        Window.partitionBy(*TIMELINE_KEYS)
        .orderBy(SEGMENT_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = [F.sum(name).alias(name) for name in _MEASURE_COLUMNS]
    subtotals = segments.groupBy(
        _TIMELINE_HASH, LEAGUE_HASH, *TIMELINE_KEYS, SEGMENT_COLUMN
    ).agg(*sums)
    prior_totals = {name: F.sum(name).over(prior_window) for name in _MEASURE_COLUMNS}
    return subtotals.withColumns({**prior_totals, _ROLE: lit(_OPENING)})


@dataclass(frozen=True)
class LeagueSplit:
    """Matches from either the non-skewed competition seasons (each already in one partition) or the skewed ones."""

    matches: DataFrame
    partitions: int
    is_hot: bool = False
    hot_timelines: Sequence[int] = ()

    def _window_input(self, rows: DataFrame, depth: int) -> DataFrame:
        rows = with_sql_columns(rows, {**_MEASURE_COLUMNS, **_PARTITION_FORMULAS})
        if self.hot_timelines:
            is_skewed = in_groups(TIMELINE_KEYS, self.hot_timelines) & expr(
                HAS_TIMELINE_KEYS
            )
            segments = split_into_segments(
                rows.filter(is_skewed),
                [*TIMELINE_KEYS, *oldest_first()],
                self.partitions,
            )
            rows = union_all(
                [
                    rows.filter(~is_skewed),
                    segments,
                    _get_overlap_rows(segments, depth),
                    _build_carry_forward_rows(segments),
                ]
            )
        return (
            rows.repartitionById(self.partitions, SEGMENT_COLUMN)
            if self.is_hot
            else rows
        )

    def reunite(self, rows: DataFrame) -> DataFrame:
        """Co-locate both appearances of each match in the same partition."""
        return rows.repartition(self.partitions, "match_id") if self.is_hot else rows

    def with_features(
        self,
        features: Mapping[str, str],
        *extra_exprs: str,
        depth: int = FORM_MATCHES,
        by_league: bool = False,
    ) -> DataFrame:
        """Add window features to :func:`to_appearances` output. Features are null if competition, season or team is null.

        ``depth`` is the maximum lookback of any feature, in matches, excluding season totals.
        ``by_league`` makes the sort slightly slower, but lets a subsequent :data:`LEAGUE_PARTITION` window
        reuse the sort order.
        """
        appearances = to_appearances(self.matches, LEAGUE_HASH, *extra_exprs)
        sort_key = {_LEADING_HASH: LEAGUE_HASH if by_league else _TIMELINE_HASH}
        features_df = with_sql_columns(
            with_sql_columns(self._window_input(appearances, depth), sort_key), features
        )
        return features_df.filter(f"{_ROLE} = {_OWN}").selectExpr(
            *appearances.columns, *(sort_key if by_league else ()), *features
        )


def split_leagues(
    matches: DataFrame, hot: HotSpots | None = None, is_costly: bool = False
) -> list[LeagueSplit]:
    """Split matches into non-skewed competition seasons and, if there are any, skewed ones.

    Each split scans the matches separately. Set ``is_costly`` to materialize them once first, partitioned by split.
    """
    hot = hot or HotSpots.of(matches)
    hashed = with_sql_columns(matches, {LEAGUE_HASH: group_hash(LEAGUE_SEASON)})
    # Set the count explicitly: AQE would coalesce partitions by their current size, which the features then multiply.
    num_partitions = partition_count(matches)
    is_hot = hot.in_hot_league()
    if is_hot is None:
        return [
            LeagueSplit(hashed.repartition(num_partitions, LEAGUE_HASH), num_partitions)
        ]
    if is_costly:
        hashed = stored(
            hashed.withColumn("_hot", is_hot.cast("int")), "leagues", folders_by="_hot"
        )
        is_hot = col("_hot") == 1
    return [
        LeagueSplit(
            hashed.filter(~is_hot).repartition(num_partitions, LEAGUE_HASH),
            num_partitions,
        ),
        LeagueSplit(
            hashed.filter(is_hot),
            num_partitions,
            is_hot=True,
            hot_timelines=hot.timelines,
        ),
    ]


def union_league_splits(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the appearances computed for each :func:`split_leagues` split and drop the hash columns."""
    return union_all(parts).drop(LEAGUE_HASH, _LEADING_HASH)


def team_features(
    matches: DataFrame, features: Mapping[str, str], depth: int = FORM_MATCHES
) -> DataFrame:
    """Compute the given features for both appearances of every match."""
    return union_league_splits(
        split.with_features(features, depth=depth) for split in split_leagues(matches)
    )
