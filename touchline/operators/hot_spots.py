"""Skew detection: find the groups in a match table that are too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from touchline.frames.hot_groups import find_hot_group_hashes, in_groups
from touchline.schema import LEAGUE_SEASON, SIDES

# The two team names in code point order, regardless of venue.
TEAMS_IN_ORDER = {
    "team_low": "least(home_team, away_team)",
    "team_high": "greatest(home_team, away_team)",
}
PAIR_FORMULAS = ("competition", *TEAMS_IN_ORDER.values())


@dataclass(frozen=True)
class HotSpots:
    """Key hashes of the oversized competition seasons, team seasons and team pairs."""

    leagues: Sequence[int] = ()
    timelines: Sequence[int] = ()
    pairs: Sequence[int] = ()

    @classmethod
    def of(cls, matches: DataFrame) -> "HotSpots":
        """Detect hot keys for all groupings in a single scan of the four key columns."""
        groupings = [
            ("leagues", LEAGUE_SEASON),
            *[("timelines", (*LEAGUE_SEASON, f"{side}_team")) for side in SIDES],
            ("pairs", PAIR_FORMULAS),
        ]
        return cls(**find_hot_group_hashes(matches, groupings))

    def in_hot_league(self) -> Column | None:
        """Return a predicate for matches in hot competition seasons, or None if there are none."""
        return in_groups(LEAGUE_SEASON, self.leagues) if self.leagues else None
