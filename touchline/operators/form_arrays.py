"""Vectorized home and away pre-match form for competition seasons that fit in a single task.

Window functions need one row per team appearance, and a wide table takes several consecutive windows and sorts.
Here each feature is a few array operations on a batch of seasons, with one row per match. The results match
:mod:`team_form` and :mod:`zscores`, whose window implementations handle seasons too large for one task.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, DoubleType, StructField, StructType

from touchline.functions.text import quote_identifier
from touchline.operators.team_form import AVERAGED_MEASURES, SUMMED_MEASURES
from touchline.operators.timeline import FORM_MATCHES, LEAGUE_HASH
from touchline.schema import LEAGUE_SEASON, SIDES
from touchline.session import pickle_module_by_value

pickle_module_by_value(__name__)

REQUIRED_COLUMNS = (
    LEAGUE_HASH,
    *LEAGUE_SEASON,
    "match_id",
    "home_team",
    "away_team",
    "fthg",
    "ftag",
    "ftr",
)
_DERIVED_COLUMNS = {"day": "unix_date(match_date)", "goals": "try_add(fthg, ftag)"}

# Batch size chosen so that the arrays fit in the CPU cache.
_MATCHES_AT_ONCE = 10_000

# Home and away expressions for measures that are only read when a requested feature name contains them.
_OPTIONAL_COLUMNS = {
    "red_cards": ("hr", "ar"),
    "yellow_cards": ("hy", "ay"),
    "xg": ("home_xg", "away_xg"),
    "goal_diff": ("try_subtract(fthg, ftag)", "try_subtract(ftag, fthg)"),
}


def factorize(values: pa.Array) -> np.ndarray:
    """Encode distinct values as integers starting at 1, with 0 for null."""
    return (
        values.dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64) + 1
    )


def _to_nullable_array(values: np.ndarray, null_mask: np.ndarray) -> pa.Array:
    # Build the validity bitmap directly, because Arrow would convert a mask element by element.
    buffers = [
        pa.py_buffer(np.packbits(~null_mask, bitorder="little")),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(
        pa.from_numpy_dtype(values.dtype), len(values), buffers
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.nan)


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return prefix_sums.take(ends) - prefix_sums.take(starts)


def _sums_and_counts(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the non-null integer values in each range. The sum is NaN if there are none."""
    is_valid = ~np.isnan(values)
    if is_valid.all():
        counts = ends - starts
    else:
        values = np.where(is_valid, values, 0)
        counts = _range_sums(is_valid.astype(np.int64), starts, ends)
    return np.where(counts > 0, _range_sums(values, starts, ends), np.nan), counts


class Timelines:
    """Home and away appearances for complete seasons, sorted by team season and date. NaN represents null."""

    def __init__(self, matches: pa.RecordBatch):
        self._matches, num_matches = matches, len(matches)
        competition_ids, season_ids = (
            factorize(matches[name]) for name in LEAGUE_SEASON
        )
        league_ids = np.tile(
            np.unique(
                competition_ids * (num_matches + 1) + season_ids, return_inverse=True
            )[1],
            2,
        )
        team_ids = factorize(
            pa.concat_arrays([matches["home_team"], matches["away_team"]])
        )
        self._rows = np.arange(2 * num_matches)
        # A row with a null key gets a unique timeline ID, so it has no history.
        has_keys = np.tile((competition_ids > 0) & (season_ids > 0), 2) & (team_ids > 0)
        timeline_ids = np.where(
            has_keys, league_ids * (2 * num_matches + 1) + team_ids, -1 - self._rows
        )

        date_order = pc.sort_indices(
            matches, [("day", "ascending"), ("match_id", "ascending")]
        ).to_numpy()
        appearance_order = (
            date_order.astype(np.int64)[:, None] + [0, num_matches]
        ).ravel()
        self._order = appearance_order[
            np.argsort(timeline_ids[appearance_order], kind="stable")
        ]
        self._starts = np.searchsorted(
            timeline_ids[self._order], timeline_ids[self._order]
        )
        self._leagues, self._has_keys = league_ids[self._order], has_keys[self._order]
        self._at = {
            "home": self._order < num_matches,
            "away": self._order >= num_matches,
            None: True,
        }
        # Invert the sort order to get each match's timeline position for each side.
        positions = np.empty_like(self._order)
        positions[self._order] = self._rows
        self.places = dict(zip(SIDES, np.split(positions, 2)))
        self._totals = {}

        is_win = (
            self._sides(pc.equal(matches["ftr"], "H"), pc.equal(matches["ftr"], "A"))
            == 1
        )
        is_draw = self._sides(*[pc.equal(matches["ftr"], "D")] * 2) == 1
        optional_measures = [
            name for name in _OPTIONAL_COLUMNS if f"home_{name}" in matches.schema.names
        ]
        self._measures = {
            "goals_for": self._sides(matches["fthg"], matches["ftag"]),
            "goals_against": self._sides(matches["ftag"], matches["fthg"]),
            "points": 3.0 * is_win + is_draw,
            "is_draw": 1.0 * is_draw,
            "played": np.ones(2 * num_matches),
            **{
                name: self._sides(matches[name], matches[name])
                for name in ("day", "goals")
            },
            **{
                name: self._sides(matches[f"home_{name}"], matches[f"away_{name}"])
                for name in optional_measures
            },
        }

    def _sides(self, home: pa.Array, away: pa.Array) -> np.ndarray:
        combined = pa.concat_arrays(
            [side.cast(pa.float64(), safe=False) for side in (home, away)]
        )
        return combined.to_numpy(zero_copy_only=False)[self._order]

    def _back(self, values: np.ndarray, steps: int) -> np.ndarray:
        return np.where(
            self._rows - steps >= self._starts, np.roll(values, steps), np.nan
        )

    def _window(
        self, values: np.ndarray, size: int, gap: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        ends = self._rows + 1 - gap
        return _sums_and_counts(values, np.maximum(self._starts, ends - size), ends)

    def earlier(self, measure: str, steps: int = 1) -> np.ndarray:
        """Return the measure lagged by ``steps`` matches."""
        return self._back(self._measures[measure], steps)

    def played(self, size: float = np.inf) -> np.ndarray:
        """Return the number of previous matches, capped at ``size``."""
        return np.where(
            self._has_keys, np.minimum(self._rows - self._starts, size), np.nan
        )

    def mean(self, measure: str, size: int) -> np.ndarray:
        """Return the rolling mean over the previous ``size`` matches."""
        return _safe_divide(*self._window(self._measures[measure], size))

    def recent(self, measure: str) -> np.ndarray:
        """Return the rolling sum over the previous five matches."""
        return self._window(self._measures[measure], FORM_MATCHES)[0]

    def recent_xg(self) -> np.ma.MaskedArray:
        """Sum expected goals over the previous five matches. Nulls are masked because xG itself can be NaN."""
        is_valid = self._sides(
            *[self._matches[f"{side}_xg"].is_valid() for side in SIDES]
        )
        total = np.zeros(len(is_valid))
        with np.errstate(invalid="ignore", over="ignore"):
            for steps in range(FORM_MATCHES, 0, -1):
                total += np.where(
                    self._back(is_valid, steps) == 1, self.earlier("xg", steps), 0
                )
        return np.ma.array(total, mask=~(self._window(is_valid, FORM_MATCHES)[0] > 0))

    def at_venue(self, measure: str, venue: str) -> np.ndarray:
        """Return the rolling sum over the previous five matches at ``venue``."""
        ends = np.cumsum(self._at[venue]) - self._at[venue]
        starts = np.maximum(ends[self._starts], ends - FORM_MATCHES)
        return _sums_and_counts(self._measures[measure][self._at[venue]], starts, ends)[
            0
        ]

    def masked_at_venue(self, measure: str, venue: str) -> np.ndarray:
        """See :func:`team_form.masked_venue_form`."""
        sums, _ = self._window(
            np.where(self._at[venue], self.earlier(measure), 0), FORM_MATCHES, gap=0
        )
        return np.where(self._has_keys, sums, np.nan)

    def total(self, measure: str, venue: str | None = None) -> np.ndarray:
        """Return the season-to-date sum, optionally restricted to one venue."""
        if (measure, venue) not in self._totals:
            venue_values = np.where(self._at[venue], self._measures[measure], 0)
            self._totals[measure, venue], _ = _sums_and_counts(
                venue_values, self._starts, self._rows
            )
        return self._totals[measure, venue]

    def points_per_game(self, venue: str | None = None) -> np.ndarray:
        """Return the season-to-date points per game."""
        return _safe_divide(self.total("points", venue), self.total("played", venue))

    def rest_days(self) -> np.ndarray:
        """Return the number of days since the previous match."""
        return self._measures["day"] - self.earlier("day")

    def median_goals(self) -> np.ndarray:
        """Return the median of total goals over the previous five matches."""
        sorted_goals = np.sort(
            np.stack(
                [self.earlier("goals", steps + 1) for steps in range(FORM_MATCHES)],
                axis=1,
            )
        )
        counts = self._window(self._measures["goals"], FORM_MATCHES)[1]
        return (
            sorted_goals[self._rows, (counts - 1) // 2]
            + sorted_goals[self._rows, counts // 2]
        ) / 2

    def goals_deviation(self) -> np.ndarray:
        """Return the sample standard deviation of total goals over the previous five matches (Welford's algorithm)."""
        counts, means, sum_squares = np.zeros((3, len(self._rows)))
        for steps in range(FORM_MATCHES, 0, -1):
            goals = self.earlier("goals", steps)
            counts += ~np.isnan(goals)
            delta = np.where(np.isnan(goals), 0, goals - means)
            mean_update = delta / np.maximum(counts, 1)
            means += mean_update
            sum_squares += delta * (delta - mean_update)
        return np.sqrt(_safe_divide(sum_squares, counts - 1))

    def zscores(self, values: np.ndarray) -> np.ndarray:
        """Return z-scores using the full season's mean and sample standard deviation, or 0 if there is no variance."""
        is_valid = ~np.isnan(values)

        def sum_by_season(terms: np.ndarray) -> np.ndarray:
            return np.bincount(self._leagues, np.where(is_valid, terms, 0.0))[
                self._leagues
            ]

        counts = sum_by_season(is_valid)
        centred = values - _safe_divide(sum_by_season(values), counts)
        stddevs = np.sqrt(_safe_divide(sum_by_season(centred**2), counts - 1))
        return np.where(stddevs > 0, _safe_divide(centred, stddevs), 0.0)


Feature = Callable[[Timelines], np.ndarray]


def definitions(
    windows: Iterable[int] = (FORM_MATCHES,), masked_venues: bool = False
) -> dict[str, Feature]:
    """Return feature functions by name for the :mod:`team_form` features and the current match's total goals."""
    features = {
        **{
            f"{prefix}_last5": partial(Timelines.recent, measure=measure)
            for prefix, measure in SUMMED_MEASURES.items()
        },
        **{
            f"last_{name}": partial(Timelines.earlier, measure=name)
            for name in ("points", "goal_diff", "is_draw")
        },
        "xg_last5": Timelines.recent_xg,
        "pts_season_td": partial(Timelines.total, measure="points"),
        "matches_played_overall_season_td": Timelines.played,
        "ppg_season_td": Timelines.points_per_game,
        "rest_days": Timelines.rest_days,
        "goals_total_median_5": Timelines.median_goals,
        "goals_total_std_5": Timelines.goals_deviation,
        "goals_total_match": partial(Timelines.earlier, measure="goals", steps=0),
    }
    for size in windows:
        features |= {
            f"{name}_ma_{size}": partial(Timelines.mean, measure=name, size=size)
            for name in AVERAGED_MEASURES
        }
        features[f"matches_played_{size}"] = partial(Timelines.played, size=size)
    venue_form = Timelines.masked_at_venue if masked_venues else Timelines.at_venue
    for venue in SIDES:
        features[f"matches_played_{venue}_season_td"] = partial(
            Timelines.total, measure="played", venue=venue
        )
        features[f"ppg_{venue}_season_td"] = partial(
            Timelines.points_per_game, venue=venue
        )
        for prefix, measure in SUMMED_MEASURES.items():
            features[f"{prefix}_last5_{venue}only"] = partial(
                venue_form, measure=measure, venue=venue
            )
            for suffix in ("season_td", "season_todate"):
                features[f"{prefix}_{venue}_{suffix}"] = partial(
                    Timelines.total, measure=measure, venue=venue
                )
    return features


def _rebatch_by_league_season(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``LEAGUE_HASH`` so that no competition season is split across batches."""

    def concat_batches(chunks: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if any(map(len, chunks)):
            yield pa.RecordBatch.from_struct_array(
                pa.concat_arrays([chunk.to_struct_array() for chunk in chunks])
            )

    pending_chunks, pending_hash = [], None
    for batch in filter(len, batches):
        hashes = batch[LEAGUE_HASH].to_numpy()
        last_group_start = np.searchsorted(hashes, hashes[-1])
        if hashes[-1] != pending_hash:
            yield from concat_batches(
                [*pending_chunks, batch.slice(0, last_group_start)]
            )
            pending_chunks, pending_hash = [], hashes[-1]
        pending_chunks.append(batch.slice(last_group_start))
    yield from concat_batches(pending_chunks)


def iter_match_batches(
    matches: pa.RecordBatch, order: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Iterate over the matches at the indices in ``order``, in batches sized for the CPU cache."""
    return map(matches.take, np.array_split(order, 1 + len(order) // _MATCHES_AT_ONCE))


def input_formulas(names: Collection[str]) -> dict[str, str]:
    """Return SQL expressions for the columns that the named features need in addition to ``REQUIRED_COLUMNS``."""
    measures = {
        f"{side}_{measure}": formula
        for measure, formulas in _OPTIONAL_COLUMNS.items()
        for side, formula in zip(SIDES, formulas)
        if any(measure in name for name in names)
    }
    return _DERIVED_COLUMNS | measures


def input_select_exprs(names: Collection[str]) -> list[str]:
    """Return :func:`input_formulas` as aliased SQL expressions."""
    return [f"{formula} AS {name}" for name, formula in input_formulas(names).items()]


def make_form_transform(
    keep: Sequence[str],
    features: Mapping[str, Feature],
    types: Mapping[str, DataType],
    zscore_features: Sequence[str],
) -> tuple[
    Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], list[StructField]
]:
    """Return a ``mapInArrow`` function and the schema fields it adds.

    The function takes batches sorted by ``LEAGUE_HASH`` and yields the ``keep`` columns plus home and away form.
    """
    names, types = list(types), {
        **types,
        **{f"{name}_z": DoubleType() for name in zscore_features},
    }
    numpy_dtypes = {
        name: to_arrow_type(data_type).to_pandas_dtype()
        for name, data_type in types.items()
    }

    def add_form(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_league_season(batches):
            timelines, columns = Timelines(batch), {name: batch[name] for name in keep}
            form = {name: features[name](timelines) for name in names}
            form |= {
                f"{name}_z": timelines.zscores(form[name]) for name in zscore_features
            }
            for side, positions in timelines.places.items():
                for name, dtype in numpy_dtypes.items():
                    values = form[name][positions]
                    null_mask = (
                        values.mask if np.ma.isMaskedArray(values) else np.isnan(values)
                    )
                    columns[f"{side}_{name}"] = _to_nullable_array(
                        np.where(null_mask, 0, values).astype(dtype), null_mask
                    )
            yield pa.record_batch(columns)

    return add_form, [
        StructField(f"{side}_{name}", data_type)
        for side in SIDES
        for name, data_type in types.items()
    ]


def with_home_and_away_form(
    matches: DataFrame,
    keep: Sequence[str],
    features: Mapping[str, Feature],
    types: Mapping[str, DataType],
    zscore_features: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns, then each side's features in ``types`` and z-scores for ``zscore_features``.

    ``matches`` must be partitioned by ``LEAGUE_HASH``.
    """
    add_form, form_fields = make_form_transform(
        ["_match"], features, types, zscore_features
    )
    passthrough = (
        f"struct({', '.join(map(quote_identifier, dict.fromkeys(keep)))}) AS _match"
    )
    input_df = matches.sortWithinPartitions(LEAGUE_HASH).selectExpr(
        passthrough, *REQUIRED_COLUMNS, *input_select_exprs(types)
    )
    form_df = input_df.mapInArrow(
        add_form, StructType([input_df.schema["_match"], *form_fields])
    )
    return form_df.selectExpr("_match.*", *[field.name for field in form_fields])
