"""Compute head-to-head and home/away form features in bounded-size buckets, for data without skewed pairs or teams.

Matches are shuffled as compressed bundles, first by team pair and then by competition season.
The bucket count scales with the input, so the data per task stays bounded and no sort spills to disk.
Skewed seasons are routed to :mod:`team_buckets`. Values follow the definitions in :mod:`head_to_head` and :mod:`form_arrays`.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when, xxhash64
from pyspark.sql.types import DataType, DoubleType, LongType, StructField, StructType

from touchline.frames.bundles import BucketStep, bucket_count, apply_bucket_steps
from touchline.frames.hot_groups import group_hash, in_groups
from touchline.functions.text import quote_identifier
from touchline.operators.form_arrays import (
    REQUIRED_COLUMNS,
    Feature,
    make_form_transform,
    iter_match_batches,
    input_select_exprs,
    factorize,
)
from touchline.operators.head_to_head import (
    HEAD_TO_HEAD_FEATURES,
    LOOK_BACK_DAYS,
    HAS_PAIR_AND_DATE,
)
from touchline.operators.hot_spots import PAIR_FORMULAS
from touchline.operators.team_buckets import appearance_form, form_by_team
from touchline.operators.timeline import LEAGUE_HASH
from touchline.operators.zscores import add_skewed_season_zscores
from touchline.schema import LEAGUE_SEASON, RESULTS, SIDES
from touchline.session import hot_group_rows, pickle_module_by_value

pickle_module_by_value(__name__)

_DRAW_RATE = "h2h_draw_rate_5y"


@dataclass(frozen=True)
class Competitions:
    """Competition size statistics: total matches, matches in large competitions, and those competitions' hashes."""

    matches: int
    in_large: int
    large: Sequence[int]

    @classmethod
    def of(cls, matches: DataFrame) -> "Competitions":
        """Compute the statistics in a single scan of the ``competition`` column."""
        counts_df = matches.groupBy(
            expr(f"{group_hash(['competition'])} AS hash")
        ).count()
        is_large = f"count > {hot_group_rows(matches.sparkSession)}"
        agg_exprs = (
            "sum(count)",
            f"sum(IF({is_large}, count, 0))",
            f"collect_list(IF({is_large}, hash, NULL))",
        )
        total_count, large_match_count, large_hashes = counts_df.selectExpr(
            *agg_exprs
        ).first()
        return cls(total_count or 0, large_match_count or 0, large_hashes)

    def is_large(self) -> Column:
        """Return a predicate that is true for matches in a large competition."""
        return in_groups(["competition"], self.large) if self.large else lit(False)


def _compute_head_to_head(matches: pa.RecordBatch) -> dict[str, pa.Array]:
    num_rows = len(matches)
    competition_codes = factorize(matches["competition"])
    home, away = np.split(
        factorize(pa.concat_arrays([matches["home_team"], matches["away_team"]])), 2
    )
    pair_codes = factorize(
        pa.array(np.minimum(home, away) * (2 * num_rows + 1) + np.maximum(home, away))
    )
    has_keys = (
        (competition_codes > 0)
        & (home > 0)
        & (away > 0)
        & np.asarray(matches["day"].is_valid())
    )
    # A match with a null key or date gets a unique pair ID, so it has no prior meetings.
    pair_ids = np.where(
        has_keys,
        factorize(pa.array(competition_codes * (num_rows + 1) + pair_codes)),
        -1 - np.arange(num_rows),
    )

    # The key gap between pairs exceeds any date range, so the lookback window never crosses into another pair.
    sort_keys = (pair_ids << 34) + matches["day"].fill_null(0).to_numpy()
    order = np.argsort(sort_keys)
    sorted_keys, (starts, ends) = sort_keys[order], np.empty((2, num_rows), np.int64)
    starts[order], ends[order] = np.searchsorted(
        sorted_keys, sorted_keys - LOOK_BACK_DAYS
    ), np.searchsorted(sorted_keys, sorted_keys)

    def sum_over_lookback(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values[order], dtype=np.int64)])
        return prefix_sums[ends] - prefix_sums[starts]

    def sum_by_team(
        home_values: np.ndarray, away_values: np.ndarray
    ) -> list[np.ndarray]:
        return [
            sum_over_lookback(np.where(is_home, home_values, away_values))
            for is_home in (home <= away, home > away)
        ]

    is_home_win, is_draw, is_away_win = (
        np.asarray(pc.equal(matches["ftr"], outcome).fill_null(False))
        for outcome in RESULTS
    )
    goals = sum_by_team(
        *[matches[name].fill_null(0).to_numpy() for name in ("fthg", "ftag")]
    )
    wins = sum_by_team(is_home_win, is_away_win)
    draws = sum_over_lookback(is_draw)
    meetings = sum_over_lookback(np.asarray(matches["ftr"].is_valid()))
    h2h_stats = {
        "h2h_meetings_5y": meetings,
        "h2h_draws_5y": draws,
        _DRAW_RATE: draws / np.maximum(meetings, 1),
    }
    for side, is_first_team in zip(SIDES, (home <= away, away <= home)):
        h2h_stats[f"h2h_{side}_gf_5y"] = np.where(is_first_team, *goals)
        h2h_stats[f"h2h_{side}_ga_5y"] = np.where(~is_first_team, *goals)
        h2h_stats[f"h2h_{side}_pts_5y"] = 3 * np.where(is_first_team, *wins) + draws
    return {
        name: pa.array(values, mask=meetings == 0) for name, values in h2h_stats.items()
    }


def with_head_to_head_and_form(
    matches: DataFrame,
    competitions: Competitions,
    keep: Sequence[str],
    features: Mapping[str, Feature],
    types: Mapping[str, DataType],
    standardized_cols: Sequence[str] = (),
    skewed_leagues: Sequence[int] = (),
) -> DataFrame:
    """Compute :func:`form_arrays.with_home_and_away_form` for arbitrarily partitioned matches.

    ``keep`` may include head-to-head features. Seasons of large competitions whose hashes are in
    ``skewed_leagues`` are partitioned by team.
    """
    h2h_cols = [name for name in HEAD_TO_HEAD_FEATURES if name in keep]
    known_cols = (*REQUIRED_COLUMNS, *h2h_cols)
    aliases = {
        name: name if name in known_cols else f"_kept{index}"
        for index, name in enumerate(dict.fromkeys(keep))
    }
    add_form, form_fields = make_form_transform(
        list(aliases.values()), features, types, standardized_cols
    )

    def add_head_to_head(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        h2h_stats = _compute_head_to_head(bucket)
        batch = pa.record_batch(
            [*bucket.columns, *map(h2h_stats.get, h2h_cols)],
            [*bucket.schema.names, *h2h_cols],
        )
        yield batch.filter(batch["_wanted"]) if skewed_leagues else batch

    def add_form_by_league(bucket: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return add_form(
            iter_match_batches(
                bucket, np.argsort(bucket[LEAGUE_HASH].to_numpy(), kind="stable")
            )
        )

    # Co-locate all pairs of a small competition so that its repeated names compress well.
    pair_hash = expr(
        f"IF({HAS_PAIR_AND_DATE}, {group_hash(PAIR_FORMULAS)}, xxhash64(match_id))"
    )
    partition_keys = {
        "_pair": when(competitions.is_large(), pair_hash).otherwise(
            xxhash64("competition")
        ),
        LEAGUE_HASH: expr(group_hash(LEAGUE_SEASON)),
    }
    passthrough_exprs = [
        f"{quote_identifier(name)} AS {alias}"
        for name, alias in aliases.items()
        if name not in known_cols
    ]
    select_exprs = (
        "_pair",
        f"hash({LEAGUE_HASH}) AS _season",
        *REQUIRED_COLUMNS,
        *input_select_exprs(types),
        *passthrough_exprs,
    )
    keyed_df = matches.withColumns(partition_keys).selectExpr(*select_exprs)
    if skewed_leagues:
        # Head-to-head history spans seasons, so split off the skewed seasons only after computing it.
        is_skewed = competitions.is_large() & in_groups(LEAGUE_SEASON, skewed_leagues)
        keyed_df = keyed_df.withColumn("_wanted", ~is_skewed)

    h2h_fields = [
        StructField(name, DoubleType() if name == _DRAW_RATE else LongType())
        for name in h2h_cols
    ]
    h2h_schema = StructType([*keyed_df.schema, *h2h_fields])
    form_schema = StructType(
        [*[h2h_schema[alias] for alias in aliases.values()], *form_fields]
    )
    steps = [
        BucketStep("_pair", add_head_to_head, h2h_schema),
        BucketStep("_season", add_form_by_league, form_schema),
    ]
    features_df = apply_bucket_steps(
        keyed_df, bucket_count(matches, competitions.matches * len(h2h_schema)), steps
    )
    if skewed_leagues:
        large_df = keyed_df.filter(competitions.is_large()).withColumn(
            "_wanted", is_skewed
        )
        num_rows = competitions.in_large
        skewed_df = apply_bucket_steps(
            large_df, bucket_count(matches, num_rows * len(h2h_schema)), steps[:1]
        )
        skewed_features_df = form_by_team(
            skewed_df, num_rows, [*aliases.values(), *LEAGUE_SEASON], features, types
        )
        if standardized_cols:
            # Recomputing these few features is much cheaper than materializing all of them.
            form_df = appearance_form(
                keyed_df.filter(is_skewed),
                num_rows,
                features,
                {name: types[name] for name in standardized_cols},
            )
            skewed_features_df = add_skewed_season_zscores(skewed_features_df, form_df)
        features_df = features_df.union(skewed_features_df.select(form_schema.names))
    return features_df.toDF(*aliases, *[field.name for field in form_fields])
