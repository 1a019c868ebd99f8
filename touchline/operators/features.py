"""Build the feature tables: one row per match with home and away form, head-to-head history and odds signals.

Matches are scanned once and shuffled twice, by team pair and then by competition season.
There are no joins, and rows are widened only after the last shuffle. A season too large for one task is partitioned
by team. If even a single team or pair is too large, the large competitions fall back to window functions, and their
narrow rows are materialized after the first shuffle.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.frames.columns import create_local_df, with_sql_columns
from touchline.frames.joins import union_all
from touchline.functions.odds import book_total, implied_probability
from touchline.functions.text import quote_identifier
from touchline.operators import form_arrays, team_form
from touchline.operators.bucketed_features import (
    Competitions,
    with_head_to_head_and_form,
)
from touchline.operators.head_to_head import HEAD_TO_HEAD_FEATURES, with_head_to_head
from touchline.operators.hot_spots import HotSpots
from touchline.operators.timeline import FORM_MATCHES, LEAGUE_HASH, split_leagues
from touchline.operators.zscores import (
    STANDARDIZED_COLUMNS,
    ZSCORE_COLUMNS,
    add_whole_season_zscores,
)
from touchline.schema import MATCH_TYPES, ODDS, SIDES, to_ddl

PROBABILITIES = ("prob_h", "prob_d", "prob_a")

# Measures of how evenly matched the teams are according to the odds.
ODDS_SIGNALS = {
    "odds_ha_prob_spread": "abs(prob_h - prob_a)",
    "odds_draw_over_mean_ha": "prob_d - (prob_h + prob_a) / 2",
    "odds_draw_ratio_ha": "try_divide(prob_d, (prob_h + prob_a) / 2)",
    "odds_draw_vs_max_ha": "prob_d - greatest(prob_h, prob_a)",
}
ODDS_FEATURES = (*PROBABILITIES, "bookmaker_margin", *ODDS_SIGNALS)

# Features comparing the home and away teams.
COMPARISONS = {
    "form_diff_pts5_abs": "abs(home_pts_last5 - away_pts_last5)",
    "form_diff_gd5_abs": "abs((home_gf_last5 - home_ga_last5) - (away_gf_last5 - away_ga_last5))",
    "goals_total_last5": "home_gf_last5 + home_ga_last5 + away_gf_last5 + away_ga_last5",
    "draw_tendency_mean_5": "(home_is_draw_ma_5 + away_is_draw_ma_5) / 2",
    "draw_tendency_diff_5": "abs(home_is_draw_ma_5 - away_is_draw_ma_5)",
    "pts_last5_diff": "home_pts_last5 - away_pts_last5",
    "gf_last5_diff": "home_gf_last5 - away_gf_last5",
    "ga_last5_diff": "home_ga_last5 - away_ga_last5",
    "rest_days_diff": "home_rest_days - away_rest_days",
    "ppg_diff_season_td": "home_ppg_season_td - away_ppg_season_td",
    "ppg_homeaway_ctx_diff_season_td": "home_ppg_home_season_td - away_ppg_away_season_td",
}

# Lite table columns: the base match columns and the features most useful for predicting draws.
LITE_BASE = (
    "season",
    "division",
    "competition",
    "div_code",
    "match_date",
    "home_team",
    "away_team",
    "ftr",
    *ODDS,
)
LITE_FEATURES = (
    *PROBABILITIES,
    "bookmaker_margin",
    "odds_ha_prob_spread",
    "home_pts_last5",
    "away_pts_last5",
    "pts_last5_diff",
    "form_diff_pts5_abs",
    "form_diff_gd5_abs",
    "home_ppg_home_season_td",
    "away_ppg_away_season_td",
    "ppg_homeaway_ctx_diff_season_td",
    "rest_days_diff",
    "h2h_draw_rate_5y",
    "h2h_meetings_5y",
    "home_goals_total_median_5",
    "away_goals_total_median_5",
)
LITE_MATCH = ("match_id", *LITE_BASE)
LITE_COLUMNS = (*LITE_MATCH, *LITE_FEATURES)

# Team features required by the lite table, excluding rest days.
LITE_FORM = (
    "gf_last5",
    "ga_last5",
    "pts_last5",
    "ppg_home_season_td",
    "ppg_away_season_td",
    "goals_total_median_5",
)

_POST_MATCH_COLUMNS = ("goals_total_match", *ZSCORE_COLUMNS)

# Up to this many matches fit in one task, so bucketing is unnecessary even with very few window partitions.
_FEW_MATCHES = 200_000

XG_COLUMNS = ("home_xg", "away_xg", "home_xg_last5", "away_xg_last5")


def with_odds_features(matches: DataFrame) -> DataFrame:
    """Add or recompute the implied probabilities and odds signals. All are null for matches without valid odds."""
    probabilities = {
        name: implied_probability(odds_col)
        for name, odds_col in zip(PROBABILITIES, ODDS)
    }
    return with_sql_columns(
        matches.withColumns({**probabilities, "bookmaker_margin": book_total() - 1}),
        ODDS_SIGNALS,
    )


def with_comparisons(
    matches: DataFrame, names: Iterable[str] = COMPARISONS
) -> DataFrame:
    """Add or recompute the home/away comparison columns listed in ``names``, ignoring any other names."""
    return with_sql_columns(
        matches, {name: COMPARISONS[name] for name in names if name in COMPARISONS}
    )


def _merge_home_and_away(
    form: DataFrame, struct_fields: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Merge a match's two appearances into one row, using ``lag`` to copy match and home columns to the away row.

    ``struct_fields`` maps each feature struct column to its field names.
    """
    # Pass the row's own structs through the window too, or the optimizer would split them back into fields.
    lag_exprs = {
        f"{struct}_{side}": f"lag({struct}, {int(side == 'home')})"
        for struct in struct_fields
        for side in SIDES
    }
    lag_exprs["_match"] = "lag(_match, 1)"
    window = f"(PARTITION BY match_id, {LEAGUE_HASH} ORDER BY is_home DESC)"
    paired_df = form.selectExpr(
        "is_home",
        *[f"{expr} OVER {window} AS {name}" for name, expr in lag_exprs.items()],
    )
    field_exprs = [
        f"{struct}_{side}.{name} AS {side}_{name}"
        for side in SIDES
        for struct in struct_fields
        for name in struct_fields[struct]
    ]
    return paired_df.filter("NOT is_home").selectExpr("_match.*", *field_exprs)


def with_side_features(
    matches: DataFrame,
    keep: Sequence[str],
    features: Mapping[str, str],
    hot: HotSpots | None = None,
    depth: int = FORM_MATCHES,
    hindsight: bool = False,
    in_arrays: Mapping[str, form_arrays.Feature] | None = None,
) -> DataFrame:
    """Return one row per match with the ``keep`` columns, then each team feature prefixed ``home_`` and ``away_``.

    ``hindsight`` adds columns unknown before kick-off: the match's own goals and the z-scores. Pass ``hot``
    when ``matches`` is not materialized, so that it is evaluated only once. ``in_arrays`` provides the
    :mod:`form_arrays` definitions of the same features, which are faster for non-skewed seasons.
    """
    # Spark copies a struct as one block of bytes, which is several times faster than copying column by column.
    match_expr = f"IF(is_home, struct({', '.join(map(quote_identifier, dict.fromkeys(keep)))}), NULL) AS _match"
    struct_fields = {
        "_form": list(features),
        **({"_hindsight": _POST_MATCH_COLUMNS} if hindsight else {}),
    }

    def add_struct(df: DataFrame, name: str) -> DataFrame:
        return with_sql_columns(df, {name: f"struct({', '.join(struct_fields[name])})"})

    result_dfs = []
    for leagues in split_leagues(matches, hot, is_costly=hot is not None):
        if in_arrays and not leagues.is_hot:
            schema = leagues.with_features(features).schema
            types = {
                name: schema[name].dataType
                for names in struct_fields.values()
                for name in names
                if name not in ZSCORE_COLUMNS
            }
            standardized_cols = STANDARDIZED_COLUMNS if hindsight else ()
            result_dfs.append(
                form_arrays.with_home_and_away_form(
                    leagues.matches, keep, in_arrays, types, standardized_cols
                )
            )
            continue
        form_df = add_struct(
            leagues.with_features(
                features, match_expr, depth=depth, by_league=hindsight
            ),
            "_form",
        )
        if hindsight:
            pruned_df = form_df.drop(
                *[name for name in features if name not in STANDARDIZED_COLUMNS]
            )
            form_df = add_struct(
                add_whole_season_zscores(pruned_df, leagues), "_hindsight"
            )
        result_dfs.append(_merge_home_and_away(leagues.reunite(form_df), struct_fields))
    return union_all(result_dfs)


def _with_history_and_sides(
    matches: DataFrame,
    keep: Sequence[str],
    features: Mapping[str, str],
    hot: HotSpots,
    in_arrays: Mapping[str, form_arrays.Feature] | None,
    depth: int = FORM_MATCHES,
    hindsight: bool = False,
) -> DataFrame:
    """Compute head-to-head history together with the output of :func:`with_side_features`."""

    def compute_with_windows(df: DataFrame) -> DataFrame:
        return with_side_features(
            with_head_to_head(df, hot=hot),
            keep,
            features,
            hot,
            depth,
            hindsight,
            in_arrays,
        )

    competitions = Competitions.of(matches)
    windowed_dfs = []
    has_skew = bool(competitions.large and (hot.pairs or hot.leagues))
    bucket_by_team = (
        has_skew
        and competitions.in_large > _FEW_MATCHES
        and not (hot.pairs or hot.timelines)
    )
    needs_windows = has_skew and not bucket_by_team
    if not in_arrays or (
        needs_windows and competitions.in_large == competitions.matches
    ):
        return compute_with_windows(matches)
    if needs_windows:
        windowed_dfs.append(
            compute_with_windows(matches.filter(competitions.is_large()))
        )
        matches = matches.filter(~competitions.is_large())
    schema = split_leagues(matches, HotSpots())[0].with_features(features).schema
    types = {
        name: schema[name].dataType
        for name in (*features, *(["goals_total_match"] if hindsight else []))
    }
    standardized_cols = STANDARDIZED_COLUMNS if hindsight else ()
    skewed_leagues = hot.leagues if bucket_by_team else ()
    bucketed_df = with_head_to_head_and_form(
        matches, competitions, keep, in_arrays, types, standardized_cols, skewed_leagues
    )
    return union_all([bucketed_df, *windowed_dfs])


def full_features(
    matches: DataFrame,
    windows: Sequence[int] = (FORM_MATCHES,),
    masked_venues: bool = True,
    hot: HotSpots | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the input columns unchanged, followed by 42 features per side and 28 match-level features.

    ``windows`` sets the moving average sizes; draw tendency features are added only if it includes 5.
    ``masked_venues`` selects between the two definitions of venue form in :mod:`team_form`.
    Feature columns already in the input are recomputed. If ``keep`` is given, only those input
    columns and the odds are passed through.
    """
    features = {
        **team_form.moving_averages(windows),
        **team_form.recent_form(),
        **(team_form.masked_venue_form() if masked_venues else team_form.venue_form()),
        **team_form.venue_totals(suffix="season_todate"),
        **team_form.season_record(),
        **team_form.points_per_game(),
        **team_form.rest_days(),
        **team_form.scoring_pace(),
    }
    comparison_cols = [
        name
        for name in COMPARISONS
        if FORM_MATCHES in windows or not name.startswith("draw_tendency")
    ]
    side_cols = [
        f"{side}_{name}" for side in SIDES for name in (*features, *_POST_MATCH_COLUMNS)
    ]
    matches = matches.drop(
        *side_cols, *HEAD_TO_HEAD_FEATURES, *ODDS_FEATURES, *comparison_cols
    )

    hot = hot or HotSpots.of(matches)
    passthrough_cols = (
        *(matches.columns if keep is None else (*keep, *ODDS)),
        *HEAD_TO_HEAD_FEATURES,
    )
    depth = max((FORM_MATCHES, *windows))
    array_features = form_arrays.definitions(windows, masked_venues)
    features_df = _with_history_and_sides(
        matches, passthrough_cols, features, hot, array_features, depth, hindsight=True
    )
    return with_comparisons(
        with_odds_features(features_df), comparison_cols
    ).selectExpr(
        *[
            quote_identifier(name)
            for name in features_df.columns
            if name not in HEAD_TO_HEAD_FEATURES
        ],
        *HEAD_TO_HEAD_FEATURES,
        *ODDS_FEATURES,
        *comparison_cols,
    )


def feature_types(spark: SparkSession, columns: Iterable[str]) -> dict[str, str]:
    """Return the full feature table's column types, inferring the window sizes from ``columns``."""
    windows = [
        int(re_match[1])
        for name in columns
        if (re_match := re.fullmatch(r"home_matches_played_(\d+)", name))
    ]
    return dict(
        full_features(create_local_df(spark, [], to_ddl(MATCH_TYPES)), windows).dtypes
    )


def side_comparisons(matches: DataFrame) -> DataFrame:
    """Return ``match_id`` and the home/away comparison columns for each match."""
    input_features = (
        "pts_last5",
        "gf_last5",
        "ga_last5",
        "is_draw_ma_5",
        "rest_days",
        *team_form.points_per_game(),
    )
    features_df = with_side_features(
        matches, ["match_id"], team_form.get_features_by_name(*input_features)
    )
    return with_comparisons(features_df).select("match_id", *COMPARISONS)


def with_lite_features(
    h2h_df: DataFrame,
    keep: Sequence[str],
    hot: HotSpots | None = None,
    extra_features: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns and the lite features for matches that already have head-to-head features.

    The output also includes the underlying odds and team features, plus the team features in ``extra_features``.
    """
    required_cols = (*keep, *ODDS, "h2h_draw_rate_5y", "h2h_meetings_5y")
    form_exprs = team_form.get_features_by_name(
        *LITE_FORM, "rest_days", *extra_features
    )
    features_df = with_side_features(
        h2h_df, required_cols, form_exprs, hot, in_arrays=form_arrays.definitions()
    )
    return with_comparisons(with_odds_features(features_df), LITE_FEATURES)


def with_history_and_lite_features(
    matches: DataFrame,
    keep: Sequence[str],
    hot: HotSpots,
    extra_features: Sequence[str] = (),
) -> DataFrame:
    """Compute head-to-head features and return the same output as :func:`with_lite_features`."""
    required_cols = (*keep, *ODDS, "h2h_draw_rate_5y", "h2h_meetings_5y")
    form_exprs = team_form.get_features_by_name(
        *LITE_FORM, "rest_days", *extra_features
    )
    features_df = _with_history_and_sides(
        matches, required_cols, form_exprs, hot, form_arrays.definitions()
    )
    return with_comparisons(with_odds_features(features_df), LITE_FEATURES)


def lite_features(matches: DataFrame) -> DataFrame:
    """Build the lite feature table without computing the full one."""
    return with_history_and_lite_features(
        matches, LITE_MATCH, HotSpots.of(matches)
    ).selectExpr(*LITE_COLUMNS)
