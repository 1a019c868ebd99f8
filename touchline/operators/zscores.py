"""Standardize recent form as z-scores within each competition season, so that leagues can be compared.

A non-skewed competition season is already in one partition, so a window computes its statistics without a
shuffle. For a skewed season, form is materialized once, then its statistics are aggregated and joined back.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from touchline.frames.checkpoints import stored
from touchline.frames.columns import with_sql_columns
from touchline.frames.joins import join_null_safe
from touchline.operators import team_form
from touchline.operators.timeline import (
    LEAGUE_HASH,
    LEAGUE_PARTITION,
    LeagueSplit,
    union_league_splits,
    split_leagues,
)
from touchline.schema import LEAGUE_SEASON, SIDES

STANDARDIZED_COLUMNS = ("pts_last5", "gf_last5", "ga_last5", "goals_total_median_5")
ZSCORE_COLUMNS = tuple(f"{name}_z" for name in STANDARDIZED_COLUMNS)

_FORM_EXPRS = team_form.get_features_by_name(*STANDARDIZED_COLUMNS)
_LEAGUE_DAY_KEYS = (*LEAGUE_SEASON, "match_date")
_SEASON_TO_DATE_WINDOW = f"PARTITION BY {LEAGUE_HASH}, {', '.join(LEAGUE_SEASON)} ORDER BY match_date NULLS LAST RANGE UNBOUNDED PRECEDING"

_STATISTIC_EXPRS = {
    f"_{name}_{statistic}": f"{aggregate}({name})"
    for name in STANDARDIZED_COLUMNS
    for statistic, aggregate in (("mean", "avg"), ("sd", "stddev_samp"))
}


def _zscore_expr(name: str, prefix: str = "") -> str:
    return (
        f"IF(_{name}_sd > 0, try_divide({prefix}{name} - _{name}_mean, _{name}_sd), 0D)"
    )


def _with_window_statistics(form: DataFrame, window: str) -> DataFrame:
    return with_sql_columns(
        form,
        {
            name: f"{aggregate} OVER ({window})"
            for name, aggregate in _STATISTIC_EXPRS.items()
        },
    )


def _with_joined_statistics(rows: DataFrame, form: DataFrame) -> DataFrame:
    aggregates = [
        expr(f"{aggregate} AS {name}") for name, aggregate in _STATISTIC_EXPRS.items()
    ]
    statistics = stored(
        form.groupBy(*LEAGUE_SEASON).agg(*aggregates), "league-statistics"
    )
    # Safe to broadcast: one row per skewed competition season, and at most a few of those per shuffle partition.
    return join_null_safe(rows, broadcast(statistics), LEAGUE_SEASON, "left")


def add_skewed_season_zscores(matches: DataFrame, form: DataFrame) -> DataFrame:
    """Add home and away z-scores to matches in skewed seasons. ``form`` must contain all appearances in those seasons."""
    zscore_exprs = [
        f"{_zscore_expr(name, f'{side}_')} AS {side}_{name}_z"
        for side in SIDES
        for name in STANDARDIZED_COLUMNS
    ]
    return _with_joined_statistics(matches, form).selectExpr(
        *matches.columns, *zscore_exprs
    )


def add_whole_season_zscores(form: DataFrame, leagues: LeagueSplit) -> DataFrame:
    """Add whole-season z-scores, or 0 where there is no variance. These leak future data, so models must not use them."""
    if leagues.is_hot:
        form = stored(form, "hot-form")
        form_with_stats = _with_joined_statistics(form, form)
    else:
        form_with_stats = _with_window_statistics(form, LEAGUE_PARTITION)
    return form_with_stats.selectExpr(
        *form.columns,
        *[f"{_zscore_expr(name)} AS {name}_z" for name in STANDARDIZED_COLUMNS],
    )


def _compute_cumulative_statistics(form: DataFrame) -> DataFrame:
    """Compute the season-to-date mean and standard deviation from running sums of daily aggregates per league."""
    # All measures are multiples of 0.5, so the floating-point sums are exact in any order.
    sum_exprs, statistic_exprs = {}, []
    for name in STANDARDIZED_COLUMNS:
        n = f"_{name}_n"
        total = f"_{name}_sum"
        sum_squares = f"_{name}_squares"
        sum_exprs |= {
            n: f"count({name})",
            total: f"sum(double({name}))",
            sum_squares: f"sum(double({name}) * {name})",
        }
        mean = f"try_divide({total}, {n})"
        variance = f"try_divide({sum_squares} - {total} * {mean}, {n} - 1)"
        statistic_exprs += [
            f"{mean} AS _{name}_mean",
            f"sqrt(greatest({variance}, 0)) AS _{name}_sd",
        ]
    dated_form = form.filter("match_date IS NOT NULL")
    daily_totals = dated_form.groupBy(*_LEAGUE_DAY_KEYS).agg(
        *[expr(f"{formula} AS {name}") for name, formula in sum_exprs.items()]
    )
    window = f"(PARTITION BY {', '.join(LEAGUE_SEASON)} ORDER BY match_date ROWS UNBOUNDED PRECEDING)"
    running_totals = with_sql_columns(
        daily_totals, {name: f"sum({name}) OVER {window}" for name in sum_exprs}
    )
    return running_totals.selectExpr(*_LEAGUE_DAY_KEYS, *statistic_exprs)


def _add_season_to_date_zscores(form: DataFrame, leagues: LeagueSplit) -> DataFrame:
    if leagues.is_hot:
        form = stored(form, "hot-form")
        form_with_stats = join_null_safe(
            form,
            stored(_compute_cumulative_statistics(form), "league-days"),
            _LEAGUE_DAY_KEYS,
            "left",
        )
    else:
        form_with_stats = _with_window_statistics(form, _SEASON_TO_DATE_WINDOW)
    zscore_exprs = [
        f"IF({name} IS NULL OR match_date IS NULL, NULL, {_zscore_expr(name)}) AS {name}_z"
        for name in STANDARDIZED_COLUMNS
    ]
    return form_with_stats.selectExpr(*form.columns, *zscore_exprs)


def compute_whole_season_zscores(matches: DataFrame) -> DataFrame:
    """Compute four form measures and their z-scores for each appearance. See :func:`add_whole_season_zscores`."""
    splits = split_leagues(matches)
    return union_league_splits(
        add_whole_season_zscores(
            split.with_features(_FORM_EXPRS, by_league=True), split
        )
        for split in splits
    )


def compute_season_to_date_zscores(matches: DataFrame) -> DataFrame:
    """Compute form measures and z-scores from season statistics through the match date, so later matches cannot leak in."""
    return union_league_splits(
        _add_season_to_date_zscores(split.with_features(_FORM_EXPRS), split)
        for split in split_leagues(matches)
    )
