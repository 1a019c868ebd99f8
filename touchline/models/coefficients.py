"""Per-competition logistic regression of draws on the implied draw probability and the home/away probability spread.

Matches are first aggregated into one data point per distinct set of odds, so Newton's method only needs
sums over those points. Regular competitions are each fitted within one task; hot (skewed) ones are fitted
together, with one distributed aggregation per step.
"""

from collections.abc import Callable, Generator, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from touchline.frames.checkpoints import checkpoint_rows
from touchline.frames.columns import create_local_df
from touchline.frames.hot_groups import find_hot_groups
from touchline.functions.odds import has_valid_odds
from touchline.operators.features import with_odds_features
from touchline.session import pickle_module_by_value

pickle_module_by_value(__name__)

MIN_MATCHES = 100

_POINT_COLUMNS = ("prob_d", "odds_ha_prob_spread", "matches", "draws")
_FIT_SCHEMA = (
    "competition string, matches bigint, draws bigint,"
    " intercept double, coef_prob_d double, coef_spread double, log_loss double"
)

_MAX_STEPS = 100
_MAX_HALVINGS = 30
_STEP_TOLERANCE = 1e-7
# The Hessian is treated as singular when the ratio of its smallest to largest eigenvalue is at most this.
_FLATNESS_TOLERANCE = 1e-13

ByCompetition = Mapping[str, np.ndarray]


def _loss_and_derivatives(points: pd.DataFrame, coefficients: np.ndarray) -> np.ndarray:
    """Return the negative log-likelihood of the points, its gradient and its Hessian as one flat array."""
    prob_d, spread, n_matches, n_draws = (
        points[name].to_numpy(dtype=float) for name in _POINT_COLUMNS
    )
    design = np.column_stack([np.ones(len(points)), prob_d, spread])
    log_odds = design @ coefficients
    draw_loss = np.logaddexp(0, -log_odds)
    non_draw_loss = np.logaddexp(0, log_odds)
    p_draw = np.exp(-draw_loss)
    p_non_draw = np.exp(-non_draw_loss)
    loss = n_draws @ draw_loss + (n_matches - n_draws) @ non_draw_loss
    gradient = design.T @ ((n_matches - n_draws) * p_draw - n_draws * p_non_draw)
    hessian = (design.T * (n_matches * p_draw * p_non_draw)) @ design
    return np.concatenate([[loss], gradient, hessian.ravel()])


def _newton_solver(
    n_matches: int,
) -> Generator[np.ndarray, np.ndarray, list[float | None]]:
    """Yield trial coefficients, receive their :func:`_loss_and_derivatives`, and return the optimum and its mean loss.

    All four values are None if there is no unique finite optimum: either the points are collinear, making the
    Hessian singular, or the classes are linearly separable, so the solver never converges.
    """
    coefficients = np.zeros(3)
    sums = yield coefficients
    for _ in range(_MAX_STEPS):
        loss = sums[0]
        gradient = sums[1:4]
        hessian = sums[4:].reshape(3, 3)
        eigenvalues = np.linalg.eigvalsh(hessian)
        if eigenvalues[0] <= _FLATNESS_TOLERANCE * eigenvalues[-1]:
            break
        step = np.linalg.solve(hessian, -gradient)
        if np.abs(step).max() <= _STEP_TOLERANCE * max(1.0, np.abs(coefficients).max()):
            return [*(coefficients + step), loss / n_matches]
        for _ in range(_MAX_HALVINGS):
            sums = yield coefficients + step
            if sums[0] <= loss * (1 + 1e-12):
                break
            step /= 2
        coefficients = coefficients + step
    return [None] * 4


def _fit_competitions(
    sizes: list[tuple[str, int, int]],
    evaluate: Callable[[ByCompetition], ByCompetition],
) -> list[tuple]:
    """Fit each ``(competition, matches, draws)`` entry in lockstep, sharing one ``evaluate`` call per iteration."""
    solvers = {
        competition: _newton_solver(n_matches) for competition, n_matches, _ in sizes
    }
    trying = {competition: next(solver) for competition, solver in solvers.items()}
    fitted = {}
    while trying:
        for competition, sums in evaluate(trying).items():
            try:
                trying[competition] = solvers[competition].send(sums)
            except StopIteration as stop:
                fitted[competition] = stop.value
                del trying[competition]
    return [
        (competition, *counts, *fitted[competition]) for competition, *counts in sizes
    ]


def _fit_in_task(points: pd.DataFrame) -> pd.DataFrame:
    competition = points["competition"].iloc[0]
    size = (competition, points["matches"].sum(), points["draws"].sum())
    return pd.DataFrame(
        _fit_competitions(
            [size],
            lambda trying: {
                competition: _loss_and_derivatives(points, trying[competition])
            },
        )
    )


def _aggregate_loss_and_derivatives(
    points: DataFrame, trying: ByCompetition
) -> ByCompetition:
    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for competition, group in batch[
                batch["competition"].isin(trying.keys())
            ].groupby("competition"):
                sums = _loss_and_derivatives(group, trying[competition])
                yield pd.DataFrame(
                    {
                        "competition": competition,
                        "place": range(len(sums)),
                        "value": sums,
                    }
                )

    partial_sums_df = points.mapInPandas(
        compute_partial_sums, "competition string, place bigint, value double"
    )
    totals = sorted(
        partial_sums_df.groupBy("competition", "place").sum("value").collect()
    )
    return {
        competition: np.array([row[-1] for row in rows])
        for competition, rows in groupby(totals, itemgetter(0))
    }


def fit_draw_coefficients(
    matches_df: DataFrame, min_matches: int = MIN_MATCHES
) -> DataFrame:
    """Fit an unpenalized maximum-likelihood model per competition that has at least ``min_matches`` with valid odds."""
    valid_odds_df = with_odds_features(
        matches_df.where(has_valid_odds()).where("competition IS NOT NULL")
    )
    points = checkpoint_rows(
        valid_odds_df.groupBy("competition", "prob_d", "odds_ha_prob_spread").agg(
            count("*").alias("matches"), expr("count_if(ftr = 'D') AS draws")
        )
    )
    has_min_matches = col("matches") >= min_matches
    is_hot = find_hot_groups(points, ["competition"])
    regular_points_df = points if is_hot is None else points.where(~is_hot)
    fits_df = (
        regular_points_df.groupBy("competition")
        .applyInPandas(_fit_in_task, _FIT_SCHEMA)
        .where(has_min_matches)
    )
    if is_hot is None:
        return fits_df

    hot_points_df = checkpoint_rows(points.where(is_hot))
    sizes_df = (
        hot_points_df.groupBy("competition")
        .agg(F.sum("matches").alias("matches"), F.sum("draws"))
        .where(has_min_matches)
    )
    hot_fits = _fit_competitions(
        sizes_df.collect(), partial(_aggregate_loss_and_derivatives, hot_points_df)
    )
    return fits_df.union(
        create_local_df(matches_df.sparkSession, hot_fits, _FIT_SCHEMA)
    )
