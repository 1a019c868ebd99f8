"""Tests that validate models on held-out matches or against brute-force calculations."""

import datetime
import math
import re

import numpy as np
import pandas as pd
import pytest

from tests.awkward import generate_edge_case_rows
from tests.builders import make_match, matches, table
from touchline.models.coefficients import fit_draw_coefficients
from touchline.queries.features_sql import ODDS_PROBABILITIES
from touchline.queries.inputs import load_table
from touchline.schema import MATCH_TYPES, ODDS


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def awkward(spark):
    return table(spark, MATCH_TYPES, generate_edge_case_rows(seed=6)["match_results"])


def test_coefficients_maximize_likelihood_or_are_null(spark, either_way):
    rng = np.random.default_rng(8)
    odds = rng.uniform([1.5, 2.8, 1.5], [5, 4.5, 5], size=(400, 3))
    implied_probs = 1 / odds / (1 / odds).sum(axis=1, keepdims=True)
    draw_labels = rng.random(400) < implied_probs[:, 1]

    def make_league_matches(name: str, indices, labels) -> list[dict]:
        odds_rows = [dict(zip(ODDS, odds[index])) for index in indices]
        return [
            make_match(competition=name, fthg=int(not is_draw), **match_odds)
            for match_odds, is_draw in zip(odds_rows, labels)
        ]

    repeated_indices = np.arange(400) % 10
    rows = [
        *make_league_matches("sound", range(400), draw_labels),
        *make_league_matches(
            "separable",
            repeated_indices,
            implied_probs[repeated_indices, 1]
            > np.median(implied_probs[repeated_indices, 1]),
        ),
        *make_league_matches("one price", [0] * 400, draw_labels),
        *make_league_matches("no draws", repeated_indices, [False] * 400),
        *make_league_matches("too small", range(99), draw_labels),
    ]
    fits = {
        row.competition: row
        for row in fit_draw_coefficients(matches(spark, *rows)).collect()
    }
    valid_fit = fits.pop("sound")
    assert set(fits) == {"separable", "one price", "no draws"}
    assert {row[3:] for row in fits.values()} == {(None,) * 4}

    design_matrix = np.column_stack(
        [
            np.ones(400),
            implied_probs[:, 1],
            np.abs(implied_probs[:, 0] - implied_probs[:, 2]),
        ]
    )
    fitted_probs = 1 / (
        1
        + np.exp(
            -design_matrix
            @ [valid_fit.intercept, valid_fit.coef_prob_d, valid_fit.coef_spread]
        )
    )
    np.testing.assert_allclose(
        design_matrix.T @ (fitted_probs - draw_labels), 0, atol=1e-7
    )
    assert valid_fit.log_loss == pytest.approx(
        -np.log(np.where(draw_labels, fitted_probs, 1 - fitted_probs)).mean()
    )
