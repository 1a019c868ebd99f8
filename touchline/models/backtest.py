"""Out-of-time backtesting: models are evaluated only on matches played after their training period."""

import datetime
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from touchline.frames.checkpoints import checkpoint_rows, stored
from touchline.frames.columns import ensure_columns, create_local_df, with_sql_columns
from touchline.frames.joins import union_all
from touchline.frames.quantiles import medians
from touchline.frames.sampling import undersample
from touchline.functions.dates import football_year, football_year_start
from touchline.models.classifiers import KINDS, SEED, fit_draw_model, score_draws
from touchline.models.persistence import Forecaster
from touchline.models.table import TEST_FROM, fill_features, typical_odds
from touchline.operators.odds_distribution import odds_frequencies
from touchline.operators.picks import meets_goal, evaluate_picks, pick_top_share
from touchline.schema import ODDS, RESULTS
from touchline.session import run_concurrently

# Candidates are compared on the two years before the test period.
VALIDATE_FROM = datetime.date(2019, 7, 1)

_FORECAST_TYPES = {
    "match_id": "bigint",
    "match_date": "date",
    "fold_year": "int",
    "train_rows": "bigint",
    "is_draw": "int",
    "p_draw": "double",
}
_LEADERBOARD_SCHEMA = (
    "model_rank int, model string, balanced boolean, kept boolean,"
    " matches bigint, draws bigint, picks bigint, hits bigint, draw_precision double, draw_recall double"
)


def _median_odds_by_fold(
    df: DataFrame, folds: list[int]
) -> dict[int, dict[str, float]]:
    """Compute the median odds over the years before each fold, in a single scan."""
    yearly_df = odds_frequencies(df, ["fold_year"]).withColumn(
        "fold", explode(lit(folds).cast("array<int>"))
    )
    odds_by_fold = defaultdict(dict)
    prior_years_df = yearly_df.filter("fold_year < fold AND value IS NOT NULL")
    for fold, outcome, median, _ in medians(
        prior_years_df, ["fold", "outcome"]
    ).collect():
        odds_by_fold[fold][ODDS[RESULTS.index(outcome)]] = median
    return odds_by_fold


def walk_forward(
    features_df: DataFrame, first_year: int = TEST_FROM.year, kind: str = "logistic"
) -> DataFrame:
    """Retrain each July on all earlier years and score the following year.

    ``features_df`` is a materialized modelling table before imputation; each fold imputes from its own
    training matches. ``p_draw`` is null for a fold whose training set lacks either class.
    """
    df = features_df.withColumn("fold_year", football_year("match_date"))
    yearly_counts = (
        df.groupBy("fold_year")
        .agg(count("*").alias("matches"), F.sum("is_draw").alias("draws"))
        .collect()
    )
    folds = sorted(
        row.fold_year for row in yearly_counts if row.fold_year >= first_year
    )
    odds_by_fold = _median_odds_by_fold(df, folds)

    def forecast_fold(fold: int) -> DataFrame:
        n_matches = sum(row.matches for row in yearly_counts if row.fold_year < fold)
        n_draws = sum(row.draws for row in yearly_counts if row.fold_year < fold)
        imputed_df = fill_features(df, odds_by_fold[fold]).withColumn(
            "train_rows", lit(n_matches).cast("bigint")
        )
        # Filter on dates so that the predicates are pushed down to the scan.
        is_train, is_before_fold_end = (
            col("match_date") < football_year_start(year) for year in (fold, fold + 1)
        )
        fold_df = imputed_df.filter(is_before_fold_end & ~is_train)
        if 0 < n_draws < n_matches:
            fold_df = score_draws(
                fit_draw_model(kind, imputed_df.filter(is_train)), fold_df
            )
        return fold_df

    # Run folds sequentially: each fit caches nearly the whole table, so concurrent fits would evict each other's data.
    fold_dfs = [forecast_fold(fold) for fold in folds] or [df.limit(0)]
    return union_all(
        ensure_columns(fold_df, _FORECAST_TYPES).select(*_FORECAST_TYPES)
        for fold_df in fold_dfs
    )


@dataclass(frozen=True)
class ModelCandidate:
    """A model type, trained either on all matches or on a class-balanced sample."""

    kind: str
    balanced: bool


def _build_training_sets(train_df: DataFrame) -> dict[bool, DataFrame]:
    return {
        False: train_df,
        True: stored(undersample(train_df, "is_draw", (0, 1), SEED), "balanced"),
    }


def compare_candidates(
    features_df: DataFrame,
    validate_from: datetime.date = VALIDATE_FROM,
    test_from: datetime.date = TEST_FROM,
) -> tuple[DataFrame, Forecaster]:
    """Rank candidates by top-decile draw precision, and return the leaderboard and the best forecaster.

    Candidates are trained on matches before ``validate_from`` and validated on those from then until
    ``test_from``, so the test period stays held out. Ties go to the simpler candidate.
    """
    spark = features_df.sparkSession
    is_train = col("match_date") < validate_from
    fill_odds = typical_odds(features_df.filter(is_train))
    imputed_df = fill_features(
        features_df.filter(col("match_date") < test_from), fill_odds
    )
    training_sets = _build_training_sets(imputed_df.filter(is_train))

    def fit_and_evaluate(candidate: ModelCandidate):
        model = fit_draw_model(candidate.kind, training_sets[candidate.balanced])
        scored_df = checkpoint_rows(score_draws(model, imputed_df.filter(~is_train)))
        return (
            candidate,
            model,
            evaluate_picks(pick_top_share(scored_df, "p_draw")).first(),
        )

    results = run_concurrently(
        spark,
        *[
            partial(fit_and_evaluate, ModelCandidate(*params))
            for params in product(KINDS, (False, True))
        ]
    )
    results.sort(key=lambda result: -result[2].hits)
    leaderboard = [
        (rank, candidate.kind, candidate.balanced, rank == 1, *metrics)
        for rank, (candidate, _, metrics) in enumerate(results, 1)
    ]
    report_df = create_local_df(spark, leaderboard, _LEADERBOARD_SCHEMA).coalesce(1)
    return with_sql_columns(report_df, {"meets_goal": meets_goal()}), Forecaster(
        results[0][1], fill_odds
    )
