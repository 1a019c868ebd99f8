"""Select likely draws by score and evaluate the resulting picks."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, inline, try_divide

from touchline.frames.columns import with_sql_columns
from touchline.frames.ordering import (
    top_n_per_group,
    with_global_row_number,
    with_running_totals,
)
from touchline.functions.dates import football_year, week_start
from touchline.functions.odds import has_valid_odds, market_draw_probability
from touchline.functions.results import draw_label

WEEKLY_PICKS = 15
MIN_WEEKLY_PICKS = 10
THRESHOLD_PERCENTS = range(20, 41)

# The target: exceed this precision while making at least this many picks per 100 matches.
TARGET_PRECISION = 0.36
TARGET_PICKS_PER_100 = 10

PRECISION_AND_RECALL = {
    "draw_precision": "try_divide(hits, picks)",
    "draw_recall": "try_divide(hits, draws)",
}


def meets_goal(
    hits_col: str = "hits", picks_col: str = "picks", matches_col: str = "matches"
) -> str:
    """Return a SQL predicate that checks the given count columns against the precision and pick rate targets."""
    return f"({hits_col} > {TARGET_PRECISION} * {picks_col} AND 100 * {picks_col} >= {TARGET_PICKS_PER_100} * {matches_col})"


def market_scores(matches: DataFrame) -> DataFrame:
    """Filter to matches with valid odds and add the implied draw probability ``prob_d`` and, if played, ``is_draw``."""
    scored = matches.filter(has_valid_odds()).withColumn(
        "prob_d", market_draw_probability()
    )
    return (
        scored.withColumn("is_draw", draw_label())
        if "ftr" in matches.columns
        else scored
    )


def with_week_start(matches: DataFrame) -> DataFrame:
    """Drop matches with a null date and add ``week_start``, the Monday of the match week."""
    return matches.filter("match_date IS NOT NULL").withColumn(
        "week_start", week_start("match_date")
    )


def select_weekly_picks(
    scored: DataFrame,
    score_col: str,
    top_k: int = WEEKLY_PICKS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Select each week's top scores across competitions, ranked in ``pick_rank``. Ties go to the lowest ``match_id``."""
    return top_n_per_group(
        with_week_start(scored),
        [*keys, "week_start"],
        [desc(score_col), "match_id"],
        top_k,
        "pick_rank",
    )


def pick_top_share(
    scored: DataFrame, score_col: str, top_percent: int = TARGET_PICKS_PER_100
) -> DataFrame:
    """Add ``picked``, which is true for the highest-scoring ``top_percent`` percent of rows, rounded up."""
    ranked = with_global_row_number(
        scored, [desc(score_col), "match_id"], "_place", "_rows", scored.count()
    )
    return ranked.withColumn(
        "picked", expr(f"100 * (_place - 1) < {top_percent} * _rows")
    ).drop("_place", "_rows")


def evaluate_picks(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute counts and draw precision and recall per group from ``is_draw`` and ``picked``."""
    counts = scored.groupBy(*keys).agg(
        count("*").alias("matches"),
        expr("count_if(is_draw = 1) AS draws"),
        expr("count_if(picked) AS picks"),
        expr("count_if(picked AND is_draw = 1) AS hits"),
    )
    return with_sql_columns(counts, PRECISION_AND_RECALL)


def evaluate_weekly_picks(
    scored: DataFrame,
    score_col: str,
    keys: Sequence[str],
    fewest: int = WEEKLY_PICKS,
    max_picks: int = WEEKLY_PICKS,
) -> DataFrame:
    """Compute draw precision and recall per group for each weekly ``top_k`` from ``fewest`` to ``max_picks``."""
    picks = select_weekly_picks(scored, score_col, max_picks, keys)
    pick_counts = (
        picks.withColumn(
            "top_k",
            expr(f"explode(sequence(greatest(pick_rank, {fewest}), {max_picks}))"),
        )
        .groupBy(*keys, "top_k")
        .agg(
            expr("count_if(pick_rank = 1) AS weeks"),
            count("*").alias("picks"),
            F.sum("is_draw").alias("hits"),
        )
    )
    draw_counts = (
        with_week_start(scored).groupBy(*keys).agg(F.sum("is_draw").alias("draws"))
    )
    return with_sql_columns(
        pick_counts.join(draw_counts, list(keys)), PRECISION_AND_RECALL
    )


def weekly_backtest(scored: DataFrame, score_col: str) -> DataFrame:
    """Run :func:`evaluate_weekly_picks` for 10 to 15 picks, grouped by the football year of each week's Monday."""
    folds_df = scored.withColumn("fold_year", football_year(week_start("match_date")))
    return evaluate_weekly_picks(
        folds_df, score_col, ["fold_year"], fewest=MIN_WEEKLY_PICKS
    )


def threshold_sweep(
    scored: DataFrame,
    score_col: str,
    threshold_percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute precision and recall for all thresholds in one pass, picking matches that score at or above each."""
    structs_sql = ", ".join(
        f"""struct({percent} AS threshold_pct, count(*) AS matches, count_if(is_draw = 1) AS draws,
            count_if({score_col} >= {percent / 100}D) AS picks,
            count_if({score_col} >= {percent / 100}D AND is_draw = 1) AS hits)"""
        for percent in threshold_percents
    )
    counts = scored.selectExpr(f"array({structs_sql}) AS entries").select(
        inline("entries")
    )
    return with_sql_columns(
        counts,
        {
            **PRECISION_AND_RECALL,
            "picks_per_100": "try_divide(100 * picks, matches)",
            "meets_goal": meets_goal(),
        },
    )


def choose_thresholds(
    scored: DataFrame,
    score_col: str,
    keys: Sequence[str],
    test_start_date: datetime.date,
) -> DataFrame:
    """Find each group's lowest threshold that meets the target on the training set, and evaluate it on the test set.

    Matches are counted per distinct score. Running totals in descending score order then give the
    picks and hits at every candidate threshold, for both sets at once.
    """
    is_train = col("match_date") < test_start_date
    is_draw = col("is_draw") == 1
    count_conditions = {
        "train_picks": is_train,
        "train_hits": is_train & is_draw,
        "test_picks": ~is_train,
        "test_hits": ~is_train & is_draw,
    }
    counts_by_score = (
        scored.dropna(subset=[*keys, "match_date"])
        .groupBy(*keys, col(score_col).alias("threshold"))
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    running_totals = with_running_totals(
        counts_by_score, keys, [desc("threshold")], list(count_conditions)
    )
    is_eligible = f"train_picks > 0 AND {meets_goal('train_hits_so_far', 'train_picks_so_far', 'train_picks_total')}"
    metrics_struct = f"struct(threshold, {', '.join(f'{name}_so_far AS {name}' for name in count_conditions)})"
    thresholds = running_totals.groupBy(*keys).agg(
        F.sum("train_picks").alias("train_matches"),
        F.sum("test_picks").alias("test_matches"),
        expr(f"min(IF({is_eligible}, {metrics_struct}, NULL)) AS chosen"),
    )
    report = thresholds.filter("train_matches > 0").select(
        *keys, "train_matches", "test_matches", "chosen.*"
    )
    return report.withColumn("test_precision", try_divide("test_hits", "test_picks"))
