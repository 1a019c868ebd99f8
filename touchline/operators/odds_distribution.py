"""Odds distribution statistics: quartiles, outliers and approximate quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, get, inline, lit, posexplode

from touchline.frames.checkpoints import checkpoint_rows
from touchline.frames.joins import join_null_safe
from touchline.frames.quantiles import medians, quantiles
from touchline.schema import ODDS, RESULTS

QUARTILES = {"q1_odds": 0.25, "median_odds": 0.5, "q3_odds": 0.75}
PERCENTILES = (5, 25, 50, 75, 95)

# Tukey's fence, plus a small epsilon so that a value exactly on the fence is not an outlier.
_IQR_FENCE_OFFSET = "(1.5D * (q3_odds - q1_odds) + 1e-9)"

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def odds_frequencies(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` of each odds ``value``, including null, per group and ``outcome``."""
    # Grouping by the outcome's integer index is faster than grouping by its string code.
    unpivoted = matches.select(
        *keys, posexplode(array(*ODDS)).alias("outcome", "value")
    )
    counts = unpivoted.groupBy(*keys, "outcome", "value").agg(
        count("*").alias("frequency")
    )
    return counts.withColumn("outcome", get(lit(list(RESULTS)), "outcome"))


def median_odds(frequencies: DataFrame) -> dict[str, float]:
    """Return the median of each odds column across all :func:`odds_frequencies` groups, omitting all-null columns."""
    overall_frequencies = frequencies.groupBy("outcome", "value").agg(
        F.sum("frequency").alias("frequency")
    )
    median_rows = (
        medians(overall_frequencies, ["outcome"]).filter("median IS NOT NULL").collect()
    )
    return {ODDS[RESULTS.index(row.outcome)]: row.median for row in median_rows}


def odds_outliers(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the five-number summary, mean and low and high outlier counts per group and outcome."""
    group_cols = [*keys, "outcome"]
    frequencies = checkpoint_rows(
        odds_frequencies(matches, keys).filter("value IS NOT NULL")
    )
    grouped = join_null_safe(
        frequencies, quantiles(frequencies, group_cols, QUARTILES), group_cols
    ).groupBy(*group_cols)
    return grouped.agg(
        F.sum("frequency").alias("odds_count"),
        F.min("value").alias("min_odds"),
        *[F.max(name).alias(name) for name in QUARTILES],
        F.max("value").alias("max_odds"),
        expr("sum(value * frequency) / sum(frequency) AS mean_odds"),
        expr(
            f"sum(IF(value < q1_odds - {_IQR_FENCE_OFFSET}, frequency, 0)) AS low_outliers"
        ),
        expr(
            f"sum(IF(value > q3_odds + {_IQR_FENCE_OFFSET}, frequency, 0)) AS high_outliers"
        ),
    )


def estimated_quantiles(
    matches: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate each percentile with an observed odds value, per group and outcome. Only sketches are shuffled."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    structs_sql = ", ".join(
        f"""struct('{outcome}' AS outcome, count({odds_col}) AS odds_count,
            percentile_approx({odds_col}, array({fractions_sql}), {_RANK_ACCURACY}) AS estimates)"""
        for outcome, odds_col in zip(RESULTS, ODDS)
    )
    outcomes = (
        matches.groupBy(*keys)
        .agg(expr(f"array({structs_sql}) AS entries"))
        .select(*keys, inline("entries"))
    )
    estimates = outcomes.select(
        "*", posexplode("estimates").alias("place", "odds_estimate")
    )
    percentile = get(lit(list(percentiles)), "place").alias("quantile_pct")
    return estimates.select(*keys, "outcome", percentile, "odds_count", "odds_estimate")
