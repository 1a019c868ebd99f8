"""Exact quantiles from a frequency table.

Spark's built-in exact percentile holds all of a group's distinct values in one task's memory. Computing
quantiles from cumulative frequencies avoids that memory cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.frames.ordering import with_running_totals


def _quantile_sql(probability: float) -> str:
    position = f"({probability}D * (known_total - 1))"
    lower, upper = (
        f"min(IF(known_so_far > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    weight = f"max({position} % 1)"
    return (
        f"IF({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def quantiles(
    frequencies_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles, with linear interpolation, and the null count (``nulls``) for each group.

    ``frequencies_df`` must have ``value`` and ``frequency`` columns and may contain duplicate values.
    """
    counts_df = frequencies_df.withColumn(
        "known", expr("IF(value IS NULL, 0, frequency)")
    )
    return (
        with_running_totals(counts_df, keys, ["value"], ["known"])
        .groupBy(*keys)
        .agg(
            *[
                expr(f"{_quantile_sql(probability)} AS {name}")
                for name, probability in probabilities.items()
            ],
            expr("sum(frequency - known) AS nulls"),
        )
    )


def medians(frequencies_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``median`` and the null count (``nulls``) for each group."""
    return quantiles(frequencies_df, keys, {"median": 0.5})
