"""Conversion of decimal odds to implied probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, try_divide, when

# Compare probabilities at this precision so that equal odds tie despite floating-point error.
PROBABILITY_DIGITS = 9


def has_valid_odds() -> Column:
    """Return true where all three odds are non-null and positive."""
    return expr("odds_h > 0 AND odds_d > 0 AND odds_a > 0")


def book_total() -> Column:
    """Return the sum of the three inverse odds (1 plus the bookmaker's margin), or null if the odds are not valid."""
    return when(
        has_valid_odds(),
        expr("try_divide(1, odds_h) + try_divide(1, odds_d) + try_divide(1, odds_a)"),
    )


def implied_probability(odds_column: str) -> Column:
    """Return the probability implied by ``odds_column``, with the bookmaker's margin removed."""
    return try_divide(try_divide(lit(1), odds_column), book_total())


def market_draw_probability() -> Column:
    """Return the implied draw probability, rounded to the precision used for ranking and thresholds."""
    return F.round(implied_probability("odds_d"), PROBABILITY_DIGITS)
