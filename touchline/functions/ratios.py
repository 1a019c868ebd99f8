"""Ratio expressions that handle a zero denominator."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, try_divide


def percent(
    numerator: Column, denominator: Column | str, digits: int | None = 2
) -> Column:
    """Compute a percentage, rounded half-even unless ``digits`` is None. Return null if the denominator is 0."""
    percentage = try_divide(numerator * 100, denominator)
    return percentage if digits is None else bround(percentage, digits)
