"""Match result codes: H for a home win, D for a draw and A for an away win."""

from pyspark.sql import Column
from pyspark.sql.functions import col, upper, when

from touchline.functions.text import extract_full_match
from touchline.schema import RESULTS


def parse_result(name: str) -> Column:
    """Normalize the column to a trimmed, uppercase result code, or null if it is invalid."""
    text = col(name)
    return when(text.isin(*RESULTS), text).otherwise(
        upper(extract_full_match(text, f"(?i:{'|'.join(RESULTS)})"))
    )


def is_result(name: str, result_code: str) -> Column:
    """Check whether the column matches ``result_code``, ignoring its case and padding. Never returns null."""
    return parse_result(name).eqNullSafe(result_code)


def draw_label(result_column: str = "ftr") -> Column:
    """Return 1 if the stored result is exactly D, otherwise 0."""
    return col(result_column).eqNullSafe("D").cast("int")
