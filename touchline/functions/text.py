"""Lenient parsing of string columns: malformed values become null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    rlike,
    when,
)

# Spark's built-in trim only removes spaces. U+3000 is the highest whitespace code point.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
_WHITE_SPACE_CLASS = r"\s\x1c-\x1f\x85\p{Z}"

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that it is safe in expressions even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return nullif(trim_whitespace(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return ~rlike(text, lit(f"[^{_WHITE_SPACE_CLASS}]")).eqNullSafe(True)


def extract_full_match(text: Column | str, pattern: str, ending: str = "") -> Column:
    """Return the trimmed text if it fully matches ``pattern``, else null. ``ending`` is a suffix regex to match and strip."""
    padding = f"[{_WHITE_SPACE_CLASS}]*+"
    return nullif(
        regexp_extract(text, rf"^{padding}({pattern}){ending}{padding}\z", 1), lit("")
    )


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal as a double. Values such as 'NaN', '1,85' and '7/2' become null."""
    # The regex rejects values that the cast alone would accept: NaN, Infinity, '1d' and hexadecimals.
    value = extract_full_match(text, _DECIMAL_PATTERN).cast("double")
    # Modulo infinity preserves finite values and turns overflow into NaN, which avoids parsing the text twice.
    return nanvl(value % math.inf, lit(None))


def parse_count(text: Column | str, data_type: str = "int") -> Column:
    """Parse a whole number as an integer: '2.0' becomes 2 and '2.5' becomes null."""
    int_value = extract_full_match(text, r"[+-]?\d++", ending=r"(?:\.0*+)?").try_cast(
        data_type
    )
    double_value = parse_number(text)
    return coalesce(
        int_value, when(double_value % 1 == 0, double_value).try_cast(data_type)
    )
