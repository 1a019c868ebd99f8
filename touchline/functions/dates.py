"""Column expressions for match dates, season labels and the football calendar."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_date,
    month,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    trunc,
    when,
)

from touchline.functions.text import extract_full_match

DATE_PATTERN = r"\d\d?/\d\d?/(?:\d\d|(?!0000)\d{4})|(?!0000)\d{4}-\d\d-\d\d"

# Two-digit season years at or above this pivot map to the 1900s.
SEASON_CENTURY_PIVOT = 90
FIRST_MONTH_OF_FOOTBALL_YEAR = 7


def parse_date(text: Column | str) -> Column:
    """Parse a day/month/year or yyyy-mm-dd date, returning null for other formats and invalid dates.

    Two-digit years from 69 to 99 map to the 1900s and all others to the 2000s.
    """
    date = regexp_replace(
        extract_full_match(text, DATE_PATTERN), r"/(69|[7-9]\d)$", "/19$1"
    )
    date = regexp_replace(date, r"/(\d\d)$", "/20$1")
    return regexp_replace(date, r"^(\d+)/(\d+)/(\d+)$", "$3-$2-$1").try_cast("date")


def season_from_file_name(name: Column | str) -> Column:
    """Extract the season 'AA-BB' from CODE_AABB.csv, CODE_AA_BB.csv or CODE_AA_BB_anything.csv, or return null."""
    years = regexp_extract(name, r"^[^_]*_(\d{4}(?=\.csv\z)|\d\d_\d\d(?=\.csv\z|_))", 1)
    return when(years != "", regexp_replace(years, r"^(\d\d)_?", "$1-"))


def season_start_year(season: Column | str) -> Column:
    """Extract the label's first 19xx or 20xx year, falling back to its first standalone two-digit year, then null."""
    full_year = regexp_substr(season, lit(r"(?:19|20)\d\d")).cast("int")
    short_year = regexp_substr(season, lit(r"\b\d\d\b")).cast("int")
    return coalesce(
        full_year,
        short_year + when(short_year >= SEASON_CENTURY_PIVOT, 1900).otherwise(2000),
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def football_year(date: Column | str) -> Column:
    """Return the year of the most recent 1 July on or before the date."""
    return F.year(date) - (month(date) < FIRST_MONTH_OF_FOOTBALL_YEAR).cast("int")


def football_year_start(year: int) -> Column:
    """Return the first day of the given :func:`football_year`."""
    return make_date(lit(year), lit(FIRST_MONTH_OF_FOOTBALL_YEAR), lit(1))
