"""DuckDB expression builders for parsing string columns, shared by the reference SQL queries."""

_WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x85\pZ]+"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def comma_join(parts) -> str:
    """Join SQL fragments with commas."""
    return ", ".join(parts)


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def parse_number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding null if it is invalid or non-finite."""
    value = f"try_cast({trim(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trim(expr)}, '{_DECIMAL_PATTERN}') AND isfinite({value}) THEN {value} END"


def parse_integer(expr: str) -> str:
    """Return SQL that parses a decimal string as an integer, yielding null if it is invalid or fractional."""
    return f"CASE WHEN {parse_number(expr)} % 1 = 0 THEN try_cast({parse_number(expr)} AS INTEGER) END"


def result(expr: str) -> str:
    """Return SQL that normalizes a match result to H, D or A, yielding null if it is invalid."""
    return (
        f"CASE WHEN upper({trim(expr)}) IN ('H', 'D', 'A') THEN upper({trim(expr)}) END"
    )


def parse_date(expr: str) -> str:
    """Return SQL that parses a day-first or ISO date, yielding null if it is invalid."""
    trimmed = trim(expr)
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d\d') THEN try_strptime({trimmed}, '%d/%m/%y')
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d\d\d\d') THEN try_strptime({trimmed}, '%d/%m/%Y')
        WHEN regexp_full_match({trimmed}, '\d\d\d\d-\d\d-\d\d') THEN try_strptime({trimmed}, '%Y-%m-%d')
    END::DATE"""


def start_year(season: str) -> str:
    """Return SQL that extracts the start year from a season label."""
    short_year = rf"try_cast(regexp_extract({season}, '\b\d\d\b') AS INTEGER)"
    return rf"""coalesce(
        try_cast(regexp_extract({season}, '(?:19|20)\d\d') AS INTEGER), {short_year} + if({short_year} >= 90, 1900, 2000))"""


def divide_half_even(dividend: str, divisor: str, scale: int) -> str:
    """Return SQL that divides integers and rounds half to even without floating-point error (null if the divisor is 0)."""
    scaled = f"({dividend})::HUGEINT * {10**scale}"
    safe_divisor = f"nullif({divisor}, 0)"
    return f"({scaled} // {safe_divisor} + (2 * ({scaled} % {safe_divisor}) + {scaled} // {safe_divisor} % 2 > {safe_divisor})::INT) / {10**scale}"
