"""Calendar month arithmetic, parsing and formatting.

Tables store ``year`` and ``month`` columns. For arithmetic, a month is encoded as an integer *period*:
the number of months since January of year 0.
"""

import re
from datetime import date

RETENTION_YEARS = 5

_PERIOD_KEY_PATTERN = "([0-9]{4})-(0[1-9]|1[0-2])"


def period(year: str = "year", month: str = "month") -> str:
    """Convert year and month expressions to a period."""
    return f"(CAST({year} AS INT) * 12 + {month} - 1)"


def period_of_date(date_expr: str) -> str:
    """Convert a date expression to the period that contains it."""
    return period(f"year({date_expr})", f"month({date_expr})")


def year_and_month(period_expr: str = "period") -> tuple[str, str]:
    """Split a period expression into ``year`` and ``month`` columns."""
    return (
        f"CAST(({period_expr}) DIV 12 AS SMALLINT) AS year",
        f"CAST(({period_expr}) % 12 + 1 AS SMALLINT) AS month",
    )


def period_key(period_expr: str = "period") -> str:
    """Format a period expression as YYYY-MM."""
    year = f"({period_expr}) DIV 12"
    month = f"({period_expr}) % 12 + 1"
    return f"concat(lpad(string({year}), 4, '0'), '-', lpad(string({month}), 2, '0'))"


def period_of_key(text: str) -> str:
    """Parse a string expression into a period, or null unless it matches YYYY-MM exactly."""
    year, month = (
        f"try_cast(regexp_extract({text}, r'^{_PERIOD_KEY_PATTERN}\\z', {group}) AS INT)"
        for group in (1, 2)
    )
    return period(year, month)


def parse_period(text: str) -> int:
    """Parse a Python string in YYYY-MM format into a period."""
    if not (match := re.fullmatch(_PERIOD_KEY_PATTERN, text)):
        raise ValueError(f"not a month written as YYYY-MM: {text!r}")
    return int(match[1]) * 12 + int(match[2]) - 1


def format_period(value: int) -> str:
    """Format a period given as a Python integer as YYYY-MM."""
    return f"{value // 12:04d}-{value % 12 + 1:02d}"


def expected_period(run_date: date) -> int:
    """Return the latest period that could have been published: the month before the run date."""
    return run_date.year * 12 + run_date.month - 2


def rolling_window(run_date: date, years: int = RETENTION_YEARS) -> range:
    """Return the periods from January ``years`` years before the run date through the expected period."""
    return range((run_date.year - years) * 12, expected_period(run_date) + 1)
