"""SQL expressions for parsing mixed-format dates and bucketing them by month or season."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from railtidy.functions.sql import case_when, literal, literal_list


class DateFormat(NamedTuple):
    """A full-match regex and the replacement that rewrites its groups as ISO year-month-day."""

    pattern: str
    iso: str


_YEAR = "((?!0000)[0-9]{4})"
_MONTH_OR_DAY = "([0-9]{1,2})"

# Formats are tried in order, so an ambiguous date such as 01/04/2025 is parsed month first.
DATE_FORMATS = (
    DateFormat(f"{_YEAR}[-/]{_MONTH_OR_DAY}", "$1-$2-1"),
    DateFormat(f"{_MONTH_OR_DAY}/{_YEAR}", "$2-$1-1"),
    DateFormat(f"{_YEAR}-{_MONTH_OR_DAY}-{_MONTH_OR_DAY}", "$1-$2-$3"),
    DateFormat(f"{_MONTH_OR_DAY}/{_MONTH_OR_DAY}/{_YEAR}", "$3-$1-$2"),
    DateFormat(f"{_MONTH_OR_DAY}/{_MONTH_OR_DAY}/{_YEAR}", "$3-$2-$1"),
)

# Month numbers for each meteorological season in the northern hemisphere.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def parse_date(text: str, formats: Sequence[DateFormat] = DATE_FORMATS) -> str:
    """Parse the trimmed text with the first format that yields a valid date, or return null.

    Uses regexes and a cast instead of ``try_to_date``, which incurs a JVM exception for every
    non-matching format and depends on the session's parser policy.
    """
    parse_exprs = []
    for date_format in formats:
        anchored_regex = literal(rf"(?U)\A\s*+{date_format.pattern}\s*+\z")
        date_expr = f"try_cast(regexp_replace({text}, {anchored_regex}, {literal(date_format.iso)}) AS DATE)"
        parse_exprs.append(f"if({text} RLIKE {anchored_regex}, {date_expr}, NULL)")
    return f"coalesce({', '.join(parse_exprs)})"


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'month')"


def month_to_season(month: str) -> str:
    """Map a month number to its season name."""
    return case_when(
        (f"{month} IN ({literal_list(months)})", literal(season))
        for season, months in SEASONS.items()
    )
