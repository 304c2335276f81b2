"""Parsing of manually entered dates. Invalid dates return null instead of raising an error."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.text import WHITE_SPACE
from holdfast.functions.values import first_match

DAYS_PER_YEAR = 365.25
# Two-digit years at or above the pivot map to the 1900s, lower ones to the 2000s.
CENTURY_PIVOT = 69

_FULL_YEAR = r"(?!0000)\d{4}"
_ABOVE_TWELVE = r"1[3-9]|[2-9]\d"


def _two_digit_year_patterns(pivot: int) -> dict[str, str]:
    """Return two-digit year regexes keyed by century prefix, in matching order."""
    return {"19": "|".join(f"{year:02d}" for year in range(pivot, 100)), "20": r"\d\d"}


def _build_date_case(
    text: Column, pattern: str, iso_template: str
) -> tuple[Column, Column]:
    """Build a ``(condition, value)`` case that rewrites matching text as year-month-day and casts it to a date."""
    return text.rlike(pattern), F.regexp_replace(text, pattern, iso_template).try_cast(
        "date"
    )


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{WHITE_SPACE}*{pattern}{WHITE_SPACE}*\z"


def parse_short_date(text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse a date in strict month/day/two-digit year format."""
    return first_match(
        _build_date_case(text, rf"\A(\d\d?)/(\d\d?)/({year})\z", f"{century}$3-$1-$2")
        for century, year in _two_digit_year_patterns(pivot).items()
    )


def parse_mixed_date(text: Column, pivot: int = CENTURY_PIVOT) -> Column:
    """Parse dates such as ``2014-03-27``, ``27-Mar-2014``, ``03/27/2014`` or ``27/03/14``.

    A slash-separated date is parsed as month first unless its first number exceeds 12.
    """
    month_name_pattern = _anchor_pattern(rf"(\d\d?-[A-Za-z]{{3}}-{_FULL_YEAR})")
    cases = [
        _build_date_case(text, _anchor_pattern(rf"({_FULL_YEAR}-\d\d?-\d\d?)"), "$1"),
        (
            text.rlike(month_name_pattern),
            F.try_to_date(F.regexp_extract(text, month_name_pattern, 1), "d-MMM-yyyy"),
        ),
    ]
    for century, year in {"": _FULL_YEAR, **_two_digit_year_patterns(pivot)}.items():
        cases.append(
            _build_date_case(
                text,
                _anchor_pattern(rf"({_ABOVE_TWELVE})/(\d\d?)/({year})"),
                f"{century}$3-$2-$1",
            )
        )
        cases.append(
            _build_date_case(
                text,
                _anchor_pattern(rf"(\d\d?)/(\d\d?)/({year})"),
                f"{century}$3-$1-$2",
            )
        )
    return first_match(cases)


def years_until(start_date: Column, as_of: date) -> Column:
    """Return the years from ``start_date`` to ``as_of``, rounded to a whole year; negative for later dates."""
    return F.bround(F.datediff(F.lit(as_of), start_date) / DAYS_PER_YEAR).cast("int")


def subtract_years(as_of: date, years: Column) -> Column:
    """Subtract ``years`` from ``as_of``, rounding the number of days half to even."""
    return F.date_sub(F.lit(as_of), F.bround(years * DAYS_PER_YEAR).try_cast("int"))


def weekend_flag(date_col: Column) -> Column:
    """Return 1 for Saturday or Sunday, 0 for other days and null for a null date."""
    return (F.weekday(date_col) >= 5).cast("int")


def month_start(col_name: str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ column to the first day of the month."""
    return F.trunc(F.col(col_name).cast("date"), "month")
