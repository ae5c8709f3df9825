"""Column expressions for parsing dates of birth and computing ages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.functions.text import WHITE_SPACE


class DateFormat(NamedTuple):
    """A full-match date regex and an optional replacement that reorders it to year-month-day."""

    pattern: str
    rearranged: str | None = None


_YEAR = "(?!0000)([0-9]{4})"
_MONTH = "(0?[1-9]|1[0-2])"
_DAY = "(0?[1-9]|[12][0-9]|3[01])"
_PADDED_MONTH = "(0[1-9]|1[0-2])"
_PADDED_DAY = "(0[1-9]|[12][0-9]|3[01])"

YEAR_FIRST = DateFormat(f"{_YEAR}-{_PADDED_MONTH}-{_PADDED_DAY}")
MONTH_FIRST = DateFormat(f"{_MONTH}/{_DAY}/{_YEAR}", "$3-$1-$2")
DAY_FIRST = DateFormat(f"{_DAY}/{_MONTH}/{_YEAR}", "$3-$2-$1")
STANDARD_FORMATS = (YEAR_FIRST, MONTH_FIRST, DAY_FIRST)

MONTH_NAMES = (
    "jan(?:uary)?",
    "feb(?:ruary)?",
    "mar(?:ch)?",
    "apr(?:il)?",
    "may",
    "june?",
    "july?",
    "aug(?:ust)?",
    "sep(?:t|tember)?",
    "oct(?:ober)?",
    "nov(?:ember)?",
    "dec(?:ember)?",
)

# Text to strip from free-form dates: times, weekdays, ordinal suffixes, "the" and "of".
_DATE_NOISE_PATTERN = (
    r"(?i)[T ][0-9]{1,2}:[0-9]{2}.*"
    r"|\b(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*"
    r"|(?<=[0-9])(?:st|nd|rd|th)\b|\b(?:the|of)\b"
)


def _parse_with_format(text: Column, fmt: DateFormat) -> Column:
    anchored_pattern = rf"\A{fmt.pattern}\z"
    ymd_text = (
        F.regexp_replace(text, anchored_pattern, fmt.rearranged)
        if fmt.rearranged
        else text
    )
    return F.when(text.rlike(anchored_pattern), ymd_text.try_cast("date"))


def parse_date(col: Column, formats: Sequence[DateFormat] = STANDARD_FORMATS) -> Column:
    """Parse text with the first format that yields a valid date, or return null if none does.

    By default ``03/04/1980`` is 4 March, and ``23/04/1980`` is 23 April.
    """
    text = F.trim(col)
    return F.coalesce(*(_parse_with_format(text, fmt) for fmt in formats))


def is_ambiguous_date(col: Column) -> Column:
    """Return whether month-first and day-first parsing yield different valid dates."""
    return F.coalesce(
        parse_date(col, [MONTH_FIRST]) != parse_date(col, [DAY_FIRST]), F.lit(False)
    )


def age_at(dob: Column, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``; negative if ``dob`` is later."""
    is_before_birthday = F.month(dob) * 100 + F.day(dob) > as_of.month * 100 + as_of.day
    return as_of.year - F.year(dob) - is_before_birthday.cast("int")


def date_parts(col: Column) -> Column:
    """Tokenise a free-form date into numbers and words, splitting compact forms like YYYYMMDD."""
    cleaned = F.trim(
        F.regexp_replace(
            F.regexp_replace(col, WHITE_SPACE, " "), _DATE_NOISE_PATTERN, " "
        )
    )
    ymd_delimited = F.regexp_replace(
        cleaned, rf"\A((?:1[89]|20)[0-9]{{2}}){_PADDED_MONTH}([0-9]{{2}})\z", "$1 $2 $3"
    )
    delimited = F.regexp_replace(
        ymd_delimited, r"\A([0-9]{2})([0-9]{2})([0-9]{4}|[0-9]{2})\z", "$1 $2 $3"
    )
    return F.regexp_extract_all(delimited, F.lit(r"[0-9]+|\p{L}+"), 0)


def birth_date_from_parts(
    year: Column, month: Column, day: Column, as_of: date
) -> Column:
    """Build a date from year, month and day strings, or return null if they are invalid.

    The month may be a name. A two-digit year resolves to the latest date on or before ``as_of``.
    """
    month_number = F.when(month.rlike(rf"\A{_MONTH}\z"), month)
    for number, name_pattern in enumerate(MONTH_NAMES, start=1):
        month_number = month_number.when(
            month.rlike(rf"(?i)\A{name_pattern}\z"), str(number)
        )
    short_year = F.regexp_substr(year, F.lit(r"\A[0-9]{2}\z")).cast("int")
    full_year = F.coalesce(
        F.regexp_substr(year, F.lit(rf"\A{_YEAR}\z")),
        (as_of.year - F.pmod(as_of.year - short_year, 100)).cast("string"),
    )
    day_number = F.regexp_substr(day, F.lit(rf"\A{_DAY}\z"))
    parsed_date = F.concat(
        full_year, F.lit("-"), month_number, F.lit("-"), day_number
    ).try_cast("date")
    is_previous_century = short_year.isNotNull() & (parsed_date > F.lit(as_of))
    return F.when(is_previous_century, F.add_months(parsed_date, -1200)).otherwise(
        parsed_date
    )
