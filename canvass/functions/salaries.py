"""Free-text salaries such as ``£2,000 per month`` or ``£20000 - 30000 range``.

Case matters throughout, and a null text counts as an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.functions.text import strip_white_space

# Pay periods in order of precedence: (label, keywords, payments per year).
PAY_PERIODS = (
    ("Annual", ("year",), 1.0),
    ("Monthly", ("month",), 12.0),
    ("Weekly", ("week", "pw"), 52.14),
)

# Tokens to strip when extracting the currency.
NOISE_WORDS = (
    "annual",
    "pw",
    "yearly",
    "year",
    "week",
    "monthly",
    "month",
    "per week",
    "per month",
    "SOS",
    "range",
    "\t",
    '" "',
)

_HYPHENATED_NUMBERS = r"\A-*+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:-++|\z))++\z"


def _strip_numbers(col: Column) -> Column:
    return F.regexp_replace(F.coalesce(col, F.lit("")), r"[0-9.,\-]+", "")


def salary_amount(col: Column) -> Column:
    """Extract the amount, or the midpoint of a range; return null if missing or malformed."""
    numeric_text = F.regexp_replace(col, r"[^0-9.\-]+", "")
    valid_text = F.regexp_extract(numeric_text, _HYPHENATED_NUMBERS, 0)
    amounts = F.regexp_extract_all(valid_text, F.lit("[^-]+"), 0).cast("array<double>")
    return F.aggregate(
        amounts,
        F.array(F.lit(0.0), F.lit(0.0)),
        lambda sum_and_count, amount: F.array(
            sum_and_count[0] + amount, sum_and_count[1] + 1
        ),
        lambda sum_and_count: F.try_divide(sum_and_count[0], sum_and_count[1]),
    )


def salary_frequency(col: Column) -> Column:
    """Return the pay period as a struct of ``label`` and ``multiplier``, defaulting to annual."""
    text = _strip_numbers(col)

    def build_period_struct(label: str, multiplier: float) -> Column:
        return F.struct(
            F.lit(label).alias("label"), F.lit(multiplier).alias("multiplier")
        )

    period_matches = (
        F.when(text.contains(keyword), build_period_struct(label, multiplier))
        for label, keywords, multiplier in PAY_PERIODS
        for keyword in keywords
    )
    return F.coalesce(*period_matches, build_period_struct("Annual", 1.0))


def annual_salary(col: Column) -> Column:
    """Return the annualised salary in its original currency, or 0 if there is no amount."""
    return salary_frequency(col)["multiplier"] * F.coalesce(
        salary_amount(col), F.lit(0.0)
    )


def salary_currency(col: Column, noise_words: Sequence[str] = NOISE_WORDS) -> Column:
    """Extract the currency by stripping numbers and noise words; the result may be ``''``."""
    longest_first = sorted(noise_words, key=len, reverse=True)
    noise_pattern = "|".join(map(re.escape, longest_first))
    return strip_white_space(F.regexp_replace(_strip_numbers(col), noise_pattern, ""))
