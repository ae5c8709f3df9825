"""Binary flags, categorical recoding and bucketing. Every flag is 0 or 1 and never null."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def nan_as_null(col: Column) -> Column:
    """Cast to double and replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def encode_target(col: Column, positive_label: str, negative_label: str) -> Column:
    """Encode the positive label as 1, the negative label as 0, and anything else or null as -1."""
    return F.when(col == positive_label, 1).when(col == negative_label, 0).otherwise(-1)


def keep_levels(col: Column, levels: Collection[str], other_label: str) -> Column:
    """Keep the listed levels and replace all other values, including null, with ``other_label``."""
    return F.when(col.isin(*levels), col).otherwise(other_label)


def recode_levels(col: Column, groups: Mapping[str, Collection[str]]) -> Column:
    """Map a value to the name of the first group listing it; other values and null pass through."""
    return F.coalesce(
        *(F.when(col.isin(*levels), name) for name, levels in groups.items()), col
    )


def prefix_flag(col: Column, prefix: str, null_as: int = 0) -> Column:
    """Flag values that start with ``prefix``, returning ``null_as`` for null."""
    return F.coalesce(col.startswith(prefix).cast("int"), F.lit(null_as))


def membership_flag(col: Column, values: Collection[str]) -> Column:
    """Flag values that are in ``values``."""
    return flag(col.isin(*values))


def equals_flag(col: Column, value: str) -> Column:
    """Flag values equal to ``value``."""
    return flag(col == value)


def positive_flag(col: Column) -> Column:
    """Flag values greater than 0, excluding NaN."""
    return flag(nan_as_null(col) > 0)


def agreement_flag(a: Column, b: Column) -> Column:
    """Flag rows where the two values are equal, returning 0 if either is null."""
    return flag(a == b)


def absolute_difference(a: Column, b: Column) -> Column:
    """Return the absolute difference of two integers, casting to long to avoid overflow."""
    return F.abs(a.cast("long") - b.cast("long"))


def tenure_years(years: Column, months: Column) -> Column:
    """Add months to years, rounding half to even to 0.1 year; null only if both are null."""
    year_fraction = F.rint(months / 12 * 10) / 10
    return F.coalesce(years + year_fraction, years, year_fraction)


def bucketize(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the bucket containing the value, or null if it is out of range.

    Each bucket includes its upper edge; the first also includes its lower edge.
    """
    bucket_expr = F.when(col < edges[0], F.lit(None))
    for upper_edge, label in zip(edges[1:], labels, strict=True):
        bucket_expr = bucket_expr.when(col <= upper_edge, label)
    return bucket_expr


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
