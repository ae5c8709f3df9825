"""Fallback parsing for names and dates that the standard parsers misread or reject."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions import dates, names
from canvass.operators.frames import with_columns_evaluated_once

# Inclusive age bounds for a mortgage customer.
PLAUSIBLE_AGE_RANGE = (16, 110)


def parse_irregular_names(df: DataFrame, name_col: str, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, ``name_kind`` and name parts, including suffix, nickname and partner.

    ``name_kind`` is ``person``, ``joint`` or ``placeholder``; placeholders have null parts. In
    joint names, missing parts are filled from the other person: ``Ann and Ben Lee`` both get the
    surname Lee, and in ``Mr. and Mrs. Ben Lee`` the first name is assigned to the first title.
    """
    raw_name = F.col(name_col)
    people = names.split_joint_names(raw_name)
    parsed = with_columns_evaluated_once(
        df.select(*dict.fromkeys([*keep_cols, name_col])),
        lead=names.split_irregular_name(people[0]),
        partner=names.split_irregular_name(F.coalesce(F.get(people, 1), F.lit(""))),
        is_joint=F.size(people) > 1,
        is_placeholder=names.is_placeholder_name(raw_name),
    )
    lead, partner = F.col("lead"), F.col("partner")
    is_joint = F.col("is_joint")
    is_placeholder = F.col("is_placeholder")

    def resolve_first_and_last_name(
        person: Column, is_last: Column
    ) -> tuple[Column, Column]:
        """Treat a single trailing word after a title, as in ``Mrs. Lee``, as the surname."""
        is_surname_only = is_last & (person["title"] != "") & (person["last"] == "")
        return (
            F.when(is_surname_only, "").otherwise(person["first"]),
            F.when(is_surname_only, person["first"]).otherwise(person["last"]),
        )

    lead_first, lead_last = resolve_first_and_last_name(lead, ~is_joint)
    partner_first, partner_last = resolve_first_and_last_name(partner, is_joint)
    is_title_only = is_joint & (lead["first"] == "") & (lead["last"] == "")
    name_parts = {
        "name_title": lead["title"],
        "first_name": F.when(is_title_only, partner_first).otherwise(lead_first),
        "middle_name": F.when(is_title_only, partner["middle"]).otherwise(
            lead["middle"]
        ),
        "last_name": F.when(lead_last == "", partner_last).otherwise(lead_last),
        "name_suffix": names.extract_name_suffix(raw_name),
        "nickname": names.extract_nickname(raw_name),
        "partner_title": partner["title"],
        "partner_first_name": F.when(is_title_only, "").otherwise(partner_first),
        "partner_last_name": F.when(
            is_joint & (partner_last == ""), lead_last
        ).otherwise(partner_last),
    }
    kind = (
        F.when(is_placeholder, "placeholder")
        .when(is_joint, "joint")
        .otherwise("person")
    )
    return parsed.select(
        *keep_cols,
        kind.alias("name_kind"),
        *(
            F.when(~is_placeholder, part).alias(name)
            for name, part in name_parts.items()
        ),
    )


def parse_free_form_dates(
    df: DataFrame,
    date_col: str,
    as_of: date,
    *keep_cols: str,
    flag_ambiguous: bool = True,
) -> DataFrame:
    """The ``keep`` columns and dates in any form: ``3rd of May 1970``, ``19700503``, ``03.05.70``.

    The standard formats come first, so no date that they read changes. Other text is tried with
    a leading four-digit year, then day first, then month first; slashes put the month first.
    ``read_as`` tells which reading was used, ``ambiguous`` whether swapping day and month gives
    another real date, and ``plausible`` whether a customer can have that age. Without
    ``flag_ambiguous`` that flag is left out, and standard dates are spared all other readings.
    """
    raw_date = F.col(date_col)
    projected = df.select(*dict.fromkeys([*keep_cols, date_col]))
    standard_parsed = with_columns_evaluated_once(
        projected, standard=dates.parse_date(raw_date)
    )
    fallback_input = (
        raw_date if flag_ambiguous else F.when(F.isnull("standard"), raw_date)
    )
    tokenized = with_columns_evaluated_once(
        standard_parsed, parts=dates.date_parts(fallback_input)
    )
    a, b, c = (F.when(F.size("parts") == 3, F.get("parts", i)) for i in range(3))
    candidates = with_columns_evaluated_once(
        tokenized,
        year_first=dates.birth_date_from_parts(
            F.when(F.length(a) == 4, a), b, c, as_of
        ),
        day_first=dates.birth_date_from_parts(c, b, a, as_of),
        month_first=dates.birth_date_from_parts(c, a, b, as_of),
    )

    def try_format(name: str, condition: Column | bool = True) -> Column:
        result = F.struct(F.col(name).alias("birth_date"), F.lit(name).alias("read_as"))
        return F.when(F.col(name).isNotNull() & condition, result)

    parsed = F.coalesce(
        try_format("standard"),
        try_format("year_first"),
        try_format("month_first", raw_date.contains("/")),
        try_format("day_first"),
        try_format("month_first"),
    )
    age = dates.age_at(parsed["birth_date"], as_of)
    is_ambiguous = F.coalesce(F.col("day_first") != F.col("month_first"), F.lit(False))
    return candidates.select(
        *keep_cols,
        parsed["birth_date"].alias("birth_date"),
        age.alias("age"),
        parsed["read_as"].alias("read_as"),
        *([is_ambiguous.alias("ambiguous")] if flag_ambiguous else []),
        F.coalesce(age.between(*PLAUSIBLE_AGE_RANGE), F.lit(False)).alias("plausible"),
    )
