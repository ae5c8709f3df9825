"""Parse the raw customer files into the columns used for record linkage."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass import preset
from canvass.functions.dates import age_at, parse_date
from canvass.functions.names import split_name
from canvass.functions.postcodes import split_postcode
from canvass.functions.recoding import encode_target
from canvass.operators.frames import with_columns_evaluated_once, suffix_columns
from canvass.operators.joins import lookup_join
from canvass.operators.sizing import repartition_if_small
from canvass.plans.parsing import parse_free_form_dates, parse_irregular_names
from canvass.session import run_concurrently
from canvass.sources.schemas import CAMPAIGN
from canvass.workspace import materialize

NAME = ("last_name", "first_name")
BLOCKING_KEY = (*NAME, "area")


@dataclass(frozen=True)
class CustomerFiles:
    """Linkage job inputs: campaign and mortgage data, the town lookup and the as-of date for ages.

    Set ``lenient`` to also parse customers' irregular names and free-form dates of birth.
    """

    campaign: DataFrame
    mortgage: DataFrame
    lookup: DataFrame
    as_of: date
    lenient: bool = False

    @cached_property
    def contacts(self) -> DataFrame:
        """The contact records, parsed and materialized on first use."""
        return materialize(contact_records(self.campaign))

    @cached_property
    def customers(self) -> DataFrame:
        """The customer records, parsed and materialized on first use."""
        return materialize(
            customer_records(self.mortgage, self.lookup, self.as_of, self.lenient)
        )

    def read_as(self, lenient: bool) -> CustomerFiles:
        """Return a copy with the given parsing mode. Contacts are unaffected and so are reused."""
        other = replace(self, lenient=lenient)
        vars(other)["contacts"] = self.contacts
        return other

    def records(self) -> list[DataFrame]:
        """Return ``contacts`` and ``customers``, materializing them concurrently."""
        tasks = [lambda: self.contacts, lambda: self.customers]
        return run_concurrently(self.campaign.sparkSession, tasks)


def prepare_campaign(campaign: DataFrame) -> DataFrame:
    """Suffix columns and add ``area_c``, ``outer_code_c`` and, for labelled data, ``target``."""
    suffixed = suffix_columns(campaign, CAMPAIGN.suffix, keep=[CAMPAIGN.row_id])
    postcode = split_postcode(F.col("postcode_c"))
    prepared = with_columns_evaluated_once(
        suffixed, area_c=postcode["area"], outer_code_c=postcode["outward_code"]
    )
    if preset.RESPONSE not in campaign.columns:
        return prepared
    target = encode_target(F.col("created_account_c"), preset.YES, preset.NO)
    return prepared.withColumn(preset.LABEL, target)


def with_birth_date(mortgage: DataFrame) -> DataFrame:
    """Add ``birth_date``, which completes the mortgage key."""
    return with_columns_evaluated_once(mortgage, birth_date=parse_date(F.col("dob")))


def with_name_parts(mortgage: DataFrame, lenient: bool = False) -> DataFrame:
    """Add ``name_title``, ``first_name``, ``middle_name`` and ``last_name``."""
    if lenient:
        parsed = parse_irregular_names(mortgage, "full_name", *mortgage.columns)
        name_cols = ("name_title", "first_name", "middle_name", "last_name")
        return parsed.select(*mortgage.columns, *name_cols)
    return with_columns_evaluated_once(
        mortgage, name=split_name(F.col("full_name"))
    ).select(
        *mortgage.columns,
        F.col("name.title").alias("name_title"),
        F.col("name.first").alias("first_name"),
        F.col("name.middle").alias("middle_name"),
        F.col("name.last").alias("last_name"),
    )


def with_personal_details(
    mortgage: DataFrame, as_of: date, lenient: bool = False
) -> DataFrame:
    """Add name parts, ``birth_date`` and ``age``. In lenient mode, placeholders get null names."""
    if lenient:
        with_names = with_name_parts(mortgage, lenient)
        return parse_free_form_dates(
            with_names, "dob", as_of, *with_names.columns, flag_ambiguous=False
        )
    parsed = with_birth_date(with_name_parts(mortgage))
    return parsed.withColumn("age", age_at(F.col("birth_date"), as_of))


def prepare_mortgage(mortgage: DataFrame, lookup: DataFrame, as_of: date) -> DataFrame:
    """Add name parts, birth date, age, post town and area, with one row per town lookup match."""
    towns = lookup.select(
        F.col("post_town").alias("town"), "post_town", "postcode_area"
    )
    return lookup_join(
        with_personal_details(mortgage, as_of), towns, ["town"], "mortgage_id"
    )


def contact_records(campaign: DataFrame) -> DataFrame:
    """Project campaign rows to the ID, key, blocking and comparison columns linkage shuffles."""
    prepared = prepare_campaign(repartition_if_small(campaign, "campaign_id"))
    return prepared.select(
        "campaign_id",
        F.col("last_name_c").alias("last_name"),
        F.col("first_name_c").alias("first_name"),
        F.col("company_email_c").alias("company_email"),
        F.col("area_c").alias("area"),
        F.col("name_title_c").alias("title"),
        F.col("age_c").alias("age"),
        *(
            name
            for name in ("created_account_c", preset.LABEL)
            if name in prepared.columns
        ),
    )


def customer_records(
    mortgage: DataFrame, lookup: DataFrame, as_of: date, lenient: bool = False
) -> DataFrame:
    """Project mortgage rows to linkage records, one per distinct town area, including null."""
    towns = lookup.groupBy("post_town").agg(
        F.min("postcode_area").alias("first_area"),
        # collect_set drops nulls, so wrap the area in a struct to preserve them.
        F.collect_set(F.struct(F.col("postcode_area").alias("area"))).alias("areas"),
    )
    town_areas = towns.select(
        F.col("post_town").alias("town"), "post_town", "first_area", F.inline("areas")
    )
    customers = with_personal_details(
        repartition_if_small(mortgage, "mortgage_id"), as_of, lenient
    )
    return lookup_join(customers, town_areas, ["town"], "mortgage_id").select(
        "mortgage_id",
        *preset.MORTGAGE_KEY,
        *BLOCKING_KEY,
        F.col("name_title").alias("title"),
        "age",
        "post_town",
        F.col("area").eqNullSafe(F.col("first_area")).alias("is_first_area"),
    )


def filter_first_area(customers: DataFrame) -> DataFrame:
    """Keep each mortgage row's first area. Scoring sorts by area first, so it selects no other."""
    return customers.filter("is_first_area")
