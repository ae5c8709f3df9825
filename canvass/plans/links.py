"""Record linkage between campaign contacts and mortgage customers.

Linkage runs in two steps. First, candidate pairs are deduplicated on the left dataset's natural
key, keeping the best pair across all rows with that key. Then match conflicts are resolved so
that no person in the right dataset is linked more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.operators.frames import filter_labelled
from canvass.operators.linkage import (
    deduplicate_by_key,
    match_quality_order,
    drop_ambiguous,
    shortlist_candidates,
    resolve_match_conflicts,
)
from canvass.plans.prepare import BLOCKING_KEY, CustomerFiles, filter_first_area
from canvass.preset import CAMPAIGN_KEY, LABEL, MORTGAGE_KEY, RESPONSE

COMPARISON_COLUMNS = ("age_diff", "title_match_flag")


def training_order() -> list[Column | str]:
    return ["area", *match_quality_order(), "campaign_id", "mortgage_id"]


def scoring_order() -> list[Column | str]:
    return ["area", *match_quality_order(), "mortgage_id", "campaign_id"]


def match_contacts(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each contact record to its top candidate customers, keeping unmatched contacts."""
    return shortlist_candidates(
        contacts, customers, BLOCKING_KEY, "campaign_id", "mortgage_id", MORTGAGE_KEY
    )


def match_customers(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Join each customer record to its top candidate contacts, keeping unmatched customers."""
    return shortlist_candidates(
        customers,
        contacts,
        BLOCKING_KEY,
        "mortgage_id",
        "campaign_id",
        ["company_email"],
    )


def select_best_per_contact(candidates: DataFrame) -> DataFrame:
    """Deduplicate by campaign key, keeping the highest-ranked row."""
    return deduplicate_by_key(candidates, CAMPAIGN_KEY, training_order())


def select_best_per_customer(candidates: DataFrame) -> DataFrame:
    """Deduplicate by mortgage key, keeping the highest-ranked row."""
    return deduplicate_by_key(candidates, MORTGAGE_KEY, scoring_order())


def resolve_customer_conflicts(matches: DataFrame) -> DataFrame:
    """Drop contacts whose customer is also matched to a higher-ranked contact."""
    return resolve_match_conflicts(
        matches, MORTGAGE_KEY, training_order(), "campaign_id", "mortgage_id"
    )


def resolve_contact_conflicts(matches: DataFrame) -> DataFrame:
    """Drop customers whose contact is also matched to a higher-ranked customer."""
    return resolve_match_conflicts(
        matches, CAMPAIGN_KEY, scoring_order(), "mortgage_id", "campaign_id"
    )


def best_training_matches(files: CustomerFiles) -> DataFrame:
    """Return the best customer match per campaign key, before conflict resolution."""
    return select_best_per_contact(match_contacts(*files.records()))


def best_scoring_matches(files: CustomerFiles) -> DataFrame:
    """Return the best contact match per mortgage key, before conflict resolution."""
    contacts, customers = files.records()
    return select_best_per_customer(
        match_customers(filter_first_area(customers), contacts)
    )


def filter_answered_links(resolved: DataFrame) -> DataFrame:
    """Return training links by filtering resolved matches to contacts with a recorded response."""
    if LABEL not in resolved.columns:
        raise ValueError(
            f"The campaign file lacks the column {RESPONSE}, which training needs."
        )
    return filter_labelled(resolved, "created_account_c").select(
        "campaign_id",
        "mortgage_id",
        F.col("area").alias("area_c"),
        *COMPARISON_COLUMNS,
        LABEL,
    )


def link_for_training(files: CustomerFiles) -> DataFrame:
    """Link each contact with a response to at most one customer, using no customer twice.

    The response filter runs last, so a contact without a response can displace one that has one.
    """
    return filter_answered_links(
        resolve_customer_conflicts(best_training_matches(files))
    )


def labelled_links(files: CustomerFiles) -> DataFrame:
    """Return the training links with a valid yes/no label."""
    return link_for_training(files).filter(F.col(LABEL) >= 0)


def link_for_scoring(files: CustomerFiles) -> DataFrame:
    """Link each customer record to at most one contact, using no contact twice."""
    return resolve_contact_conflicts(best_scoring_matches(files)).withColumnRenamed(
        "area", "postcode_area"
    )


def link_unambiguous_only(files: CustomerFiles) -> DataFrame:
    """Return the training links whose customer is the best match of exactly one contact."""
    linked = best_training_matches(files).filter(F.col("mortgage_id").isNotNull())
    return filter_answered_links(drop_ambiguous(linked, MORTGAGE_KEY)).drop("area_c")


def link_keep_every_customer(files: CustomerFiles) -> DataFrame:
    """Return one row per mortgage key, with the best contact in any area of the customer's town."""
    is_unmatched = F.col("campaign_id").isNull()
    order_by = [
        is_unmatched,
        *match_quality_order(),
        "area",
        "mortgage_id",
        "campaign_id",
    ]
    contacts, customers = files.records()
    matches = deduplicate_by_key(
        match_customers(customers, contacts), MORTGAGE_KEY, order_by
    ).select("mortgage_id", "campaign_id", "area", *CAMPAIGN_KEY, *COMPARISON_COLUMNS)
    resolved = resolve_match_conflicts(
        matches, CAMPAIGN_KEY, order_by, "mortgage_id", "campaign_id", "unmatch"
    )
    status = (
        F.when(F.col("lost_to").isNotNull(), "lost_contact")
        .when(is_unmatched, "no_candidate")
        .otherwise("linked")
    )
    return resolved.select(
        "mortgage_id",
        "campaign_id",
        F.col("area").alias("postcode_area"),
        status.alias("link_status"),
    )
