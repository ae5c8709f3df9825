"""Record linkage between campaign contacts and mortgage customers, and linkage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.plans import identity, link_reports, links
from canvass.queries.inputs import load_customer_files


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact-customer pairs with the same name and area, with match evidence and rank."""
    return identity.candidate_pairs(load_customer_files(spark, data_dir))


def candidates_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each contact with its candidates' names and birth dates, sorted for manual review."""
    return identity.candidates_for_review(load_customer_files(spark, data_dir))


def link_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each contact who answered to at most one customer, without reusing customers."""
    return links.link_for_training(load_customer_files(spark, data_dir))


def link_for_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each customer to at most one contact, without reusing contacts."""
    linked = links.link_for_scoring(load_customer_files(spark, data_dir))
    return linked.select(
        "mortgage_id", "campaign_id", "postcode_area", *links.COMPARISON_COLUMNS
    )


def link_unambiguous_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training links whose customer is the best match for exactly one contact."""
    return links.link_unambiguous_only(load_customer_files(spark, data_dir))


def link_keep_every_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link for scoring, keeping every customer and matching on all postcode areas of their town."""
    return links.link_keep_every_customer(load_customer_files(spark, data_dir))


def link_with_second_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records one-to-one, falling back to the next-best match when the best is taken."""
    return identity.link_with_second_choices(load_customer_files(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of both files to a cluster of records that likely refer to one person."""
    return identity.identity_clusters(load_customer_files(spark, data_dir))


def near_miss_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy matches that exact linkage misses due to case, padding, accents or one typo."""
    return identity.near_miss_links(load_customer_files(spark, data_dir))


def response_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rate and number of contacts with a mortgage per postcode area."""
    return link_reports.response_rate_by_area(link_for_training(spark, data_dir))


def linkage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained at each stage of training and scoring linkage."""
    return link_reports.linkage_funnel(load_customer_files(spark, data_dir))


def unscored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mortgage rows dropped from scoring, with the reason and the row kept instead."""
    return link_reports.unscored_customers(load_customer_files(spark, data_dir))


def largest_name_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 name/area blocks by candidate pairs, where links are least certain."""
    return link_reports.largest_name_blocks(load_customer_files(spark, data_dir))


def link_direction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pairs are produced by training linkage, scoring linkage or both."""
    return link_reports.link_direction_agreement(load_customer_files(spark, data_dir))
