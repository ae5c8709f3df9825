"""Row-level parsing of names, dates, postcodes and salaries, and the features derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions import dates
from canvass.plans import features, parsing, prepare
from canvass.preset import AS_OF, LABEL
from canvass.queries.inputs import load_table, load_table_for_parsing

_NAME_PARTS = ("name_title", "first_name", "middle_name", "last_name")


def parse_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each customer's full name into title, first, middle and last name."""
    mortgage = load_table_for_parsing(spark, data_dir, "mortgage")
    return prepare.with_name_parts(mortgage).select("mortgage_id", *_NAME_PARTS)


def parse_irregular_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer names, including nicknames, joint names and rare honorifics."""
    mortgage = load_table_for_parsing(spark, data_dir, "mortgage")
    return parsing.parse_irregular_names(mortgage, "full_name", "mortgage_id")


def parse_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each customer's birth date, derive their age, and flag ambiguous day/month order."""
    return prepare.with_birth_date(load_table(spark, data_dir, "mortgage")).select(
        "mortgage_id",
        "birth_date",
        dates.age_at(F.col("birth_date"), AS_OF).alias("age"),
        dates.is_ambiguous_date(F.col("dob")).alias("ambiguous"),
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse birth dates, including month names, digit-only formats and two-digit years."""
    mortgage = load_table_for_parsing(spark, data_dir, "mortgage")
    return parsing.parse_free_form_dates(mortgage, "dob", AS_OF, "mortgage_id")


def prepare_mortgage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive linkage keys for each mortgage record, with one row per lookup match on its town."""
    mortgage = load_table_for_parsing(spark, data_dir, "mortgage")
    lookup_df = load_table(spark, data_dir, "post_towns")
    return prepare.prepare_mortgage(mortgage, lookup_df, AS_OF).select(
        "mortgage_id", *_NAME_PARTS, "birth_date", "age", "post_town", "postcode_area"
    )


def prepare_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the linkage keys and numeric label for each campaign row."""
    return prepare.prepare_campaign(load_table(spark, data_dir, "campaign")).select(
        "campaign_id", "first_name_c", "last_name_c", "area_c", "outer_code_c", LABEL
    )


def parse_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text salaries into amount, pay period, annual salary and currency."""
    return features.with_salary_features(
        load_table_for_parsing(spark, data_dir, "mortgage")
    ).select(
        "mortgage_id",
        "amount",
        "salary_frequency",
        "salary_calculated",
        "currency",
        "currency_pound_fg",
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive job tenure, its bin, and origin and capital gain/loss flags for each mortgage row."""
    return features.with_customer_features(
        load_table(spark, data_dir, "mortgage")
    ).select(
        "mortgage_id",
        "time_curr_emp",
        "tenure_range1",
        "native_uk",
        "capital_gain_flg",
        "capital_loss_flg",
    )


def contact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive area, marital status, education and job title features for each campaign row."""
    contacts = prepare.prepare_campaign(load_table(spark, data_dir, "campaign"))
    return features.with_contact_features(contacts).select(
        "campaign_id",
        "area_group_c",
        "married_flg1",
        "edu_group_c",
        "edu_grad_plus_fg",
        "edu_pgrad_plus_fg",
        "job_title_imp",
    )
