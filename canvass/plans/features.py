"""Feature tables for training and scoring: linked rows with their 35 features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass import preset
from canvass.functions import recoding, salaries
from canvass.operators.frames import (
    drop_if_present,
    replace_columns,
    select_features,
    suffix_columns,
)
from canvass.operators.joins import nullable_key_join
from canvass.plans.links import labelled_links, link_for_scoring
from canvass.plans.prepare import CustomerFiles
from canvass.preset import FEATURES, LABEL
from canvass.sources.schemas import CAMPAIGN


def with_salary_features(df: DataFrame) -> DataFrame:
    """Parse ``salary_band`` into amount, pay frequency, annual salary and currency features."""
    salary_band = F.col("salary_band")
    parsed = df.withColumns(
        {
            "amount": salaries.salary_amount(salary_band),
            "salary_frequency": salaries.salary_frequency(salary_band)["label"],
            "salary_calculated": salaries.annual_salary(salary_band),
            "currency": salaries.salary_currency(salary_band),
        }
    )
    return parsed.withColumn(
        "currency_pound_fg", recoding.equals_flag(F.col("currency"), "£")
    )


def with_customer_features(df: DataFrame) -> DataFrame:
    """Add job tenure, its bucket, and the native country and capital gain/loss flags."""
    tenure = recoding.tenure_years(
        F.col("years_with_employer"), F.col("months_with_employer")
    )
    return df.withColumn("time_curr_emp", tenure).withColumns(
        {
            "tenure_range1": recoding.bucketize(
                F.col("time_curr_emp"), preset.TENURE_EDGES, preset.TENURE_LABELS
            ),
            "native_uk": recoding.equals_flag(
                F.col("native_country"), preset.HOME_COUNTRY
            ),
            "capital_gain_flg": recoding.positive_flag(F.col("capital_gain")),
            "capital_loss_flg": recoding.positive_flag(F.col("capital_loss")),
        }
    )


def with_contact_features(df: DataFrame) -> DataFrame:
    """Add the area, marital status, education and job groups and flags.

    A null marital status is treated as married, to match how the saved models were trained.
    """
    area = F.col("area_c")
    marital_status = F.col("marital_status_c")
    education = F.col("education_c")
    job_title = F.col("job_title_c")
    return df.withColumns(
        {
            "area_group_c": recoding.keep_levels(
                area, preset.KEPT_AREAS, preset.OTHER_AREAS
            ),
            "married_flg1": recoding.prefix_flag(
                marital_status, preset.MARRIED_PREFIX, null_as=1
            ),
            "edu_group_c": recoding.recode_levels(education, preset.EDUCATION_GROUPS),
            "edu_grad_plus_fg": recoding.membership_flag(
                education, preset.GRADUATE_LEVELS
            ),
            "edu_pgrad_plus_fg": recoding.membership_flag(
                education, preset.POSTGRADUATE_LEVELS
            ),
            "job_title_imp": recoding.membership_flag(
                job_title, preset.FLAGGED_JOB_TITLES
            ),
        }
    )


def build_features(linked: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return ``passthrough_cols`` and all features from joined campaign and mortgage rows."""
    enriched = with_salary_features(
        with_customer_features(with_contact_features(linked))
    )
    return select_features(
        enriched, FEATURES.categorical, FEATURES.numeric, passthrough_cols
    )


def select_contact_details(campaign: DataFrame) -> DataFrame:
    """Drop the response column and suffix the campaign columns to match the feature names."""
    details = drop_if_present(campaign, [preset.RESPONSE])
    return suffix_columns(details, CAMPAIGN.suffix, keep=[CAMPAIGN.row_id])


def training_features(files: CustomerFiles) -> DataFrame:
    """Build one labelled row per contact with a yes/no response, including unmatched contacts."""
    return build_training_link_features(labelled_links(files), files)


def build_training_link_features(
    links: DataFrame, files: CustomerFiles, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ids, label, ``passthrough_cols`` and features for training links.

    Linkage shuffles only narrow records; the wide rows are joined back by id afterwards.
    """
    contacts = links.join(select_contact_details(files.campaign), "campaign_id", "left")
    linked = nullable_key_join(
        contacts, files.mortgage, "mortgage_id", "campaign_id"
    ).withColumns(
        {
            "post_town": F.col("town"),
            "postcode_area": F.when(F.col("mortgage_id").isNotNull(), F.col("area_c")),
        }
    )
    return build_features(
        linked, ["campaign_id", "mortgage_id", LABEL, *passthrough_cols]
    )


def build_scoring_link_features(
    links: DataFrame, mortgage: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build features for scoring links that include the ``select_contact_details`` columns.

    Age is derived from the date of birth, since unmatched customers have no self-reported age.
    """
    linked = links.join(mortgage.drop("full_name"), "mortgage_id", "left")
    contact_area = F.when(F.col("campaign_id").isNotNull(), F.col("postcode_area"))
    feature_inputs = replace_columns(
        linked.withColumn("area_c", contact_area), {"age": "age_c"}
    )
    return build_features(
        feature_inputs, ["mortgage_id", "campaign_id", *passthrough_cols]
    )


def scoring_features(
    files: CustomerFiles, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one unlabelled row per customer to be scored, including any ``passthrough_cols``."""
    details = select_contact_details(files.campaign)
    links = nullable_key_join(
        link_for_scoring(files), details, "campaign_id", "mortgage_id"
    )
    return build_scoring_link_features(links, files.mortgage, passthrough_cols)
