"""Data profiles that recompute the statistics behind the preset's groupings and flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass import preset
from canvass.operators.frames import unpivot_categorical, union_all
from canvass.operators.ranking import top_k_rows
from canvass.operators.statistics import exact_quantiles
from canvass.plans.features import with_salary_features
from canvass.plans.prepare import prepare_campaign
from canvass.workspace import materialize


def response_rate_by_level(
    features: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Return the response rate per feature level and its ``lift`` over the overall rate."""
    level_counts = materialize(
        unpivot_categorical(features, categorical_cols, [preset.LABEL])
        .groupBy("feature", "level_text")
        .agg(F.count("*").alias("contacts"), F.sum(preset.LABEL).alias("responders"))
    )
    base_rate = level_counts.agg(
        F.try_divide(F.sum("responders"), F.sum("contacts"))
    ).scalar()
    rate = F.col("responders") / F.col("contacts")
    return level_counts.withColumns(
        {"response_rate": rate, "lift": F.try_divide(rate, base_rate)}
    )


def high_response_job_titles(
    campaign: DataFrame, k: int = 15, min_contacts: int = 20
) -> DataFrame:
    """Return the top ``k`` job titles by response rate and whether the preset flags them."""
    response = F.col(preset.RESPONSE)
    title_rates = (
        campaign.filter(
            response.isin(preset.YES, preset.NO) & F.col("job_title").isNotNull()
        )
        .groupBy("job_title")
        .agg(
            F.count("*").alias("contacts"),
            F.count_if(response == preset.YES).alias("responders"),
        )
        .filter(F.col("contacts") >= min_contacts)
        .withColumn("response_rate", F.col("responders") / F.col("contacts"))
    )
    top_titles = top_k_rows(
        title_rates, [F.desc("response_rate"), F.desc("contacts"), "job_title"], k
    )
    return top_titles.withColumn(
        "flagged_now", F.col("job_title").isin(*preset.FLAGGED_JOB_TITLES)
    )


def high_frequency_areas(campaign: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent postcode areas, with all other contacts in one group."""
    area_counts = materialize(
        prepare_campaign(campaign)
        .groupBy(F.col("area_c").alias("area_group"))
        .agg(F.count("*").alias("contacts"))
    )
    top_areas = top_k_rows(
        area_counts.dropna(), [F.desc("contacts"), "area_group"], k
    ).drop("contacts")
    group = F.when(F.col("place").isNotNull(), F.col("area_group")).otherwise(
        preset.OTHER_AREAS
    )
    group_counts = (
        area_counts.join(top_areas, "area_group", "left")
        .groupBy(group.alias("area_group"), "place")
        .agg(F.sum("contacts").alias("contacts"))
    )
    total_contacts = area_counts.agg(F.sum("contacts")).scalar()
    return group_counts.withColumn("contact_share", F.col("contacts") / total_contacts)


def salary_profile(mortgage: DataFrame) -> DataFrame:
    """Summarize row counts, unparsed amounts and annual salary by currency and pay frequency."""
    keys = ["currency", "salary_frequency"]
    salary = F.when(F.col("amount").isNotNull(), F.col("salary_calculated"))
    salary_counts = materialize(
        with_salary_features(mortgage).groupBy(*keys, salary.alias("value")).count()
    )
    medians = exact_quantiles(salary_counts, keys, [0.5], weight="count").select(
        *keys, "quantile"
    )
    valid_count = F.sum(F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0))
    return (
        union_all([salary_counts, medians])
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("customers"),
            (F.sum("count") - valid_count).alias("without_amount"),
            F.min("value").alias("min_salary"),
            F.max("quantile").alias("median_salary"),
            F.try_divide(F.sum(F.col("value") * F.col("count")), valid_count).alias(
                "mean_salary"
            ),
            F.max("value").alias("max_salary"),
        )
    )
