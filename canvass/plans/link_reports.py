"""Diagnostic reports on record linkage: match counts, dropped records and ambiguous links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.recoding import flag
from canvass.operators.frames import union_all
from canvass.operators.linkage import resolve_match_conflicts, with_survivor_id
from canvass.operators.ranking import top_k_rows
from canvass.plans import links
from canvass.plans.prepare import BLOCKING_KEY, CustomerFiles, filter_first_area
from canvass.preset import CAMPAIGN_KEY, LABEL, MORTGAGE_KEY
from canvass.workspace import materialize


def response_rate_by_area(training_links: DataFrame) -> DataFrame:
    """Return contact, link and response counts and the response rate per postcode area."""
    responders = F.count_if(F.col(LABEL) == 1)
    refusers = F.count_if(F.col(LABEL) == 0)
    return training_links.groupBy("area_c").agg(
        F.count("*").alias("contacts"),
        F.count("mortgage_id").alias("linked"),
        responders.alias("responders"),
        refusers.alias("refusers"),
        F.try_divide(responders, responders + refusers).alias("response_rate"),
    )


def _count_contacts_and_customers(
    contacts: DataFrame, customers: DataFrame, *keys: str
) -> DataFrame:
    """Count ``contacts`` and ``customers`` per key. Their product is the number of pairs."""
    combined = union_all(
        [contacts.select(*keys, "campaign_id"), customers.select(*keys, "mortgage_id")]
    )
    return combined.groupBy(*keys).agg(
        F.count("campaign_id").alias("contacts"),
        F.count("mortgage_id").alias("customers"),
    )


def largest_name_blocks(files: CustomerFiles, k: int = 100) -> DataFrame:
    """Return the top ``k`` name/area blocks by candidate pair count, without generating pairs."""
    block_sizes = _count_contacts_and_customers(*files.records(), *BLOCKING_KEY)
    pair_counts = block_sizes.dropna().withColumn(
        "pairs", F.col("contacts") * F.col("customers")
    )
    blocks = materialize(pair_counts.filter(F.col("pairs") > 0))
    total_pairs = blocks.agg(F.sum(F.col("pairs").cast("double"))).scalar()
    key_cols = ["first_name", "last_name", "area"]
    pair_share = (F.col("pairs") / total_pairs).alias("pair_share")
    top_blocks = top_k_rows(blocks, [F.desc("pairs"), *key_cols], k)
    return top_blocks.select(
        "place", *key_cols, "contacts", "customers", "pairs", pair_share
    )


def _aggregate_funnel_stages(
    df: DataFrame, stages: dict[tuple[str, str], tuple[Column, ...]]
) -> DataFrame:
    """Return one funnel row per direction and stage, summing its three metrics over ``df``."""
    metric_names = ("row_count", "linked_rows", "perfect_rows")
    stage_totals = (
        F.struct(
            F.lit(direction).alias("direction"),
            F.lit(stage).alias("stage"),
            *(
                F.zeroifnull(F.sum(expr)).alias(name)
                for name, expr in zip(metric_names, metrics)
            ),
        )
        for (direction, stage), metrics in stages.items()
    )
    return df.agg(F.array(*stage_totals).alias("stages")).select(F.inline("stages"))


def linkage_funnel(files: CustomerFiles) -> DataFrame:
    """Count rows, linked rows and exact matches after each training and scoring linkage stage."""
    has_blocking_key = F.least(*map(F.isnotnull, BLOCKING_KEY))
    pair_count = F.col("contacts") * F.col("customers") * flag(has_blocking_key)
    blocks = (
        _count_contacts_and_customers(*files.records(), *BLOCKING_KEY, "title", "age")
        .groupBy(*BLOCKING_KEY)
        .agg(
            F.sum("contacts").alias("contacts"),
            F.sum("customers").alias("customers"),
            F.sum(pair_count * flag(F.isnotnull("title") & F.isnotnull("age"))).alias(
                "perfect"
            ),
        )
    )

    def candidate_metrics(count_col: str) -> tuple[Column, ...]:
        return F.greatest(pair_count, count_col), pair_count, F.col("perfect")

    def filtered_metrics(condition: Column) -> tuple[Column, ...]:
        is_linked = F.isnotnull("campaign_id") & F.isnotnull("mortgage_id")
        is_exact_match = (F.col("age_diff") == 0) & (F.col("title_match_flag") == 1)
        return (
            flag(condition),
            flag(condition & is_linked),
            flag(condition & is_exact_match),
        )

    input_metrics = (F.lit(1), F.lit(0), F.lit(0))
    match_metrics = filtered_metrics(F.lit(True))
    training_matches = materialize(links.best_training_matches(files))
    scoring_matches = materialize(links.best_scoring_matches(files))
    candidate_stages = {
        ("training", "candidates"): candidate_metrics("contacts"),
        ("scoring", "candidates"): candidate_metrics("customers"),
    }
    resolved_stages = {
        ("training", "claimed_once"): match_metrics,
        ("training", "answered"): filtered_metrics(F.isnotnull("created_account_c")),
    }
    return union_all(
        [
            _aggregate_funnel_stages(
                files.campaign, {("training", "input"): input_metrics}
            ),
            _aggregate_funnel_stages(
                files.mortgage, {("scoring", "input"): input_metrics}
            ),
            _aggregate_funnel_stages(blocks, candidate_stages),
            _aggregate_funnel_stages(
                training_matches, {("training", "best_per_key"): match_metrics}
            ),
            _aggregate_funnel_stages(
                scoring_matches, {("scoring", "best_per_key"): match_metrics}
            ),
            _aggregate_funnel_stages(
                links.resolve_customer_conflicts(training_matches), resolved_stages
            ),
            _aggregate_funnel_stages(
                links.resolve_contact_conflicts(scoring_matches),
                {("scoring", "claimed_once"): match_metrics},
            ),
        ]
    )


def unscored_customers(files: CustomerFiles) -> DataFrame:
    """Return the mortgage rows dropped by scoring linkage, with the reason and surviving row ID."""
    contacts, customers = files.records()
    records = filter_first_area(customers)
    # Rows with the same key and area have the same candidates, so area and ID pick the survivor.
    with_survivors = materialize(
        with_survivor_id(
            records, MORTGAGE_KEY, ["area", "mortgage_id"], "mortgage_id", "kept_id"
        )
    )
    is_survivor = F.col("kept_id") == F.col("mortgage_id")
    duplicates = with_survivors.filter(~is_survivor).select(
        "mortgage_id",
        F.lit("repeated_key").alias("reason"),
        F.col("kept_id").alias("displaced_by"),
    )
    candidates = links.match_customers(with_survivors.filter(is_survivor), contacts)
    matches = links.select_best_per_customer(
        candidates.filter(F.col("campaign_id").isNotNull())
    )
    resolved = resolve_match_conflicts(
        matches,
        CAMPAIGN_KEY,
        links.scoring_order(),
        "mortgage_id",
        "campaign_id",
        "unmatch",
    )
    displaced = resolved.filter(F.col("lost_to").isNotNull())
    return duplicates.union(
        displaced.select("mortgage_id", F.lit("lost_contact"), "lost_to")
    )


def link_direction_agreement(files: CustomerFiles) -> DataFrame:
    """Return every linked pair and whether training linkage, scoring linkage or both found it."""
    id_cols = ["campaign_id", "mortgage_id"]
    training_links = links.resolve_customer_conflicts(
        links.best_training_matches(files)
    )
    scoring_links = links.resolve_contact_conflicts(links.best_scoring_matches(files))
    all_links = training_links.select(
        *id_cols, F.lit("training_only").alias("found_in")
    ).union(scoring_links.select(*id_cols, F.lit("scoring_only")))
    found_in = F.when(F.count("*") == 2, "both").otherwise(F.min("found_in"))
    pairs = all_links.dropna().groupBy(*id_cols).agg(found_in.alias("found_in"))
    town_areas = F.count("area").cast("int").alias("town_areas")
    area_counts = files.customers.groupBy("mortgage_id").agg(town_areas)
    return pairs.join(area_counts, "mortgage_id").select(
        *id_cols, "found_in", "town_areas"
    )
