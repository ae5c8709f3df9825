"""Streaming jobs for mortgage records and campaign contacts.

Each job processes the data added since its last run, updates ``<output>/table`` and returns that
table. The result is independent of arrival order and micro-batch boundaries.

The static input is copied once to ``<output>/standing``, partitioned by name hash, so each batch
reads only the partitions for its names. If the static input changes, restart with a new ``output``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.models.model import ResponseModel, predict
from canvass.operators.frames import union_all
from canvass.operators.joins import lookup_join
from canvass.operators.linkage import nearest_match
from canvass.operators.sizing import estimate_size_bytes
from canvass.plans import links
from canvass.plans.features import select_contact_details, build_scoring_link_features
from canvass.plans.namesakes import (
    NAME_PART,
    NameFilter,
    BucketedStaticTable,
    name_part,
    with_name_hash,
)
from canvass.plans.prepare import (
    BLOCKING_KEY,
    CustomerFiles,
    contact_records,
    customer_records,
    filter_first_area,
    with_birth_date,
)
from canvass.plans.scoring import IDS, SCORES
from canvass.preset import MORTGAGE_KEY
from canvass.sources.keyed_table import KeyedTable, changes_between
from canvass.sources.storage import append_once, read_appended
from canvass.streaming.runner import (
    run_available_now,
    maintain_aggregate,
    create_empty_batch,
)
from canvass.workspace import materialize


def upsert_customers(mortgage: DataFrame, output: str) -> DataFrame:
    """Upsert each customer's latest record, with all its columns and a ``rows_seen`` count.

    Null timestamps sort oldest and the highest id breaks ties. Late rows never replace newer ones.
    """
    payload = F.struct(*(name for name in mortgage.columns if name not in MORTGAGE_KEY))
    latest_df = (
        with_birth_date(mortgage)
        .groupBy(*MORTGAGE_KEY)
        .agg(
            F.max_by(payload, F.struct("recorded_at", "mortgage_id")).alias("latest"),
            F.count("*").alias("rows_seen"),
        )
        .select(*MORTGAGE_KEY, "latest.*", "rows_seen")
    )
    return maintain_aggregate(latest_df, MORTGAGE_KEY, output, state_on_disk=True)


def score_arrivals(
    files: CustomerFiles, model: ResponseModel, output: str
) -> DataFrame:
    """Score each streaming ``files.mortgage`` row independently, using its best contact match."""
    path = f"{output}/table"
    size_bytes = estimate_size_bytes(files.campaign)
    static_table = BucketedStaticTable.stored_once(
        files.campaign, size_bytes, f"{output}/standing"
    )

    def score_batch(batch: DataFrame) -> DataFrame:
        customers = filter_first_area(replace(files, mortgage=batch).customers)
        name_filter = NameFilter(with_name_hash(customers), static_table.parts)
        campaign = name_filter.among(static_table.rows, "campaign_id")
        contacts = contact_records(campaign)
        matches = nearest_match(
            customers, contacts, BLOCKING_KEY, "mortgage_id", "campaign_id"
        )
        matches = materialize(matches.withColumnRenamed("area", "postcode_area"))
        # Any number of customers can match the same contact, so the join must handle key skew.
        linked_df = lookup_join(
            matches, select_contact_details(campaign), ["campaign_id"], "mortgage_id"
        )
        features = build_scoring_link_features(linked_df, batch)
        return predict(model, features).select(*IDS, *SCORES)

    run_available_now(
        files.mortgage,
        output,
        lambda batch, tag: append_once(score_batch(batch), path, tag),
    )
    scores = read_appended(files.mortgage.sparkSession, path)
    return score_batch(create_empty_batch(files.mortgage)) if scores is None else scores


def link_contacts(files: CustomerFiles, output: str) -> DataFrame:
    """Incrementally maintain the training links for all contacts in the ``files.campaign`` stream.

    ``<output>/choices`` also stores the best match per campaign key, even if it lost a conflict:
    a losing contact is relinked if the winning key later matches another customer.
    """
    spark = files.mortgage.sparkSession
    size_bytes = estimate_size_bytes(files.mortgage)
    customers = customer_records(
        files.mortgage, files.lookup, files.as_of, files.lenient
    )
    static_table = BucketedStaticTable.stored_once(
        customers, size_bytes, f"{output}/standing"
    )
    match_table = KeyedTable(
        spark, f"{output}/choices", [NAME_PART, "campaign_id"], NAME_PART
    )
    link_table = KeyedTable(spark, f"{output}/table", ["campaign_id"])

    def resolve_links(matches: DataFrame) -> DataFrame:
        return links.filter_answered_links(links.resolve_customer_conflicts(matches))

    def update_links(batch: DataFrame, tag: str) -> None:
        hashed_df = with_name_hash(replace(files, campaign=batch).contacts)
        contacts = hashed_df.select("*", name_part(static_table.parts))
        name_filter = NameFilter(contacts, static_table.parts)
        matches = links.match_contacts(
            contacts, name_filter.among(static_table.rows, "mortgage_id")
        )
        # Read the snapshot before this batch so a replay computes the same changes as the first run.
        if set(match_table.tags()) - {tag}:
            previous_df = name_filter.among(match_table.read(before=tag), "campaign_id")
        else:
            previous_df = matches.limit(0)
        updated_df = materialize(
            links.select_best_per_contact(union_all([previous_df, matches]))
        )
        match_table.apply(
            tag, changes_between(previous_df, updated_df, match_table.keys)
        )
        link_table.apply(
            tag,
            changes_between(
                resolve_links(previous_df), resolve_links(updated_df), link_table.keys
            ),
        )

    run_available_now(files.campaign, output, update_links)
    if link_table.tags():
        return link_table.read()
    return links.link_for_training(
        replace(files, campaign=create_empty_batch(files.campaign))
    )
