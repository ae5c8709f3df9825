"""Entity resolution: candidate ranking, greedy matching, fuzzy matching and clustering."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.text import normalize_name
from canvass.operators.assignment import TASK_ROWS, greedy_match
from canvass.operators.clustering import connected_components, with_age_chains
from canvass.operators.frames import union_all
from canvass.operators.fuzzy import one_edit_join
from canvass.operators.joins import (
    candidate_join,
    join_group_summary,
    lookup_join,
    salted_join,
    collect_salts,
)
from canvass.operators.linkage import (
    rename_candidate_columns,
    match_quality_order,
    order_candidates,
    with_comparison_features,
)
from canvass.operators.ranking import number_rows
from canvass.plans.links import COMPARISON_COLUMNS
from canvass.plans.prepare import BLOCKING_KEY, NAME, CustomerFiles
from canvass.preset import CAMPAIGN_KEY, MORTGAGE_KEY
from canvass.workspace import materialize

ID_COLUMNS = ("campaign_id", "mortgage_id")
_FIRST_ID_COLUMNS = ("first_campaign_id", "first_mortgage_id")


def candidate_pairs(files: CustomerFiles) -> DataFrame:
    """Return all contact-customer pairs with the same name and area, ranked per contact.

    The output is quadratic in block size, so it is used only for reporting, not to build links.
    """
    return _ranked_candidates(files, "inner").select(
        *ID_COLUMNS, "area", *COMPARISON_COLUMNS, "choice_no"
    )


def candidates_for_review(files: CustomerFiles) -> DataFrame:
    """List every contact with its ranked candidates, if any, for manual review.

    Rows are sorted within each partition, and so within each output file, but not globally.
    """
    pairs = _ranked_candidates(files, "left", ["company_email"], MORTGAGE_KEY)
    return order_candidates(
        pairs, ["first_name", "last_name", "area"], ID_COLUMNS, within_partitions=True
    )


def _ranked_candidates(
    files: CustomerFiles,
    how: Literal["inner", "left"],
    contact_cols: Sequence[str] = (),
    customer_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank candidates once per profile (block, title and age), then join them to the contacts.

    Contacts with the same profile share a ranking, so pairs are generated last and never shuffled.
    """
    contacts, customers = files.records()
    profile_keys = [*BLOCKING_KEY, "title", "age"]
    # Wrapping the keys in a struct makes the title and age comparison null-safe.
    contact_profiles = contacts.select(
        "campaign_id", *contact_cols, F.struct(*profile_keys).alias("profile")
    )
    profiles = contact_profiles.groupBy("profile").agg(
        F.min("campaign_id").alias("profile_id")
    )
    candidates = rename_candidate_columns(
        customers.select("mortgage_id", *customer_cols, *profile_keys)
    )
    joined = candidate_join(
        materialize(profiles).select("*", "profile.*"),
        candidates,
        BLOCKING_KEY,
        "profile_id",
        "mortgage_id",
    )
    output_cols = ["profile", "mortgage_id", *customer_cols, *COMPARISON_COLUMNS]
    compared = materialize(
        with_comparison_features(joined).select("profile_id", *output_cols)
    )
    order = [
        F.asc_nulls_last(column) for column in (*match_quality_order(), "mortgage_id")
    ]
    ranked = number_rows(compared, ["profile_id"], order).select(
        *output_cols, F.col("row_no").cast("int").alias("choice_no")
    )
    pairs = candidate_join(
        contact_profiles, materialize(ranked), ["profile"], *ID_COLUMNS, how
    )
    return pairs.select("profile.*", "*").drop("profile")


def link_with_second_choices(
    files: CustomerFiles, rows_per_task: int = TASK_ROWS
) -> DataFrame:
    """Build one-to-one links greedily, falling back to the next best available candidate."""
    keys = (CAMPAIGN_KEY, MORTGAGE_KEY)
    return greedy_match(*files.records(), NAME, ID_COLUMNS, keys, rows_per_task)


def near_miss_links(files: CustomerFiles) -> DataFrame:
    """Fuzzy match contacts that have no candidate to customers in the same area by name.

    Names are normalized for case, padding and accent encoding; surnames may differ by one edit.
    """
    contacts, customers = files.records()
    blocks = customers.select(*BLOCKING_KEY).distinct()
    unmatched = salted_join(contacts, blocks, BLOCKING_KEY, "campaign_id", "left_anti")

    def normalize(records: DataFrame, row_id: str) -> DataFrame:
        names = (normalize_name(F.col(name)).alias(name) for name in NAME)
        rows = records.dropna(subset=list(BLOCKING_KEY)).select(
            row_id, *names, "area", "title", "age"
        )
        return materialize(rows).filter(
            (F.col("first_name") != "") & (F.col("last_name") != "")
        )

    left = normalize(unmatched, "campaign_id")
    right = rename_candidate_columns(normalize(customers, "mortgage_id"))
    pairs = one_edit_join(left, right, ["area", "first_name"], "last_name", *ID_COLUMNS)
    return with_comparison_features(pairs).select(*ID_COLUMNS, "edits", "age_diff")


def identity_clusters(files: CustomerFiles) -> DataFrame:
    """Cluster the rows of both files that are linked directly or transitively.

    Rows in one file with the same non-null natural key are linked and form a *person*. A contact
    and a customer are linked if they are candidates with ages at most a year apart; those links
    form *chains* within a block. Only the few persons that span multiple chains need a connected
    components search.
    """
    rows = materialize(_rows_with_chains(files))
    persons = materialize(
        rows.groupBy("person").agg(
            F.min(F.array_min("chains")).alias("node"),
            F.max(F.array_max("chains")).alias("last_chain"),
            *(
                F.min(row_id).alias(first_id)
                for row_id, first_id in zip(ID_COLUMNS, _FIRST_ID_COLUMNS)
            ),
            F.count("*").alias("cluster_size"),
            collect_salts("row_id"),
        )
    )
    multi_chain_persons = persons.filter("node != last_chain").select(
        "person", "node", "_salts"
    )
    multi_chain_rows = join_group_summary(
        rows, multi_chain_persons, ["person"], "row_id", "inner"
    )
    components = connected_components(
        multi_chain_rows.select("node", F.explode("chains"))
    )

    isolated = persons.filter(F.isnull("node"))
    connected = _with_cluster_totals(persons.filter(F.isnotnull("node")), components)
    clusters = union_all([isolated, connected]).select(
        "person", *_FIRST_ID_COLUMNS, "cluster_size", "_salts"
    )
    members = rows.select("source_table", "row_id", "person")
    return join_group_summary(members, clusters, ["person"], "row_id").drop("person")


def _rows_with_chains(files: CustomerFiles) -> DataFrame:
    """Return each row of both files with its ``person`` and ``chains`` (at most one per area)."""

    def to_members(
        records: DataFrame, table: str, row_id: str, natural_key: tuple[str, ...]
    ) -> DataFrame:
        has_complete_key = F.least(*map(F.isnotnull, natural_key))
        person_key = F.when(
            has_complete_key, F.to_json(F.struct(*natural_key))
        ).otherwise(F.to_json(F.struct(row_id)))
        member_cols = {
            "source_table": F.lit(table),
            "row_id": F.col(row_id),
            "person": person_key,
        }
        return records.withColumns(member_cols).select(
            *member_cols, row_id, *BLOCKING_KEY, "age"
        )

    contacts, customers = files.records()
    members = union_all(
        [
            to_members(contacts, "campaign", "campaign_id", CAMPAIGN_KEY),
            to_members(customers, "mortgage", "mortgage_id", MORTGAGE_KEY),
        ]
    )
    return (
        with_age_chains(members, BLOCKING_KEY, *ID_COLUMNS, "row_id")
        .groupBy("row_id", "source_table", *ID_COLUMNS, "person")
        .agg(F.collect_list("chain").alias("chains"))
    )


def _with_cluster_totals(persons: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each person's minimum ids and size with those of their connected component."""
    # Rename the row-level salts so they don't collide with the salts of the person-level joins.
    members = lookup_join(
        persons.withColumnRenamed("_salts", "row_salts"), components, ["node"], "person"
    ).withColumn("cluster", F.coalesce("component", "node"))
    totals = members.groupBy("cluster").agg(
        *(F.min(first_id).alias(first_id) for first_id in _FIRST_ID_COLUMNS),
        F.sum("cluster_size").alias("cluster_size"),
        collect_salts("person"),
    )
    assignments = members.select("person", "cluster", "row_salts")
    return join_group_summary(
        assignments, totals, ["cluster"], "person"
    ).withColumnRenamed("row_salts", "_salts")
