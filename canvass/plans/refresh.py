"""Incrementally refresh stored scores and the target list.

A customer's score depends on the campaign and mortgage rows that share their name, and on the
model, the lookup and the as-of date. A digest of these inputs is stored per name, so a refresh can
detect exactly which names need relinking and rescoring.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.models.model import ResponseModel
from canvass.operators.frames import union_all
from canvass.operators.sizing import repartition_if_small
from canvass.plans.namesakes import NAME_HASH, NameFilter, with_name_hash
from canvass.plans.prepare import CustomerFiles, with_name_parts
from canvass.plans.scoring import MAILING_DETAILS, score_customers, target_list
from canvass.preset import RESPONSE
from canvass.sources import storage
from canvass.sources.keyed_table import KeyedTable, changes_between
from canvass.sources.schemas import CAMPAIGN, MORTGAGE, Feed
from canvass.workspace import materialize


def get_scores_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the scores table maintained by ``refresh_target_list``."""
    return KeyedTable(spark, f"{output}/scores", [MORTGAGE.row_id])


def refresh_target_list(
    files: CustomerFiles, model: ResponseModel, cutoff: date, output: str
) -> DataFrame:
    """Update the stored scores from the current inputs and return the target list changes.

    The first run builds a baseline from the rows before ``cutoff``. After that, changes are
    detected regardless of event time: late-arriving, updated and deleted rows are all picked up,
    and a different model, lookup or as-of date triggers a full rescore. Writes the ``targets`` and
    ``changes`` tables. The refresh is idempotent: rerunning or resuming it gives the same tables.
    """
    spark = files.mortgage.sparkSession
    scores = get_scores_table(spark, output)
    digests = KeyedTable(spark, f"{output}/names", [NAME_HASH])
    name_digests = _name_digests(files, model, cutoff)
    if not digests.tags():
        baseline_files = replace(
            files,
            campaign=files.campaign.filter(_is_before(CAMPAIGN, cutoff)),
            mortgage=files.mortgage.filter(_is_before(MORTGAGE, cutoff)),
        )
        baseline_digests = name_digests.select(
            NAME_HASH, F.col("earlier_digest").alias("digest")
        ).dropna()
        _rescore_changed_names(baseline_files, model, baseline_digests, scores, digests)
    _rescore_changed_names(
        files, model, name_digests.select(NAME_HASH, "digest"), scores, digests
    )
    new_scores, tags = scores.read(), scores.tags()
    old_scores = scores.read(before=tags[-1]) if len(tags) > 1 else new_scores
    storage.write_table(target_list(new_scores), f"{output}/targets")
    return storage.write_table(
        _diff_target_lists(old_scores, new_scores), f"{output}/changes"
    )


def _is_before(feed: Feed, cutoff: date) -> Column:
    return F.to_date(feed.timestamp) < F.lit(cutoff)


def _with_name_hashes(files: CustomerFiles) -> tuple[DataFrame, DataFrame]:
    """Add name hashes to the campaign and mortgage rows, dropping the campaign response column."""
    parsed = with_name_parts(
        repartition_if_small(files.mortgage, MORTGAGE.row_id), files.lenient
    )
    mortgage = with_name_hash(parsed).select(*files.mortgage.columns, NAME_HASH)
    return with_name_hash(files.campaign.drop(RESPONSE)), mortgage


def _name_digests(
    files: CustomerFiles, model: ResponseModel, cutoff: date
) -> DataFrame:
    """Compute ``digest`` and ``earlier_digest`` (pre-cutoff rows, if any) per name in one scan."""
    settings = (
        f"{model.digest()} {_checksum(files.lookup)} {files.as_of} {files.lenient}"
    )
    hashes = union_all(
        rows.select(
            NAME_HASH, _row_hash(rows), _is_before(feed, cutoff).alias("is_earlier")
        )
        for rows, feed in zip(_with_name_hashes(files), (CAMPAIGN, MORTGAGE))
    )

    def compute_digest(row_hash: Column) -> Column:
        combined_hash = F.bit_xor(row_hash)
        return F.when(
            combined_hash.isNotNull(), F.xxhash64(F.lit(settings), combined_hash)
        )

    baseline_digest = compute_digest(
        F.when(F.col("is_earlier"), F.col("row_hash"))
    ).alias("earlier_digest")
    current_digest = compute_digest(F.col("row_hash")).alias("digest")
    return materialize(hashes.groupBy(NAME_HASH).agg(current_digest, baseline_digest))


def _rescore_changed_names(
    files: CustomerFiles,
    model: ResponseModel,
    current_digests: DataFrame,
    scores: KeyedTable,
    digests: KeyedTable,
) -> None:
    """Rescore names whose digest differs from the stored one, then commit scores and digests."""
    campaign, mortgage = _with_name_hashes(files)
    digest_tags = digests.tags()
    score_tags = scores.tags()
    digest_changes = current_digests
    if digest_tags:
        digest_changes = materialize(
            changes_between(digests.read(), current_digests, digests.keys)
        )
    # A failure between the two commits below leaves the digests out of sync with the scores.
    is_in_sync = digest_tags[-1:] == score_tags[-1:]
    if digest_tags and is_in_sync and digest_changes.isEmpty():
        return
    old_scores = scores.read() if score_tags else None
    if digest_tags and is_in_sync:
        name_filter = NameFilter(digest_changes)
        old_scores = name_filter.among(old_scores, MORTGAGE.row_id)
        campaign = name_filter.among(campaign, CAMPAIGN.row_id)
        mortgage = name_filter.among(mortgage, MORTGAGE.row_id)
    files_to_score = replace(files, campaign=campaign, mortgage=mortgage)
    new_scores = score_customers(files_to_score, model, [NAME_HASH, *MAILING_DETAILS])
    tag = f"refresh-{len(score_tags)}"
    scores.apply(
        tag,
        (
            new_scores
            if old_scores is None
            else changes_between(old_scores, new_scores, scores.keys)
        ),
    )
    digests.apply(tag, digest_changes)


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns, with null flags so that ``(x, null)`` and ``(null, x)`` do not collide."""
    hash_inputs = (expr for name in rows.columns for expr in (F.isnull(name), name))
    return F.xxhash64(*hash_inputs).alias("row_hash")


def _checksum(rows: DataFrame) -> int | None:
    return rows.select(_row_hash(rows)).distinct().agg(F.bit_xor("row_hash")).first()[0]


def _diff_target_lists(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    def select_status(scores: DataFrame, version: str) -> DataFrame:
        return scores.select(
            "mortgage_id",
            F.col("probability_response").alias(f"{version}_probability"),
            (F.col("predicted_response") == 1).alias(f"in_{version}"),
        )

    in_old, in_new = F.col("in_old"), F.col("in_new")
    change_kind = (
        F.when(in_old & in_new, "kept").when(in_new, "added").otherwise("removed")
    )
    targets = (
        select_status(old_scores, "old")
        .join(select_status(new_scores, "new"), "mortgage_id", "full")
        .filter(in_old | in_new)
    )
    return targets.select(
        "mortgage_id",
        change_kind.alias("change_kind"),
        "old_probability",
        "new_probability",
    )
