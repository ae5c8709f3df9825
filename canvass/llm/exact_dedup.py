"""Exact deduplication using salted aggregation to handle skew.

Duplicates are aggregated in three stages: per task, per digest and salt, and across salts. Every
stage groups by the digest and the full text, so a digest collision cannot merge different texts.
Even a text that makes up a third of the corpus is reduced to one row per task after the first
stage, and one per salt after the second.

An initial digest-only pass finds duplicate digests. Other texts never reach the later stages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.rows import join_on_skewed_key, repeat_rows, resample, row_key
from canvass.llm.texts import SLICE_BYTES, slice_batches, sanitized_text
from canvass.operators.sizing import broadcast_if_small
from canvass.workspace import materialize

# The final aggregation receives at most this many copies of a text, regardless of its length.
NUM_SALTS = 128

# Matches runs of ASCII whitespace, except single spaces, for which replacement is a no-op.
_IRREGULAR_WHITE_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash used as the default digest."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. The smallest id in a group is kept, and a null id only if there is no other.
    Identical rows are all counted and returned, but only one row per group is marked ``kept``.
    """
    expanded_df = repeat_rows(_assign_duplicate_groups(docs, digest), "present")
    is_kept = F.col("wins") & (F.col("copy_no") == 0)
    return expanded_df.select(
        "row_key.doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Return the input rows that ``find_exact_duplicates`` marks as ``kept``, unchanged."""
    plan_df = _assign_duplicate_groups(docs, digest).withColumn(
        "wanted", F.col("wins").cast("long")
    )
    return resample(docs, row_key(_normalized_text()), plan_df)


def _normalized_text() -> Column:
    return F.regexp_replace(sanitized_text(), _IRREGULAR_WHITE_SPACE, " ")


def _salt(id_col: str) -> Column:
    return F.pmod(F.hash(id_col), F.lit(NUM_SALTS)).alias("salt")


def _assign_duplicate_groups(docs: DataFrame, digest: Digest) -> DataFrame:
    """Return each row key's duplicate group, row count (``present``) and keep flag (``wins``)."""
    text = F.col("text")
    doc_id = F.col("row_key.doc_id")
    hashed_df = docs.select("doc_id", _normalized_text().alias("text")).select(
        row_key(text), digest(text).alias("digest"), "text"
    )
    digests_df = materialize(hashed_df.drop("text"))
    groups_df = _aggregate_duplicate_groups(hashed_df, digests_df)
    digest_groups_df = materialize(groups_df.drop("text"))

    # Join on the digest, falling back to the full text only if there is a collision.
    if digest_groups_df.groupBy("digest").count().filter(F.col("count") > 1).isEmpty():
        joined_df = join_on_skewed_key(digests_df, digest_groups_df, "digest")
    else:
        joined_df = join_on_skewed_key(
            hashed_df, materialize(groups_df.drop("digest")), "text"
        )
    key_counts_df = joined_df.groupBy(
        "row_key",
        "digest",
        F.coalesce("keep_id", doc_id).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    ).agg(F.count("*").alias("present"))
    return key_counts_df.withColumn("wins", doc_id.eqNullSafe(F.col("keep_id")))


def _aggregate_duplicate_groups(
    hashed_df: DataFrame, digests_df: DataFrame
) -> DataFrame:
    """Return ``digest``, ``text``, ``keep_id`` and ``group_size`` for duplicated digests."""
    duplicate_keys_df = materialize(
        digests_df.groupBy("digest")
        .agg(
            F.count("*").alias("rows"),
            F.collect_set(_salt("row_key.doc_id")).alias("salts"),
        )
        .filter(F.col("rows") > 1)
        .select("digest", F.explode("salts").alias("salt"))
    )
    initial_cols = [
        F.col("row_key.doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    ]
    candidates_df = hashed_df.select("digest", "text", *initial_cols)
    partial_agg_df = candidates_df.mapInArrow(
        _pre_aggregate_batches, candidates_df.schema
    )
    agg_exprs = [
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    ]
    salted_agg_df = (
        partial_agg_df.select("*", _salt("keep_id"))
        .join(broadcast_if_small(duplicate_keys_df), ["digest", "salt"], "left_semi")
        .groupBy("digest", "salt", "text")
        .agg(*agg_exprs)
    )
    return salted_agg_df.groupBy("digest", "text").agg(*agg_exprs)


def _pre_aggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate map-side, carrying up to ``SLICE_BYTES`` of the most frequent texts forward."""
    carryover: list[pa.RecordBatch] = []
    for batch in slice_batches(batches):
        merged = (
            pa.Table.from_batches([*carryover, batch])
            .group_by(["digest", "text"], use_threads=False)
            .aggregate([("keep_id", "min"), ("group_size", "sum")])
            .rename_columns(batch.schema.names)
            .cast(batch.schema)
            .sort_by([("group_size", "descending")])
        )
        within_limit = (
            pc.binary_length(merged["text"]).to_numpy().cumsum() <= SLICE_BYTES
        )
        num_carryover = np.count_nonzero(
            within_limit & (merged["group_size"].to_numpy() > 1)
        )
        carryover = merged[:num_carryover].to_batches()
        yield from merged[num_carryover:].to_batches()
    yield from carryover
