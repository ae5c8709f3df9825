"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are first deduplicated, then bucketed by Golay key, which produces no false negatives.
Candidate pairs in each bucket are verified by Hamming distance. Each task emits a spanning forest
of its verified matches instead of every pair.

Oversized buckets are split using finer-grained keys that also produce no false negatives. A bucket
therefore never greatly exceeds ``BUCKET_ROWS``, and the work stays linear regardless of corpus size
or similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.golay import MAX_DISTANCE, GolayHasher
from canvass.llm.rows import join_on_skewed_key, resample, row_key
from canvass.llm.texts import map_texts, reduce_runs, shingle_hashes, sanitized_text
from canvass.operators.clustering import connected_components
from canvass.operators.frames import union_all
from canvass.operators.joins import lookup_join
from canvass.workspace import materialize

SEED = 42
BUCKET_ROWS = 2048

_BIT_MASKS = 1 << np.arange(64)


def fingerprint(text_col: Column, shingle_size: int = 4) -> Column:
    """Compute the 64-bit SimHash of each text, or 0 if it has no words.

    A bit is set if it is set in more than half of the text's shingle hashes.
    """

    def compute_simhash(batch: pa.Array) -> pa.Array:
        hashes, shingle_counts = shingle_hashes(batch, shingle_size, SEED)
        majority_bits = np.zeros((len(batch), 2), np.uint32)
        for bit in range(32):
            # Count two bit positions per sum, one in each 32-bit half of the hash.
            bit_counts = reduce_runs(
                np.add, hashes >> bit & 0x1_0000_0001, shingle_counts
            )
            is_majority = (
                bit_counts.view(np.uint32).reshape(-1, 2) > shingle_counts[:, None] // 2
            )
            majority_bits |= is_majority.astype(np.uint32) << bit
        return pa.array(majority_bits.view(np.int64).ravel())

    return map_texts(compute_simhash, text_col, "long")


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum ID in the connected component. Null texts and texts without
    words have fingerprint 0 and are matched as usual. Duplicate rows are preserved. Rows with null
    IDs are also matched; a component containing only null IDs has a null ``component_id``.
    """
    return _with_canonical_keys(docs, shingle_size, max_distance).select(
        "row_key.doc_id", "fingerprint", F.col("winner.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the minimum ID, per ``find_near_duplicates`` component."""
    is_canonical = (F.col("row_key") == F.col("winner")).cast("long")
    plan = (
        _with_canonical_keys(docs, shingle_size, max_distance)
        .groupBy("row_key")
        .agg(F.count("*").alias("present"), F.max(is_canonical).alias("wanted"))
    )
    return resample(docs, row_key(sanitized_text()), plan)


def _with_canonical_keys(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's minimum key as ``winner``."""
    text_col = sanitized_text()
    fingerprints_df = materialize(
        docs.select(
            row_key(text_col), fingerprint(text_col, shingle_size).alias("fingerprint")
        )
    )
    components = connected_components(
        find_spanning_edges(fingerprints_df, max_distance)
    )
    labelled = join_on_skewed_key(
        fingerprints_df,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_keys = materialize(
        labelled.groupBy("component")
        .agg(F.min("row_key").alias("winner"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    return join_on_skewed_key(labelled, canonical_keys, "component").select(
        "row_key", "fingerprint", F.coalesce("winner", "row_key").alias("winner")
    )


def find_spanning_edges(
    df: DataFrame, max_distance: int, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges spanning each connected component of the fingerprint similarity graph."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find distances of 0 to {MAX_DISTANCE}, not {max_distance}."
        )
    hasher = GolayHasher()

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            keys, indices = hasher.keys(fingerprints)
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints[indices]})

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _align_batches_to_buckets(batches):
            keys = chunk["key"].to_numpy()
            fingerprints = chunk["fingerprint"].to_numpy()
            yield _spanning_forest(keys, fingerprints, max_distance)

    postings = _distinct_fingerprints(df).mapInArrow(
        build_postings, "key int, fingerprint long"
    )
    buckets = union_all(_split_oversized_buckets(postings, max_bucket_rows))
    sorted_df = buckets.repartition("key").sortWithinPartitions("key")
    return sorted_df.mapInArrow(verify_candidates, "fingerprint long, root long")


def _distinct_fingerprints(df: DataFrame) -> DataFrame:
    # Each row expands to many keys, so pin the count to stop Spark coalescing small partitions.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        df.select("fingerprint").distinct().repartition(num_partitions, "fingerprint")
    )


def _split_oversized_buckets(
    postings: DataFrame, max_bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield the postings, replacing hot keys with finer-grained ones."""
    for refine_keys in (_stripe_keys, _midpoint_keys):
        bucket_sizes = postings.groupBy("key").count()
        hot_keys = materialize(
            bucket_sizes.filter(F.col("count") > max_bucket_rows).select("key")
        )
        if hot_keys.isEmpty():
            break
        yield lookup_join(postings, hot_keys, ["key"], "fingerprint", "left_anti")
        postings = refine_keys(
            lookup_join(postings, hot_keys, ["key"], "fingerprint", "left_semi")
        )
    yield postings


def _stripe_keys(postings: DataFrame) -> DataFrame:
    """Combine each key with each of five interleaved bit stripes of the fingerprint.

    Near duplicates match on at least one stripe. This reduces key collisions between unrelated
    documents in a corpus of billions.
    """
    num_stripes = MAX_DISTANCE + 1
    masks = (
        int(_BIT_MASKS[offset::num_stripes].sum()) for offset in range(num_stripes)
    )
    keys = (
        F.xxhash64("key", F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in masks
    )
    return postings.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")


def _midpoint_keys(postings: DataFrame) -> DataFrame:
    """Key each fingerprint by all 2,081 values within Hamming distance 2.

    Every near-duplicate pair shares a key. At most 2,081 fingerprints can have the same key, which
    bounds the bucket size even for dense clusters of near duplicates.
    """
    flip_masks = F.lit([0, *_BIT_MASKS.tolist()])
    first, second = F.col("first"), F.col("second")
    midpoint = F.col("fingerprint").bitwiseXOR(first).bitwiseXOR(second)
    return (
        _distinct_fingerprints(postings)
        .withColumn("first", F.explode(flip_masks))
        .withColumn("second", F.explode(flip_masks))
        .filter((first < second) | (first.bitwiseOR(second) == 0))
        .select(midpoint.alias("key"), "fingerprint")
    )


def _align_batches_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that each contain one or more complete buckets."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch["key"]
        last_bucket_start = pc.index(keys, keys[-1]).as_py()
        if last_bucket_start or (buffered and buffered[-1]["key"][-1] != keys[0]):
            yield pa.Table.from_batches([*buffered, batch[:last_bucket_start]])
            buffered = []
        buffered.append(batch[last_bucket_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _spanning_forest(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket and link matches to their component root."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    _, bucket_sizes = np.unique(keys, return_counts=True)
    indices = np.arange(len(keys))
    remaining_in_bucket = np.repeat(np.cumsum(bucket_sizes), bucket_sizes) - indices - 1
    for offset in range(1, bucket_sizes.max()):
        indices = indices[remaining_in_bucket[indices] >= offset]
        diff_bits = (fingerprints[indices] ^ fingerprints[indices + offset]).view(
            np.uint64
        )
        matches = indices[np.bitwise_count(diff_bits) <= max_distance]
        roots = _union_components(roots, node_ids[matches], node_ids[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"fingerprint": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and map each node to its component's minimum node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
