"""Incremental, reversible line-level deduplication across documents.

A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. A key is
*shared* if it has at least ``min_length`` code points and appears in two or more documents. Its
lines are kept in its owner, the smallest ``doc_id`` containing it, and dropped everywhere else.

The index stores exact reference counts per key, identified by a 128-bit SHA-256 prefix. Sharded
cuckoo filters track the shared keys: a key is added when its count reaches two and removed when it
falls below two. The filters rule out most lines, so only the rest are joined with the counts. The
index never modifies stored text, so deleting an owner restores its lines in the next document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.cuckoo import CuckooFilter
from canvass.llm.rows import join_on_skewed_key, row_key
from canvass.llm.texts import positions_in_runs, slice_batches, sanitized_text
from canvass.operators.frames import create_literal_df
from canvass.operators.sizing import broadcast_if_small
from canvass.sources import storage
from canvass.workspace import materialize

MIN_LENGTH = 10
# Default number of distinct keys per shard. A shard's filter stores only the shared ones.
KEYS_PER_SHARD = 250_000
# Shards with more probes than this, e.g. from a hot key, are salted into groups called lanes.
PROBES_PER_LANE = 50_000

_MAX_SHARD_GROWTH = 4
_DIGEST_BYTES = 16
_FILTER_SCHEMA = "shard int, slots binary"
_TABLES = ("references", "counts", "filters")


def deduplicate_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Index the documents and drop duplicate lines; see ``LineIndex.deduplicate``."""
    index = LineIndex.build(docs, min_length)
    return _remove_lines(docs, index.lines_to_drop(index.references))


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of line keys; ``insert`` and ``delete`` return a new index.

    ``references`` has one row per key and document row. ``counts`` has the number of ``documents``
    and the ``owner`` per key. ``filters`` has a cuckoo filter for each shard that needs one.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_length: int

    @classmethod
    def build(
        cls, docs: DataFrame, min_length: int = MIN_LENGTH, shards: int | None = None
    ) -> LineIndex:
        """Index an initial batch. By default, ``shards`` is derived from the distinct key count."""
        references = _build_references(docs, min_length)
        counts = materialize(_count_references(references))
        shards = shards or _required_shard_count(counts)
        return cls(
            references, counts, _build_all_filters(counts, shards), shards, min_length
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents. Reinserting one does not change results; to replace one, delete it first.

        Filters are updated incrementally and resharded only when the keys outgrow the shards.
        """
        new_refs_df = _build_references(docs, self.min_length)
        new_counts_df = materialize(_count_references(new_refs_df))
        old_counts_df = self.counts.join(
            broadcast_if_small(new_counts_df.select("digest")), "digest", "left_semi"
        )
        combined_df = old_counts_df.withColumn(
            "before", F.col("documents")
        ).unionByName(new_counts_df.withColumn("before", F.lit(0)))
        updates_df = combined_df.groupBy("digest").agg(
            F.sum("documents").alias("documents"),
            F.min("owner").alias("owner"),
            F.sum("before").alias("before"),
        )
        new_index = self._recounted(
            self.references.unionByName(new_refs_df), materialize(updates_df)
        )
        if (
            shards := _required_shard_count(new_index.counts)
        ) <= _MAX_SHARD_GROWTH * self.shards:
            return new_index
        return replace(
            new_index,
            filters=_build_all_filters(new_index.counts, shards),
            shards=shards,
        )

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Remove all rows with these ``doc_id`` values, including null. Unknown ids are ignored."""
        deleted_ids_df = doc_ids.select(F.col("doc_id").alias("gone")).distinct()
        deleted_ids_df = broadcast_if_small(materialize(deleted_ids_df))
        is_deleted = F.col("row_key.doc_id").eqNullSafe(F.col("gone"))
        remaining_df = materialize(
            self.references.join(deleted_ids_df, is_deleted, "left_anti")
        )
        decrements_df = (
            self.references.join(deleted_ids_df, is_deleted, "left_semi")
            .groupBy("digest")
            .count()
        )
        decrements_df = materialize(decrements_df)
        new_counts_df = _count_references(
            join_on_skewed_key(
                remaining_df, decrements_df.select("digest"), "digest", "left_semi"
            )
        )
        doc_count = F.coalesce("documents", F.lit(0))
        updates_df = decrements_df.join(new_counts_df, "digest", "left").select(
            "digest",
            doc_count.alias("documents"),
            "owner",
            (doc_count + F.col("count")).alias("before"),
        )
        return self._recounted(remaining_df, materialize(updates_df))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop lines owned by other documents from ``text``, and add ``n_lines`` and ``n_dropped``.

        The documents must already be indexed. Null and empty texts count as one empty line. Rows
        with the same id share ownership of their keys, so duplicate rows get identical results.
        Rows with a null id own only keys that appear in no other row. Other columns pass through,
        except existing ``n_lines`` and ``n_dropped`` columns, which are replaced.
        """
        return _remove_lines(
            docs, self.lines_to_drop(_build_references(docs, self.min_length))
        )

    def lines_to_drop(self, references: DataFrame) -> DataFrame:
        """Return the line numbers to remove (``dropped``) for each affected ``row_key``."""
        owners_df = self.counts.filter(_is_shared()).select("digest", "owner")
        matched_df = join_on_skewed_key(
            materialize(self._probe(references)), owners_df, "digest", "inner"
        )
        duplicates_df = matched_df.filter(
            ~F.col("row_key.doc_id").eqNullSafe(F.col("owner"))
        )
        return materialize(
            duplicates_df.groupBy("row_key").agg(
                F.flatten(F.collect_set("line_nos")).alias("dropped")
            )
        )

    def save(self, path: str) -> None:
        """Save the index as a new version, published only after all writes complete."""
        spark = self.counts.sparkSession
        settings = [(self.shards, self.min_length)]
        with storage.publishing(spark, path) as version_dir:
            for name in _TABLES:
                getattr(self, name).write.parquet(f"{version_dir}/{name}")
            create_literal_df(
                spark, settings, "shards int, min_length int"
            ).write.parquet(f"{version_dir}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load the latest version of the index saved at ``path``."""
        version_dir = storage.latest_version_path(spark, path)
        tables = [spark.read.parquet(f"{version_dir}/{name}") for name in _TABLES]
        return cls(*tables, *spark.read.parquet(f"{version_dir}/settings").first())

    def _probe(self, references: DataFrame) -> DataFrame:
        """Return the references whose key may be shared, according to the cuckoo filters."""
        sharded_df = _with_shard_and_hash(references, self.shards)
        lane_counts_df = sharded_df.groupBy("shard").agg(
            F.ceil(F.count("*") / PROBES_PER_LANE).alias("lanes")
        )
        lane_counts_df = broadcast_if_small(materialize(lane_counts_df))
        probes_df = sharded_df.join(lane_counts_df, "shard").select(
            *sharded_df.columns,
            F.pmod(F.xxhash64("row_key", "digest"), "lanes").alias("lane"),
        )
        filters = self.filters.join(lane_counts_df, "shard").select(
            F.col("shard").alias("filter_shard"),
            F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("filter_lane"),
            "slots",
        )
        output_cols = references.columns

        def apply_filter(rows: pa.Table, stored: pa.Table) -> pa.Table:
            return rows.select(output_cols).filter(
                _deserialize_filter(stored).contains(rows["hash"].to_numpy())
            )

        cogrouped = probes_df.groupBy("shard", "lane").cogroup(
            filters.groupBy("filter_shard", "filter_lane")
        )
        return cogrouped.applyInArrow(apply_filter, references.schema)

    def _recounted(self, references: DataFrame, updates_df: DataFrame) -> LineIndex:
        """Upsert the updated counts and update the filters for keys whose shared status changed."""
        updated_keys_df = broadcast_if_small(updates_df.select("digest"))
        upserts_df = updates_df.filter(F.col("documents") > 0).drop("before")
        counts = materialize(
            self.counts.join(updated_keys_df, "digest", "left_anti").unionByName(
                upserts_df
            )
        )

        transitions_df = _with_shard_and_hash(
            updates_df.filter(_is_shared("before") != _is_shared()), self.shards
        )
        changes = transitions_df.select("shard", "hash", _is_shared().alias("adds"))
        cogrouped = changes.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        new_filters_df = materialize(
            cogrouped.applyInArrow(_update_filter, _FILTER_SCHEMA)
        )
        overflowed_df = broadcast_if_small(
            new_filters_df.filter(F.col("slots").isNull()).select("shard")
        )
        rebuild_keys_df = _with_shard_and_hash(
            counts.filter(_is_shared()), self.shards
        ).join(overflowed_df, "shard")
        filters = materialize(
            new_filters_df.dropna().unionByName(_build_filters(rebuild_keys_df))
        )
        return replace(self, references=references, counts=counts, filters=filters)


def _is_shared(count_col: str = "documents") -> Column:
    return F.col(count_col) >= 2


def _build_references(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``row_key``, ``digest`` and ``line_nos`` for each distinct key in each row.

    Keys shorter than ``min_length`` are skipped.
    """

    def extract_line_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
            line_nos = positions_in_runs(lines.value_lengths().to_numpy()).astype(
                np.int32
            )
            table = pa.table(
                {"row": lines.value_parent_indices(), "key": keys, "no": line_nos}
            )
            eligible_lines = table.filter(
                pc.greater_equal(pc.utf8_length(keys), min_length)
            )
            groups = eligible_lines.group_by(["row", "key"], use_threads=False)
            for key_batch in groups.aggregate([("no", "list")]).to_batches():
                encoded_keys = key_batch["key"].cast(pa.binary()).to_pylist()
                digests = [
                    hashlib.sha256(key).digest()[:_DIGEST_BYTES] for key in encoded_keys
                ]
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"].take(key_batch["row"]),
                        "digest": pa.array(digests, pa.binary()),
                        "line_nos": key_batch["no_list"],
                    }
                )

    keyed_df = docs.select(row_key(sanitized_text()), sanitized_text())
    template_df = keyed_df.select(
        "row_key",
        F.lit(b"").alias("digest"),
        F.lit(None).cast("array<int>").alias("line_nos"),
    )
    return materialize(keyed_df.mapInArrow(extract_line_keys, template_df.schema))


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy("digest").agg(
        F.count("*").alias("documents"), F.min("row_key.doc_id").alias("owner")
    )


def _with_shard_and_hash(keys_df: DataFrame, shards: int) -> DataFrame:
    """Add each digest's ``shard`` and an independent ``hash`` for that shard's filter."""
    return keys_df.withColumns(
        {"shard": F.pmod(F.hash("digest"), F.lit(shards)), "hash": F.xxhash64("digest")}
    )


def _deserialize_filter(stored: pa.Table) -> CuckooFilter:
    if not len(stored):
        return CuckooFilter.holding(np.empty(0, np.int64))
    return CuckooFilter(stored["slots"][0].as_py())


def _serialize_filter(shard: pa.Scalar, cuckoo_filter: CuckooFilter | None) -> pa.Table:
    slots = pa.array([cuckoo_filter and cuckoo_filter.to_bytes()], pa.binary())
    return pa.table({"shard": pa.array([shard], pa.int32()), "slots": slots})


def _required_shard_count(counts: DataFrame) -> int:
    return max(1, math.ceil(counts.count() / KEYS_PER_SHARD))


def _build_all_filters(counts: DataFrame, shards: int) -> DataFrame:
    return materialize(
        _build_filters(_with_shard_and_hash(counts.filter(_is_shared()), shards))
    )


def _build_filters(keys_df: DataFrame) -> DataFrame:
    def build_filter(rows: pa.Table) -> pa.Table:
        return _serialize_filter(
            rows["shard"][0], CuckooFilter.holding(rows["hash"].to_numpy())
        )

    return (
        keys_df.select("shard", "hash")
        .groupBy("shard")
        .applyInArrow(build_filter, _FILTER_SCHEMA)
    )


def _update_filter(
    shard: tuple[pa.Scalar], changes: pa.Table, stored: pa.Table
) -> pa.Table:
    """Apply the changes to a shard's filter. The returned ``slots`` is null on overflow."""
    cuckoo_filter = _deserialize_filter(stored)
    hashes = changes["hash"].to_numpy()
    is_insert = changes["adds"].to_numpy()
    cuckoo_filter.remove(hashes[~is_insert])
    return _serialize_filter(
        shard[0], cuckoo_filter if cuckoo_filter.add(hashes[is_insert]) else None
    )


def _remove_lines(docs: DataFrame, dropped_lines_df: DataFrame) -> DataFrame:
    sanitized_df = docs.drop("n_lines", "n_dropped").withColumn(
        "text", sanitized_text()
    )
    keyed_df = sanitized_df.select(F.struct("*").alias("row"), row_key(F.col("text")))
    split_df = keyed_df.join(
        broadcast_if_small(dropped_lines_df), "row_key", "left"
    ).select("row", "dropped", F.split("row.text", "\n").alias("lines"))
    lines = F.col("lines")
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    return split_df.select(
        F.col("row")
        .withField("text", F.coalesce(deduped_text, "row.text"))
        .alias("row"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")
