"""Approximate nearest neighbour search using a permutation index (Amato and Savino, 2008).

Each vector is encoded as an ordered list of its nearest pivots and added to the inverted files of
the first few. A query probes the files of its own nearest pivots, ranks their entries by Spearman's
footrule, and reranks those within a footrule radius by exact distance. The number of files and the
radius are tuned against brute-force search, so unstructured data costs time rather than recall.

The inverted files are concatenated and split into bounded-size posting partitions, identified by
the ``shelf`` column. A task holds one partition in memory at a time and streams its queries, so
memory stays bounded even when the pivots are skewed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.pivots import (
    Pivots,
    top_k_pair_indices,
    exact_distances,
    footrule_distances,
    to_matrix,
    squared_distances,
)
from canvass.models.forest import to_list_array
from canvass.operators.frames import create_literal_df
from canvass.workspace import materialize

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 256
_LEAST_PIVOTS, _MOST_PIVOTS = 512, 4096


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and tuning a permutation index.

    Pivots are fitted on ``sample_rows`` vectors, of which ``tuning_rows`` are used to tune the
    search limits. Each vector is encoded with ``prefix_length`` pivots and added to ``postings``
    inverted files.
    """

    k: int = 10
    target_recall: float = 0.98
    prefix_length: int = 64
    postings: int = 3
    sample_rows: int = 20_000
    tuning_rows: int = 256
    shelf_rows: int = 8192


class SearchLimits(NamedTuple):
    """The number of inverted files to probe and the maximum footrule distance for reranking."""

    files: int
    radius: float


@dataclass(frozen=True)
class PermutationIndex:
    """A nearest neighbour index, built and queried with ``vec_id`` and ``embedding`` columns.

    Rows are ignored if the id is null, or if the vector is null, all zeros, not of the most common
    dimension, or has a null or non-finite component. Results are deduplicated by id, keeping the
    minimum distance. An id is never returned as its own neighbour.
    """

    settings: IndexSettings
    pivots: Pivots
    entries: DataFrame
    file_sizes: np.ndarray
    reach: SearchLimits

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> PermutationIndex:
        dim_counts = (
            _filter_valid_vectors(embeddings)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        dim, row_count = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
        vectors = _filter_valid_vectors(embeddings).filter(F.size("vector") == dim)
        if not row_count:
            return cls(
                settings,
                Pivots(np.empty((0, 0))),
                vectors,
                np.empty(0),
                SearchLimits(0, 0),
            )

        sample_df = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(
            settings.sample_rows
        )
        (sample,) = sample_df.toArrow().combine_chunks().to_batches()
        pivot_count = min(max(4 * math.isqrt(row_count), _LEAST_PIVOTS), _MOST_PIVOTS)
        pivots = Pivots.fit(to_matrix(sample["vector"]), pivot_count)

        @F.arrow_udf("array<short>")
        def compute_prefixes(batch: pa.Array) -> pa.Array:
            prefixes = pivots.nearest(to_matrix(batch), settings.prefix_length)
            return to_list_array(pa.array(prefixes.ravel()), len(batch))

        entries = materialize(vectors.withColumn("prefix", compute_prefixes("vector")))
        file_sizes = np.zeros(len(pivots), np.int64)
        for pivot, size in (
            _explode_postings(entries, settings).groupBy("pivot").count().collect()
        ):
            file_sizes[pivot] = size
        untuned_index = cls(
            settings, pivots, entries, file_sizes, SearchLimits(len(pivots), math.inf)
        )
        return replace(
            untuned_index,
            reach=untuned_index._tuned_reach(sample[: settings.tuning_rows]),
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the exact Euclidean distance, and ties go to the smaller id. Queries with
        fewer than ``k`` results within the tuned limits fall back to exhaustive search.
        """
        if not len(self.pivots):
            return self.exact_search(queries)
        results = materialize(self._search(self._queries(queries), self.reach))
        complete_ids = results.filter(F.col("rank") == self.settings.k).select(
            "query_id"
        )
        fallback_queries = materialize(
            self._queries(queries).join(complete_ids.toDF("vec_id"), "vec_id", "anti")
        )
        if fallback_queries.isEmpty():
            return results
        return results.join(complete_ids, "query_id", "semi").union(
            self._search(fallback_queries, self._everything)
        )

    def exact_search(self, queries: DataFrame) -> DataFrame:
        """Like ``search``, but probe every inverted file and rerank every entry."""
        return self._search(self._queries(queries), self._everything)

    def recall(self, queries: DataFrame) -> float:
        """Return the fraction of the queries' true neighbours found by ``search``."""
        results = self.search(queries).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        compared = self.exact_search(queries).join(
            results, ["query_id", "vec_id"], "left"
        )
        return compared.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[
            0
        ]

    @property
    def _everything(self) -> SearchLimits:
        return SearchLimits(len(self.pivots), math.inf)

    def _queries(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            F.size("vector") == self.pivots.points.shape[1]
        )

    def _search(self, queries: DataFrame, reach: SearchLimits) -> DataFrame:
        if not len(self.pivots):
            return _select_top_k(
                create_literal_df(queries.sparkSession, [], _NEIGHBOUR_SCHEMA),
                self.settings.k,
            )
        partitions = _PostingPartitions(
            np.append(0, self.file_sizes.cumsum()), self.settings.shelf_rows
        )
        route = partial(
            _route_queries, pivots=self.pivots, shelves=partitions, files=reach.files
        )
        routed_schema = queries.withColumn("shelf", F.lit(0).cast("long")).schema
        routed_queries = queries.mapInArrow(route, routed_schema)
        postings = partitions.place(_explode_postings(self.entries, self.settings))
        # A fixed count stops Spark from coalescing partitions that are small but costly to search.
        num_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = (
            postings.unionByName(routed_queries, allowMissingColumns=True)
            .withColumn("is_query", F.col("pivot").isNull())
            .repartitionById(num_tasks, F.pmod("shelf", F.lit(num_tasks)).cast("int"))
            .sortWithinPartitions("shelf", "is_query")
        )
        search = partial(
            _search_partitions, pivots=self.pivots, reach=reach, k=self.settings.k
        )
        pairs = partitioned.mapInArrow(search, _NEIGHBOUR_SCHEMA).groupBy(
            "query_id", "vec_id"
        )
        return _select_top_k(pairs.agg(F.min("score").alias("score")), self.settings.k)

    def _tuned_reach(self, sample: pa.RecordBatch) -> SearchLimits:
        """Find the tightest search limits, splitting the allowed recall loss evenly between them."""
        k = self.settings.k
        num_postings = self.settings.postings
        scan = partial(_brute_force_search, queries=sample, k=k)
        candidates = self.entries.mapInArrow(
            scan, f"{_NEIGHBOUR_SCHEMA}, query_no long, prefix array<short>"
        )
        ground_truth = (
            _select_top_k(candidates, k).select("query_no", "prefix").collect()
        )
        if not ground_truth:
            return self._everything
        positions = self.pivots.positions(to_matrix(sample["vector"]))
        ranks = np.array(
            [positions[prefix, query_idx] for query_idx, prefix in ground_truth],
            np.int64,
        )
        required_limits = ranks[:, :num_postings].min(axis=1) + 1, np.abs(
            ranks - range(len(ranks.T))
        ).sum(1)
        quantile = (1 + self.settings.target_recall) / 2
        return SearchLimits(
            *(
                int(np.quantile(values, quantile, method="higher"))
                for values in required_limits
            )
        )


class _PostingPartitions(NamedTuple):
    """Inverted files concatenated at offsets ``bounds`` and partitioned every ``rows`` postings."""

    bounds: np.ndarray
    rows: int

    def place(self, postings: DataFrame) -> DataFrame:
        bounds = F.from_json(F.lit(str(self.bounds.tolist())), "array<long>")
        start = bounds[F.col("pivot")]
        stop = bounds[F.col("pivot") + 1]
        position = start + F.pmod(F.xxhash64("vec_id", "vector"), stop - start)
        return postings.withColumn("shelf", F.floor(position / self.rows))

    def holding(self, pivots: np.ndarray) -> np.ndarray:
        """Return the ids of the partitions that overlap these pivots' inverted files."""
        starts = self.bounds[pivots]
        stops = self.bounds[pivots + 1]
        non_empty = stops > starts
        deltas = np.zeros(self.bounds[-1] // self.rows + 2, np.int32)
        np.add.at(deltas, starts[non_empty] // self.rows, 1)
        np.add.at(deltas, (stops[non_empty] - 1) // self.rows + 1, -1)
        return np.flatnonzero(deltas.cumsum())


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return embeddings.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    ).select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _explode_postings(entries: DataFrame, settings: IndexSettings) -> DataFrame:
    return entries.withColumn(
        "pivot", F.explode(F.slice("prefix", 1, settings.postings))
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), *pairs.columns[1:])
    return ranked.filter(F.col("rank") <= k)


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    *,
    pivots: Pivots,
    shelves: _PostingPartitions,
    files: int,
) -> Iterator[pa.RecordBatch]:
    """Replicate each query for every posting partition it needs to probe."""
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch[start : start + _QUERY_BATCH_SIZE]
            partition_ids = list(
                map(
                    shelves.holding, pivots.nearest(to_matrix(queries["vector"]), files)
                )
            )
            copies = queries.take(
                np.repeat(np.arange(len(queries)), list(map(len, partition_ids)))
            )
            yield copies.append_column("shelf", pa.array(np.concatenate(partition_ids)))


def _search_partitions(
    batches: Iterator[pa.RecordBatch], *, pivots: Pivots, reach: SearchLimits, k: int
) -> Iterator[pa.RecordBatch]:
    """Search each posting partition. Input must be sorted by ``shelf``, postings before queries."""
    for _, runs in groupby(_split_into_runs(batches), lambda run: run["shelf"][0]):
        postings: list[pa.RecordBatch] = []
        for run in runs:
            if not run["is_query"][0].as_py():
                postings = [pa.concat_batches([*postings, run])]
            elif postings:
                for start in range(0, len(run), _QUERY_BATCH_SIZE):
                    queries = run[start : start + _QUERY_BATCH_SIZE]
                    candidates = _find_candidate_pairs(
                        queries, postings[0], pivots, reach
                    )
                    yield _rerank_candidates(
                        queries, postings[0], *candidates, k
                    ).select(range(3))


def _split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the batches wherever ``shelf`` or ``is_query`` changes."""
    for batch in filter(len, batches):
        run_keys = 2 * batch["shelf"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        boundaries = [0, *(np.flatnonzero(np.diff(run_keys)) + 1).tolist(), len(batch)]
        yield from (batch[start:stop] for start, stop in pairwise(boundaries))


def _find_candidate_pairs(
    queries: pa.RecordBatch,
    postings: pa.RecordBatch,
    pivots: Pivots,
    reach: SearchLimits,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, posting) pairs within the search limits as two arrays of row indices."""
    positions = pivots.positions(to_matrix(queries["vector"]))
    prefixes = to_matrix(postings["prefix"])
    posting_pivots = postings["pivot"].to_numpy()
    query_indices, posting_indices = [], []
    for pivot in np.unique(posting_pivots):
        query_rows = np.flatnonzero(positions[pivot] < reach.files)
        posting_rows = np.flatnonzero(posting_pivots == pivot)
        distances = footrule_distances(
            prefixes[posting_rows], positions.take(query_rows, axis=1)
        )
        matched_postings, matched_queries = np.nonzero(distances <= reach.radius)
        query_indices.append(query_rows[matched_queries])
        posting_indices.append(posting_rows[matched_postings])
    return np.concatenate(query_indices), np.concatenate(posting_indices)


def _rerank_candidates(
    queries: pa.RecordBatch,
    entries: pa.RecordBatch,
    query_indices: np.ndarray,
    entry_indices: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    not_self_match = query_ids[query_indices] != entry_ids[entry_indices]
    query_indices = query_indices[not_self_match]
    entry_indices = entry_indices[not_self_match]
    vectors = to_matrix(queries["vector"]), to_matrix(entries["vector"])
    scores = exact_distances(*vectors, query_indices, entry_indices)
    top_k = top_k_pair_indices(
        query_ids[query_indices], entry_ids[entry_indices], scores, k
    )
    return pa.record_batch(
        {
            "query_id": query_ids[query_indices[top_k]],
            "vec_id": entry_ids[entry_indices[top_k]],
            "score": scores[top_k],
            "query_no": query_indices[top_k],
            "prefix": entries["prefix"].take(entry_indices[top_k]),
        }
    )


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], *, queries: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's nearest entries for a small query set.

    Considers ``k + 1`` candidates, since one may be the query itself.
    """
    for batch in filter(len, batches):
        distances = squared_distances(
            to_matrix(queries["vector"]), to_matrix(batch["vector"])
        )
        nearest = np.argpartition(distances, min(k, len(batch) - 1), axis=1)[:, : k + 1]
        query_indices = np.repeat(np.arange(len(queries)), nearest.shape[1])
        yield _rerank_candidates(queries, batch, query_indices, nearest.ravel(), k)
