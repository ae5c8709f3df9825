"""Clustering of records that are linked directly or transitively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.joins import join_group_summary, collect_salts
from canvass.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, the minimum reachable id.

    The minimum node of each component is omitted from the output. The algorithm alternates
    large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014); the number of iterations is logarithmic in the length of the longest path.
    """
    src, dst = edges.columns
    graph = _canonicalize_edges(edges, F.col(src), F.col(dst))
    while not _is_star_forest(graph):
        symmetric_edges = graph.union(graph.select("neighbour", "node"))
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .filter(F.col("neighbour") > F.col("node"))
            .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        )
        small_star = _with_min_neighbour(large_star).select(
            F.explode(F.array("node", "neighbour")).alias("member"), "least"
        )
        graph = _canonicalize_edges(small_star, F.col("member"), F.col("least"))
    return graph.withColumnRenamed("neighbour", "component")


def _canonicalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges so that ``node`` > ``neighbour``, dropping duplicates and self-loops."""
    directed = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
    )
    return materialize(directed.distinct())


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("least"), collect_salts("neighbour")
    )
    return join_group_summary(edges, min_neighbours, ["node"], "neighbour", "inner")


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every component is a star: a node with an outgoing edge has no other edges."""
    endpoints = graph.select("node", F.lit(True).alias("points")).union(
        graph.select("neighbour", F.lit(False))
    )
    has_extra_edges = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def with_age_chains(
    records: DataFrame,
    block_cols: Sequence[str],
    left_id_col: str,
    right_id_col: str,
    row_id_col: str,
) -> DataFrame:
    """Add ``chain``, a cluster id for records transitively linked by similar age within a block.

    ``records`` is the union of two tables; each row has either ``left_id_col`` or ``right_id_col``
    set. A left and a right record are linked if their ages differ by at most 1. The cluster id is
    its minimum left id, or null for unlinked records. Only distinct ages per block are compared.
    """
    ages = (
        records.dropna(subset=[*block_cols, "age"])
        .groupBy(*block_cols, "age")
        .agg(
            F.min(left_id_col).alias("least_left"),
            (F.count(left_id_col) > 0).alias("has_left"),
            (F.count(right_id_col) > 0).alias("has_right"),
            collect_salts(row_id_col),
        )
    )
    age_window = Window.partitionBy(*block_cols).orderBy("age")
    continues_run = (F.lag("age").over(age_window).cast("long") + 1 == F.col("age")) & (
        (F.lag("has_left").over(age_window) & F.col("has_right"))
        | (F.lag("has_right").over(age_window) & F.col("has_left"))
    )
    with_starts = ages.withColumn(
        "start", F.when(continues_run, None).otherwise(F.col("age"))
    )
    runs = with_starts.withColumn("start", F.max("start").over(age_window))
    run_window = Window.partitionBy(*block_cols, "start")
    chain_id = F.when(
        F.bool_or("has_right").over(run_window), F.min("least_left").over(run_window)
    )
    chains = runs.select(*block_cols, "age", "_salts", chain_id.alias("chain")).dropna(
        subset="chain"
    )
    return join_group_summary(records, chains, [*block_cols, "age"], row_id_col)
