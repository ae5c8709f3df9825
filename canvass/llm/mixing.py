"""Mix sources to target weights using balanced sampling.

If a source is upsampled 2.3x, each document is included twice, and a third time with probability
0.3. The cube method rounds these inclusion probabilities to 0 or 1 so that both the word count and
the document count match their expected totals. It runs on bounded blocks of each source; the few
undecided documents are merged across blocks until one small landing phase remains.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.cube_sampling import LANDING_UNITS, run_flight_phase, run_landing_phase
from canvass.llm.rows import join_on_skewed_key, resample, row_key
from canvass.llm.texts import sanitized_text, word_count
from canvass.operators.frames import union_all
from canvass.operators.ranking import number_rows, running_totals
from canvass.workspace import materialize

BLOCK_ROWS = 1024


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    return F.lit(list(map(float, weights)))[
        (F.col("source_no") % len(weights)).cast("int")
    ]


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Look up weights by source name; unlisted and null sources default to ``others``."""
    names = F.lit(list(weights))
    values = F.lit(list(map(float, weights.values())))
    return F.coalesce(F.map_from_arrays(names, values)[F.col("source")], F.lit(others))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return a sampling plan with one row per input row: ``row_key``, ``doc_id``, ``source``,
    ``size`` in words, the source's ``source_size`` and ``target``, and the number of ``copies``.

    The word budget is ``share`` times the total word count. It is allocated to sources by
    ``weight``, an expression over ``source``, ``source_no`` and ``source_size``. Each target is
    capped at ``max_repeats`` times the source size, and the excess is redistributed to the other
    sources. Each source's sampled word count is within one document's size of its target.

    Null is treated as a separate source. Sources with no words or no weight contribute nothing,
    and null texts have size 0. Duplicate rows and rows with a null id are sampled like any other.
    The result is deterministic for the same rows and seed, regardless of order or partitioning.
    """
    if block_rows < 2 * LANDING_UNITS:
        raise ValueError(
            f"Blocks must hold at least {2 * LANDING_UNITS} rows, not {block_rows}."
        )
    doc_sizes = materialize(
        docs.select(
            _mix_row_key(),
            # Wrap the join key in a struct to make the join null-safe.
            F.struct("source").alias("origin"),
            word_count(sanitized_text()).alias("size"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    sources = _compute_source_targets(doc_sizes, weight, share, max_repeats)
    random_order = [F.xxhash64(F.lit(seed), "row_key"), "row_key", "serial"]
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = number_rows(
        join_on_skewed_key(doc_sizes, sources, "origin"), ["source_no"], random_order
    ).withColumns({"copies": F.floor(rate), "chance": rate - F.floor(rate)})
    max_source_rows = sources.agg(F.max("documents")).first()[0] or 0
    return _cube_sample(units, max_source_rows, seed, block_rows).select(
        "row_key",
        "row_key.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        (F.col("copies") + F.col("chance").cast("long")).alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample ``docs`` to the copy counts from ``plan_mix``. Copies keep the original id."""
    counts = plan.groupBy("row_key").agg(
        F.count("*").alias("present"), F.sum("copies").alias("wanted")
    )
    return resample(docs, _mix_row_key(), counts)


def _mix_row_key() -> Column:
    return row_key(sanitized_text(), F.col("source"))


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target by water-filling, as ``min(cap, level * weight)``.

    Sources saturate in order of ``cap / weight``. Each source gives a candidate level, assuming
    that only the sources before it are capped. The true level is the maximum of these candidates.
    """
    totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = totals.withColumn("source", F.col("origin.source"))
    numbered = number_rows(sources, [], [F.asc_nulls_last("source")])
    weighted = numbered.withColumn("source_no", F.col("row_no") - 1).withColumns(
        {
            "weight": F.greatest(weight, F.lit(0.0)),
            "cap": F.col("source_size") * max_repeats,
        }
    )
    saturation_order = [F.try_divide("cap", "weight").asc_nulls_last(), "source_no"]
    cumulative = materialize(
        running_totals(
            materialize(weighted),
            [],
            saturation_order,
            ["cap", "weight", "source_size"],
        )
    )
    remaining_words = F.col("source_size_total") * share - (
        F.col("cap_so_far") - F.col("cap")
    )
    remaining_weight = F.col("weight_total") - F.col("weight_so_far") + F.col("weight")
    level = (
        cumulative.filter(F.col("weight") > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
    )
    target = F.least(F.col("weight") * (level or 0.0), F.col("cap").cast("double"))
    return cumulative.select(
        "origin", "source_no", "source_size", "documents", target.alias("target")
    )


def _cube_sample(
    units: DataFrame, max_source_rows: int, seed: int, block_rows: int
) -> DataFrame:
    """Round each unit's inclusion probability (``chance``) to 0 or 1 using the cube method."""
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    decided_dfs, block_size = [], block_rows
    for iteration in count():
        is_last = block_size >= max_source_rows
        units = _run_flight_by_block(
            units, block_size, (seed, iteration), then_land=is_last
        )
        if is_last:
            return union_all([*decided_dfs, units])
        units = materialize(units)
        decided_dfs.append(units.filter(~is_undecided))
        units = units.filter(is_undecided)
        block_size *= block_rows // LANDING_UNITS


def _run_flight_by_block(
    units: DataFrame, block_size: int, entropy: tuple[int, int], then_land: bool
) -> DataFrame:
    """Run the flight phase per source on each range of ``block_size`` row numbers."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("row_no")
        block_key = [block[name][0].as_py() for name in ("source_no", "block")]
        sizes = block["size"].to_numpy()
        probs = run_flight_phase(
            block["chance"].to_numpy(),
            sizes,
            np.random.default_rng([*entropy, *block_key]),
        )
        if then_land:
            probs = run_landing_phase(probs, sizes)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    blocks = units.withColumn("block", F.expr(f"(row_no - 1) div {block_size}"))
    return blocks.groupBy("source_no", "block").applyInArrow(
        sample_block, blocks.schema
    )
