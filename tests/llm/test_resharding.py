"""Tests that transfer plans minimize data movement and that resharding is lossless."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from canvass.llm.min_cost_flow import plan_transfers
from canvass.llm.resharding import ShardSet
from tests.comparison import assert_same_rows, to_sorted_rows


def surplus(sizes, capacities, group_key=lambda shard: shard):
    balance = Counter()
    for sign, amounts in ((1, sizes), (-1, capacities)):
        for shard, amount in amounts.items():
            balance[group_key(shard)] += sign * amount
    return sum((+balance).values())


@pytest.mark.parametrize("seed", range(30))
def test_plan_minimizes_cross_shard_and_cross_zone_transfers(seed):
    rng = random.Random(seed)
    sizes = {shard: rng.randrange(100) for shard in range(rng.randint(1, 40))}
    capacities = {shard: rng.randrange(100) for shard in range(rng.randint(1, 40))}
    capacities[0] += max(0, sum(sizes.values()) - sum(capacities.values()))

    def get_zone(shard):
        return shard % 3

    plan = plan_transfers(sizes, capacities, get_zone)
    sent, received = Counter(), Counter()
    for (src, dst), amount in plan.items():
        sent[src] += amount
        received[dst] += amount
    assert sent == Counter(sizes) and received <= Counter(capacities)
    assert sum(n for (src, dst), n in plan.items() if src != dst) == surplus(
        sizes, capacities
    )
    cross_zone_total = sum(
        n for (src, dst), n in plan.items() if get_zone(src) != get_zone(dst)
    )
    assert cross_zone_total == surplus(sizes, capacities, get_zone)


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers({0: 10}, {0: 4, 1: 5})


def assert_contiguous_slots(shards):
    shard_slots = to_sorted_rows(shards.read().select("shard", "slot"))
    counts = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_changing_shard_count_rewrites_only_affected_files(
    spark, tmp_path, many_ranges, monkeypatch
):
    monkeypatch.setattr("canvass.llm.resharding.FILES_PER_WAVE", 3)
    docs_df = spark.range(900, numPartitions=3).selectExpr(
        "id AS doc_id", "repeat('é', int(id % 20) * if(id < 300, 1, 4)) AS text"
    )
    docs_df.write.parquet(f"{tmp_path}/odd name")
    original = ShardSet.from_table(spark, f"{tmp_path}/odd name")
    capacities = original.capacities([1] * 5)
    scaled_out = original.reshard(capacities, f"{tmp_path}/shards")

    assert original.files[0] in scaled_out.files and not set(original.files[1:]) & set(
        scaled_out.files
    )
    assert scaled_out.sizes() == pytest.approx(dict(enumerate(capacities)), abs=2 * 153)
    assert_same_rows(scaled_out.read().select(*docs_df.columns), docs_df)
    assert_contiguous_slots(scaled_out)
    shard_before, shard_after = (
        dict(to_sorted_rows(s.read().select("doc_id", "shard")))
        for s in (original, scaled_out)
    )
    doc_sizes = to_sorted_rows(docs_df.select("doc_id", F.octet_length("text") + 1))
    moved_bytes = sum(
        size
        for doc_id, size in doc_sizes
        if shard_before[doc_id] != shard_after[doc_id]
    )
    assert moved_bytes == pytest.approx(
        surplus(original.sizes(), dict(enumerate(capacities))), abs=153
    )

    reloaded = ShardSet.load(spark, f"{tmp_path}/shards")
    with_slack = reloaded.reshard(
        reloaded.capacities([1] * 5, slack=0.1), f"{tmp_path}/shards"
    )
    assert with_slack.files == scaled_out.files
    scaled_in = reloaded.reshard(reloaded.capacities([3, 1]), f"{tmp_path}/shards")
    assert scaled_in.sizes()[0] / scaled_in.sizes()[1] == pytest.approx(3, rel=0.05)
    assert_same_rows(scaled_in.read().select(*docs_df.columns), docs_df)


def test_preserves_edge_case_rows_and_columns(
    spark, odd_docs, tmp_path, nothing_broadcast
):
    odd_docs.withColumn("shard", F.lit("mine")).write.parquet(f"{tmp_path}/old")
    original = ShardSet.from_table(spark, f"{tmp_path}/old")
    shards = original.reshard(original.capacities([1] * 8), f"{tmp_path}/new")
    assert_same_rows(shards.read().drop("shard", "slot"), odd_docs)
    assert_contiguous_slots(shards)
    assert spark.read.parquet(shards.files[-1].uri).first().shard == "mine"


def test_empty_input_returns_empty_shards(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/old")
    original = ShardSet.from_table(spark, f"{tmp_path}/old")
    resharded_df = original.reshard(
        original.capacities([1, 1]), f"{tmp_path}/new"
    ).read()
    assert resharded_df.isEmpty() and resharded_df.columns[-2:] == ["shard", "slot"]
