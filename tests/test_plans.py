"""Tests for physical plan properties that only matter at scale, and the checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from canvass import workspace
from canvass.operators import encoding, linkage
from canvass.operators.sizing import estimate_size_bytes
from canvass.plans import prepare
from canvass.queries import evaluation, features, inputs, linking


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_linkage_prunes_mortgage_columns_and_avoids_python_udfs(
    spark, small_dir, plan_of
):
    files = inputs.load_customer_files(spark, small_dir)
    plan = plan_of(prepare.customer_records(files.mortgage, files.lookup, files.as_of))
    assert "struct<mortgage_id:bigint,full_name:string,dob:string,town:string>" in plan
    assert "Python" not in plan


def test_scoring_features_avoid_python_udfs_cross_joins_and_single_partition(
    spark, awkward_dir, plan_of, nothing_broadcast
):
    plan = plan_of(features.scoring_features(spark, awkward_dir))
    assert "partial_min_by" in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)


def test_one_hot_encoding_casts_feature_once_for_all_levels(spark, plan_of):
    levels = [*map(str, range(150)), None]
    slots = (
        encoding.Slot(i, "n", encoding.INDICATOR, level)
        for i, level in enumerate(levels)
    )
    df = workspace.materialize(
        spark.range(148, 152).selectExpr("id", "nullif(id, 151) AS n")
    )
    encoded_df = encoding.apply_one_hot(df, encoding.Encoder(tuple(slots)), ["id"])
    assert plan_of(encoded_df).count("as string") == 1
    expected = {148: 148, 149: 149, 150: None, 151: 150}
    assert {row[0]: row[1:] for row in encoded_df.collect()} == {
        key: tuple(float(i == slot) for i in range(151))
        for key, slot in expected.items()
    }


def test_score_filters_are_pushed_down(spark, small_dir, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters.*", plan_of(evaluation.threshold_sweep(spark, small_dir))
    )
    assert (
        "LessThanOrEqual(score,1.0)" in pushed_filters
        and "In(outcome" in pushed_filters
    )


def test_block_of_ten_billion_pairs_yields_one_candidate_per_row(spark):
    def make_skewed_df(id_col):
        return spark.range(100_000).select(
            F.col("id").alias(id_col),
            F.lit("hot").alias("name"),
            (F.col("id") % 3).cast("string").alias("title"),
            (F.col("id") % 50).cast("int").alias("age"),
        )

    candidates_df = linkage.shortlist_candidates(
        make_skewed_df("a"), make_skewed_df("b"), ["name"], "a", "b"
    )
    assert candidates_df.agg(F.count("*"), F.expr("bool_and(b = a % 150)")).first() == (
        100_000,
        True,
    )


@pytest.mark.parametrize(
    "query", [linking.candidate_pairs, linking.candidates_for_review]
)
def test_pairs_are_not_shuffled_after_final_join(spark, small_dir, plan_of, query):
    post_join_plan, _, _ = plan_of(query(spark, small_dir)).partition("Join")
    assert "Exchange" not in post_join_plan


def test_loop_state_retains_only_latest_checkpoint(spark):
    checkpoint_dir = Path(urlparse(workspace.shared_folder(spark)).path)
    existing_paths = set(checkpoint_dir.iterdir())
    state = workspace.LoopState(spark.range(3))
    for _ in range(2):
        state.update(state.rows.withColumn("id", F.col("id") + 1))
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert sorted(row.id for row in state.rows.collect()) == [2, 3, 4]
    state.close()
    assert set(checkpoint_dir.iterdir()) <= existing_paths


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(7):
        df = workspace.materialize(df.join(df, "id"))
    assert estimate_size_bytes(df) < 2**63 and df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
