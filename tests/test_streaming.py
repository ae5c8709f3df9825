"""Test streaming queries with out-of-order rows, multiple batches and failure recovery."""

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from canvass.plans import namesakes
from canvass.plans.namesakes import NameFilter, BucketedStaticTable, with_name_hash
from canvass.queries import sql, updates
from canvass.sources import files
from tests.comparison import assert_same_rows, to_sorted_rows, run_duckdb_query

STREAMED_TABLE = {
    "stream_mortgage_upsert": "mortgage",
    "stream_link_contacts": "campaign",
    "stream_ingest_quality": "csv_lines",
    "stream_reply_counts": "campaign_replies",
    "stream_score_monitor": "past_scores",
}


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    """Lower the bucket size so that even the sample tables span several buckets."""
    monkeypatch.setattr(namesakes, "PART_BYTES", 10_000)


def deliveries(source_dir, data_dir, table_name, n_batches=3):
    """Copy the static tables, then write `table_name` in random batches, yielding after each."""
    shutil.copytree(
        source_dir, data_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    (data_dir / f"{table_name}.parquet").mkdir()
    rows = pq.read_table(f"{source_dir}/{table_name}.parquet")
    order = random.Random(5).sample(range(rows.num_rows), rows.num_rows)
    for i in range(n_batches):
        pq.write_table(
            rows.take(order[i::n_batches]),
            data_dir / f"{table_name}.parquet/{i}.parquet",
        )
        yield i


def run_with_commit_failure(run_stream, monkeypatch, after_commit):
    """Run a stream and inject a failure just before or just after its first batch commit."""
    create_marker = files.create_marker

    def fail_on_commit(spark, path):
        is_batch_commit = path.endswith("_COMMITTED") and "/standing/" not in path
        if after_commit or not is_batch_commit:
            create_marker(spark, path)
        if is_batch_commit:
            raise ConnectionError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_marker", fail_on_commit)
        run_stream()


@pytest.mark.parametrize("name", STREAMED_TABLE)
def test_stream_output_matches_sql_after_each_batch(
    name, spark, awkward_dir, tmp_path, monkeypatch
):
    def run_stream():
        return getattr(updates, name)(spark, f"{tmp_path}/data", f"{tmp_path}/output")

    for batch_index in deliveries(awkward_dir, tmp_path / "data", STREAMED_TABLE[name]):
        if batch_index < 2:
            run_with_commit_failure(
                run_stream, monkeypatch, after_commit=batch_index == 1
            )
        expected = run_duckdb_query(f"{tmp_path}/data", sql.build_statement(name))
        assert_same_rows(run_stream(), expected)
    assert_same_rows(run_stream(), expected)


def test_stream_without_input_returns_empty_table(spark, tmp_path):
    (tmp_path / "past_scores.parquet").mkdir()
    weekly_df = updates.stream_score_monitor(spark, str(tmp_path))
    assert weekly_df.isEmpty() and "week_start" in weekly_df.columns


def test_small_batch_reads_only_matching_name_buckets(spark, small_dir, tmp_path):
    campaign_df = spark.read.parquet(f"{small_dir}/campaign.parquet")
    static_table = BucketedStaticTable.stored_once(campaign_df, 100_000, str(tmp_path))
    batch_df = with_name_hash(campaign_df.filter("campaign_id = 1"))
    bucket_id = batch_df.select(namesakes.name_part(static_table.parts)).first()[0]
    other_files = [
        f
        for f in tmp_path.rglob("*.parquet")
        if not f.parent.name.endswith(f"={bucket_id}")
    ]
    assert len(other_files) == 10
    for file in other_files:
        file.write_text("made unreadable")
    matched_df = NameFilter(batch_df, static_table.parts).among(
        static_table.rows, "campaign_id"
    )
    assert (1,) in to_sorted_rows(matched_df.select("campaign_id"))
