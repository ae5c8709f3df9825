"""Test scoring from raw input files, incremental refreshes and the CLI."""

import shutil
from dataclasses import replace
from datetime import date

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from canvass import cli
from canvass.plans import refresh
from canvass.queries import sql, updates
from canvass.sources import storage
from canvass.sources.schemas import FEEDS
from tests.comparison import assert_same_rows, run_duckdb_query


def build_loaded_feeds_sql(files):
    """Return SQL for each feed that selects the valid rows of the scoring files in `files`."""
    return {feed.name: f"""SELECT line_id AS {feed.row_id},
            {", ".join(f"{name}{feed.suffix} AS {name}" for name in feed.columns.names)}
            FROM ({sql.build_statement(f"ingest_{feed.name}_files")}) JOIN {files} USING (file_id)
            WHERE status = 'ok' AND stage = 'score'""" for feed in FEEDS}


def test_initial_refresh_hashes_each_input_once(
    spark, small_dir, tmp_path, monkeypatch
):
    calls, row_hash = [], refresh._row_hash
    monkeypatch.setattr(
        refresh, "_row_hash", lambda *args: calls.append(args) or row_hash(*args)
    )
    updates.refresh_target_list(spark, small_dir, str(tmp_path))
    assert len(calls) == len(["campaign", "mortgage", "post_towns"])


def command(name, **options):
    flags = (
        f"--{option.replace('_', '-')}={value}" for option, value in options.items()
    )
    return cli.main([*name.split(), *flags])


@pytest.fixture
def sources(spark, small_dir):
    """Return CLI options for the sample table paths and the as-of date."""
    tables = {"campaign": "campaign", "mortgage": "mortgage", "lookup": "post_towns"}
    paths = {option: f"{small_dir}/{name}.parquet" for option, name in tables.items()}
    return {**paths, "as_of": date(2021, 6, 30)}


def test_check_command_logs_failed_checks(small_dir, sources, tmp_path, caplog):
    model_args = {"model": small_dir, "model_name": "current"}
    files_path = f"{small_dir}/csv_files.parquet"
    assert (
        command(
            "check", **sources, **model_args, deliveries=files_path, output=tmp_path
        )
        == 1
    )
    assert "campaign_key" in caplog.text


def test_query_command_writes_result_table(spark, small_dir, tmp_path):
    assert command("query score_summary", data=small_dir, output=tmp_path) == 0
    expected = run_duckdb_query(small_dir, sql.build_statement("score_summary"))
    assert_same_rows(storage.read_table(spark, f"{tmp_path}/result"), expected)
