"""Test source readers and table storage. The malformed CSV and HTML inputs are synthetic."""

import shutil
from datetime import datetime

import pytest
from canvass.plans.ingest import ingest_files
from canvass.sources import storage
from canvass.sources.csv_files import read_csv, read_feed
from canvass.sources.schemas import CAMPAIGN, MORTGAGE
from canvass.sources.tables import Tables
from tests.comparison import assert_same_rows, to_sorted_rows

TARGET_TABLE_TAG = '<table class="wikitable sortable">'


def test_read_feed_resolves_columns_by_name_and_uses_feed_null_tokens(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text(
        'town,first_name,hours_per_week,full_name\n?,?,x,"Lee, ""A"""\n NA,N/A, 7 ,\n'
    )
    mortgage_df, campaign_df = (
        read_feed(spark, str(path), feed) for feed in (MORTGAGE, CAMPAIGN)
    )
    assert mortgage_df.columns == ["mortgage_id", "full_name", "town", "hours_per_week"]
    assert to_sorted_rows(mortgage_df) == [
        (1, 'Lee, "A"', None, None),
        (2, None, " NA", 7),
    ]
    assert to_sorted_rows(campaign_df) == [(1, "?"), (2, None)]


def test_tables_reads_customer_feed_from_csv(spark, tmp_path):
    fields = dict.fromkeys(CAMPAIGN.columns.names, "") | {
        "first_name": "Ann",
        "age": "41",
    }
    (tmp_path / "campaign.csv").write_text(
        f"{','.join(fields)}\n{','.join(fields.values())}\n"
    )
    row = Tables(spark, str(tmp_path)).read("campaign").first()
    non_null_values = {"campaign_id": 1, "first_name": "Ann", "age": 41}
    assert row.asDict() == dict.fromkeys(CAMPAIGN.schema.names) | non_null_values


def test_csv_types_are_inferred_after_null_tokens_are_removed(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a.b,c,d\n1,1.5,x\nNA,?,2\n")
    df = read_csv(spark, str(tmp_path), extra_nulls=["?"])
    assert df.dtypes == [("a.b", "bigint"), ("c", "double"), ("d", "string")]
    assert to_sorted_rows(df) == [(None, None, "2"), (1, 1.5, "x")]


def test_csv_row_ids_follow_file_order_across_splits(
    spark, tmp_path, setting, many_ranges
):
    setting("spark.sql.files.maxPartitionBytes", "500")
    for name, numbers in (("a.csv", range(1, 400)), ("b.csv", range(400, 1000))):
        (tmp_path / name).write_text("\n".join(["n", *map(str, numbers)]))
    assert to_sorted_rows(read_csv(spark, str(tmp_path), row_id="id")) == [
        (n, n) for n in range(1, 1000)
    ]


def test_ingest_is_idempotent_and_quarantines_raw_invalid_lines(
    spark, awkward_dir, tmp_path
):
    files_df, lines_df = map(
        Tables(spark, awkward_dir).read, ("csv_files", "csv_lines")
    )
    full_load = ingest_files(files_df, lines_df, MORTGAGE, f"{tmp_path}/once")
    path = f"{tmp_path}/stepwise"
    assert (
        ingest_files(files_df.limit(0), lines_df, MORTGAGE, path).every_line().isEmpty()
    )
    ingest_files(files_df.filter("file_id = 1"), lines_df, MORTGAGE, path)
    ingest_files(files_df, lines_df, MORTGAGE, path)
    rerun = ingest_files(files_df, lines_df, MORTGAGE, path)

    assert len(storage.list_versions(spark, path)) == 2
    assert_same_rows(rerun.every_line(), full_load.every_line())
    assert to_sorted_rows(rerun.rows.select("status").distinct()) == [("ok",)]
    invalid_df = lines_df.join(
        rerun.quarantine.filter("status != 'ok'"), "line_id", "left_semi"
    )
    assert_same_rows(rerun.quarantine.select(*lines_df.columns), invalid_df)


@pytest.fixture
def district_pages(table):
    def build_html(*rows):
        return TARGET_TABLE_TAG + "".join("<tr><td>" + "<td>".join(row) for row in rows)

    header = ("Postcode area", "Post town", "Post town")
    early = datetime(2021, 1, 1)
    late = datetime(2021, 2, 1)
    return table(
        "page_id long, url string, fetched_at timestamp_ntz, html string",
        [
            (9, "a", early, build_html(header, ("AA", "STALE"))),
            (1, "a", late, build_html(header, ("AA", "LOST TIE"))),
            (
                2,
                "a",
                late,
                build_html(header, ("AA", "ELM", "X"), ("AA", "ELM"), ("", "ASH")),
            ),
            (3, "b", early, build_html(header, ("AA", "ELM"), ("BB", "Elm"))),
            (
                4,
                "b",
                late,
                build_html(("Postcode area", "Locality"), ("CC", "UNUSABLE")),
            ),
            (5, "b", late, build_html(header)),
        ],
    )


def test_failed_write_preserves_last_committed_version(spark, tmp_path):
    path = f"{tmp_path}/odd name"
    storage.write_table(spark.range(2), path)
    with pytest.raises(RuntimeError), storage.publishing(spark, path) as version_dir:
        spark.range(5).write.parquet(version_dir)
        raise RuntimeError("stopped before the commit")
    assert storage.read_table(spark, path).count() == 2
    storage.write_table(spark.range(3), path)
    assert storage.read_table(spark, path).count() == 3
    with pytest.raises(FileNotFoundError):
        storage.read_table(spark, f"{tmp_path}/absent")
