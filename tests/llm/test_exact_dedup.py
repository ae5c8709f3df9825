"""Tests for exact deduplication against the reference SQL."""

import duckdb
import pytest
from pyspark.sql import functions as F

from canvass.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates, sha256
from canvass.llm.sql import EXACT_DUPLICATE_GROUPS
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.conftest import CLASHING_COLUMNS, EDGE_CASE_ROWS


def expected_groups(docs_df):
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.select("doc_id", "text").toArrow())
        return conn.sql(EXACT_DUPLICATE_GROUPS).to_arrow_table().drop("text_sha256")


def two_valued_digest(text):
    return (F.length(text) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, two_valued_digest])
def test_groups_are_exact_despite_hash_collisions(odd_docs, digest):
    assert_same_rows(
        find_exact_duplicates(odd_docs, digest).drop("digest"),
        expected_groups(odd_docs),
    )


def test_handles_skewed_duplicate_groups(
    spark, nothing_broadcast, many_ranges, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "250")
    text_expr = "if(id % 3 = 0, 'hot' || repeat(' ', int(id % 5) + 1), 'cold ' || id % 4000) AS text"
    docs_df = spark.range(9000, numPartitions=5).selectExpr("id AS doc_id", text_expr)
    assert_same_rows(
        find_exact_duplicates(docs_df).drop("digest"), expected_groups(docs_df)
    )


def test_keeps_one_unmodified_row_per_group(odd_docs):
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    expected = [EDGE_CASE_ROWS[n] for n in (0, 2, 3, 5, 7, 9, 10, 11)]
    assert to_sorted_rows(deduped_df) == to_sorted_rows(
        (*row, *CLASHING_COLUMNS) for row in expected
    )


def test_empty_input_returns_no_groups(documents):
    assert find_exact_duplicates(documents([])).isEmpty()
