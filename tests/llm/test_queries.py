"""Tests for corpus queries on the sample tables against SQL, brute force or held-out labels."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from canvass.llm import queries, sql
from canvass.llm.__main__ import main
from canvass.sources import storage
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm import naive


@pytest.fixture(scope="module")
def docs(medium_dir):
    return pd.read_parquet(f"{medium_dir}/documents.parquet").sort_values("doc_id")


@pytest.fixture
def result(spark, medium_dir):
    """Return a function that runs a query and checks its leading column names and types.

    The function returns a pandas DataFrame sorted by the first two columns.
    """

    def run_query(query, schema):
        df = query(spark, medium_dir)
        assert ", ".join(map(" ".join, df.dtypes)).startswith(schema)
        return df.toPandas().sort_values(df.columns[:2], ignore_index=True)

    return run_query


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_groups, sql.EXACT_DUPLICATE_GROUPS),
        (queries.shared_line_removal, sql.SHARED_LINE_REMOVAL),
    ],
    ids=["exact duplicates", "shared lines"],
)
def test_query_matches_sql(spark, medium_dir, docs, query, statement):
    with duckdb.connect() as conn:
        conn.register("documents", docs)
        assert_same_rows(query(spark, medium_dir), conn.sql(statement).to_arrow_table())


def test_main_text_matches_article_element(result, medium_dir):
    schema = "page_id bigint, url string, text string, n_chars bigint"
    actual_pdf = result(queries.page_main_texts, schema)
    pages_pdf = pd.read_parquet(f"{medium_dir}/pages.parquet").sort_values("page_id")
    for page, text in zip(pages_pdf.html, actual_pdf.text, strict=True):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        normalized_blocks = (" ".join(html.unescape(block).split()) for block in blocks)
        assert text == "\n".join(filter(None, normalized_blocks))
    assert (actual_pdf.n_chars == actual_pdf.text.str.len()).all()


def test_nearest_embeddings_meet_recall_target(result, medium_dir):
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    actual_pdf = result(queries.nearest_embeddings, schema)
    embeddings_pdf = pd.read_parquet(f"{medium_dir}/embeddings.parquet")
    vectors = dict(zip(embeddings_pdf.vec_id, embeddings_pdf.embedding))
    expected = {
        (q, row[2])
        for q in vectors
        if q % 100 == 0
        for row in naive.brute_force_neighbours(vectors, q)
    }
    assert len(actual_pdf) == len(expected)
    assert len(
        expected & set(zip(actual_pdf.query_id, actual_pdf.vec_id))
    ) >= 0.9 * len(expected)


def test_shards_are_balanced_and_contain_all_documents(result, docs):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint"
    actual_pdf = result(queries.resharded_documents, f"{schema}, grown_shard int")
    assert actual_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in docs.text
    ]
    shard_sizes = actual_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and np.ptp(shard_sizes) <= 2 * actual_pdf["size"].max()
    )


def test_near_duplicate_groups(result, docs):
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    actual_pdf = result(queries.near_duplicate_groups, schema)
    assert list(actual_pdf.fingerprint[:99]) == [
        f"{naive.fingerprint(t):016x}" for t in docs.text[:99]
    ]
    roots = naive.components(
        [int(hex_digits, 16) for hex_digits in actual_pdf.fingerprint]
    )
    assert actual_pdf.component_id.tolist() == actual_pdf.doc_id[roots].tolist()


def test_source_mix_is_within_tolerance_of_targets(result, docs):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    actual_pdf = result(queries.source_mix, schema)
    assert actual_pdf["size"].tolist() == [len(naive.words(text)) for text in docs.text]
    totals_pdf = actual_pdf.groupby("source")[["size", "taken"]].sum()
    targets = naive.mix_targets(totals_pdf["size"].to_dict())
    assert totals_pdf.taken.to_dict() == pytest.approx(targets, rel=0.1)


def test_packed_sequences_are_nearly_full(result, docs):
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    actual_pdf = result(
        queries.packed_sequences, f"{schema}, sequence_id bigint, offset bigint"
    )
    expected = naive.pieces(list(zip(docs.doc_id, docs.text)), 2048)
    assert to_sorted_rows(
        actual_pdf.iloc[:, :5].itertuples(index=False)
    ) == to_sorted_rows(expected)
    lengths = actual_pdf.groupby("sequence_id").length.sum()
    assert lengths.max() <= 2048 and lengths.mean() > 0.99 * 2048


def test_secret_findings(result, docs):
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string"
    actual_pdf = result(queries.secret_findings, f"{schema}, spans string")
    assert actual_pdf.n_assign.sum() > 0
    for text, row in zip(docs.text, actual_pdf.itertuples(), strict=True):
        spans = [":".join(map(str, span)) for span in naive.find_secret_spans(text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_toxicity_is_accurate_on_holdout_without_label_leakage(
    spark, result, medium_dir, docs, tmp_path
):
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    actual_pdf = result(queries.toxicity_scores, schema)
    labels_pdf = pd.read_parquet(f"{medium_dir}/labels.parquet")
    holdout_pdf = actual_pdf[actual_pdf.held_out].merge(labels_pdf)
    assert (holdout_pdf.predicted == holdout_pdf.toxic).mean() > 0.9
    assert holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() > 0.6

    is_holdout = labels_pdf.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels_pdf.assign(toxic=labels_pdf.toxic ^ is_holdout).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs.to_parquet(tmp_path / "documents.parquet")
    rescored_df = queries.toxicity_scores(spark, str(tmp_path))
    assert_same_rows(rescored_df, actual_pdf.itertuples(index=False))


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["secret_findings", "--data", small_dir, "--output", str(tmp_path)])
    output_df = storage.read_table(spark, f"{tmp_path}/result")
    assert_same_rows(output_df, queries.secret_findings(spark, small_dir))
