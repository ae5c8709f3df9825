"""End-to-end tests for the corpus pipeline, validating each stage against its own input."""

import re

import pandas as pd
import pytest

import corpus_pipeline
from canvass.llm import recipe
from canvass.sources import storage
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm import naive
from tests.llm.conftest import EDGE_CASE_ROWS


def read_stage_outputs(spark, output_dir):
    return [
        storage.read_table(spark, f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


def assert_packed(layout_df, docs_df):
    expected = naive.pieces(to_sorted_rows(docs_df.select("doc_id", "text")), 2048)
    assert to_sorted_rows(layout_df.drop("sequence_id", "offset")) == to_sorted_rows(
        expected
    )


def test_applies_all_stages_and_skips_completed_stages_on_rerun(
    spark, medium_dir, tmp_path, monkeypatch
):
    layout_df = corpus_pipeline.run(spark, medium_dir, str(tmp_path))
    *stage_dfs, _ = read_stage_outputs(spark, tmp_path)
    raw_pdf = pd.read_parquet(f"{medium_dir}/documents.parquet")
    assert all(df.columns == list(raw_pdf.columns) for df in stage_dfs)
    clean_pdf, exact_deduped_pdf, near_deduped_pdf, mixed_pdf = (
        df.toPandas().sort_values("doc_id", ignore_index=True) for df in stage_dfs
    )

    labels_pdf = pd.read_parquet(f"{medium_dir}/labels.parquet")
    retention_rate = (
        labels_pdf.doc_id.isin(clean_pdf.doc_id).groupby(labels_pdf.toxic).mean()
    )
    assert retention_rate[0] > 0.98 and retention_rate[1] < 0.25

    normalized_texts = clean_pdf.text.map(lambda text: re.sub(r"[ \t-\r]+", " ", text))
    assert list(exact_deduped_pdf.doc_id) == list(
        clean_pdf.doc_id[~normalized_texts.duplicated()]
    )
    roots = naive.components(
        [naive.fingerprint(text) for text in exact_deduped_pdf.text]
    )
    assert list(near_deduped_pdf.doc_id) == list(
        exact_deduped_pdf.doc_id[sorted(set(roots))]
    )

    def count_words_by_source(pdf):
        return pdf.text.map(naive.words).map(len).groupby(pdf.source).sum().to_dict()

    targets = naive.mix_targets(count_words_by_source(near_deduped_pdf))
    assert count_words_by_source(mixed_pdf) == pytest.approx(targets, rel=0.1)
    assert (
        mixed_pdf.doc_id.isin(near_deduped_pdf.doc_id).all()
        and mixed_pdf.doc_id.value_counts().max() <= 3
    )
    assert_packed(layout_df, stage_dfs[-1])
    with_tokens_df = recipe.build_packing_layout(stage_dfs[-1], with_tokens=True)
    assert_same_rows(
        with_tokens_df.where("crc32(token_ids) = ids_crc32").drop("token_ids"),
        layout_df,
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert_same_rows(corpus_pipeline.run(spark, medium_dir, str(tmp_path)), layout_df)


@pytest.mark.parametrize(
    "rows, distinct", [(EDGE_CASE_ROWS, 8), ([], 0)], ids=["odd", "empty"]
)
def test_handles_edge_case_and_empty_inputs(
    spark, documents, table, tmp_path, rows, distinct
):
    docs_df = documents(rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    table("doc_id long, toxic int", [(5, 0), (None, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    layout_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    *stage_dfs, _ = read_stage_outputs(spark, f"{tmp_path}/out")
    assert all(df.columns == docs_df.columns for df in stage_dfs)
    assert [df.count() for df in stage_dfs[:3]] == [
        len(rows),
        distinct,
        max(distinct - 1, 0),
    ]
    assert_packed(layout_df, stage_dfs[-1])
