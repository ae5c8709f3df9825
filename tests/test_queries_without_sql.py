"""Test queries with no SQL equivalent against properties computed with SQL or pandas."""

import numpy as np
import pandas as pd
import pytest

from canvass.preset import FEATURES
from canvass.queries import checks, evaluation, features, loading, sql
from tests.comparison import assert_same_rows, to_sorted_rows, run_duckdb_query


@pytest.fixture
def stated(awkward_dir):
    return lambda name: run_duckdb_query(
        awkward_dir, sql.build_statement(name)
    ).to_pandas()


def test_postcode_lookup_matches_extracted_town_area_pairs(spark, small_dir):
    cells = (
        loading.extract_html_tables(spark, small_dir)
        .toPandas()
        .sort_values("column_no")
    )
    join_keys = ["page_id", "row_no"]
    towns, areas = (
        cells[cells.column_name == header].drop_duplicates(join_keys)[
            [*join_keys, "cell_text"]
        ]
        for header in ("Post town", "Postcode area")
    )
    rows = towns.merge(areas, on=join_keys).drop(columns="row_no")
    pages = pd.read_parquet(f"{small_dir}/postcode_pages.parquet")
    valid_pages = pages[pages.page_id.isin(rows.page_id)].sort_values(
        ["fetched_at", "page_id"]
    )
    latest = rows[
        rows.page_id.isin(valid_pages.groupby("url").page_id.last())
    ].drop_duplicates()
    pair_counts = latest.groupby(["cell_text_x", "cell_text_y"]).size()
    assert len(pair_counts) > 0
    expected = [(*pair, count) for pair, count in pair_counts.items()]
    assert_same_rows(loading.build_postcode_lookup(spark, small_dir), expected)
    scraped_df = loading.refresh_postcode_lookup(spark, small_dir).where(
        "status != 'unconfirmed'"
    )
    assert_same_rows(scraped_df.select("post_town", "postcode_area"), pair_counts.index)


def test_dense_matrix_and_vectors_match_sparse_matrices(spark, awkward_dir, stated):
    dense = (
        features.dense_scoring_matrix(spark, awkward_dir)
        .toPandas()
        .set_index("mortgage_id")
    )
    vectors = (
        features.training_vectors(spark, awkward_dir)
        .toPandas()
        .set_index("campaign_id")
    )
    matrices = {
        "scoring": dense.sort_index().to_numpy(),
        "training": np.stack(vectors.features.sort_index()),
    }
    for side, cells in (
        stated("saved_matrices").query("model_name == 'current'").groupby("side")
    ):
        expected = np.zeros_like(matrices[side])
        expected[np.unique(cells.row_id, return_inverse=True)[1], cells.slot] = (
            cells.slot_value
        )
        np.testing.assert_allclose(matrices[side], expected)


def test_stratified_folds_assign_each_labelled_contact_once(spark, awkward_dir, stated):
    folds = features.stratified_folds(spark, awkward_dir).toPandas()
    assert sorted(folds.campaign_id) == sorted(stated("training_features").campaign_id)
    assert ((folds.sample_name == "test") == folds.fold_no.isna()).all()
    for _, stratum in folds.groupby("target"):
        assert stratum.fold_no.isna().sum() == (len(stratum) + 2) // 4
        assert (
            np.ptp(np.bincount(stratum.fold_no.dropna().astype(int), minlength=5)) <= 1
        )


def test_approx_outlier_fences_stay_within_rank_error(spark, awkward_dir, stated):
    training_pdf = stated("training_features")
    estimates = features.approx_outlier_fences(spark, awkward_dir).collect()
    assert sorted(row.feature for row in estimates) == sorted(FEATURES.numeric)
    for row in estimates:
        values = training_pdf[row.feature].dropna()
        assert row.value_count == len(values)
        for p, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (
                (values < estimate).mean() - 0.002
                <= p
                <= (values <= estimate).mean() + 0.002
            )


def test_approx_roc_auc_is_close_to_exact(spark, awkward_dir):
    exact = to_sorted_rows(
        run_duckdb_query(awkward_dir, sql.build_statement("roc_auc"))
    )
    estimates = to_sorted_rows(evaluation.approx_roc_auc(spark, awkward_dir))
    assert estimates == [(*row[:4], pytest.approx(row[4], abs=0.004)) for row in exact]


def test_calibration_satisfies_isotonic_regression_conditions(
    spark, awkward_dir, stated
):
    fitted = (
        evaluation.calibrate_scores(spark, awkward_dir).toPandas().sort_values("score")
    )
    assert fitted.row_count.sum() == len(stated("labelled_scores"))
    for _, run in fitted.groupby("run_name"):
        residual = run.responders - run.calibrated * run.row_count
        assert run.calibrated.is_monotonic_increasing
        assert residual.cumsum().min() > -1e-9
        assert residual.groupby(run.calibrated).sum().abs().max() < 1e-9


def test_input_checks_match_validation_report(spark, awkward_dir, stated):
    violation_counts = stated("validate_scoring_run").set_index("check_name").violations
    failed_df = checks.check_model_inputs(spark, awkward_dir).where(
        "NOT passed AND (check_name != 'no_nulls' OR subject = 'total')"
    )
    assert to_sorted_rows(
        failed_df.select("table_name", "check_name", "violations")
    ) == [
        ("campaign", "unique_key", violation_counts["campaign_key"]),
        ("mortgage", "unique_key", violation_counts["mortgage_key"]),
        ("scoring_features", "no_nulls", violation_counts["no_missing_values"]),
    ]
