"""Test projections, joins, ranking, statistics, sampling, encoding and checks on small tables."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from canvass.operators import (
    cleaning,
    encoding,
    frames,
    joins,
    ranking,
    sizing,
    statistics,
)
from canvass.queries import checks, sql
from tests.comparison import assert_same_rows, to_sorted_rows, run_duckdb_query

NAN_VALUE = float("nan")


def test_renames_and_drops_columns(table):
    df = table("id int, age int, age_c int", [(1, 2, 3)])
    assert frames.suffix_columns(df, "_x", keep=["id"]).columns == [
        "id",
        "age_x",
        "age_c_x",
    ]
    assert frames.replace_columns(df, {"age": "age_c"}).first().asDict() == {
        "id": 1,
        "age_c": 2,
    }
    assert frames.replace_columns(df, {"absent": "age"}).columns == df.columns
    assert frames.drop_if_present(df, ["age", "absent"]).columns == ["id", "age_c"]


def get_max_partition_fraction(df):
    row_counts = Counter(
        partition for (partition,) in df.select(F.spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


def test_large_lookup_join_avoids_hot_key_skew(spark, nothing_broadcast, many_ranges):
    df = spark.range(4000).selectExpr(
        "id", "if(id < 3000, 0, nullif(id % 7, 6)) AS key"
    )
    lookup_df = spark.range(8).selectExpr("nullif(id % 5, 4) AS key", "id AS fact")
    joined_df = joins.lookup_join(df, lookup_df, ["key"], "id")
    assert_same_rows(
        joined_df.select("key", "id", "fact"), df.join(lookup_df, "key", "left")
    )
    assert get_max_partition_fraction(joined_df) < 0.25


def test_null_join_keys_do_not_cause_skew(spark, nothing_broadcast, many_ranges):
    left_df = spark.range(2000).selectExpr("id", "if(id < 5, id + 1, NULL) AS partner")
    right_df = spark.range(2000).selectExpr("id AS partner", "-id AS fact")
    joined_df = joins.nullable_key_join(left_df, right_df, "partner", "id")
    assert to_sorted_rows(joined_df.dropna(subset="fact")) == [
        (n, n + 1, -n - 1) for n in range(5)
    ]
    assert get_max_partition_fraction(joined_df) < 0.25


def test_collecting_too_many_rows_fails_instead_of_truncating(spark):
    assert sizing.collect_bounded(spark.range(3), 3, "rows").num_rows == 3
    with pytest.raises(ValueError, match="More than 3 rows"):
        sizing.collect_bounded(spark.range(4), 3, "rows")


@pytest.mark.parametrize("keys", [["key"], []])
def test_sorted_ranges_match_window_functions(spark, many_ranges, keys):
    df = spark.range(600).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 23) AS key", "hash(id) % 9 AS n"
    )
    ranges = ranking.SortedRanges.cut(df, keys, [F.desc("id")])
    totals_df = ranges.with_neighbours(F.col("n")).running_totals({"n": F.col("n")})
    assert get_max_partition_fraction(totals_df) < 0.2
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(F.desc("id"))
    assert_same_rows(
        totals_df,
        df.select(
            "*",
            F.lag("n").over(ordered_window).alias("before"),
            F.lead("n").over(ordered_window).alias("after"),
            F.sum("n").over(ordered_window).alias("n_so_far"),
            F.sum("n").over(group_window).alias("n_total"),
        ),
    )


def test_exact_quantiles_match_numpy(table, many_ranges):
    rng = random.Random(1)
    groups = {
        "spread": [rng.gauss(0, 9) for _ in range(301)],
        "ties": [float(rng.randrange(4)) for _ in range(50)],
        "single": [7.0],
    }
    probabilities = [0, 0.1, 0.25, 1 / 3, 0.5, 0.999, 1]
    rows = [
        (key, value) for key, numbers in groups.items() for value in [*numbers, None]
    ]
    assert_same_rows(
        statistics.exact_quantiles(
            table("key string, value double", rows), ["key"], probabilities
        ),
        [
            (key, float(p), len(numbers), float(np.quantile(numbers, p)))
            for key, numbers in groups.items()
            for p in probabilities
        ],
    )


def test_caps_outliers_and_imputes_median(table):
    values = [1.0, 2.0, 3.0, 100.0, None]
    df = table(
        "id int, x double, empty double", [(n, x, None) for n, x in enumerate(values)]
    )
    bounds_df = statistics.iqr_bounds(df, ["x", "empty"])
    assert to_sorted_rows(bounds_df) == [
        ("empty", 0, *[None] * 4),
        ("x", 4, 1.75, 27.25, -36.5, 65.5),
    ]
    capped_df = cleaning.cap_outliers(df, bounds_df)
    assert [row.x for row in capped_df.collect()] == [1, 2, 3, 65.5, None]
    imputed_df = cleaning.impute_median(
        capped_df, statistics.medians(df, ["x", "empty"])
    )
    assert to_sorted_rows(imputed_df)[-2:] == [(3, 65.5, None, 0), (4, 2.5, None, 1)]


def test_mode_breaks_ties_by_numeric_or_lexicographic_minimum(table):
    df = table("n int, s string", [(10, "10"), (9, "9"), *[(None, None)] * 3])
    imputed_df = cleaning.impute_mode(df, statistics.modes(df, ["n", "s"]))
    assert imputed_df.collect()[-1] == (9, "10", 2)


def test_approx_quartiles_stay_within_rank_error(spark):
    df = spark.range(50_000).selectExpr("exp(randn(1)) AS x", "double(NULL) AS empty")
    values = np.sort(df.toPandas()["x"])
    empty_bounds, x_bounds = sorted(
        statistics.approx_iqr_bounds(df, ["x", "empty"]).collect()
    )
    assert empty_bounds == ("empty", 0, *[None] * 5)
    ranks = np.searchsorted(values, [x_bounds.q1, x_bounds.q2, x_bounds.q3]) / len(
        values
    )
    assert ranks == pytest.approx([0.25, 0.5, 0.75], abs=0.001)
    assert x_bounds.upper_fence == pytest.approx(
        x_bounds.q3 + 1.5 * (x_bounds.q3 - x_bounds.q1)
    )


def test_one_hot_encoding_distinguishes_null_and_unseen_levels(table):
    schema = "id int, x double, s string, n int"
    training_df = table(
        schema, [(1, 0.0, "b.c", 10), (2, 0.0, "a", 9), (3, 0.0, None, 9)]
    )
    layout = encoding.fit_one_hot(training_df, ["s", "n"], ["x"])
    encoder = encoding.Encoder.of(layout)
    scoring_df = table(
        schema, [(1, 2.5, "a", 10), (2, None, None, None), (3, 0.0, "z", 9)]
    )
    expected = [
        (1, 2.5, 1, 0, 0, 0, 1),
        (2, None, 0, 0, 1, 0, 0),
        (3, 0, 0, 0, 0, 1, 0),
    ]

    dense_df = encoding.apply_one_hot(scoring_df, encoder, ["id"])
    assert dense_df.columns == ["id", "x", "s_a", "s_bc", "s_nan", "n_9", "n_10"]
    assert dense_df.collect() == expected
    vectors = [
        row.features.toArray()
        for row in encoding.assemble_features(scoring_df, encoder).collect()
    ]
    np.testing.assert_array_equal(vectors, np.array(expected, dtype=float)[:, 1:])
    assert_same_rows(
        encoding.sparse_matrix(scoring_df, layout, "id").drop("column_name"),
        [
            (row[0], slot, v)
            for row in expected
            for slot, v in enumerate(row[1:])
            if v or slot == 0
        ],
    )


def test_levels_that_differ_only_in_case_get_distinct_columns(table):
    df = table("s string", [("a",), ("A",), ("b",)])
    dense_df = encoding.apply_one_hot(
        df, encoding.Encoder.of(encoding.fit_one_hot(df, ["s"]))
    )
    assert dense_df.select(*dense_df.columns).columns == ["s_A_0", "s_a_1", "s_b"]


def test_approx_distinct_key_counts_are_close_to_exact(spark, medium_dir):
    exact = run_duckdb_query(
        medium_dir,
        f"""WITH keyed (source_table, moment, key) AS (
            SELECT 'campaign', contacted_at, [first_name, last_name, company_email] FROM campaign
            UNION ALL
            SELECT 'mortgage', recorded_at, [mortgage.full_name, birth_date::VARCHAR]
            FROM mortgage JOIN ({sql.build_statement("mortgage_keys")}) USING (mortgage_id))
        SELECT source_table, month_text, count(*) AS row_count, count(DISTINCT key) AS keys
        FROM keyed,
            unnest([coalesce(strftime(moment, '%Y-%m'), 'unknown'), 'all']) AS m (month_text)
        GROUP BY ALL""",
    )
    estimates = to_sorted_rows(checks.approx_distinct_keys(spark, medium_dir))
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.03, abs=2))
        for row in to_sorted_rows(exact)
    ]


def test_level_slots_avoid_shuffle_for_small_layout(table, capsys, monkeypatch):
    schema = "id int, s string, n int, unused string"
    layout = encoding.fit_one_hot(
        table(schema, [(1, "", 7, "a"), (2, None, 8, "a")]), ["s", "n"]
    )
    df = table(schema, [(1, "", 8, "a"), (2, None, None, None), (3, "new", 7, "a")])

    def encode_levels():
        return encoding.with_level_slots(df, layout, ["s", "n", "unused"], "id")

    expected = {1: [0, 3, -1], 2: [1, -1, -1], 3: [-1, 2, -1]}
    no_shuffle_df = encode_levels()
    no_shuffle_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    for encoded_df in (no_shuffle_df, encode_levels()):
        assert dict(encoded_df.select("id", "level_slots").collect()) == expected
