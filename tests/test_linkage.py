"""Tests for record linkage operators against brute force over all pairs, using synthetic people."""

import math
import random
from collections import namedtuple
from itertools import product

import pytest
from pyspark.sql import functions as F

from canvass import preset
from canvass.operators import crowded_assignment, linkage
from canvass.operators.assignment import greedy_match
from canvass.operators.clustering import connected_components
from canvass.operators.fuzzy import one_edit_join
from canvass.operators.joins import candidate_join
from canvass.plans import identity, links
from canvass.plans.prepare import CustomerFiles
from canvass.queries import inputs, linking, sql
from tests.comparison import assert_same_rows, to_sorted_rows, run_duckdb_query

Person = namedtuple("Person", "id name area title age key")
BLOCK = ["name", "area"]
IDS = ("left_id", "right_id")


def make_people(seed, count):
    rng = random.Random(seed)
    return [
        Person(
            row_id,
            rng.choice(["hot"] * 30 + [None] + [f"rare{n}" for n in range(15)]),
            rng.choice(["A", "A", "A", "B", None]),
            rng.choice(["Dr.", "Ms.", "", None]),
            rng.choice([None, -(2**31), 30, 30, 30, 31, 32, 34, 36, 50]),
            rng.choice([None, *range(count // 2)]),
        )
        for row_id in rng.sample(range(-500, 500), count)
    ]


def people_to_df(table, people, side):
    schema = f"{side}_id long, name string, area string, title string, age int, {side}_key int"
    return table(schema, people)


def ranked_pairs(left, right):
    """Return all candidate pairs with their age difference and title match flag, best first."""
    pairs = [
        (
            a,
            b,
            None if None in (a.age, b.age) else abs(a.age - b.age),
            int(a.title is not None and a.title == b.title),
        )
        for a, b in product(left, right)
        if None not in (a.name, a.area) and (a.name, a.area) == (b.name, b.area)
    ]
    return sorted(
        pairs,
        key=lambda p: (math.inf if p[2] is None else p[2], -p[3], p[0].id, p[1].id),
    )


@pytest.mark.parametrize("crowd", [0, 10, 1000])
def test_nearest_match_picks_top_ranked_pair_at_any_skew_threshold(table, crowd):
    left = make_people(1, 200)
    right = make_people(2, 90)
    best_matches = {
        a.id: (b.id, b.key, age_diff, title_match)
        for a, b, age_diff, title_match in ranked_pairs(left, right)[::-1]
    }
    input_dfs = people_to_df(table, left, "left"), people_to_df(table, right, "right")
    matched_df = linkage.nearest_match(*input_dfs, BLOCK, *IDS, ["right_key"], crowd)
    assert_same_rows(
        matched_df.select(*IDS, "right_key", "age_diff", "title_match_flag"),
        [(a.id, *best_matches.get(a.id, (None, None, None, 0))) for a in left],
    )


def make_people_with_duplicates(seed):
    """Generate people across many names, with duplicate records that vary in age and area."""
    rng = random.Random(seed)
    return [
        Person(
            row_id,
            f"name{rng.randrange(40)}",
            rng.choice("AAB"),
            rng.choice(["Dr.", "Dr.", None]),
            rng.choice([None, 30, 30, 30, 31, 31, 33]),
            rng.randrange(25),
        )
        for row_id in rng.sample(range(5000), 1000)
    ]


def assert_greedy_matches(table, left, right, task_rows):
    matched_keys, expected = set(), []
    for a, b, age_diff, title_match in ranked_pairs(left, right):
        person_keys = {("left", a.name, a.key), ("right", b.name, b.key)}
        if not person_keys & matched_keys:
            matched_keys |= person_keys
            expected.append((a.id, b.id, age_diff, title_match))
    input_dfs = people_to_df(table, left, "left"), people_to_df(table, right, "right")
    key_cols = (["name", "left_key"], ["name", "right_key"])
    assert_same_rows(
        greedy_match(*input_dfs, ["name"], IDS, key_cols, task_rows), expected
    )


def make_people_with_age_gaps(seed, ages_by_name, areas):
    """Generate people across three names, sampling each age from ``ages_by_name``.

    Used to cover top match tiers with an age gap in both directions, a gap in one direction,
    and null ages.
    """
    rng = random.Random(seed)
    return [
        Person(row_id, name, area, None, age, key)
        for row_id, name in zip(rng.sample(range(-99, 99), 120), [*ages_by_name] * 40)
        for age, key in [(rng.choice(ages_by_name[name]), rng.randrange(200))]
        for area in rng.choice(areas)
    ]


@pytest.mark.parametrize(
    "left, right, task_rows",
    [
        pytest.param(make_people(3, 220), make_people(4, 200), 1000, id="whole names"),
        pytest.param(
            make_people_with_duplicates(1),
            make_people_with_duplicates(2),
            24,
            id="persons in several windows",
        ),
        pytest.param(
            make_people_with_age_gaps(
                1, {"a": [30, 34], "b": [-(2**31)], "c": [None]}, "AAB"
            ),
            make_people_with_age_gaps(
                2, {"a": [28, 32, 36], "b": [50], "c": [None, 9]}, ["AB", "A", "B"]
            ),
            24,
            id="later tiers",
        ),
    ],
)
def test_greedy_match_equals_sequential_assignment(table, left, right, task_rows):
    assert_greedy_matches(table, left, right, task_rows)


@pytest.mark.parametrize(
    "rows, is_tangled, most", [(60, 0, 1), (600, 0, 1), (600, 1, 7)]
)
def test_greedy_match_attempts_stay_bounded_as_hot_key_grows(
    table, monkeypatch, rows, is_tangled, most
):
    """Simulate a single name in a town that spans two areas.

    ``is_tangled`` adds duplicate person keys and people with the same name from a second town.
    """
    rng = random.Random(5)
    attempts = []
    original_attempt = crowded_assignment._attempt
    monkeypatch.setattr(
        crowded_assignment,
        "_attempt",
        lambda *args: attempts.append(1) or original_attempt(*args),
    )

    def maybe_override(override, default):
        return override if is_tangled and rng.random() < 0.05 else default

    def make_person_rows(row_id, areas):
        key = maybe_override(rng.randrange(rows), row_id)
        return [Person(row_id, "hot", area, "Dr.", 30, key) for area in areas]

    left = [row for n in range(rows) for row in make_person_rows(n, rng.choice("AB"))]
    right = [
        row
        for n in range(rows)
        for row in make_person_rows(n, maybe_override("A", "AB"))
    ]
    assert_greedy_matches(table, left, right, task_rows=120)
    assert 1 <= len(attempts) <= most


def test_candidate_join_distributes_skewed_block_without_duplicate_pairs(table):
    left = make_people(7, 200)
    right = make_people(8, 200)
    input_dfs = people_to_df(table, left, "left"), linkage.rename_candidate_columns(
        people_to_df(table, right, "right")
    )
    pairs_df = candidate_join(*input_dfs, BLOCK, *IDS, "left", tile_rows=10)
    actual = to_sorted_rows(pairs_df.select(*IDS, F.spark_partition_id()))
    expected = [(a.id, b.id) for a, b, *_ in ranked_pairs(left, right)]
    unmatched_ids = {a.id for a in left} - {left_id for left_id, _ in expected}
    assert [row[:2] for row in actual] == to_sorted_rows(
        expected + [(left_id, None) for left_id in unmatched_ids]
    )
    partition_ids = [partition_id for *_, partition_id in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_one_edit_join_finds_all_pairs(table):
    words = [
        "".join(letters)
        for n in (1, 2, 3, 4)
        for letters in product("a\U0001f600é", repeat=n)
    ]

    def edit_distance(a, b):
        if not a or not b:
            return len(a + b)
        if a[0] == b[0]:
            return edit_distance(a[1:], b[1:])
        return 1 + min(
            edit_distance(a[1:], b),
            edit_distance(a, b[1:]),
            edit_distance(a[1:], b[1:]),
        )

    rows = [(n, "A", word) for n, word in enumerate(words + words[:5])]
    null_rows = [(-1, None, "a"), (-2, "A", None)]
    left_df, right_df = (
        table(f"{id_col} long, area string, word string", rows + null_rows)
        for id_col in IDS
    )
    pair_distances = (
        (a[0], b[0], edit_distance(a[2], b[2])) for a, b in product(rows, rows)
    )
    assert_same_rows(
        one_edit_join(left_df, right_df, ["area"], "word", *IDS).select(*IDS, "edits"),
        [pair for pair in pair_distances if pair[2] <= 1],
    )


@pytest.mark.parametrize("crowd", [0, 12, 1000])
def test_one_edit_join_finds_same_pairs_with_half_string_and_deletion_keys(
    table, crowd
):
    words = ["".join(letters) for n in range(6) for letters in product("aé", repeat=n)]
    left_df, right_df = (
        table(f"{id_col} long, word string", list(enumerate(words))) for id_col in IDS
    )
    all_pairs_df = left_df.crossJoin(right_df.withColumnRenamed("word", "other"))
    expected_df = all_pairs_df.selectExpr(
        *IDS, "levenshtein(word, other) AS edits"
    ).filter("edits <= 1")
    actual_df = one_edit_join(left_df, right_df, [], "word", *IDS, crowd).select(
        *IDS, "edits"
    )
    assert_same_rows(actual_df, to_sorted_rows(expected_df))


def test_one_edit_join_skips_deletion_keys_without_skew(table, monkeypatch, capsys):
    monkeypatch.setattr(
        "canvass.operators.fuzzy.materialize", lambda df: df.explain() or df
    )
    left_df, right_df = (
        table(f"{id_col} long, word string", [(1, "abcdefghij" + id_col[0])])
        for id_col in IDS
    )
    assert to_sorted_rows(
        one_edit_join(left_df, right_df, [], "word", *IDS).select("edits")
    ) == [(1,)]
    plan = capsys.readouterr().out
    assert "levenshtein" in plan and "overlay" not in plan


def test_connected_components_follow_long_paths(table):
    nodes = random.Random(9).sample(range(1000), 130)
    paths = [nodes[:100], nodes[100:128], nodes[128:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [(2000, 2000)]
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert_same_rows(
        connected_components(table("a long, b long", edges + edges[:9])), expected
    )


def test_conflict_resolution_and_ambiguity_filter_treat_null_keys_as_equal(table):
    df = table(
        "id int, key string, partner int, rank int",
        [
            (1, "a", 7, None),
            (2, "a", 7, 5),
            (3, None, 8, 1),
            (4, None, 9, 2),
            (5, "b", None, 1),
        ]
        + [(6, "b", None, 2), (7, "c", 3, 1)],
    )
    conflict_args = (["key"], ["rank"], "id", "partner")
    assert [
        row[0]
        for row in to_sorted_rows(linkage.resolve_match_conflicts(df, *conflict_args))
    ] == [2, 3, 5, 6, 7]
    unmatched_df = linkage.resolve_match_conflicts(
        df, *conflict_args, "unmatch"
    ).dropna(subset="lost_to")
    assert to_sorted_rows(unmatched_df.select("id", "partner", "lost_to")) == [
        (1, None, 2),
        (4, None, 3),
    ]
    assert to_sorted_rows(linkage.drop_ambiguous(df, ["key"])) == [(7, "c", 3, 1)]


def test_training_and_scoring_links_match_worked_example(table):
    mortgage_df = table(
        "mortgage_id long, full_name string, dob string, town string",
        [
            (1, "Dr. Ann Lee", "1981-01-01", "LEEDS"),
            (2, "Ms. Ann Lee", "1979-01-01", "LEEDS"),
            (3, "Ben Fox", "1991-01-01", "OXFORD"),
            (4, "Cara Day", "1971-01-01", "LONDON"),
            (5, "Eli Roe", "1961-01-01", "NOWHERE"),
        ],
    )
    campaign_df = table(
        "campaign_id long, name_title string, first_name string, last_name string, age int, "
        "postcode string, created_account string, company_email string",
        [
            (11, "Ms.", "Ann", "Lee", 41, "LS1 1AA", "Yes", "1"),
            (12, None, "Ben", "Fox", 30, "OX1 1AA", None, "2"),
            (13, None, "Ben", "Fox", 35, "OX1 1AA", "No", "3"),
            (14, None, "Cara", "Day", 50, "W1 1AA", "No", "4"),
            (15, None, "Gus", "Orr", 25, "EH1 1AA", "No", "5"),
            (16, None, "Fay", "Ash", 28, "EH1 1AA", "Maybe", "6"),
        ],
    )
    towns = [("LEEDS", "LS"), ("OXFORD", "OX"), ("LONDON", "E"), ("LONDON", "W")]
    lookup_df = table("post_town string, postcode_area string", towns)
    files = CustomerFiles(campaign_df, mortgage_df, lookup_df, preset.AS_OF)

    # The title breaks Ann's age tie. Contact 12 outranks contact 13 for Ben's mortgage,
    # then is dropped because its response is null.
    training_df = links.link_for_training(files).select(
        "campaign_id", "mortgage_id", "target"
    )
    assert to_sorted_rows(training_df) == [
        (11, 2, 1),
        (14, 4, 0),
        (15, None, 0),
        (16, None, -1),
    ]
    # Customer 1 is dropped because customer 2 is a better match for contact 11.
    # Cara is only compared with contacts in area E.
    scoring_df = links.link_for_scoring(files).select(
        "mortgage_id", "campaign_id", "postcode_area"
    )
    assert to_sorted_rows(scoring_df) == [
        (2, 11, "LS"),
        (3, 12, "OX"),
        (4, None, "E"),
        (5, None, None),
    ]


def test_candidates_for_one_contact_are_ranked_across_partitions(
    spark, awkward_dir, many_ranges
):
    pairs_df = identity.candidate_pairs(inputs.load_customer_files(spark, awkward_dir))
    assert_same_rows(
        pairs_df, run_duckdb_query(awkward_dir, sql.build_statement("candidate_pairs"))
    )


def test_link_with_second_choices_equals_sequential_assignment(spark, awkward_dir):
    pairs = run_duckdb_query(
        awkward_dir,
        f"""SELECT campaign_id, mortgage_id, age_diff, title_match_flag,
            first_name, last_name, company_email, full_name, birth_date
        FROM ({sql.build_statement("candidate_pairs")})
        JOIN campaign USING (campaign_id)
        JOIN ({sql.build_statement("mortgage_keys")}) USING (mortgage_id)
        ORDER BY age_diff, title_match_flag DESC, campaign_id, mortgage_id""",
    )
    matched_keys, expected = set(), []
    for pair in zip(*pairs.to_pydict().values()):
        if matched_keys.isdisjoint(person_keys := {pair[4:7], pair[7:]}):
            matched_keys |= person_keys
            expected.append(pair[:4])
    assert_same_rows(linking.link_with_second_choices(spark, awkward_dir), expected)


def test_review_list_includes_all_contacts_and_is_sorted_within_partitions(
    spark, awkward_dir
):
    expected = run_duckdb_query(
        awkward_dir,
        f"""SELECT campaign_id, mortgage_id
        FROM ({sql.build_statement("prepare_campaign")})
        LEFT JOIN ({sql.build_statement("candidate_pairs")}) USING (campaign_id)
        ORDER BY first_name_c, last_name_c, area_c, age_diff, coalesce(title_match_flag, 0) DESC,
            campaign_id, mortgage_id""",
    )
    ranks = {
        pair: rank for rank, pair in enumerate(zip(*expected.to_pydict().values()))
    }
    review_df = linking.candidates_for_review(spark, awkward_dir)
    rows = review_df.select(F.spark_partition_id(), *expected.column_names).collect()
    actual = [(row[0], ranks[row[1:]]) for row in rows]
    assert actual == sorted(actual) and sorted(rank for _, rank in actual) == list(
        ranks.values()
    )
