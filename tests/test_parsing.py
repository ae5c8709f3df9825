"""Example-based tests for the column functions. All personal names are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from canvass import preset
from canvass.functions import dates, recoding
from canvass.functions.names import split_name
from canvass.functions.postcodes import split_postcode
from canvass.functions.text import normalize_name
from canvass.plans import features, parsing

X = "x"


@pytest.fixture
def check(table):
    """Return a helper that asserts a transformation maps each key of ``cases`` to its value."""

    def assert_transform(transform, cases, name=X, kind="string"):
        df = table(f"id int, {name} {kind}", enumerate(cases))
        actual = [
            row[1] if len(row) == 2 else row[1:]
            for row in sorted(transform(df).collect())
        ]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_transform


def test_split_name(check):
    check(
        lambda df: df.select("id", split_name(F.col(X)).alias("n")).select("id", "n.*"),
        {
            "Dr. Ann May Lee": ("Dr.", "Ann", "May", "Lee"),
            "Prof. DR Ann": ("Prof. DR", "Ann", "", ""),
            "Ben Fox, Jr., Ph.D.": ("", "Ben", "", "Fox"),
            "Fox, Ben": ("", "Ben", "", "Fox"),
            "Sir van Fox , Dr. Ben, Al": ("Sir Dr.", "Ben", "Al", "van Fox"),
            "Fox, Mr.": ("Mr.", "", "", "Fox"),
            "Mr., Ben Fox,": ("Mr.", "Ben", "", "Fox"),
            "Eli A. De La Roe": ("", "Eli", "A.", "De La Roe"),
            "Van Roe": ("", "Van", "", "Roe"),
            "Eli Jr. Roe": ("", "Eli", "Jr.", "Roe"),
            " Ms.\tAnn\n　Lee ": ("Ms.", "Ann", "", "Lee"),
            "Missy $1 Driv": ("", "Missy", "$1", "Driv"),
            "Dr. Jr.": ("Dr.", "", "", ""),
            " , ": ("", "", "", ""),
            None: (None, None, None, None),
        },
    )


def test_split_name_does_not_truncate_long_input(check):
    middle = " ".join(["Al"] * 20_000)
    check(
        lambda df: df.select("id", split_name(F.col(X))["middle"]),
        {f"Ann {middle} Lee": middle},
    )


def test_parse_irregular_names(check):
    def parse_and_concat(df):
        parsed_df = parsing.parse_irregular_names(df, X, "id")
        return parsed_df.select("id", F.concat_ws("|", *parsed_df.columns[1:]))

    check(
        parse_and_concat,
        {
            'Sir Ben "Bo" Fox': "person|Sir|Ben||Fox||Bo|||",
            "Ann (Nan) O'Lee, Jr., OBE": "person||Ann||O'Lee|Jr. OBE|Nan|||",
            "The Hon. Eli J dos Roe": "person|The Hon.|Eli|J|dos Roe|||||",
            "Mrs. Lee": "person|Mrs.|||Lee|||||",
            "Mr. and Mrs. Ben A Fox": "joint|Mr.|Ben|A|Fox|||Mrs.||Fox",
            "Ann & Dr. Ben Lee": "joint||Ann||Lee|||Dr.|Ben|Lee",
            "Lee, Ann and Ben": "joint||Ann||Lee||||Ben|Lee",
            "Lord, Ann": "person||Ann||Lord|||||",
            "Judge, Mary Jane": "person||Mary|Jane|Judge|||||",
            "Lord, Lady Ann": "person|Lady|Ann||Lord|||||",
            "Mr. van Roe": "person|Mr.|||van Roe|||||",
            "Dr. de la Cruz": "person|Dr.|||de la Cruz|||||",
            "Mr. Al Roe": "person|Mr.|Al||Roe|||||",
            "Van Roe": "person||Van||Roe|||||",
            "Mr. and Mrs. van Roe": "joint|Mr.|||van Roe|||Mrs.||van Roe",
            "Mr. van Roe & Ann Lee": "joint|Mr.|||van Roe||||Ann|Lee",
            " Unknown": "placeholder",
            "-": "placeholder",
            None: "placeholder",
        },
    )


def test_normalize_name(check):
    check(
        lambda df: df.select("id", normalize_name(F.col(X))),
        {" FÖX ": "föx", "Föx": "föx", "\tA": "\ta", None: None},
    )


def test_split_postcode(check):
    check(
        lambda df: df.select("id", split_postcode(F.col(X)).alias("p")).select(
            "id", "p.*"
        ),
        {
            "EH12 9AB": ("EH", "EH12"),
            "S1 2HE": ("S", "S1"),
            "W1A 0AX": ("W", "W1A"),
            " l s14ap\n": ("LS", "LS1"),
            "ſ1 2HE": (None, None),
            "EH12": (None, None),
            "148": (None, None),
            None: (None, None),
        },
    )


def test_parse_date(check):
    check(
        lambda df: df.select(
            "id", dates.parse_date(F.col(X)), dates.is_ambiguous_date(F.col(X))
        ),
        {
            " 1980-04-23 ": (date(1980, 4, 23), False),
            "03/04/1980": (date(1980, 3, 4), True),
            "23/4/1980": (date(1980, 4, 23), False),
            "4/4/1980": (date(1980, 4, 4), False),
            "2/29/2000": (date(2000, 2, 29), False),
            "1900-02-29": (None, False),
            "1980-4-23": (None, False),
            "1980-04-23\n": (None, False),
            "0000-01-01": (None, False),
            None: (None, False),
        },
    )


@pytest.mark.parametrize(
    "as_of, ages",
    [
        (
            date(2021, 6, 30),
            {date(1980, 6, 30): 41, date(1980, 7, 1): 40, date(2021, 7, 1): -1},
        ),
        (date(2021, 2, 28), {date(2000, 2, 29): 20, None: None}),
        (date(2021, 3, 1), {date(2000, 2, 29): 21}),
    ],
)
def test_age_at(check, as_of, ages):
    check(lambda df: df.select("id", dates.age_at(F.col(X), as_of)), ages, kind="date")


def test_parse_free_form_dates(check):
    check(
        lambda df: parsing.parse_free_form_dates(df, X, preset.AS_OF, "id").drop("age"),
        {
            "03/05/1970": (date(1970, 3, 5), "standard", True, True),
            "29 Aug 1970": (date(1970, 8, 29), "day_first", False, True),
            "Sunday, the 3rd of May 1970": (date(1970, 5, 3), "day_first", False, True),
            "SEPT. 1st, 1970": (date(1970, 9, 1), "month_first", False, True),
            "19700801": (date(1970, 8, 1), "year_first", False, True),
            "20081970": (date(1970, 8, 20), "day_first", False, True),
            "1970-8-1T10:30:00": (date(1970, 8, 1), "year_first", False, True),
            "09.10.75": (date(1975, 10, 9), "day_first", True, True),
            "09/10/75": (date(1975, 9, 10), "month_first", True, True),
            "1.1.20": (date(2020, 1, 1), "day_first", False, False),
            "25.12.21": (date(1921, 12, 25), "day_first", False, True),
            "31 Feb 1970": (None, None, False, False),
            "00/00/0000": (None, None, False, False),
            "unknown": (None, None, False, False),
            None: (None, None, False, False),
        },
    )


def test_salary_features(check):
    check(
        lambda df: features.with_salary_features(df).drop("salary_band"),
        {
            "£30000 yearly": (30000, "Annual", 30000, "£", 1),
            "£1,200 per month": (1200, "Monthly", 14400, "£", 1),
            "£500 pw": (500, "Weekly", 26070, "£", 1),
            "£20000 - 30000 range": (25000, "Annual", 25000, "£", 1),
            "£30000 per year": (30000, "Annual", 30000, "£ per", 0),
            "£500 weekly": (500, "Weekly", 26070, "£ ly", 0),
            "£2000 Monthly": (2000, "Annual", 2000, "£ Monthly", 0),
            "9 a year, paid monthly": (9, "Annual", 9, "a  paid", 0),
            '£9" "\tyearly ': (9, "Annual", 9, "£", 1),
            "9000 SOS": (9000, "Annual", 9000, "", 0),
            "-1--2.-.0": (1, "Annual", 1, "", 0),
            "£30000 p.a.": (None, "Annual", 0, "£ pa", 0),
            None: (None, "Annual", 0, "", 0),
        },
        name="salary_band",
    )


def test_tenure_rounds_half_to_even_and_buckets_include_upper_bound(table):
    cases = [
        (0, 0, 0.0, "Lt2"),
        (2, 0, 2.0, "Lt2"),
        (2, 3, 2.2, "2_5"),
        (4, 9, 4.8, "2_5"),
        (10, 0, 10.0, "5_7"),
        (10, 1, 10.1, "7_10"),
        (66, None, 66.0, "MT10"),
        (76, 0, 76.0, None),
        (-1, 0, -1.0, None),
        (None, 6, 0.5, "Lt2"),
        (None, None, None, None),
    ]
    tenure = recoding.tenure_years(F.col("years"), F.col("months"))
    tenure_bucket = recoding.bucketize(
        tenure, preset.TENURE_EDGES, preset.TENURE_LABELS
    )
    df = table("years int, months int", [case[:2] for case in cases])
    assert df.select("*", tenure, tenure_bucket).collect() == cases


def test_contact_groups_and_flags(table):
    df = table(
        "area_c string, marital_status_c string, education_c string, job_title_c string",
        [
            ("EH", "Married-civ-spouse", "Masters", "Osteopath"),
            ("W", "Never-married", "Prof-school", "osteopath"),
            ("LN", "married", "Assoc-voc", ""),
            ("S", "", "Bachelors", "Sub"),
            (None, None, None, None),
        ],
    )
    assert features.with_contact_features(df).drop(*df.columns).collect() == [
        ("EH", 1, "Masters", 1, 1, 1),
        ("Others", 0, "some_school", 0, 0, 0),
        ("Others", 0, "assoc", 0, 0, 0),
        ("S", 0, "Bachelors", 0, 0, 1),
        ("Others", 1, None, 0, 0, 0),
    ]


def test_nan_is_not_positive(check):
    check(
        lambda df: df.select("id", recoding.positive_flag(F.col(X))),
        {0.1: 1, 0.0: 0, -1.0: 0, float("nan"): 0, None: 0},
        kind="double",
    )


def test_disabling_ambiguity_flag_does_not_change_parsed_dates(table):
    texts = [
        "1980-03-04",
        "03/04/1980",
        "23/04/1980",
        "3rd of May 1970",
        "03/05/70",
        "soon",
        None,
    ]
    df = table("id int, dob string", list(enumerate(texts)))
    flagged_df, unflagged_df = (
        parsing.parse_free_form_dates(
            df, "dob", preset.AS_OF, "id", flag_ambiguous=flag
        )
        for flag in (True, False)
    )
    assert sorted(unflagged_df.collect()) == sorted(
        flagged_df.drop("ambiguous").collect()
    )
    assert unflagged_df.filter("birth_date IS NOT NULL").count() == 5
