"""Edge-case test data. All personal details and malformed text are synthetic."""

from __future__ import annotations

import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from canvass.sources.schemas import SCHEMAS

NAN_VALUE = float("nan")
TIMES = [
    None,
    datetime(2021, 1, 3),
    datetime(2021, 5, 31, 23, 59),
    datetime(2021, 6, 1),
]
EMAILS = [None, *(f"user{n}@example.com" for n in range(25))]
RESPONSES = ["Yes", "No", "No", "No", "yes", "", None]

# Values to sample, by table and column. Ann Lee is frequent enough to skew the blocking key.
COLUMN_VALUES = {
    "mortgage": {
        "full_name": [
            *(
                f"{title}Ann {middle}Lee"
                for title in ("", "Dr. ", "Ms. ")
                for middle in ("", "B. ")
            ),
            *(
                "Lee, Dr. Ann",
                "Ann Lee Jr.",
                "Ben Fox",
                "Mr. Ben Fox",
                "Ben Föx",
                "ann lee",
            ),
            *(None, "", " , ", "Dr. Jr.", "Ben"),
        ],
        "dob": [
            *(f"19{year}-04-03" for year in (70, 71, 73, 74, 78, 90)),
            *(
                "4/3/1970",
                "23/04/1972",
                " 1975-07-01 ",
                "1981-02-29",
                "0000-01-01",
                "0001-01-01",
            ),
            *("9999-12-31", "1970-4-3", None),
        ],
        "town": [
            "TWOAREA",
            "TWOAREA",
            "TWOAREA",
            "ONEAREA",
            "NOAREA",
            " onearea",
            "NOWHERE",
            None,
        ],
        "salary_band": [
            None,
            "",
            "£1,200 per month",
            "1.2.3",
            "-.5-",
            "£ \t",
            "5 per monthly",
            ".",
        ],
        "years_with_employer": [None, -1, 0, 2, 75, 2**31 - 1],
        "months_with_employer": [None, -3, 0, 3, 9, 15],
        "capital_gain": [None, NAN_VALUE, -0.0, 0.0, 1e12],
        "religion": [None, "", "nan", "R1", "é", "\U0001f600", "～"],
        "recorded_at": TIMES,
    },
    "campaign": {
        "name_title": [None, "", "Dr.", "Ms.", "Mr."],
        "first_name": [*["Ann"] * 6, "Ben", "Ben", " ANN", "", None],
        "last_name": [
            *["Lee"] * 7,
            "Fox",
            "Fox",
            "Föx",
            "Le",
            "Leee",
            "eLe",
            "",
            None,
        ],
        "company_email": EMAILS,
        "postcode": [
            *["AA1 1AA"] * 3,
            "bb12 3cd",
            "BB1A0AX",
            "CC1 1AA",
            "AA1 1AA!",
            "",
            None,
        ],
        "age": [None, 31, 43, 45, 47, 48, 49, 50, 51, 52, -(2**31), 2**31 - 1],
        "interested_insurance": [None, -1, 0, 1, 2, 10],
        "created_account": RESPONSES,
        "contacted_at": TIMES,
    },
    "campaign_replies": {
        "first_name": ["Ann", "Ben", None],
        "last_name": ["Lee", "Fox"],
        "company_email": EMAILS[:12],
        "created_account": RESPONSES,
        "replied_at": TIMES,
    },
    "past_scores": {
        "run_name": ["ties", "ties", "wave_1"],
        "score": [None, NAN_VALUE, -0.1, 0.0, 0.05, 0.15, 0.3, 0.5, 0.7, 1.0, 1.5],
        "outcome": [None, -1, 0, 0, 1, 1, 2],
        "mortgage_id": [None, 1, 1, 2, -5],
    },
}
EXTRA_ROWS = 250

POST_TOWNS = [
    ("TWOAREA", "BB"),
    ("TWOAREA", "AA"),
    ("TWOAREA", "AA"),
    ("TWOAREA", None),
    ("ONEAREA", "BB"),
    ("NOAREA", None),
    (None, "AA"),
]

# Additional CSV deliveries, as (feed, stage, header, lines).
DELIVERIES = [
    (
        "mortgage",
        "score",
        '"town",full_name,town,capital_gain,hours_per_week,"a""b"',
        [
            'ONEAREA,"Lee, Ann",ignored,1e3, +7 ,x',
            '"?","Ann ""Nan"" Lee","",.5,-0,""',
            "NA, N/A,,1e999,2147483648,",
            ",,,Infinity,1.0,",
            ',,,5.,"\t1",',
            'a"b,,,,,',
            '"a"b,,,,,',
            '"open,,,,,',
            ",,,,",
            ",,,,,,",
            '"""",",",",""",0,0,""""""',
            "",
            None,
        ],
    ),
    ("campaign", "score", "age,target,first_name", ["?,1,?", "41,0,Ann"]),
    ("campaign", "train", 'first_name,"broken', ["Ann,Lee", " "]),
    ("payroll", "score", "name", ["Ann"]),
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``output_dir``, adding the edge-case rows."""
    rng = random.Random(7)
    for name in SCHEMAS:
        shutil.copyfile(f"{source_dir}/{name}.parquet", output_dir / f"{name}.parquet")

    def prepend_rows(name: str, rows: list[dict]) -> None:
        original = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, original.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, original]), output_dir / f"{name}.parquet"
        )

    for name, choices in COLUMN_VALUES.items():
        templates = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()[:3]
        id_col = SCHEMAS[name].names[0]
        rows = [
            rng.choice(templates)
            | {col: rng.choice(values) for col, values in choices.items()}
            for _ in range(EXTRA_ROWS)
        ]
        rows += rows[:20]
        ids = rng.sample(range(10**6, 2 * 10**6), len(rows))
        prepend_rows(name, [row | {id_col: row_id} for row, row_id in zip(rows, ids)])

    prepend_rows(
        "post_towns",
        [{"post_town": town, "postcode_area": area} for town, area in POST_TOWNS],
    )
    files, lines = [], []
    for file_id, (feed, stage, header, raw_lines) in enumerate(DELIVERIES, start=10**6):
        files.append(
            dict(
                zip(
                    SCHEMAS["csv_files"].names, (file_id, feed, stage, header, TIMES[1])
                )
            )
        )
        lines += [
            dict(
                zip(
                    SCHEMAS["csv_lines"].names,
                    (100 * file_id + line_no, file_id, line_no, raw),
                )
            )
            for line_no, raw in enumerate(raw_lines, start=1)
        ]
    prepend_rows("csv_files", files)
    prepend_rows("csv_lines", lines)
