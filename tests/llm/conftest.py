"""Synthetic edge-case documents that every corpus operator must handle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row row_key digest salt size times copies fingerprint lines dropped label fold id uri row_no"
    " _metadata a.b"
).split()

_SHARED_LINE = "This line is shared by several documents."
EDGE_CASE_ROWS = [
    (5, f"{_SHARED_LINE}\nOnly five says this.", "web"),
    (5, f"{_SHARED_LINE}\nOnly five says this.", "web"),
    (5, "Another text under the same id.", "web"),
    (-3, f"{_SHARED_LINE.upper()} \t\nshort\nshort", None),
    (7, f"{_SHARED_LINE}  Only\tfive says this.", "books"),
    (None, f"{_SHARED_LINE}\nNobody else has this line.", "books"),
    (None, None, None),
    (8, None, "web"),
    (9, "", "empty"),
    (10, " \n\t", "empty"),
    (11, "Ünï ÇODE \U0001f600 no\xa0break", "Ünï"),
    (
        2**62,
        " ".join(f"word{n % 9973}" + "\n" * (n % 7 == 0) for n in range(70_000)),
        "books",
    ),
]


@pytest.fixture(scope="session")
def documents(
    table: Callable[..., DataFrame],
) -> Callable[[Sequence[tuple]], DataFrame]:
    """Return a factory that builds a documents DataFrame from ``(doc_id, text[, source])`` rows.

    The DataFrame also includes ``CLASHING_COLUMNS`` to expose column name collisions.
    """

    def create_documents_df(rows: Sequence[tuple]) -> DataFrame:
        docs_df = table(
            "doc_id long, text string, source string", [(*r, "web")[:3] for r in rows]
        )
        return docs_df.select(
            "*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS)
        )

    return create_documents_df


@pytest.fixture(scope="session")
def odd_docs(documents: Callable[[Sequence[tuple]], DataFrame]) -> DataFrame:
    return documents(EDGE_CASE_ROWS)
