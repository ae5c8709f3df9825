"""Declared schemas of the input tables. Timestamps are UTC and stored without a time zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """Schema and ingestion settings for one of the two customer feeds.

    ``columns`` is the schema of a delivered file; ingestion adds ``row_id`` and ``timestamp``.
    ``extra_nulls`` lists feed-specific null tokens, and ``suffix`` disambiguates this feed's
    columns after a join with the other feed.
    """

    name: str
    row_id: str
    timestamp: str
    columns: StructType
    extra_nulls: tuple[str, ...] = ()
    suffix: str = ""

    @property
    def schema(self) -> StructType:
        row_id = StructField(self.row_id, _LONG)
        timestamp = StructField(self.timestamp, _TIMESTAMP)
        return StructType([row_id, *self.columns, timestamp])


MORTGAGE = Feed(
    name="mortgage",
    row_id="mortgage_id",
    timestamp="recorded_at",
    columns=_schema(
        full_name=_TEXT,
        dob=_TEXT,
        town=_TEXT,
        salary_band=_TEXT,
        years_with_employer=_INT,
        months_with_employer=_INT,
        hours_per_week=_INT,
        demographic_characteristic=_INT,
        capital_gain=_DOUBLE,
        capital_loss=_DOUBLE,
        sex=_TEXT,
        religion=_TEXT,
        race=_TEXT,
        native_country=_TEXT,
        workclass=_TEXT,
        relationship=_TEXT,
    ),
    extra_nulls=("?",),
)

CAMPAIGN = Feed(
    name="campaign",
    row_id="campaign_id",
    timestamp="contacted_at",
    columns=_schema(
        name_title=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        company_email=_TEXT,
        postcode=_TEXT,
        age=_INT,
        marital_status=_TEXT,
        education=_TEXT,
        job_title=_TEXT,
        interested_insurance=_INT,
        occupation_level=_INT,
        education_num=_INT,
        familiarity_fb=_INT,
        view_fb=_INT,
        created_account=_TEXT,
    ),
    suffix="_c",
)

FEEDS = (MORTGAGE, CAMPAIGN)

LAYOUT_SCHEMA = _schema(slot=_INT, feature=_TEXT, kind=_TEXT, level_text=_TEXT)
NODES_SCHEMA = _schema(
    tree_no=_INT,
    node_no=_INT,
    slot=_INT,
    threshold=_DOUBLE,
    left_no=_INT,
    right_no=_INT,
    missing_left=BooleanType(),
    leaf_value=_DOUBLE,
    gain=_DOUBLE,
    cover=_DOUBLE,
)

SCHEMAS = {
    "mortgage": MORTGAGE.schema,
    "campaign": CAMPAIGN.schema,
    "campaign_replies": _schema(
        reply_id=_LONG,
        first_name=_TEXT,
        last_name=_TEXT,
        company_email=_TEXT,
        created_account=_TEXT,
        replied_at=_TIMESTAMP,
    ),
    "post_towns": _schema(post_town=_TEXT, postcode_area=_TEXT),
    "postcode_pages": _schema(
        page_id=_LONG, url=_TEXT, fetched_at=_TIMESTAMP, html=_TEXT
    ),
    "csv_files": _schema(
        file_id=_LONG,
        feed=_TEXT,
        stage=_TEXT,
        header_line=_TEXT,
        delivered_at=_TIMESTAMP,
    ),
    "csv_lines": _schema(line_id=_LONG, file_id=_LONG, line_no=_LONG, raw_line=_TEXT),
    "past_scores": _schema(
        score_id=_LONG,
        run_name=_TEXT,
        mortgage_id=_LONG,
        sample_name=_TEXT,
        score=_DOUBLE,
        outcome=_INT,
        scored_at=_TIMESTAMP,
    ),
    "saved_models": _schema(model_name=_TEXT, base_score=_DOUBLE, saved_at=_TIMESTAMP),
    "saved_columns": StructType([StructField("model_name", _TEXT), *LAYOUT_SCHEMA]),
    "saved_trees": StructType([StructField("model_name", _TEXT), *NODES_SCHEMA]),
}
