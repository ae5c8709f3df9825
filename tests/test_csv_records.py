"""Tests for malformed and multiline CSV records. All malformed data is synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from canvass.plans.ingest import ingest_records
from canvass.sources import storage
from canvass.sources.csv_files import read_csv
from canvass.sources.records import assemble_records
from tests.comparison import to_sorted_rows

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",\n]*+)'
_RECORD_PATTERN = re.compile(rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?=\n|\Z)|.*")

MALFORMED_RECORDS = {
    "Ann,1,extra": "too_many_fields",
    "Ben": "too_few_fields",
    'Cy,"2': "bad_quoting",
    '"Di"x,3': "bad_quoting",
}


def parse_records_sequentially(text):
    offset, line_no = 0, 1
    while offset <= len(text):
        record = _RECORD_PATTERN.match(text, offset)[0]
        if record:
            yield line_no, record.count("\n") + 1, record
        offset = offset + len(record) + 1
        line_no = line_no + record.count("\n") + 1


def test_assemble_records_matches_sequential_parser(
    table, many_ranges, nothing_broadcast
):
    rng = random.Random(1)
    choices = [
        "",
        "a,b",
        '"',
        '""',
        'a,"b',
        'a",b',
        '","',
        '",b,"',
        'a"b"',
        '"a""',
        '"a",b',
        '"""',
    ]
    files = {n: rng.choices(choices, k=600 if n == 0 else 12) for n in range(40)}
    lines = [
        (n, line_no, text)
        for n in files
        for line_no, text in enumerate(files[n], start=1)
    ]
    expected = [
        (n, *record)
        for n in files
        for record in parse_records_sequentially("\n".join(files[n]))
    ]
    assert max(span for _, _, span, _ in expected) > 4
    records_df = assemble_records(
        table("file int, line_no long, text string", lines), ["file"]
    )
    assert to_sorted_rows(records_df) == expected


@pytest.mark.parametrize("record", [*MALFORMED_RECORDS, '"two\nlines",4'])
def test_malformed_record_raises_even_on_count(spark, tmp_path, record):
    (tmp_path / "a.csv").write_text(f"name,n\nEve,5\n{record}\n")
    with pytest.raises(
        PySparkException,
        match=f"{MALFORMED_RECORDS.get(record, 'bad_quoting')} in .*a.csv",
    ):
        read_csv(spark, str(tmp_path)).count()


def test_preserves_line_breaks_and_quarantines_malformed_records(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "20")
    lines = [
        "name,n",
        '"two\r\n\nlines, ""quoted""",4',
        *MALFORMED_RECORDS,
        "",
        "Eve,5",
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    options = dict(row_id="id", multi_line=True, quarantine=f"{tmp_path}/bad")
    valid_df = read_csv(spark, f"{tmp_path}/a.csv", **options)
    assert to_sorted_rows(valid_df) == [
        (1, 'two\r\n\nlines, "quoted"', 4),
        (2, "Eve", 5),
    ]
    assert (
        dict(to_sorted_rows(storage.read_table(spark, f"{tmp_path}/bad").drop("file")))
        == MALFORMED_RECORDS
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,n\nEve,5\n")
    (tmp_path / "b.csv").write_text("n,name\n5,Eve\n")
    with pytest.raises(ValueError, match="share one header"):
        read_csv(spark, str(tmp_path))


def test_ingest_uses_per_file_headers_and_aborts_in_strict_mode(spark, tmp_path):
    csv_by_partition = {
        "feed=mortgage/file_id=7": 'hours_per_week,full_name\n40,"Lee,\nAnn"\nx,Ben\n\n1,Cy,extra',
        "feed=campaign/file_id=8": 'job_title,age\n"Sub,\nsenior",41\n"open,3\nlone',
    }
    for partition_dir, text in csv_by_partition.items():
        (tmp_path / "in" / partition_dir).mkdir(parents=True)
        (tmp_path / "in" / partition_dir / "delivery.csv").write_text(text)
    with pytest.raises(ValueError, match="File 7, line 6"):
        ingest_records(spark, f"{tmp_path}/in", f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()

    def read_output(name, *columns):
        return to_sorted_rows(
            storage.read_table(spark, f"{tmp_path}/out/{name}").select(*columns)
        )

    assert ingest_records(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 6
    assert read_output("mortgage", "line_span", "full_name", "hours_per_week") == [
        (2, "Lee,\nAnn", 40)
    ]
    assert read_output("campaign", "job_title_c", "age_c") == [("Sub,\nsenior", 41)]
    assert read_output("quarantine", "file_id", "start_line", "status", "raw_line") == [
        (7, 4, "bad_number", "x,Ben"),
        (7, 6, "too_many_fields", "1,Cy,extra"),
        (8, 4, "bad_quoting", '"open,3'),
        (8, 5, "too_few_fields", "lone"),
    ]
