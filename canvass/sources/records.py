"""Record boundary detection for CSV files of any size with multiline quoted fields.

CSV parsing is a sequential state machine, but its state can be computed in parallel. A *stop* is a
line that would close or invalidate a quoted field left open by an earlier line. A line that leaves
a field open has an odd number of quotes, so it is also a stop, and its record can only end at the
next stop. Two adjacent stops therefore form a record if the first opens a field and the second
closes it, unless the first already closed the previous record. In a run of consecutive candidate
pairs, every other pair is thus a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.csv_text import has_unclosed_quote, has_valid_quoting
from canvass.operators.joins import lookup_join
from canvass.operators.ranking import number_rows, running_totals
from canvass.workspace import materialize


def file_scan_order() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position in the file."""
    # Generated ids increase within a split, so the order holds however splits map to partitions.
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )


def number_lines(scan: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a text scan as ``keys`` (the logical file), a 1-based ``line_no`` and ``text``."""
    lines = scan.select(
        *keys, F.col("value").alias("text"), file_scan_order().alias("place")
    )
    numbered_df = number_rows(lines, keys, ["place"])
    return materialize(
        numbered_df.select(*keys, F.col("row_no").alias("line_no"), "text")
    )


def assemble_records(
    lines: DataFrame, keys: Sequence[str], crlf: bool = False
) -> DataFrame:
    """Group lines into records with ``keys``, first ``line_no``, ``line_span`` and ``raw_line``.

    A line with invalid or unterminated quoting becomes its own record, and parsing resumes on the
    next line. Empty lines between records are skipped. With ``crlf``, a trailing carriage return
    is stripped from each record.
    """

    def strip_trailing_cr(text: Column) -> Column:
        return F.regexp_replace(text, r"\r\z", "") if crlf else text

    text, is_stop = F.col("text"), F.col("stops") == 1
    continuation = F.concat(F.lit('"'), text)
    flagged_df = lines.withColumn(
        "stops", (~has_unclosed_quote(continuation)).cast("int")
    )
    cumulative_df = materialize(
        running_totals(flagged_df, keys, ["line_no"], ["stops"])
    )

    stop_no = F.col("stops_so_far")
    opening = cumulative_df.filter(is_stop & has_unclosed_quote(text)).select(
        *keys, "stops_so_far"
    )
    closing = cumulative_df.filter(
        is_stop & has_valid_quoting(strip_trailing_cr(continuation))
    )
    pairs = opening.join(
        closing.withColumn("stops_so_far", stop_no - 1), opening.columns, "semi"
    )
    runs = number_rows(pairs, keys, [stop_no]).withColumn(
        "run", stop_no - F.col("row_no")
    )
    ranked_pairs = number_rows(
        runs.select(*opening.columns, "run"), [*keys, "run"], [stop_no]
    )
    # A multiline record consists of its opening stop, the lines in between, and the next stop.
    segments = F.expr("stack(3, stops_so_far, 1, stops_so_far, 0, stops_so_far + 1, 1)")
    record_lookup = ranked_pairs.filter(F.col("row_no") % 2 == 1).select(
        *keys, stop_no.alias("record"), segments
    )
    record_lookup = materialize(
        record_lookup.toDF(*keys, "record", "stops_so_far", "stops")
    )

    labelled_df = lookup_join(
        cumulative_df, record_lookup, [*keys, "stops_so_far", "stops"], "line_no"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    grouped = labelled_df.dropna(subset="record").groupBy(*keys, "record")
    multi_line_df = grouped.agg(
        F.min("line_no"), F.count("*"), F.array_join(sorted_lines, "\n")
    )
    single_line_df = labelled_df.filter(F.isnull("record")).select(
        *keys, "line_no", F.lit(1).alias("line_span"), text.alias("raw_line")
    )
    records = single_line_df.union(multi_line_df.drop("record")).withColumn(
        "raw_line", strip_trailing_cr(F.col("raw_line"))
    )
    return records.filter(F.col("raw_line") != "")
