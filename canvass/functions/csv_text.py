"""Column expressions for splitting CSV lines and parsing field values."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

# Missing-value markers found in exports from spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BAD_QUOTING = "bad_quoting"
TOO_MANY_FIELDS = "too_many_fields"
TOO_FEW_FIELDS = "too_few_fields"

_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_TERMINATED_FIELD = rf'(?:(?:{_UNCLOSED_QUOTED_FIELD}"|[^",]*+),)'
# In a line with valid quoting, group 1 captures a field without its outer quotes.
_FIELD = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def has_valid_quoting(line: Column) -> Column:
    """Return whether every field is either fully quoted or contains no double quotes."""
    return F.concat(line, F.lit(",")).rlike(rf"\A{_TERMINATED_FIELD}++\z")


def has_unclosed_quote(line: Column) -> Column:
    """Return whether an otherwise valid line ends in an unterminated quoted field."""
    return line.rlike(rf"\A{_TERMINATED_FIELD}*+{_UNCLOSED_QUOTED_FIELD}\z")


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, or return null if its quoting is malformed.

    Inner quotes stay escaped; use ``unescape_field`` to unescape them. Spark's built-in CSV
    parser would silently repair malformed quoting.
    """
    terminated_line = F.concat(line, F.lit(","))
    return F.when(
        has_valid_quoting(line), F.regexp_extract_all(terminated_line, F.lit(_FIELD), 1)
    )


def row_structure_error(fields: Column, expected_count: Column | int) -> Column:
    """Return the quoting or field-count error for a ``split_fields`` result, or null if valid."""
    return (
        F.when(fields.isNull(), BAD_QUOTING)
        .when(F.size(fields) > expected_count, TOO_MANY_FIELDS)
        .when(F.size(fields) < expected_count, TOO_FEW_FIELDS)
    )


def unescape_field(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def null_if_token(text: Column, extra_null_tokens: Collection[str] = ()) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return F.when(~text.isin(*NULL_TOKENS, *extra_null_tokens), text)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, returning null if it is malformed or overflows.

    Stricter than a cast, which also accepts values such as ``1d``, ``0x1p3`` and ``Infinity``.
    """
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        number = text.try_cast(data_type)
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return text.try_cast(data_type)
