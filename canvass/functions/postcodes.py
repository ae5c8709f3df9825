"""Column expressions for parsing UK postcodes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.functions.text import WHITE_SPACE

# The three parts of a postcode; area and district together are the outward code.
_AREA = "[A-Z]{1,2}"
_DISTRICT = "[0-9][A-Z0-9]?"
_INWARD_CODE = "[0-9][A-Z]{2}"


def split_postcode(col: Column) -> Column:
    """Return a struct of ``area`` and ``outward_code``: ``EH12 9AB`` gives ``EH`` and ``EH12``.

    Case and whitespace are ignored. Both fields are null for a malformed postcode.
    """
    normalized = F.translate(
        F.regexp_replace(col, WHITE_SPACE, ""), ascii_lowercase, ascii_uppercase
    )
    outward_code = F.regexp_substr(
        normalized, F.lit(rf"\A{_AREA}{_DISTRICT}(?={_INWARD_CODE}\z)")
    )
    return F.struct(
        F.regexp_extract(outward_code, _AREA, 0).alias("area"),
        outward_code.alias("outward_code"),
    )
