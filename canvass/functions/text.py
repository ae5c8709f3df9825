"""Whitespace, case and Unicode normalisation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including tabs and no-break spaces.
WHITE_SPACE_CHARACTERS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE = r"\p{IsWhite_Space}"


def strip_white_space(col: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; a plain ``trim`` removes only spaces."""
    return F.btrim(col, F.lit(WHITE_SPACE_CHARACTERS))


def normalize_name(col: Column) -> Column:
    """Trim, NFC-normalise and lowercase a name so that equivalent forms compare equal.

    Spark has no built-in Unicode normalisation, so this is the only text function that uses a
    pandas UDF. Only names containing non-ASCII characters are passed to it.
    """

    @F.pandas_udf("string")
    def compose_and_lower(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    name = F.trim(col)
    non_ascii_name = F.when(F.octet_length(name) > F.length(name), name)
    return F.coalesce(compose_and_lower(non_ascii_name), F.lower(name))
