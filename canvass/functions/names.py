"""Column expressions for parsing personal names."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from canvass.functions.text import WHITE_SPACE

# Common titles, suffixes and surname particles. Matching ignores case and dots.
TITLES = ("mr", "mrs", "ms", "miss", "mx", "dr", "prof", "rev", "sir")
SUFFIXES = ("jr", "sr", "ii", "iii", "iv", "phd", "md")
PARTICLES = ("van", "von", "de", "der", "la", "le", "du")

# Less common forms, recognised by split_irregular_name but not by split_name's defaults.
RARE_TITLES = tuple(
    """adm baron baroness canon capt cdr cllr col dame doctor father fr gen hon honourable imam
    judge lady lord lt madam maj master professor rabbi revd reverend right rt sgt sheikh sister
    the""".split()
)
RARE_SUFFIXES = tuple(
    "bsc cbe dds esq frs jnr kc llb mba mbe mp msc obe qc snr".split()
)
RARE_PARTICLES = tuple(
    "al bin bint da das del della den di dos el ibn st ten ter zu".split()
)
# Particles that are more likely to be given names when capitalised.
_SHORT_GIVEN_NAMES = ("Al", "Del", "Della", "Den", "Di")

# Placeholder values entered when the name is unknown.
PLACEHOLDERS = (
    "unknown",
    "not known",
    "not given",
    "no name",
    "n/a",
    "none",
    "null",
    "tbc",
)

NAME_PARTS = ("title", "first", "middle", "last")

_SEPARATOR = "[ ,]"
_WORD = "[^ ,]++"
_NICKNAME = r"""["“]([^"“”]++)["”]|\(([^()]++)\)|(?<![^ ])['‘]([^'‘’]++)['’](?![^ ,])"""


def _any_word_pattern(words: Sequence[str]) -> str:
    """Build a regex for any of the words plus a trailing separator, ignoring case and dots."""
    if not words:
        return "(?!)"
    word_patterns = (r"\.*+".join(map(re.escape, word)) for word in words)
    return rf"(?:\.*+(?i:{'|'.join(word_patterns)})\.*+{_SEPARATOR})"


def _normalize_separators(col: Column) -> Column:
    """Normalise a name so that each word is followed by exactly one space or comma."""
    single_spaced = F.regexp_replace(
        col, f"{WHITE_SPACE}{{2,}}|[{WHITE_SPACE}&&[^ ]]", " "
    )
    normalized = F.regexp_replace(single_spaced, " ?,[ ,]*", ",")
    return F.concat(F.btrim(normalized, F.lit(" ,")), F.lit(" "))


def split_name(
    col: Column,
    titles: Sequence[str] = TITLES,
    suffixes: Sequence[str] = SUFFIXES,
    particles: Sequence[str] = PARTICLES,
) -> Column:
    """Parse a name into a struct of ``title``, ``first``, ``middle`` and ``last``.

    Accepts both ``Dr. Ann May van Lee Jr.`` and ``van Lee, Dr. Ann May``. Suffixes are dropped,
    the surname starts at its first particle and spelling is preserved. Missing parts are ``''``;
    null input yields four null fields.
    """
    return _split_by_patterns(
        col,
        _any_word_pattern(titles),
        _any_word_pattern(suffixes),
        _any_word_pattern(particles),
        _WORD,
    )


def _split_by_patterns(
    col: Column,
    title_pattern: str,
    suffix_pattern: str,
    particle_pattern: str,
    first_name_pattern: str,
) -> Column:
    """Split a name using the given title, suffix, particle and first-name regexes."""
    without_suffixes = F.regexp_replace(
        _normalize_separators(col), rf"(?<![^ ,]){suffix_pattern}++\z", ""
    )
    leading_titles = f"({title_pattern}*+)"
    surname_first = f"([^,]++),(?=.){leading_titles}((?:{_WORD})?){_SEPARATOR}?(.*)"
    surname_last = f"((?:{first_name_pattern})?){_SEPARATOR}?((?:(?!{particle_pattern}){_WORD} (?=.))*+)(.*)"
    # One match rewrites either word order as four tab-terminated fields; unused groups are empty.
    tab_delimited = F.regexp_replace(
        without_suffixes,
        rf"(?s)\A{leading_titles}(?:{surname_first}|{surname_last})",
        "$1$3\t$4$6\t$5$7\t$2$8\t",
    )
    parts = F.split(F.replace(tab_delimited, F.lit(","), F.lit(" ")), "\t")
    return F.struct(
        *(F.rtrim(parts[i]).alias(name) for i, name in enumerate(NAME_PARTS))
    )


def extract_nickname(col: Column) -> Column:
    """Return the first quoted or parenthesised part of a name, or ``''`` if there is none."""
    nickname_match = F.regexp_extract(_normalize_separators(col), _NICKNAME, 0)
    return F.trim(F.regexp_replace(nickname_match, r"\A.|.\z", ""))


def extract_name_suffix(col: Column) -> Column:
    """Return the generational and post-nominal suffixes, such as ``Jr. MD``, or ``''`` if none."""
    suffix_pattern = rf"(?<![^ ,]){_any_word_pattern(SUFFIXES + RARE_SUFFIXES)}++\z"
    return F.trim(
        F.translate(
            F.regexp_extract(_normalize_separators(col), suffix_pattern, 0), ",", " "
        )
    )


def is_placeholder_name(col: Column) -> Column:
    """Return whether the name is null, has no letters, or is a placeholder such as ``unknown``."""
    placeholder_pattern = rf"(?i)\A(?:{'|'.join(PLACEHOLDERS)}){_SEPARATOR}\z"
    return (
        col.isNull()
        | ~col.rlike(r"\p{L}")
        | _normalize_separators(col).rlike(placeholder_pattern)
    )


def split_joint_names(col: Column) -> Column:
    """Remove nicknames and split a name like ``Mr. and Mrs. Ben Fox`` into at most two names."""
    without_nicknames = F.regexp_replace(_normalize_separators(col), _NICKNAME, " ")
    return F.split(without_nicknames, " (?i:and|&) +(?=[^ ,])", 2)


def split_irregular_name(col: Column) -> Column:
    """Parse a name like ``split_name``, also recognising rare titles, suffixes and particles.

    A rare title alone before a comma is a surname, as in ``Lord, Ann``. A particle immediately
    after a title starts the surname, as in ``Dr. de la Cruz``.
    """
    title_pattern = rf"(?:(?!\A{_any_word_pattern(RARE_TITLES)}(?<=,)){_any_word_pattern(TITLES + RARE_TITLES)})"
    particle_pattern = _any_word_pattern(PARTICLES + RARE_PARTICLES)
    surname_after_title = (
        f"(?<=.)(?!(?:{'|'.join(_SHORT_GIVEN_NAMES)}) ){particle_pattern}."
    )
    first_name_pattern = f"(?!{surname_after_title}){_WORD}"
    return _split_by_patterns(
        col,
        title_pattern,
        _any_word_pattern(SUFFIXES + RARE_SUFFIXES),
        particle_pattern,
        first_name_pattern,
    )
