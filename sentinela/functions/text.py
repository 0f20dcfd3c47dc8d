"""Column expressions over post and event text.

All of them are built-in Spark regular-expression functions, so they run in the
JVM next to the scan; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: letters and digits, with inner hyphens ("guarda-chuva" is one word).
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*"

# Place prepositions per language, as whole words.
PREPOSITIONS = {"pt": ["no", "na", "em"]}

# A place phrase: after a preposition, from a capitalised word to the end of its line.
PHRASE_TEMPLATE = r"(?:^|\s)(?:{preps})\s+(\p{{Lu}}[^\n]*)"
# Without a preposition list: whitespace followed by a capitalised word is enough.
PHRASE_ANY_LANGUAGE = r"\s(\p{Lu}[^\n]*)"

# The legacy capture, kept so older results can be compared with the corrected
# phrase: its preposition list is a character class, so any word ending in one of
# these letters (or '|') qualifies, and a greedy prefix takes the last capitalised
# ASCII word on the first line that matches.
PHRASE_COMPAT_TEMPLATE = r"(?dmU)^.*{cls}\s([A-Z][a-z]+.*)"
PHRASE_COMPAT_CLASS = {"pt": "[aemno|]"}

# A place entity: a run of capitalised words, allowing "da", "de", "do", "das", "dos".
ENTITY_PATTERN = r"\p{Lu}\p{L}+(?: (?:d[aeo]s? )?\p{Lu}\p{L}+)*"

BLANK_PATTERN = r"^\s*$"


def tokens(text: Column) -> Column:
    """Word tokens of a text, left to right, case and accents kept; null for null text."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def lower_tokens(text: Column) -> Column:
    """Tokens of a text in lower case, for case-insensitive term matching."""
    return F.transform(tokens(text), lambda t: F.lower(t))


def phrase_pattern(lang: str | None, prepositions: dict[str, list[str]] | None = None) -> str:
    preps = (prepositions or PREPOSITIONS).get(lang) if lang is not None else None
    if not preps:
        return PHRASE_ANY_LANGUAGE
    return PHRASE_TEMPLATE.format(preps="|".join(preps))


def compat_pattern(lang: str | None) -> str:
    cls = PHRASE_COMPAT_CLASS.get(lang, "") if lang is not None else ""
    return PHRASE_COMPAT_TEMPLATE.format(cls=cls)


def _first_group(text: Column, pattern: str) -> Column:
    # regexp_extract gives '' when nothing matches; callers turn '' into null.
    return F.regexp_extract(text, pattern, 1)


def location_phrase(
    text: Column,
    lang: Column,
    prepositions: dict[str, list[str]] | None = None,
    compat: bool = False,
) -> Column:
    """The part of a text that probably names a place, chosen by the post's language.

    Gives '' when there is none; `nullif(..., '')` turns that into null.
    """
    table = prepositions or PREPOSITIONS
    languages = list(PHRASE_COMPAT_CLASS) if compat else list(table)

    def pick(code: str | None) -> str:
        return compat_pattern(code) if compat else phrase_pattern(code, table)

    expr = None
    for code in languages:
        branch = _first_group(text, pick(code))
        expr = F.when(lang == F.lit(code), branch) if expr is None else expr.when(lang == F.lit(code), branch)
    fallback = _first_group(text, pick(None))
    return fallback if expr is None else expr.otherwise(fallback)


def place_entities(phrase: Column) -> Column:
    """Runs of capitalised words in a phrase, left to right; null for a null phrase."""
    return F.regexp_extract_all(phrase, F.lit(ENTITY_PATTERN), 0)


def place_query(entities: Column) -> Column:
    """The geocoder query: all entities joined by one space, null when there are none."""
    return F.when(F.size(entities) > 0, F.array_join(entities, " "))


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK_PATTERN)


def clean_state(state: Column) -> Column:
    """State name with every 'State of ' removed, so both spellings of a state merge."""
    return F.replace(state, F.lit("State of "), F.lit(""))


def trim_space(text: Column) -> Column:
    """Text without leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
