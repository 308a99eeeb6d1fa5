"""Tokenising, normalising and measuring text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English function words dropped by the stop-word filter, compared after normalisation.
STOP_WORDS = (
    "a", "an", "the", "of", "at", "is", "am", "are", "this", "that",
    "in", "or", "and", "not", "be", "for", "to", "it",
)


def space_tokens(value: Column) -> Column:
    """Tokens of a line split at U+0020 only, with Java ``String.split`` rules.

    An empty line gives one empty token; trailing spaces are dropped first, and a line of
    spaces gives no tokens; leading and inner empty tokens stay. Tabs and other white space
    stay inside tokens.
    """
    trimmed = F.rtrim(value)
    return (F.when(value == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def normal_form(token: Column) -> Column:
    """Lower-cased token with every character outside ``a-z`` removed."""
    return F.regexp_replace(F.lower(token), "[^a-z]", "")


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2); NULL text is 0."""
    units = (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")
    return F.coalesce(units, F.lit(0).cast("bigint"))


def hashtags(text: Column) -> Column:
    """Tokens of ``text`` split at single spaces that start with ``#``, as written."""
    return F.filter(F.split(text, " ", -1), lambda t: t.startswith("#"))
