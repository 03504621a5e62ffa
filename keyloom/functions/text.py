"""Predicates, cleaning functions and tokenizers for text columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Null input returns false, not null."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check for null, empty or whitespace-only text. Non-breaking spaces are not whitespace."""
    return text.isNull() | ~text.rlike(r"\P{javaWhitespace}")


def fill_blank(text: Column, filler: str = UNKNOWN) -> Column:
    """Replace blank text with ``filler``."""
    return F.when(is_blank(text), filler).otherwise(text)


def is_known(text: Column) -> Column:
    """Check that the text is neither null nor ``Unknown``. Blank strings count as known."""
    return text.isNotNull() & (text != UNKNOWN)


def recode(
    text: Column, mapping: Mapping[str, str], default: Column | None = None
) -> Column:
    """Look up values in ``mapping``. Unmapped ones get ``default``; pass ``text`` to keep them."""
    lookup = F.create_map(*(F.lit(entry) for pair in mapping.items() for entry in pair))
    recoded = F.try_element_at(lookup, text)
    return recoded if default is None else F.coalesce(recoded, default)


def whitespace_tokens(text: Column) -> Column:
    """Lowercase the text and split on ASCII whitespace, leaving punctuation attached to tokens."""
    return _find_all(F.lower(text), r"\S+")


def word_terms(text: Column) -> Column:
    """Extract runs of Unicode letters and numbers, preserving case."""
    return _find_all(text, r"[\p{L}\p{N}]+")


def _find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)
