"""Keyword matching, tokenization and hashing of text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
_WORD_BREAK = _SPACE + r"\x1c-\x1f"


def map_first_keyword(
    lowercase_text: Column, mappings: Iterable[tuple[str, object]], default: object
) -> Column:
    """Return the value of the first ``(keyword, value)`` pair whose keyword occurs in the text, or ``default``."""
    matches = [
        F.when(F.contains(lowercase_text, F.lit(keyword.lower())), value)
        for keyword, value in mappings
    ]
    return F.coalesce(*matches, F.lit(default))


def contains_any(lowercase_text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the lowercase text contains any keyword. Null input returns false."""
    return map_first_keyword(
        lowercase_text, ((keyword, True) for keyword in keywords), False
    )


def has_content(text: Column) -> Column:
    """Return whether the text contains any character other than Unicode whitespace."""
    return text.rlike(f"[^{_SPACE}]")


def split_words(text: Column | str) -> Column:
    """Split text into lowercase words. Punctuation is removed, so 'hands-on' becomes 'handson'."""
    cleaned_text = F.regexp_replace(
        F.lower(text), rf"[^\p{{L}}\p{{N}}_{_WORD_BREAK}]+", ""
    )
    return F.array_remove(F.split(cleaned_text, f"[{_WORD_BREAK}]+"), "")


def name_key(name: Column | str) -> Column:
    """Normalise a name by lowercasing it and collapsing and trimming whitespace."""
    return F.trim(F.regexp_replace(F.lower(name), f"{_SPACE}+", " "))


def text_id(text: Column | str) -> Column:
    """Return a 16-byte hash of the text for use as a compact shuffle and join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def pseudonym(name: Column | str, n_digits: Column | int) -> Column:
    """Return the first ``n_digits`` hex digits of a name's SHA-256 hash."""
    return F.substring(F.sha2(name, 256), 1, n_digits)


def is_held_out(key: Column | str) -> Column:
    """Return whether the key is in the deterministic 25% holdout split used for model evaluation."""
    return pseudonym(key, 1).isin("0", "1", "2", "3")
