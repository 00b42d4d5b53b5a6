"""Column expressions for manually entered text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lower,
    regexp_replace,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
)

_WHITESPACE_CHARS = r"\s\p{Z}"


def is_non_empty(column: str) -> Column:
    """Check whether the text is neither null nor empty. Whitespace counts as non-empty."""
    return col(column).isNotNull() & (col(column) != "")


def is_blank(column: str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return col(column).isNull() | ~col(column).rlike(f"[^{_WHITESPACE_CHARS}]")


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse whitespace, including non-breaking spaces, to single spaces."""
    return trim(regexp_replace(text, f"[{_WHITESPACE_CHARS}]+", " "))


def normalize_for_matching(text: Column | str) -> Column:
    """Lowercase the text and keep only letters and digits, so 'A & B Ltd.' matches 'a&b ltd'."""
    return regexp_replace(lower(text), r"[^\p{L}\p{Nd}]+", "")


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 digest of the columns for use as a hash key.

    Values are serialized as JSON to distinguish null from '' and preserve field boundaries.
    """
    return unhex(sha2(to_json(struct(*columns)), 256))
