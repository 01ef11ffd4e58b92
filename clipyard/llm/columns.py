"""Native column expressions shared by several operators."""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    translate,
)

# Matches a run of ASCII letters, ASCII digits and non-ASCII characters in lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def tokenize_words(text: Column) -> Column:
    """Split ``text`` into words, lowercasing only A to Z so the result is locale-independent."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given type."""
    return from_json(lit(json.dumps(value)), data_type)


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than any in ``df``, so it cannot collide."""
    return "_" * max(map(len, df.columns), default=0) + "work"
