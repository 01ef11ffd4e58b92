"""Extract words, hashtags and links from titles, descriptions and comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}"
CHANNEL_ID_PATTERN = r"[A-Za-z0-9_-]+"
CLAUSE_END = "."

_WORD_PATTERN = rf"[{WORD_CHARACTERS}]+"
_HASHTAG_PATTERN = rf"#(?<![^ \t\r\n]#)([{WORD_CHARACTERS}_]+)"
_CHANNEL_LINK_PATTERN = rf"/channel(?=/({CHANNEL_ID_PATTERN}))"
_WORD_PART_PATTERN = rf"[\p{{L}}\p{{Nd}}][{WORD_CHARACTERS}]*+"
_TOKEN_PATTERN = (
    rf"{_WORD_PART_PATTERN}(?:'{_WORD_PART_PATTERN})*+|\p{{So}}|[{CLAUSE_END}]"
)


def words(text: Column) -> Column:
    """Tokenize text into lowercase words: runs of letters, marks and digits in any script."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def tokenize_comment(text: Column) -> Column:
    """Tokenize a comment into lowercase words, emoji and ``CLAUSE_END`` markers.

    Clause punctuation and line breaks become ``CLAUSE_END``. Apostrophes within words are kept and
    normalized to ASCII.
    """
    normalized = regexp_replace(lower(text), "&#39;|’", "'")
    normalized = regexp_replace(normalized, r"[.,;:!?\n]|<br>", CLAUSE_END)
    return regexp_extract_all(normalized, lit(_TOKEN_PATTERN), 0)


def hashtags(text: Column) -> Column:
    """Extract distinct lowercase hashtags whose ``#`` starts the text or follows whitespace."""
    return array_distinct(regexp_extract_all(lower(text), lit(_HASHTAG_PATTERN), 1))


def linked_channels(text: Column) -> Column:
    """Extract distinct channel IDs from ``/channel/`` links in the text."""
    return array_distinct(regexp_extract_all(text, lit(_CHANNEL_LINK_PATTERN), 1))


def normalize_message(text: Column) -> Column:
    """Lowercase and trim the text and collapse whitespace, so duplicate messages compare equal."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]{2,}|[\t\r\n]", " "))


def is_non_empty(text: Column) -> Column:
    """Return true if the text is neither null nor empty."""
    return text.isNotNull() & (text != "")
