"""Lexicon-based sentiment scoring of short texts, using their words and emoji."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sqrt,
    struct,
    when,
)

from clipyard.functions.lexicon import DEFAULT_LEXICON, IDIOMS
from clipyard.functions.text import WORD_CHARACTERS

# Fixed-point scale for sentiment scores. Integer sums do not depend on row order.
TONE_SCALE = 1_000_000

# Normalization constant; higher values saturate more slowly (Hutto and Gilbert, "VADER", 2014).
_SATURATION = 15
_NEGATION_WINDOW_WORDS = 4

_MARKUP_PATTERN = r"<[^<>]*>|https?://[^\s<]+|&#?\w+;"
_NEGATION_PATTERN = (
    r"\b(?:no|never|nothing|nobody|none|neither|nor|hardly|barely|without|cannot|\w+n't"
    r"|(?:do|does|did|is|was|are|were|ca|wo|could|would|should|has|have|ai)nt)\b"
)
_TOKEN_PATTERN = rf"[{WORD_CHARACTERS}]+|[.,;:!?\n…]| [-–—] "
_NEGATION_TERMINATORS = (
    *".,;:!?\n…",
    " - ",
    " – ",
    " — ",
    *"but and because though just".split(),
)


def valence(text: Column, lexicon: Mapping[str, int] = DEFAULT_LEXICON) -> Column:
    """Sum the valence of the text's words, idioms and emoji, ignoring words in HTML tags and URLs.

    A negation flips the sign of the next few words, as in "not all that good", stopping at the end
    of the clause. Emoji are never negated.
    """
    normalized = _normalize_text(text)

    def lookup_valence(token: Column) -> Column:
        case_expr = when(~token.isin(list(lexicon)), 0)
        for score in sorted(set(lexicon.values())):
            case_expr = case_expr.when(
                token.isin([t for t in lexicon if lexicon[t] == score]), score
            )
        return case_expr

    def make_state(total: Column, negation_window: Column) -> Column:
        return struct(total.alias("total"), negation_window.alias("negated"))

    def update_state(acc: Column, token: Column) -> Column:
        sign = when(acc["negated"] > 0, -1).otherwise(1)
        negation_window = when(token == "not", _NEGATION_WINDOW_WORDS).when(
            token.isin(*_NEGATION_TERMINATORS), 0
        )
        total = acc["total"] + sign * lookup_valence(token)
        return make_state(total, negation_window.otherwise(acc["negated"] - 1))

    tokens = regexp_extract_all(normalized, lit(_TOKEN_PATTERN), 0)
    word_valence = aggregate(tokens, make_state(lit(0), lit(0)), update_state)["total"]
    emoji = regexp_extract_all(text, lit(r"\p{So}"), 0)
    return aggregate(
        emoji, word_valence, lambda acc, token: acc + lookup_valence(token)
    )


def tone(total_valence: Column) -> Column:
    """Normalize a valence to within +/- ``TONE_SCALE`` so outliers cannot dominate aggregates."""
    normalized = total_valence / sqrt(F.pow(total_valence, 2) + _SATURATION)
    return (normalized * TONE_SCALE).cast("bigint")


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, strip markup, substitute idioms and replace every negation with "not"."""
    replacements = [
        ("&#39;|’", "'"),
        ("<br */?>", "."),
        (rf"(?:{_MARKUP_PATTERN}|[ \t])++", " "),
        *[(rf"\b(?:{idiom})\b", f"{word} ") for idiom, word in IDIOMS],
        (_NEGATION_PATTERN, "not"),
    ]
    return reduce(
        lambda acc, rule: regexp_replace(acc, *rule), replacements, lower(text)
    )
