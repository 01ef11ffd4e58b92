"""Find licence notices through a positional index of their rarest words.

One pass counts in how many documents each licence word occurs. The words of highest inverse
document frequency (IDF) in each notice's first key phrase become its postings, each with its
position in the phrase. A second pass looks up a document's occurrences of those words and keeps
the places on which all postings of a notice agree. Only there are the key phrases compared.

Everything is a native expression, and no text or word of a document is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    exists,
    explode,
    flatten,
    forall,
    get,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clipyard.llm.columns import (
    WORD_PATTERN,
    typed_literal,
    tokenize_words,
    sanitize_text,
)
from clipyard.llm.license_notices import NOTICES, Notice
from clipyard.operators.lineage import with_columns_computed_once

_POSTINGS_PER_NOTICE = 2
_NO_WORD = ""
_INDEX_SCHEMA = "map<string, array<struct<notice: int, rank: int, offset: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string,
    phrases: array<struct<offset: int, slack: int, words: array<string>>>,
    terms: array<struct<offset: int, word: string, share: double>>>>"""


class _Template(NamedTuple):
    """A notice's words and key phrases by their offset from the start of its first key phrase."""

    label: str
    terms: dict[int, str]
    phrases: dict[int, list[str]]


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, slack: int = 3
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and all its ``matches`` in reading order.

    A notice matches wherever its first key phrase stands word for word, if each further key phrase
    stands within ``slack`` words of its usual place. A match has the ``start`` of that phrase in
    words from 0, the ``notice``'s place in ``notices``, its ``label``, and a ``score`` up to 1: the
    share of the whole wording that stands in its place, weighted by IDF. Only the score depends on
    the other documents. The case of A to Z and ASCII punctuation do not matter.

    Null and empty texts have no words and no matches, and long ones are scanned whole. Rows with
    null or repeated ids are scanned like any other. Words of equal IDF rank by position. Other
    columns are ignored, and an empty table gives no rows.
    """
    if not notices:
        raise ValueError("There are no notices to look for.")
    templates = [_parse(notice) for notice in notices]
    texts = with_columns_computed_once(
        docs.select("doc_id", "text"), {"words": tokenize_words(sanitize_text())}
    )
    idf = _compute_idf(
        texts, {word for each in templates for word in each.terms.values()}
    )
    described = typed_literal(
        [_serialize_template(each, idf, slack) for each in templates], _TEMPLATES_SCHEMA
    )

    def has_key_phrases(place: Column) -> Column:
        phrases = described[place["notice"]]["phrases"]
        return forall(
            phrases, lambda phrase: _phrase_matches_near(phrase, place["start"])
        )

    def as_match(place: Column) -> Column:
        template = described[place["notice"]]
        score = _score_matched_terms(template["terms"], place["start"])
        return place.withField("label", template["label"]).withField("score", score)

    matches = transform(
        F.filter(_intersect_postings(templates, idf), has_key_phrases), as_match
    )
    n_words = size("words").cast("bigint")
    found = with_columns_computed_once(
        texts, {"n_words": n_words, "matches": sort_array(matches)}
    )
    return found.select("doc_id", "n_words", "matches")


def _parse(notice: Notice) -> _Template:
    words, phrases = [], {}
    for number, part in enumerate(re.split(r"\[(.*?)\]", notice.wording)):
        found = re.findall(WORD_PATTERN, part.encode().lower().decode())
        if number % 2 and found:
            phrases[len(words)] = found
        words += found
    if not phrases:
        raise ValueError(f"A notice for {notice.label} has no key phrase in brackets.")
    lead = min(phrases)
    shifted = {start - lead: phrase for start, phrase in phrases.items()}
    return _Template(notice.label, dict(enumerate(words, -lead)), shifted)


def _compute_idf(texts: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """The IDF of each licence word over all documents. One row per such word is collected."""
    used = array_distinct(F.filter("words", lambda word: word.isin(sorted(vocabulary))))
    # Every document is given the same stand-in word, which counts the documents in the same pass.
    words = texts.select(explode(array_append(used, _NO_WORD)))
    counts = defaultdict(int, words.groupBy("col").count().collect())
    return {
        word: 1 + math.log((1 + counts[_NO_WORD]) / (1 + counts[word]))
        for word in vocabulary
    }


def _serialize_template(
    template: _Template, idf: Mapping[str, float], slack: int
) -> dict:
    total = sum(idf[word] for word in template.terms.values())
    return {
        "label": template.label,
        "phrases": [
            {"offset": offset, "slack": slack if offset else 0, "words": words}
            for offset, words in template.phrases.items()
        ],
        "terms": [
            {"offset": offset, "word": word, "share": idf[word] / total}
            for offset, word in template.terms.items()
        ],
    }


def _build_inverted_index(
    templates: Sequence[_Template], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """By rare word, where it stands in which notices. A phrase of one word posts it repeatedly."""
    index = defaultdict(list)
    for notice, template in enumerate(templates):
        rarest = sorted(enumerate(template.phrases[0]), key=lambda term: -idf[term[1]])
        for rank in range(_POSTINGS_PER_NOTICE):
            offset, word = rarest[rank % len(rarest)]
            index[word].append({"notice": notice, "rank": rank, "offset": offset})
    return index


def _intersect_postings(
    templates: Sequence[_Template], idf: Mapping[str, float]
) -> Column:
    """Each ``start`` and ``notice`` that all of that notice's postings point to.

    While they are intersected, the two are packed into one number.
    """
    postings = _build_inverted_index(templates, idf)
    index = typed_literal(postings, _INDEX_SCHEMA)
    words = col("words")

    def votes_at(position: Column) -> Column:
        def vote(posting: Column) -> Column:
            start = (position - posting["offset"]).cast("bigint")
            place = shiftleft(start, 32) + posting["notice"]
            return struct(posting["rank"].alias("rank"), place.alias("place"))

        return transform(index[words[position]], vote)

    def intersect(votes: Column) -> Column:
        def of_rank(rank: int) -> Column:
            return F.filter(votes, lambda vote: vote["rank"] == rank)["place"]

        return reduce(array_intersect, map(of_rank, range(_POSTINGS_PER_NOTICE)))

    def unpack(place: Column) -> Column:
        start = shiftright(place, 32)
        notice = place.bitwiseAND(2**32 - 1)
        return struct(
            start.cast("int").alias("start"), notice.cast("int").alias("notice")
        )

    rare = array_compact(
        transform(words, lambda word, at: when(word.isin(*postings), at))
    )
    votes = flatten(transform(rare, votes_at))
    # As the argument of a function, the votes are computed once for all ranks.
    return transform(transform(array(votes), intersect)[0], unpack)


def _phrase_matches_near(phrase: Column, start: Column) -> Column:
    def stands_at(place: Column) -> Column:
        # A slice would copy all the document's words each time.
        there = transform(
            phrase["words"], lambda _, offset: get("words", place + offset)
        )
        return there == phrase["words"]

    usual = start + phrase["offset"]
    return exists(sequence(usual - phrase["slack"], usual + phrase["slack"]), stands_at)


def _score_matched_terms(terms: Column, start: Column) -> Column:
    present = F.filter(
        terms, lambda term: get("words", start + term["offset"]) == term["word"]
    )
    return F.round(
        aggregate(present["share"], lit(0.0), lambda total, share: total + share), 9
    )
