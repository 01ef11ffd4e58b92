"""Load a byte-level BPE tokenizer file and split texts into pre-tokens for BPE merging."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from clipyard.llm.arrays import (
    CharacterTable,
    to_binary_array,
    as_bytes,
    to_code_points,
    distinct,
)
from clipyard.llm.lookup import Occurrences
from clipyard.llm.tasks import slices

_CLASSIFY_BATCH_BYTES = 1 << 18
_LETTER, _DIGIT, _SYMBOL, _SPACE = range(4)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def read_tokenizer(path: str) -> dict:
    """Load and validate a ``tokenizers`` JSON file, which only needs to exist on the driver.

    Raises ``ValueError`` for settings whose tokenization these operators cannot reproduce.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or spec.get("normalizer")
        or any(model.get(name) for name in unsupported_options)
        or any(
            token.get(name)
            for token in spec["added_tokens"]
            for name in unsupported_token_flags
        )
        or not model["vocab"].keys() >= set(byte_alphabet())
    ):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer.")
    return spec


def added_tokens(spec: dict) -> dict[bytes, int]:
    """Map each added token's bytes to its id. Added tokens are never split."""
    return {token["content"].encode(): token["id"] for token in spec["added_tokens"]}


def byte_alphabet() -> str:
    """Return the byte-to-Unicode table: printable bytes map to themselves, others to U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    )


class PreTokenizer:
    """Split texts into added tokens, contractions, and runs of letters, digits, symbols or spaces.

    The last whitespace character before a non-whitespace run is prefixed to that run if it is a
    space (U+0020), and is its own pre-token otherwise. Characters are classified by the
    ``tokenizers`` library, so its Unicode version applies.
    """

    def __init__(self, spec: dict):
        longest_first = sorted(added_tokens(spec), key=len, reverse=True)
        self._added = re.compile(
            "|".join(re.escape(t.decode()) for t in longest_first) or "(?!)"
        )
        self._kinds = CharacterTable(_classify_character)

    def __call__(self, texts: pa.Array) -> Occurrences:
        data, byte_bounds = as_bytes(texts)
        is_start = data & 0xC0 != 0x80
        # Classification needs many times the text size in memory, so run it in small batches.
        is_start[is_start] = np.concatenate(
            [self._starts(batch) for batch in slices(texts, _CLASSIFY_BATCH_BYTES)]
        )
        starts = np.flatnonzero(is_start)
        pre_tokens, codes = distinct(
            to_binary_array(data, np.append(starts, len(data)))
        )
        return Occurrences([pre_tokens], codes, np.searchsorted(starts, byte_bounds))

    def _starts(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the characters that start a pre-token."""
        code_points, bounds = to_code_points(texts)
        added_spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(bounds.tolist(), texts.to_pylist())
            for match in self._added.finditer(text)
        ]
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[bounds] = True
        is_boundary[[position for span in added_spans for position in span]] = True

        char_classes = self._kinds(code_points)
        is_last_space = (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_boundary[1:-1]
        )
        is_prefix_space = is_last_space & (code_points[:-1] == ord(" "))
        is_start = is_boundary.copy()
        is_start[1:-1] |= (char_classes[:-1] != char_classes[1:]) & ~is_prefix_space
        is_start[:-2] |= is_last_space

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            candidates = apostrophes
            for step, letter in enumerate(suffix, 1):
                candidates = candidates[~is_boundary[candidates + step]]
                candidates = candidates[code_points[candidates + step] == ord(letter)]
            is_start[candidates + 1] = False
            is_start[candidates + 1 + len(suffix)] = True
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return is_start[:-1]


def _classify_character(character: str) -> int:
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _DIGIT: "0", _SYMBOL: "!"}
    matching_classes = (
        char_class
        for char_class, example in examples.items()
        if len(split(example + character)) == 1
    )
    return next(matching_classes, _SPACE)
