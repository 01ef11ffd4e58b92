"""Count tokens per document without encoding full documents.

BPE merges never cross pre-token boundaries, so a text's token count is the sum of its pre-tokens'
subword counts. Subwords are counted once per distinct pre-token in the corpus, and the counts are
joined to each document's pre-token frequencies.
"""

from __future__ import annotations

import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, octet_length, when
from tokenizers import Tokenizer

from clipyard.llm.columns import sanitize_text
from clipyard.llm.lookup import MAX_BROADCAST_KEYS, sum_weights
from clipyard.llm.pre_tokens import (
    PreTokenizer,
    added_tokens,
    byte_alphabet,
    read_tokenizer,
)
from clipyard.llm.tasks import map_slices, with_computed
from clipyard.operators.lineage import materialize

_MAX_BROADCAST_KEY_BYTES = 64


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    ``tokenizer_path`` points to a byte-level BPE file. No BOS or EOS tokens are added, and a
    special token in a text counts as one token. Up to ``max_broadcast_keys`` short pre-tokens use a
    broadcast join and the rest use a shuffle join; this does not affect the result.

    Null and empty texts have 0 bytes and tokens, and long texts are never truncated. Rows with null
    or duplicate ids are counted independently. Other columns are ignored, and empty input returns
    no rows.
    """
    spec = read_tokenizer(tokenizer_path)
    pre_tokenizer = PreTokenizer(spec)
    partial_counts_df = map_slices(
        docs,
        sanitize_text(),
        partial(_count_pre_tokens, pre_tokenizer),
        "key binary, uses bigint",
    )
    vocabulary_df = partial_counts_df.groupBy("key").agg(F.sum("uses").alias("uses"))
    piece_counts_df = with_computed(
        vocabulary_df, col("key"), _PieceCounter(spec), "weight int"
    )
    short_key_frequency = when(length("key") <= _MAX_BROADCAST_KEY_BYTES, col("uses"))
    piece_counts_df = materialize(
        piece_counts_df.withColumn("uses", short_key_frequency), "pieces"
    )

    n_bytes = octet_length(sanitize_text()).cast("bigint").alias("n_bytes")
    totals_df = sum_weights(
        docs.select("doc_id", "text", n_bytes),
        pre_tokenizer,
        piece_counts_df,
        max_broadcast_keys,
    )
    return totals_df.withColumnRenamed("total", "n_tokens")


def _count_pre_tokens(
    split: PreTokenizer, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    pre_tokens = split(texts)
    return *pre_tokens.keys, np.bincount(pre_tokens.codes)


class _PieceCounter:
    """Count subword pieces per pre-token. The model loads lazily, so empty tasks never build it."""

    def __init__(self, spec: dict):
        self._source = json.dumps(spec)
        self._added = added_tokens(spec)
        self._model = None

    def __call__(self, pre_tokens: pa.Array) -> list[pa.Array]:
        self._model = self._model or Tokenizer.from_str(self._source).model
        tokenize = self._model.tokenize
        alphabet = byte_alphabet()
        counts = [
            (
                1
                if pre_token in self._added
                else len(tokenize(pre_token.decode("latin-1").translate(alphabet)))
            )
            for pre_token in pre_tokens.to_pylist()
        ]
        return [pa.array(counts)]
