"""Test token counting, encoding and decoding against the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clipyard.llm import bpe, queries
from clipyard.llm.pre_tokens import read_tokenizer
from clipyard.llm.token_counts import count_tokens
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, frame, edge_case_rows, sha256

FRAGMENTS = [
    *"' 's 't 're 've 'm 'll 'd 'S s t r e l a aa the 0 12 ½ ٣ ! . - = é 日本 😀 ́".split(),
    *[" ", " ", "  ", "\n", "\t", "\r\n", "\x00", "\x1c", "\x85", " ", " ", "　"],
    *["<|endoftext|>", "<|endoftext", "\U00010940", "\U000105c0", "\U0010ffff"],
]


@pytest.fixture(scope="module")
def path():
    return queries.default_tokenizer_path()


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    mixed = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(4000)]
    runs = [
        character * length
        for character in "a0.- \n="
        for length in (*range(1, 40), 5000)
    ]
    return [*edge_case_rows(), *enumerate(mixed + runs)]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_and_decoding_match_reference_tokenizer(spark, rows, path, library):
    docs_df = documents(spark, rows)
    expected = [
        (doc_id, encode_token_ids(library, text), text or "", "extra")
        for doc_id, text in rows
    ]
    for result_df in (
        bpe.decode(bpe.encode(docs_df, path), path),
        bpe.round_trip(docs_df, path),
    ):
        assert_rows_equal(
            result_df.select("doc_id", "ids", "decoded", "words"), expected
        )


def test_slices_sharing_an_index_get_correct_token_ids(
    spark, settings, monkeypatch, rows, path, library
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    monkeypatch.setattr(bpe, "_INDEXED_TEXT_BYTES", 5000)
    expected = [
        (doc_id, encode_token_ids(library, text), text or "") for doc_id, text in rows
    ]
    result_df = bpe.round_trip(documents(spark, rows), path)
    assert_rows_equal(result_df.select("doc_id", "ids", "decoded"), expected)


def test_decodes_arbitrary_token_ids(spark, path, library):
    rng = random.Random(3)
    sequences = [
        rng.choices([*range(256), 50256, 40000, 60000], k=6) for _ in range(2000)
    ]
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in sequences
    ]
    expected += [(None, ""), ([], ""), ([None, 64, -1], "a")]
    input_df = frame(
        spark, [(ids,) for ids, _ in expected], tokens=pa.list_(pa.int32())
    )
    decoded_df = bpe.decode(input_df.withColumn("ids", input_df.tokens), path)
    assert_rows_equal(decoded_df.select("ids", "decoded"), expected)


@pytest.mark.parametrize("common_keys", [0, 300])
def test_counts_match_reference_tokenizer(
    spark, many_partitions, rows, path, library, common_keys
):
    expected = [
        (i, len((text or "").encode()), len(encode_token_ids(library, text)))
        for i, text in rows
    ]
    assert_rows_equal(count_tokens(documents(spark, rows), path, common_keys), expected)


def test_token_queries_on_sample_tables(spark, sample, library):
    texts = queries.read(spark, sample, "documents").select("doc_id", "text").collect()
    encoded = [
        (doc_id, text, encode_token_ids(library, text)) for doc_id, text in texts
    ]
    assert_rows_equal(
        queries.token_counts(spark, sample),
        [(i, len(text.encode()), len(ids), len(ids) > 512) for i, text, ids in encoded],
    )
    assert_rows_equal(
        queries.token_digests(spark, sample),
        [
            (i, len(ids), sha256(",".join(map(str, ids))), sha256(text))
            for i, text, ids in encoded
        ],
    )


@pytest.mark.parametrize("given", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, path, given):
    docs_df = documents(spark, given)
    assert_rows_equal(count_tokens(docs_df, path), [(1, 0, 0)] * len(given))
    decoded_df = bpe.decode(bpe.encode(docs_df, path), path)
    assert_rows_equal(decoded_df.select("ids", "decoded"), [([], "")] * len(given))


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))
