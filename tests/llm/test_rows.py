"""Test that document filtering returns the same rows with broadcast and shuffle joins."""

import pytest

from clipyard.llm import rows
from clipyard.llm.rows import with_document_key, document_key, only, exclude_documents
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents

SELECTED_ROWS = [(1, "a"), (1, "a"), (None, "b"), (2, None)]
OTHER_ROWS = [(1, "b"), (None, "a"), (None, None), (3, "c"), (3, "c")]


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_handles_duplicate_and_null_ids(
    spark, many_partitions, monkeypatch, most_broadcast
):
    monkeypatch.setattr(rows, "_MOST_BROADCAST_IDS", most_broadcast)
    docs_df = documents(spark, SELECTED_ROWS + OTHER_ROWS)
    selected_df = with_document_key(documents(spark, SELECTED_ROWS * 2))
    assert_rows_equal(
        only(docs_df, document_key(), selected_df), documents(spark, SELECTED_ROWS)
    )
    assert_rows_equal(
        exclude_documents(docs_df, document_key(), selected_df),
        documents(spark, OTHER_ROWS),
    )
