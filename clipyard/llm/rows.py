"""Identify rows and filter documents, even when ids are null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from clipyard.llm.columns import temp_column_name
from clipyard.operators.lineage import materialize, materialize_with_counts

# Limits the broadcast to a few tens of megabytes.
_MOST_BROADCAST_IDS = 500_000


def materialize_with_row_ids(df: DataFrame, label: str) -> DataFrame:
    """Add a unique ``row`` id to ``df`` and materialize the result so the ids stay stable."""
    return materialize(df.withColumn("row", monotonically_increasing_id()), label)


def partition_per_core(df: DataFrame) -> DataFrame:
    """Coalesce to at most one partition per core, for small subsets of a corpus."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def document_key() -> Column:
    """Return a composite key of id and text hash. Rows with null ids match if their texts do."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Replace ``doc_id`` with ``document_key`` so results can be joined back to the input rows."""
    return docs.withColumn("doc_id", document_key())


def only(docs: DataFrame, key: Column, included: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` matches a ``doc_id`` in ``included`` (semi join)."""
    return _join_ids(docs, key, included, "left_semi")


def exclude_documents(docs: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` matches no ``doc_id`` in ``excluded`` (anti join)."""
    return _join_ids(docs, key, excluded, "left_anti")


def _join_ids(docs: DataFrame, key: Column, right: DataFrame, how: str) -> DataFrame:
    """Join to the ids in ``right``, broadcasting small id sets to avoid shuffling the texts."""
    id_column = temp_column_name(docs)
    ids, (count,) = materialize_with_counts(
        right.select("doc_id").toDF(id_column), [lit(True)], "ids"
    )
    ids = broadcast(ids) if count <= _MOST_BROADCAST_IDS else ids.distinct()
    return docs.join(ids, key == col(id_column), how)
