"""Queries that run each corpus operator on a folder of tables with production settings.

The folder contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding,
label), each stored as ``NAME.parquet``. Results have one row per input row, with large outputs
replaced by digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from clipyard.llm import bpe
from clipyard.llm.cells import CellIndex
from clipyard.llm.decontamination import find_contamination
from clipyard.llm.divergence import compute_source_divergences
from clipyard.llm.embedding_dedup import group_similar_embeddings
from clipyard.llm.license_notices import BASE_NOTICES
from clipyard.llm.licenses import scan_licenses
from clipyard.llm.periodic_runs import collapse_runs, summarize_runs
from clipyard.llm.quality import QualityModel, classify_quality, train_on_trusted
from clipyard.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from clipyard.llm.simhash import group_near_duplicates
from clipyard.llm.substring_dedup import remove_repeated_passages
from clipyard.llm.token_counts import count_tokens
from clipyard.llm.toxicity import ToxicityModel, score_toxicity
from clipyard.llm.toxicity_training import train_on_documents
from clipyard.llm.warc import index_pages, read_archives
from clipyard.llm.warc_writer import write_archives
from clipyard.storage.paths import scratch_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the 50,000-token byte-level BPE file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in the new folder ``output``, then read back and index them."""
    output = output or scratch_path(spark, "archives")
    write_archives(read(spark, folder, "pages"), output)
    return index_pages(read_archives(spark, output))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels, highest score and base notice positions."""
    base_matches = F.filter(
        "matches", lambda match: match["notice"] < len(BASE_NOTICES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(read(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def shard_manifest(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot by id, and report its shard if one more were added.

    Size is the text's byte length plus 1. Null and empty texts have size 1 and checksum 0.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    doc_metadata = read(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = assign_shards(
        doc_metadata, build_uniform_tree(shards), order=["doc_id", "text_crc32", "size"]
    )
    return assignments.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), build_uniform_tree(shards + 1))
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    counts = count_tokens(
        read(spark, folder, "documents"), tokenizer or default_tokenizer_path()
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the 20% held-out split."""
    labels = read(spark, folder, "labels").filter(~_is_held_out())
    return train_on_documents(read(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and held-out flag."""
    return score_toxicity(
        read(spark, folder, "documents"), toxicity_model(spark, folder)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def encode_and_verify(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of ids and decoded text."""
    return bpe.round_trip(docs, tokenizer).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    docs = read(spark, folder, "documents")
    return encode_and_verify(docs, tokenizer or default_tokenizer_path()).drop("ids")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    contamination = find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def embedding_components(
    spark: SparkSession,
    folder: str,
    cell_size: int = CellIndex().cell_size,
    probes: int = CellIndex().probes,
) -> DataFrame:
    """Return each vector's near-duplicate count, its group and whether deduplication keeps it.

    More ``probes`` improve recall. The search is exact if ``cell_size`` covers all vectors.
    """
    index = CellIndex(cell_size=cell_size, probes=probes)
    return group_similar_embeddings(read(spark, folder, "embeddings"), index=index)


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a quality model on the folder's documents that are labelled high quality."""
    return train_on_trusted(
        read(spark, folder, "documents"), read(spark, folder, "labels")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity, its language's threshold and whether it is kept."""
    return classify_quality(
        read(spark, folder, "documents"), quality_model(spark, folder)
    )


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's most repetitive run, with digests of its runs and collapsed text."""
    return summarize_runs(collapse_runs(read(spark, folder, "documents")))


def repeated_passages(spark: SparkSession, folder: str, window: int = 50) -> DataFrame:
    """Remove passages seen in earlier documents, returning word counts and a digest of the rest."""
    deduplicated = remove_repeated_passages(read(spark, folder, "documents"), window)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the divergence between sources per language and each source's distinctive terms."""
    return compute_source_divergences(read(spark, folder, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
