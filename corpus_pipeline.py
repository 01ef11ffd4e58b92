"""Filter low-quality, toxic, near-duplicate and contaminated documents, then tokenize the rest.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Models are trained on the labelled documents in that directory. The four filters return retained
rows unchanged, with all columns. Null texts are treated as empty, long texts are not truncated,
null and duplicate ids are allowed, and empty input produces empty output. Extra columns may have
any name, including names the operators use internally. Documents with tied scores are kept or
dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipyard.llm import queries
from clipyard.llm.decontamination import drop_contaminated
from clipyard.llm.quality import drop_low_quality
from clipyard.llm.simhash import drop_near_duplicates
from clipyard.llm.toxicity import drop_toxic
from clipyard.operators.lineage import materialize


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is far above that of trusted text in their language."""
    return drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Ties on id are broken by a hash of the text, then by the remaining columns.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text.

    Emits one row per input row, including duplicates. ``doc_id`` is the only input column kept.
    """
    return queries.encode_and_verify(docs, queries.default_tokenizer_path())


STAGES = [
    ("quality", keep_fluent),
    ("toxicity", keep_civil),
    ("simhash_dedup", keep_one_copy),
    ("decontamination", keep_unleaked),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
