"""Filter low-quality documents by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    exp,
    expr,
    greatest,
    log,
    percentile,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clipyard.llm.kneser_ney import LanguageModel, train, with_perplexity
from clipyard.llm.rows import (
    with_document_key,
    document_key,
    only,
    partition_per_core,
    exclude_documents,
)
from clipyard.operators.joins import skew_join, union_all
from clipyard.operators.lineage import materialize

# Log perplexities are rounded up to this step to bound the size of the quantile aggregation state.
_LOG_STEP = 0.001
_HOLDOUT_MODULUS = 10
# Fewer held-out texts than this cannot justify a language threshold below the pooled one.
_MIN_HOLDOUT_TEXTS = 5


class QualityModel(NamedTuple):
    """A language model trained on trusted text, with a held-out set (``lang`` and ``text``)."""

    language_model: LanguageModel
    held_out: DataFrame


def train_on_trusted(
    docs: DataFrame, labels: DataFrame, order: int = 5
) -> QualityModel:
    """Train on the documents that have at least one row in ``labels`` with a ``quality`` of 1.

    10% of the texts, selected by hash, are held out to calibrate the thresholds.
    """
    positive_labels = labels.filter("quality = 1")
    trusted = only(
        docs.select("doc_id", "lang", "text"), col("doc_id"), positive_labels
    )
    is_held_out = xxhash64("text") % _HOLDOUT_MODULUS == 0
    return QualityModel(
        train(trusted.filter(~is_held_out), order), trusted.filter(is_held_out)
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, quantile: float = 0.5, tolerance: float = 2.5
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` for each document.

    A language's threshold is ``tolerance`` times the ``quantile`` of the perplexities of its
    held-out trusted texts. Documents at or below it are kept. Thresholds do not depend on ``docs``,
    so a clean corpus loses almost nothing and a language with only low-quality text is dropped
    entirely. Near duplicates in the held-out set count once, using their mean log perplexity.

    For languages with few or no held-out texts, the threshold pooled over all languages is a lower
    bound. If the held-out set is empty, the threshold is null and every document is kept.

    Tied documents get the same result. A null language forms its own group. Null texts are scored
    as empty, and long texts are not truncated. Rows with null or duplicate ids are scored
    individually. Other columns are ignored, and empty input returns no rows.
    """
    calibration_docs = partition_per_core(model.held_out.select("lang", "text"))
    input_docs = docs.select(struct("doc_id").alias("doc_id"), "lang", "text")
    scored = with_perplexity(
        union_all([input_docs, calibration_docs]), model.language_model
    )
    scored = materialize(scored, "perplexities").withColumn("language", struct("lang"))

    mean_log_steps = ceil(avg(ceil(log("perplexity") / _LOG_STEP)))
    held_out_groups = scored.filter("doc_id IS NULL").groupBy("language", "signature")
    held_out_scores = partition_per_core(
        held_out_groups.agg(mean_log_steps.alias("steps"))
    )
    group_threshold = tolerance * exp(percentile("steps", quantile) * _LOG_STEP)
    thresholds = held_out_scores.rollup("language").agg(
        group_threshold.alias("own"), count("*").alias("texts")
    )
    thresholds = materialize(partition_per_core(thresholds), "thresholds")
    pooled_threshold = thresholds.filter("language IS NULL").select("own").scalar()
    threshold = greatest(
        "own", when(zeroifnull("texts") < _MIN_HOLDOUT_TEXTS, pooled_threshold)
    )
    return (
        skew_join(scored.filter("doc_id IS NOT NULL"), thresholds, "language", "left")
        .select("doc_id.doc_id", "lang", "perplexity", threshold.alias("threshold"))
        .withColumn("kept", expr("threshold IS NULL OR perplexity <= threshold"))
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows of ``docs`` that pass ``classify_quality``, preserving all columns.

    If a row is rejected, every row with the same id and text is dropped.
    """
    return exclude_documents(
        docs,
        document_key(),
        classify_quality(with_document_key(docs), model).filter("NOT kept"),
    )
