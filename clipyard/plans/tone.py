"""Score comment sentiment using a lexicon table of any language and size.

``tone_lexicon`` is a change log in which the latest entry for each term takes precedence. Comments
are read from ``video_comments`` and, if it exists, ``english_comments``. Texts are deduplicated
before scoring, so repeated messages need no extra lexicon lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    last,
    lit,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from clipyard.functions.text import CLAUSE_END, is_non_empty, tokenize_comment
from clipyard.model import COMMENTS, ENGLISH_COMMENTS, TONE_LEXICON
from clipyard.operators.joins import skew_join, union_all
from clipyard.operators.lineage import materialize, with_columns_computed_once
from clipyard.operators.phrases import find_phrases
from clipyard.operators.ranking import last_per_group, top_per_group
from clipyard.plans.comment_text import summarize_valences
from clipyard.plans.views import join_video_channels
from clipyard.storage.warehouse import Source, Warehouse, open_warehouse


def lexicon_sentiment(spark: SparkSession, source: Source, reach: int = 5) -> DataFrame:
    """Like ``comment_sentiment``, but scored with the words and phrases of ``tone_lexicon``.

    A comment's valence is the sum of its term weights. Terms inside a matched phrase are not scored
    separately. A negating term flips the sign of the next ``reach`` words, up to the end of the
    clause; emoji are never negated. Comments with a null ID, video ID or text are excluded. A
    comment with multiple stored versions counts once, using its most negative version.
    """
    warehouse = open_warehouse(spark, source)
    comments = _read_comments(warehouse)
    valences = (
        _score_terms(comments, _read_lexicon(warehouse), reach)
        .groupBy("digest")
        .agg(F.sum("weight").alias("valence"))
    )
    scored = skew_join(comments.drop("comment_text"), valences, "digest", "left")
    return summarize_valences(scored.fillna({"valence": 0}), warehouse)


def tone_drivers(
    spark: SparkSession, source: Source, top: int = 5, reach: int = 5
) -> DataFrame:
    """Return the ``top`` positive and ``top`` negative sentiment terms for each channel.

    Terms are matched as in ``lexicon_sentiment``, with ``negated`` matches listed separately. A
    term counts once per comment that contains it in any version. ``pull`` is ``comment_total``
    times the term's weight. Each ``side`` is ranked by descending absolute pull, then by term.
    """
    warehouse = open_warehouse(spark, source)
    comments = _read_comments(warehouse)
    terms = _score_terms(comments, _read_lexicon(warehouse), reach).distinct()
    by_video = (
        skew_join(comments.drop("comment_text"), terms, "digest")
        .groupBy("video_id", "term", "negated", "weight")
        .agg(countDistinct("comment_id").alias("comment_total"))
    )
    polarity = when(col("weight") > 0, "praise").otherwise("blame")
    by_channel = (
        join_video_channels(by_video, warehouse)
        .groupBy("channel_id", polarity.alias("side"), "term", "negated")
        .agg(
            F.sum("comment_total").alias("comment_total"),
            F.sum(col("comment_total") * col("weight")).alias("pull"),
        )
    )
    return top_per_group(
        by_channel, ["channel_id", "side"], [F.abs("pull").desc(), "term"], top
    )


def _read_lexicon(warehouse: Warehouse) -> DataFrame:
    """Read the latest ``weight`` and ``negates`` per ``term``, filling nulls with 0 and false.

    The clause delimiter is added as a term so that the same lookup also finds clause boundaries.
    """
    entries = warehouse.read(TONE_LEXICON)
    entries = entries.filter(
        is_non_empty(col("term")) & ~col("term").contains(CLAUSE_END)
    )
    latest_entries = last_per_group(entries, ["term"], ["entry_id"]).drop("entry_id")
    clause_end = warehouse.spark.range(1).select(lit(CLAUSE_END).alias("term"))
    terms = union_all([latest_entries, clause_end]).fillna(
        {"weight": 0, "negates": False}
    )
    return materialize(terms, "lexicon")


def _read_comments(warehouse: Warehouse) -> DataFrame:
    """Read comments with a non-null ID, video ID and text, adding the text's SHA-256 ``digest``."""
    specs = [
        COMMENTS,
        *([ENGLISH_COMMENTS] if warehouse.table(ENGLISH_COMMENTS).exists() else []),
    ]
    df = union_all(map(warehouse.read, specs)).select(
        "video_id", "comment_id", "comment_text"
    )
    return df.dropna().withColumn("digest", unhex(sha2("comment_text", 256)))


def _score_terms(comments: DataFrame, lexicon: DataFrame, reach: int) -> DataFrame:
    """Match weighted terms in each distinct text, flipping the sign of ``negated`` weights."""
    texts = comments.select("digest", "comment_text").distinct()
    texts = with_columns_computed_once(
        texts, {"words": tokenize_comment(col("comment_text"))}
    )
    window = Window.partitionBy("digest").orderBy("start")
    scope_end = when(col("negates"), col("end") + reach).when(
        col("term") == CLAUSE_END, 0
    )
    negation_end = last(scope_end, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_negated = (col("start") < zeroifnull(negation_end)) & ~col("term").rlike(
        r"^\p{So}$"
    )
    signed_weight = when(col("negated"), -1).otherwise(1) * col("weight").cast("bigint")
    return (
        find_phrases(texts, "digest", lexicon)
        .withColumn("negated", is_negated)
        .filter("weight <> 0")
        .select("digest", "term", "negated", signed_weight.alias("weight"))
    )
