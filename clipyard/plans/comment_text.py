"""Comment text analytics: spam campaigns, frequent words and sentiment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    explode,
    length,
    when,
    xxhash64,
)

from clipyard.functions.lexicon import DEFAULT_LEXICON
from clipyard.functions.sentiment import TONE_SCALE, tone, valence
from clipyard.functions.text import normalize_message, is_non_empty, words
from clipyard.model import COMMENTS
from clipyard.operators.joins import semi_join
from clipyard.operators.lineage import with_columns_computed_once
from clipyard.plans.views import join_video_channels
from clipyard.storage.warehouse import Source, open_warehouse, read_table


def comment_campaigns(
    spark: SparkSession, source: Source, min_videos: int = 5, min_length: int = 20
) -> DataFrame:
    """Find likely spam campaigns: messages repeated across videos, ignoring case and spacing."""
    comments = (
        _with_messages(read_table(spark, source, COMMENTS))
        .filter(length("message") >= min_length)
        .withColumn("digest", xxhash64("message"))
    )
    # Nearly all messages are unique, so prefilter by hash count before the three distinct counts.
    # A hash collision is harmless: it only passes an extra message to the exact aggregation.
    frequent_hashes = (
        comments.groupBy("digest").count().filter(col("count") >= min_videos)
    )
    author = when(is_non_empty(col("author")), col("author"))
    return (
        semi_join(comments, frequent_hashes, "digest")
        .groupBy("message")
        .agg(
            countDistinct("video_id").alias("video_total"),
            countDistinct("comment_id").alias("comment_total"),
            countDistinct(author).alias("author_total"),
            F.min("published_at").alias("first_at"),
            F.max("published_at").alias("last_at"),
        )
        .filter(col("video_total") >= min_videos)
    )


def campaign_authors(warehouse: Warehouse) -> DataFrame:
    """Return the distinct non-empty authors of messages flagged by ``comment_campaigns``."""
    campaigns = comment_campaigns(warehouse.spark, warehouse)
    campaign_comments = semi_join(
        _with_messages(warehouse.read(COMMENTS)), campaigns, "message"
    )
    return (
        campaign_comments.select("author")
        .filter(is_non_empty(col("author")))
        .distinct()
    )


def _with_messages(comments: DataFrame) -> DataFrame:
    valid = comments.dropna(subset=["comment_id", "video_id", "comment_text"])
    return with_columns_computed_once(
        valid, {"message": normalize_message(col("comment_text"))}
    )


def approx_frequent_comment_words(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Return words with a relative frequency of at least ``1 / one_in`` in distinct comments.

    Callers should treat the counts as estimates. They are currently exact: after partial
    aggregation, the word count shuffle is small compared with the one that deduplicates comments.
    """
    comments = (
        read_table(spark, source, COMMENTS)
        .select("comment_id", "comment_text")
        .dropna()
    )
    word_counts = (
        comments.distinct()
        .select(explode(words(col("comment_text"))).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("uses"))
    )
    return word_counts.filter(
        col("uses") * one_in >= word_counts.agg(F.sum("uses")).scalar()
    )


def comment_sentiment(
    spark: SparkSession, source: Source, lexicon: Mapping[str, int] = DEFAULT_LEXICON
) -> DataFrame:
    """Compute comment sentiment per video and per channel (rows with a null ``video_id``).

    Comments are scored with ``lexicon``, which maps lowercase words and emoji to valences, and
    counted as positive, neutral or negative. ``mean_tone`` ranges from -1 to 1. A comment with
    multiple stored versions is counted once, using its most negative version to suit moderation.
    """
    warehouse = open_warehouse(spark, source)
    comments = warehouse.read(COMMENTS).dropna(
        subset=["video_id", "comment_id", "comment_text"]
    )
    scored = comments.withColumn("valence", valence(col("comment_text"), lexicon))
    return summarize_valences(scored, warehouse)


def summarize_valences(scored: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate sentiment per video and per channel, using each comment's minimum ``valence``."""
    video_stats = (
        scored.groupBy("video_id", "comment_id")
        .agg(F.min("valence").alias("valence"))
        .groupBy("video_id")
        .agg(
            count("*").alias("comment_total"),
            count_if(col("valence") > 0).alias("positive"),
            count_if(col("valence") == 0).alias("neutral"),
            count_if(col("valence") < 0).alias("negative"),
            F.sum(tone(col("valence"))).alias("tone"),
        )
    )
    count_cols = ("comment_total", "positive", "neutral", "negative")
    return (
        join_video_channels(video_stats, warehouse)
        .groupingSets(
            [["channel_id", "video_id"], ["channel_id"]], "channel_id", "video_id"
        )
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            (F.sum("tone") / TONE_SCALE / F.sum("comment_total")).alias("mean_tone"),
        )
    )
