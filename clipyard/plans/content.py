"""Video title and description analytics: hashtags, keywords and re-upload detection."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    concat_ws,
    count,
    countDistinct,
    explode,
    log,
)

from clipyard.functions.numbers import total
from clipyard.functions.text import hashtags, words
from clipyard.model import VIDEOS
from clipyard.operators.joins import skew_join
from clipyard.operators.lineage import materialize, with_columns_computed_once
from clipyard.operators.ranking import top_per_group
from clipyard.operators.similarity import near_duplicates
from clipyard.plans.views import listing_channels, uploads
from clipyard.storage.warehouse import Source, open_warehouse, read_table

# Round scores to this many decimals when ranking, so floating-point noise does not break ties.
_SCORE_DECIMALS = 9


def hashtag_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute video, channel, view and like totals for each hashtag in titles and descriptions."""
    warehouse = open_warehouse(spark, source)
    hashtag = explode(hashtags(concat_ws("\n", "video_name", "description"))).alias(
        "hashtag"
    )
    video_hashtags = materialize(
        warehouse.read(VIDEOS).select("video_id", "view_count", "like_count", hashtag),
        "hashtags",
    )
    hashtag_stats = video_hashtags.groupBy("hashtag").agg(
        count("*").alias("video_count"),
        total("view_count").alias("total_views"),
        total("like_count").alias("total_likes"),
    )
    channel_counts = (
        skew_join(listing_channels(warehouse), video_hashtags, "video_id")
        .groupBy("hashtag")
        .agg(countDistinct("channel_id").alias("channel_count"))
    )
    return (
        hashtag_stats.join(channel_counts, "hashtag", "left")
        .fillna({"channel_count": 0})
        .select("hashtag", "video_count", "channel_count", "total_views", "total_likes")
    )


def channel_keywords(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """Return each channel's top title keywords by TF-IDF, treating each channel as a document."""
    titles = uploads(open_warehouse(spark, source), "video_name")
    term_freq = materialize(
        titles.select("channel_id", explode(words(col("video_name"))).alias("word"))
        .groupBy("channel_id", "word")
        .agg(count("*").alias("uses")),
        "word-uses",
    )
    num_channels = term_freq.agg(countDistinct("channel_id")).scalar()
    doc_freq = term_freq.groupBy("word").agg(count("*").alias("channels"))
    tf_idf = col("uses") * log(num_channels / col("channels"))
    scored = skew_join(term_freq, doc_freq, "word").withColumn("score", tf_idf)
    order_by = [F.round("score", _SCORE_DECIMALS).desc(), "word"]
    ranked = top_per_group(scored, ["channel_id"], order_by, limit)
    return ranked.select("channel_id", "place", "word", "uses", "score")


def reupload_candidates(
    spark: SparkSession,
    source: Source,
    min_similarity: Fraction = Fraction(4, 5),
    max_length_difference_s: int = 2,
    min_words: int = 3,
) -> DataFrame:
    """Find all video pairs with similar title tokens and duration, within or across channels.

    Titles with fewer than ``min_words`` distinct words, such as "Live", are skipped as too generic.
    """
    videos = read_table(spark, source, VIDEOS).filter(col("duration_s").isNotNull())
    titles = (
        with_columns_computed_once(
            videos, {"tokens": array_distinct(words(col("video_name")))}
        )
        .filter(array_size("tokens") >= min_words)
        .select(
            col("video_id").alias("id"), "tokens", col("duration_s").alias("measure")
        )
    )
    pairs = near_duplicates(titles, min_similarity, max_length_difference_s)
    return pairs.toDF("video_a", "video_b", "similarity")
