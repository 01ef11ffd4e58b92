"""Cluster videos into topics using their titles and descriptions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    avg,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    log,
    sort_array,
    struct,
)

from clipyard.functions.numbers import ratio
from clipyard.functions.text import words
from clipyard.learning.support import assign_clusters, report_quality
from clipyard.model import VIDEOS
from clipyard.operators.joins import skew_join
from clipyard.operators.lineage import materialize, with_columns_computed_once
from clipyard.operators.ranking import top_per_group
from clipyard.plans.views import listing_channels
from clipyard.storage.warehouse import Source, open_warehouse

_WORDS_PER_TOPIC = 5
# Keeps the IDF of a word found in every video above 0: a zero vector has no cosine distance.
_MIN_WEIGHT = 0.01


def video_topics(
    spark: SparkSession,
    source: Source,
    topics: int = 12,
    dimensions: int = 2**14,
    seed: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Assign each video with at least one word to a topic, described by its top keywords.

    Videos are clustered by cosine distance between TF-IDF vectors. Words are hashed into
    ``dimensions`` buckets, so no vocabulary is built and no word is dropped. Channels are used only
    for evaluation, with metrics written to ``output``: two videos from the same channel should
    share a topic more often than two random videos.
    """
    warehouse = open_warehouse(spark, source)
    text = concat_ws(" ", "video_name", "description")
    documents_df = materialize(
        with_columns_computed_once(
            warehouse.read(VIDEOS), {"words": array_distinct(words(text))}
        )
        .filter(array_size("words") > 0)
        .select("video_id", "words"),
        "documents",
    )
    # Initialize each centroid from a single video. The default k-means|| averages many videos into
    # one centroid, which is then close to every sparse vector and absorbs several topics.
    kmeans = KMeans(
        k=topics, seed=seed, initMode="random", distanceMeasure="cosine", tol=1e-3
    )
    kmeans.setPredictionCol("topic")
    clustered_df = assign_clusters(
        _with_tf_idf(documents_df, dimensions), "video_id", kmeans
    )

    metrics_df = _compute_same_topic_rates(clustered_df, listing_channels(warehouse))
    report_quality("video_topics", metrics_df, output)
    # Safe to broadcast: there is only one description per topic.
    joined_df = clustered_df.join(broadcast(_describe_topics(clustered_df)), "topic")
    return joined_df.select("video_id", "topic", "topic_words")


def _with_tf_idf(documents_df: DataFrame, dimensions: int) -> DataFrame:
    if documents_df.isEmpty():
        return documents_df
    hashing_tf = HashingTF(numFeatures=dimensions, inputCol="words", outputCol="tf")
    tf_df = hashing_tf.transform(documents_df)
    idf_weights = IDF(inputCol="tf").fit(tf_df).idf + _MIN_WEIGHT
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="tf", outputCol="features"
    )
    return idf_scaler.transform(tf_df).drop("tf")


def _describe_topics(clustered_df: DataFrame) -> DataFrame:
    """Return each topic's top keywords, ranked by in-topic frequency times log lift."""
    topic_sizes_df = clustered_df.groupBy("topic").agg(count("*").alias("topic_videos"))
    total_videos = clustered_df.agg(count("*")).scalar()
    # Window partitions stay small: each word has at most one row per topic.
    document_frequency = F.sum("count").over(Window.partitionBy("word"))
    lift = (col("count") / col("topic_videos")) / (col("word_videos") / total_videos)
    word_scores_df = (
        clustered_df.select("topic", explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
        .withColumn("word_videos", document_frequency)
        .join(broadcast(topic_sizes_df), "topic")
        .withColumn("score", col("count") * log(lift))
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        top_per_group(
            word_scores_df, ["topic"], [desc("score"), "word"], _WORDS_PER_TOPIC
        )
        .groupBy("topic")
        .agg(array_join(ranked_words, " ").alias("topic_words"))
    )


def _compute_same_topic_rates(
    clustered_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Compute the fraction of video pairs that share a topic, as a channel average and overall."""

    def compute_rate(videos_df: DataFrame, *keys: str) -> DataFrame:
        n = col("count").cast("double")
        same_topic_rate = ratio(F.sum(n * (n - 1)), F.sum(n) * (F.sum(n) - 1))
        return (
            videos_df.groupBy(*keys, "topic")
            .count()
            .groupBy(*keys)
            .agg(same_topic_rate.alias("share"))
        )

    channel_rates_df = compute_rate(
        skew_join(listings_df, clustered_df, "video_id"), "channel_id"
    )
    mean_rate_df = channel_rates_df.agg(avg("share").alias("within_channels"))
    return mean_rate_df.withColumn("overall", compute_rate(clustered_df).scalar())
