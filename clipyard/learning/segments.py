"""Segment channels into peer groups with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from clipyard.functions.numbers import exact_mean
from clipyard.learning.support import assign_clusters
from clipyard.model import CHANNELS
from clipyard.operators.lineage import materialize
from clipyard.plans.views import uploads
from clipyard.storage.warehouse import Source, Warehouse, open_warehouse

MEASURES = ("subscriber_count", "video_count", "mean_views", "mean_duration_s")

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12


def segment_channels(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster channels by subscriber count, video count, mean views and mean duration.

    The features are heavy-tailed, so they are log-transformed and standardised before k-means.
    ``distance`` is the Euclidean distance to the segment centroid; higher means less typical.
    """
    measures_df = materialize(
        _compute_log_measures(open_warehouse(spark, source)), "channel-measures"
    )
    features_df = _standardise(measures_df).withColumn(
        "features", array_to_vector(array(*MEASURES))
    )
    # The default solver for dense vectors fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        k=segments, seed=seed, tol=0.01, solver="row", predictionCol="segment"
    )
    clustered_df = _fill_empty_segments(
        assign_clusters(features_df, "channel_id", kmeans), segments
    )

    centroids_df = clustered_df.groupBy("segment").agg(
        *[avg(m).alias(f"mean_{m}") for m in MEASURES]
    )
    distance = sqrt(sum(F.pow(col(m) - col(f"mean_{m}"), 2) for m in MEASURES))
    # Safe to broadcast: there is only one centroid per segment.
    joined_df = clustered_df.join(broadcast(centroids_df), "segment")
    return joined_df.select("channel_id", "segment", distance.alias("distance"))


def _fill_empty_segments(clustered_df: DataFrame, segments: int) -> DataFrame:
    """Fill each empty segment with the lowest-ID channel from the largest segment.

    Segments can be empty when there are too few distinct points.
    """
    sizes = dict(sorted(clustered_df.groupBy("segment").count().collect()))
    for empty_segment in sorted(set(range(segments)) - set(sizes)):
        if max(sizes.values(), default=0) < 2:
            break
        largest_segment = max(sizes, key=sizes.get)
        sizes[largest_segment] -= 1
        (channel_id,) = (
            clustered_df.filter(col("segment") == largest_segment)
            .agg(F.min("channel_id"))
            .first()
        )
        label = when(col("channel_id") == channel_id, empty_segment).otherwise(
            col("segment")
        )
        clustered_df = clustered_df.withColumn("segment", label)
    return clustered_df


def _compute_log_measures(warehouse: Warehouse) -> DataFrame:
    """Compute ``log1p`` of each measure for channels with videos and no null or negative values."""
    return (
        uploads(warehouse, "view_count", "duration_s")
        .groupBy("channel_id")
        .agg(
            count("*").alias("video_count"),
            exact_mean("view_count").alias("mean_views"),
            exact_mean("duration_s").alias("mean_duration_s"),
        )
        .join(warehouse.read(CHANNELS), "channel_id")
        .select("channel_id", *[when(col(m) >= 0, log1p(m)).alias(m) for m in MEASURES])
        .dropna()
    )


def _standardise(df: DataFrame) -> DataFrame:
    moments = df.select(*[struct(avg(m), stddev_pop(m)) for m in MEASURES]).first()

    def z_score(name: str, mean: float | None, stddev: float | None) -> Column:
        return (col(name) - mean) / stddev if (stddev or 0) > _MIN_SPREAD else lit(0.0)

    return df.withColumns(
        {m: z_score(m, *stats) for m, stats in zip(MEASURES, moments)}
    )
