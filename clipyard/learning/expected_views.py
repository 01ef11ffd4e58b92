"""Predict video view counts with ridge regression."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    length,
    lit,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from clipyard.learning.support import report_quality
from clipyard.model import CHANNELS, VIDEOS
from clipyard.operators.joins import skew_join
from clipyard.operators.lineage import materialize
from clipyard.plans.views import listing_channels
from clipyard.storage.warehouse import Source, Warehouse, open_warehouse

# Number of training videos at which a channel's mean label gets a shrinkage weight of 0.5.
_SHRINKAGE_PRIOR_VIDEOS = 2
_RIDGE_PENALTY = 0.01
_SHORT_VIDEO_S = 60
# Features are summed as decimals and coefficients are rounded to this many places, so that
# predictions do not depend on task completion order.
_DECIMALS = 7


def predict_video_views(
    spark: SparkSession,
    source: Source,
    cutoff: str = "2024-01-01",
    output: str | None = None,
) -> DataFrame:
    """Predict views for videos published on or after ``cutoff``, training on earlier videos.

    A ridge regression predicts ``log(1 + views)`` from the video's duration, caption status and
    text lengths, and from its channels' subscribers and historical views. Residuals identify over-
    and underperformers. The RMSE of the model and of a baseline that always predicts the training
    mean are written to ``output``.
    """
    examples_df = materialize(
        _build_examples(open_warehouse(spark, source), cutoff), "examples"
    )
    train_df = examples_df.filter("is_training")
    train_mean = train_df.agg(avg("actual_log_views")).first()[0]
    prediction = lit(0.0) if train_mean is None else _fit_ridge_regression(train_df)
    predictions_df = examples_df.filter("NOT is_training").select(
        "video_id", "actual_log_views", prediction.alias("predicted_log_views")
    )

    def rmse(predicted: Column) -> Column:
        return sqrt(avg(F.pow(predicted - col("actual_log_views"), 2)))

    metrics_df = predictions_df.agg(
        count("*").alias("scored_videos"),
        rmse(col("predicted_log_views")).alias("rmse"),
        rmse(lit(train_mean or 0.0)).alias("baseline_rmse"),
    )
    report_quality("predict_video_views", metrics_df, output)
    return predictions_df


def _fit_ridge_regression(train_df: DataFrame) -> Column:
    """Fit the regression in one pass and return a prediction expression over ``inputs``."""
    regression = LinearRegression(
        labelCol="actual_log_views", regParam=_RIDGE_PENALTY, solver="normal"
    )
    model = regression.fit(train_df.withColumn("features", array_to_vector("inputs")))
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    dot_product = sum(col("inputs")[i] * weight for i, weight in enumerate(weights))
    return greatest(dot_product + round(model.intercept, _DECIMALS), lit(0.0))


def _build_examples(warehouse: Warehouse, cutoff: str) -> DataFrame:
    """Build the label and ``inputs`` feature array for each valid video, imputing nulls with 0."""
    videos_df = (
        warehouse.read(VIDEOS)
        .filter("published_at IS NOT NULL AND view_count >= 0")
        .withColumn(
            "is_training", col("published_at") < lit(cutoff).cast("timestamp_ntz")
        )
        .withColumn("actual_log_views", log1p("view_count"))
        .withColumns(
            {"title_size": length("video_name"), "text_size": length("description")}
        )
    )
    duration = col("duration_s")
    log_subscribers = col("log_subscribers")
    shrinkage_weight = col("trust")
    features = [
        col("record"),
        shrinkage_weight,
        log_subscribers,
        log_subscribers * shrinkage_weight,
        log_subscribers.isNull(),
        when(log_subscribers.isNull(), shrinkage_weight),
        log1p(duration),
        duration.isNull(),
        duration < _SHORT_VIDEO_S,
        col("caption_status") == "true",
        log1p("title_size"),
        log1p("text_size"),
    ]
    feature_array = array(*[zeroifnull(feature.cast("double")) for feature in features])
    joined_df = videos_df.join(
        _build_channel_features(warehouse, videos_df), "video_id", "left"
    )
    return joined_df.select(
        "video_id", "is_training", "actual_log_views", feature_array.alias("inputs")
    )


def _build_channel_features(warehouse: Warehouse, videos_df: DataFrame) -> DataFrame:
    """Compute channel-level features for each video, averaged over its channels.

    ``record`` is a smoothed target encoding: the channel's mean training label times the shrinkage
    weight ``trust``, which grows from 0 to 1 with the label count. Each training video's own label
    is excluded (leave-one-out) to prevent target leakage.
    """
    label = _to_decimal(when(col("is_training"), col("actual_log_views")))
    listings_df = skew_join(
        listing_channels(warehouse),
        videos_df.select("video_id", label.alias("label")),
        "video_id",
    )
    channel_stats_df = (
        listings_df.groupBy("channel_id")
        .agg(count("label").alias("labels"), F.sum("label").alias("label_sum"))
        .join(
            warehouse.read(CHANNELS).select("channel_id", "subscriber_count"),
            "channel_id",
        )
    )
    leave_one_out_count = col("labels") - col("label").isNotNull().cast("int")
    leave_one_out_sum = (zeroifnull("label_sum") - zeroifnull("label")).cast("double")
    channel_features = {
        "record": leave_one_out_sum / (leave_one_out_count + _SHRINKAGE_PRIOR_VIDEOS),
        "trust": leave_one_out_count / (leave_one_out_count + _SHRINKAGE_PRIOR_VIDEOS),
        "log_subscribers": log1p("subscriber_count"),
    }
    mean_exprs = [
        avg(_to_decimal(expr)).cast("double").alias(name)
        for name, expr in channel_features.items()
    ]
    return (
        skew_join(listings_df, channel_stats_df, "channel_id")
        .groupBy("video_id")
        .agg(*mean_exprs)
    )


def _to_decimal(value: Column) -> Column:
    return value.cast(f"decimal(12, {_DECIMALS})")
