"""Joins shared by reports, linking channels, videos and comments.

A video is attributed to the owner of each playlist that lists it. The playlist item's own
``channel_id`` is ignored because it may identify the uploader rather than the playlist owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, countDistinct

from clipyard.functions.text import is_non_empty
from clipyard.model import CHANNELS, COMMENTS, PLAYLIST_ITEMS, PLAYLISTS, VIDEOS
from clipyard.operators.joins import skew_join
from clipyard.storage.warehouse import Source, Warehouse, open_warehouse


def channel_videos(spark: SparkSession, source: Source) -> DataFrame:
    """Join stored videos to their channels and playlists, with one row per playlist item."""
    warehouse = open_warehouse(spark, source)
    joined = skew_join(
        _join_channel_playlist_items(warehouse), warehouse.read(VIDEOS), "video_id"
    )
    return joined.select("channel_id", "channel_name", "playlist_id", *VIDEOS.columns)


def listing_channels(warehouse: Warehouse) -> DataFrame:
    """Return distinct ``(channel_id, video_id)`` pairs for all listed videos, stored or not."""
    return (
        _join_channel_playlist_items(warehouse)
        .select("channel_id", "video_id")
        .distinct()
    )


def uploads(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return each channel's distinct stored videos, with the given video columns."""
    videos = warehouse.read(VIDEOS).select("video_id", *columns)
    return skew_join(listing_channels(warehouse), videos, "video_id")


def comments_with_author(warehouse: Warehouse) -> DataFrame:
    """Return stored comments with a non-empty author."""
    return warehouse.read(COMMENTS).filter(is_non_empty(col("author")))


def join_video_channels(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``channel_id`` by joining on ``video_id``, repeating each row per matching channel."""
    return skew_join(df, uploads(warehouse), "video_id")


def stored_comment_counts(warehouse: Warehouse) -> DataFrame:
    """Count distinct comments per ``video_id`` as ``stored_comments``."""
    comments_by_video = warehouse.read(COMMENTS).groupBy("video_id")
    return comments_by_video.agg(countDistinct("comment_id").alias("stored_comments"))


def _join_channel_playlist_items(warehouse: Warehouse) -> DataFrame:
    channels = warehouse.read(CHANNELS).select("channel_id", "channel_name")
    items = warehouse.read(PLAYLIST_ITEMS).drop("channel_id")
    return channels.join(warehouse.read(PLAYLISTS), "channel_id").join(
        items, "playlist_id"
    )
