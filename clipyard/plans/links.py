"""Graph analytics on the links between channels in video descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, zeroifnull

from clipyard.functions.text import linked_channels
from clipyard.model import CHANNEL_REQUESTS, CHANNELS, VIDEOS
from clipyard.operators.graph import breadth_first, page_rank
from clipyard.operators.joins import flag_present, semi_join, shuffle_join
from clipyard.operators.lineage import materialize
from clipyard.plans.views import listing_channels
from clipyard.storage.warehouse import Source, Warehouse, open_warehouse


def channel_influence(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Compute each channel's in-degree and PageRank in the link graph of stored channels."""
    warehouse = open_warehouse(spark, source)
    nodes = warehouse.read(CHANNELS).select(col("channel_id").alias("node"))
    edges = materialize(
        semi_join(_extract_channel_links(warehouse), nodes.toDF("dst"), "dst"), "links"
    )
    in_degrees = edges.groupBy(col("dst").alias("node")).count()
    return (
        shuffle_join(page_rank(nodes, edges, damping), in_degrees, "node", "left")
        .select("node", zeroifnull("count"), "rank")
        .toDF("channel_id", "in_links", "influence")
    )


def channel_discovery(spark: SparkSession, source: Source) -> DataFrame:
    """Return the channels reachable from the requested ones, with the minimum hop count to each.

    Channels that are not yet stored are candidates for the next harvest.
    """
    warehouse = open_warehouse(spark, source)
    stored = warehouse.read(CHANNELS).select("channel_id")
    seeds = semi_join(stored, warehouse.read(CHANNEL_REQUESTS), "channel_id")
    reachable = breadth_first(
        seeds.toDF("node"), _extract_channel_links(warehouse)
    ).toDF("channel_id", "hops")
    return flag_present(reachable, stored, "channel_id", "is_stored")


def _extract_channel_links(warehouse: Warehouse) -> DataFrame:
    """Return distinct edges from a stored channel (``src``) to another (``dst``), stored or not."""
    target = explode(linked_channels(col("description"))).alias("dst")
    mentions = warehouse.read(VIDEOS).select("video_id", target)
    return (
        shuffle_join(listing_channels(warehouse), mentions, "video_id")
        .select(col("channel_id").alias("src"), "dst")
        .filter("src <> dst")
        .distinct()
    )
