"""Repeatable clustering, and reporting how good a model is."""

from __future__ import annotations

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clipyard.operators.lineage import materialize
from clipyard.storage.table import publish

_POINTS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 8

logger = logging.getLogger(__name__)


def assign_clusters(points: DataFrame, id_column: str, kmeans: KMeans) -> DataFrame:
    """Train ``kmeans`` on all ``points`` and replace their ``features`` by its label column.

    K-means draws its first centres partition by partition. The points are therefore laid out by
    their ids and their number alone, which makes the result independent of files and cluster size.
    """
    count = points.count()
    if count == 0:
        return points.withColumn(kmeans.getPredictionCol(), lit(0)).drop("features")
    partitions = max(_MIN_PARTITIONS, math.ceil(count / _POINTS_PER_PARTITION))
    arranged = (
        points.repartition(partitions, id_column)
        .sortWithinPartitions(id_column)
        .persist()
    )
    try:
        model = kmeans.fit(arranged.select("features"))
        return materialize(model.transform(arranged).drop("features"), "clusters")
    finally:
        arranged.unpersist()


def report_quality(model_name: str, measures: DataFrame, output: str | None) -> None:
    """Write the one row of ``measures`` to ``output`` and log it."""
    logger.info(
        "%s: %s", model_name, publish(measures, output, "quality").first().asDict()
    )
