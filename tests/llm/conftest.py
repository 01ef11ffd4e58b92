"""Spark configuration for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Reduce shuffle partitions, since task startup dominates runtime on tiny inputs."""
    settings({"spark.sql.shuffle.partitions": "3"})
