"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from clipyard.model import RESPONSES
from clipyard.operators.joins import anti_join, semi_join, skew_join
from clipyard.plans.extract import src_channels, src_videos
from clipyard.plans.performance import top_videos_per_channel
from clipyard.plans.views import channel_videos
from clipyard.sources.responses import current_responses
from clipyard.storage.warehouse import read_table


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "join",
    [
        lambda df, keys_df: skew_join(df, keys_df.groupBy("key").count(), "key"),
        lambda df, keys_df: semi_join(df, keys_df, "key"),
        lambda df, keys_df: anti_join(df, keys_df, "key"),
        lambda df, keys_df: skew_join(
            df, keys_df.groupBy("key").count(), "key", "left"
        ),
    ],
    ids=["inner", "semi", "anti", "left"],
)
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, settings, plan, join
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 40_000, 1, 8).withColumn("key", least("id", lit(500)))
    result_df = (
        join(skewed_df, spark.range(250, 750).toDF("key"))
        .groupBy("key")
        .agg(F.max(F.hash("*")))
    )
    result_df.collect()
    assert "skew=true" in plan(result_df)


@pytest.mark.usefixtures("many_partitions")
def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan):
    current_df = current_responses(read_table(spark, sample, RESPONSES))
    for df in (current_df, top_videos_per_channel(spark, sample)):
        assert re.search(r"WindowGroupLimit .* Partial", plan(df))


def test_parses_json_once_and_pushes_down_endpoint_filter(spark, sample, plan):
    plan_text = plan(src_channels(spark, sample))
    assert (
        len(re.findall(r"from_json\([^\n]*?nextPageToken,StringType", plan_text)) == 1
    )
    assert "EqualTo(endpoint,channels)" in plan_text
