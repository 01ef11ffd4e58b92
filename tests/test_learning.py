"""Test that models beat their baselines on held-out data, avoid data leakage and are deterministic."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from clipyard.definitions import load_definition
from clipyard.learning.expected_views import predict_video_views
from clipyard.learning.recommendations import recommend_channels
from clipyard.learning.segments import segment_channels
from clipyard.learning.topics import video_topics
from clipyard.model import STORED_TABLES
from clipyard.storage.table import Table
from tests.builders import append_stream_file, build_channel_tables, write_tables
from tests.compare import assert_rows_equal, run_sql

CUTOFF = datetime(2024, 1, 1)
UPLOADS_SUBQUERY = f"({load_definition('channel_uploads')}) AS video"
MODELS = [predict_video_views, segment_channels, recommend_channels, video_topics]


def read_stored_tables(folder):
    return {
        spec.name: run_sql(folder, f"FROM {spec.name}")[1] for spec in STORED_TABLES
    }


def reported(spark, folder):
    return spark.read.parquet(*Table(spark, str(folder), "").paths()).first()


@pytest.mark.parametrize("model", MODELS)
def test_results_are_independent_of_file_layout_and_partitioning(
    spark, awkward, tmp_path, settings, model
):
    expected = model(spark, awkward).collect()
    for spec, rows in zip(STORED_TABLES, read_stored_tables(awkward).values()):
        random.Random(5).shuffle(rows)
        for part in range(3):
            append_stream_file(tmp_path, spec, rows[part::3])
    settings(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    assert expected and all(None not in row for row in expected)
    assert_rows_equal(model(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("copies", [0, 1, 3])
@pytest.mark.parametrize("model", MODELS)
def test_models_handle_insufficient_training_data(spark, tmp_path, model, copies):
    shared_fields = {"video_name": "same", "view_count": 1, "duration_s": 1}
    years = [2024, 2023, 2023][:copies]
    videos = [
        {"video_id": f"v{n}", "published_at": datetime(y, 1, 1)}
        for n, y in enumerate(years)
    ]
    data_dir = write_tables(
        tmp_path,
        **build_channel_tables({v["video_id"]: [v | shared_fields] for v in videos}),
    )
    expected_counts = {predict_video_views: min(copies, 1), recommend_channels: 0}
    assert model(spark, data_dir).dropna().count() == expected_counts.get(model, copies)


def test_view_model_beats_training_mean_baseline(spark, sample, tmp_path):
    from_clause = "FROM videos WHERE view_count >= 0 AND published_at IS NOT NULL"
    videos = run_sql(
        sample, f"SELECT video_id, ln(1 + view_count), published_at {from_clause}"
    )[1]
    train_mean = np.mean(
        [log_views for _, log_views, published_at in videos if published_at < CUTOFF]
    )
    scored = predict_video_views(spark, sample, output=str(tmp_path)).collect()
    assert_rows_equal(
        [row[:2] for row in scored], [row[:2] for row in videos if row[2] >= CUTOFF]
    )

    actual, predicted = np.array([row[1:] for row in scored]).T
    rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert rmse < 0.7 * baseline_rmse
    assert reported(spark, tmp_path)[:3] == pytest.approx(
        (len(scored), rmse, baseline_rmse)
    )


def test_view_model_has_no_target_leakage(spark, awkward, tmp_path):
    tables = read_stored_tables(awkward)
    tables["channels"] = [(*row[:-1], 1) for row in tables["channels"]]
    tables["videos"] = [
        (
            row
            if row[3] and row[3] < CUTOFF
            else (*row[:4], row[4] and row[4] * 7, 1, 1, 1, *row[8:])
        )
        for row in tables["videos"]
    ]
    perturbed_df = predict_video_views(spark, write_tables(tmp_path, **tables))
    original_df = predict_video_views(spark, awkward)
    assert_rows_equal(
        perturbed_df.drop("actual_log_views"), original_df.drop("actual_log_views")
    )


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, sample):
    features = "subscriber_count, count(*), avg(video.view_count), avg(duration_s)"
    join_clause = f"channels JOIN {UPLOADS_SUBQUERY} USING (channel_id)"
    query = f"SELECT channel_id, {features} FROM {join_clause} GROUP BY ALL ORDER BY 1"
    rows = [row for row in run_sql(sample, query)[1] if None not in row]
    log_features = np.log1p([row[1:] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    ids, labels, distances = map(
        np.array, zip(*sorted(segment_channels(spark, sample).collect()))
    )
    assert list(ids) == [row[0] for row in rows] and set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert distances == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1)
    )
    assert (distances**2).sum() < 0.5 * (points**2).sum()


def test_recommendations_exclude_seen_channels_and_beat_popularity_baseline(
    spark, sample, tmp_path
):
    join_clause = f"video_comments AS c JOIN {UPLOADS_SUBQUERY} USING (video_id)"
    query = f"SELECT author, channel_id, min(c.published_at) AS t FROM {join_clause} GROUP BY ALL"
    seen = defaultdict(set)
    held_out = defaultdict(set)
    recs_by_author = defaultdict(dict)
    for author, channel, first_comment_at in run_sql(sample, query)[1]:
        if author and first_comment_at:
            (seen if first_comment_at < CUTOFF else held_out)[author].add(channel)
    author_counts = Counter(
        channel for channels in seen.values() for channel in channels
    )
    popular = sorted(
        author_counts, key=lambda channel: (-author_counts[channel], channel)
    )
    for author, rank, channel in recommend_channels(
        spark, sample, output=str(tmp_path)
    ).collect():
        recs_by_author[author][rank] = channel

    assert recs_by_author.keys() == seen.keys()
    hits = []
    for author, recs in recs_by_author.items():
        unseen = [channel for channel in popular if channel not in seen[author]]
        assert sorted(recs) == list(range(1, min(10, len(unseen)) + 1))
        assert len(set(recs.values()) & set(unseen)) == len(recs)
        if held_out[author] & set(unseen):
            hits.append(
                [
                    bool(held_out[author] & set(top_k))
                    for top_k in (recs.values(), unseen[:10])
                ]
            )
    hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert hit_rate > 1.1 * baseline_hit_rate
    assert reported(spark, tmp_path)[:3] == pytest.approx(
        (len(hits), hit_rate, baseline_hit_rate)
    )


def test_recommendations_are_independent_of_training_interaction_order(
    spark, sample, tmp_path
):
    tables = read_stored_tables(sample)
    tables["video_comments"] = [
        (
            *row[:-1],
            datetime(2000, 1, 1) + (CUTOFF - row[-1]) if row[-1] < CUTOFF else row[-1],
        )
        for row in tables["video_comments"]
        if row[-1]
    ]
    time_reversed_df = recommend_channels(spark, write_tables(tmp_path, **tables))
    assert_rows_equal(time_reversed_df, recommend_channels(spark, sample))


def test_recommendations_avoid_quadratic_self_join_for_high_activity_bot(
    spark, tmp_path
):
    """A self-join on the bot's channels would produce five billion pairs."""
    channels = [f"c{n:06d}" for n in range(100_002)]
    interactions = [("bot", channel) for channel in channels[2:]]
    interactions += [
        ("fan", channels[0]),
        ("fan", channels[1]),
        ("newcomer", channels[1]),
    ]
    comments = [
        (f"{author}-{c}", c, "Text", author, datetime(2023, 1, 1))
        for author, c in interactions
    ]
    tables = build_channel_tables(
        {channel: [{"video_id": channel}] for channel in channels}
    )
    result = recommend_channels(
        spark, write_tables(tmp_path, **tables, video_comments=comments)
    )
    recs = {(author, rank): channel for author, rank, channel in result.collect()}
    assert Counter(author for author, _ in recs) == {
        "bot": 2,
        "fan": 10,
        "newcomer": 10,
    }
    assert {recs["bot", 1], recs["bot", 2]} == set(channels[:2])
    assert recs["newcomer", 1] == channels[0]


def test_recommendations_use_sparse_cooccurrence_for_large_community_and_hot_channel(
    spark, tmp_path
):
    """Any two channels share very few authors; the decoy channels are popular but unrelated."""
    niches = [f"niche{n:03d}" for n in range(200)]
    histories = {
        f"member-{n}-{step}": [
            f"wide{(n + offset) % 400}" for offset in (0, step, 2 * step + 60)
        ]
        for n in range(400)
        for step in range(1, 61)
    }
    histories |= {f"fan-{n}": ["hot", niches[n % 200]] for n in range(2000)}
    histories |= {f"passer-{n}": [f"decoy{n % 10}"] for n in range(2000)}
    histories |= {"newcomer": ["hot"], "regular": ["hot", *niches[:195]]}
    interactions = [
        (author, channel)
        for author, channels in histories.items()
        for channel in channels
    ]
    comments = [
        (f"{author}-{c}", c, "Text", author, datetime(2023, 1, 1))
        for author, c in interactions
    ]
    tables = build_channel_tables(
        {channel: [{"video_id": channel}] for _, channel in interactions}
    )
    result = recommend_channels(
        spark, write_tables(tmp_path, **tables, video_comments=comments)
    )

    recs = defaultdict(list)
    counts_by_group = defaultdict(Counter)
    for author, _, channel in sorted(result.collect()):
        recs[author].append(channel)
        counts_by_group[author.split("-")[0]][channel.rstrip("0123456789")] += 1
    assert (counts_by_group["member"], counts_by_group["fan"]) == (
        {"wide": 240_000},
        {"niche": 20_000},
    )
    assert all(
        len(set(recs[name]) - set(channels)) == 10
        for name, channels in histories.items()
    )
    assert recs["newcomer"] == niches[:10]
    assert recs["regular"] == niches[195:] + [f"decoy{n}" for n in range(5)]
    assert recs["passer-9"] == ["hot"] + [f"decoy{n}" for n in range(9)]


def test_recommendations_favor_own_community_among_many_disjoint_communities(
    spark, tmp_path
):
    rng = random.Random(1)
    interactions = [
        (f"{community}-{author}", f"{community}-{channel}")
        for community in range(2000)
        for author in range(12)
        for channel in rng.sample(range(15), 3)
    ]
    comments = [
        (f"{author}/{c}", c, "Text", author, datetime(2023, 1, 1))
        for author, c in interactions
    ]
    tables = build_channel_tables(
        {channel: [{"video_id": channel}] for _, channel in interactions}
    )
    result = recommend_channels(
        spark, write_tables(tmp_path, **tables, video_comments=comments)
    )
    same_community_expr = "int(split(author, '-')[0] = split(channel_id, '-')[0])"
    rec_count, same_community_rate = result.selectExpr(
        "count(*)", f"avg({same_community_expr})"
    ).first()
    assert rec_count == 240_000 and same_community_rate > 0.9


def test_no_segment_is_empty_with_few_distinct_points(spark, tmp_path):
    videos = [
        {"video_id": f"v{n}", "view_count": n % 3, "duration_s": 1} for n in range(60)
    ]
    data_dir = write_tables(
        tmp_path,
        **build_channel_tables({video["video_id"]: [video] for video in videos}),
    )
    result = segment_channels(spark, data_dir).collect()
    assert sorted(Counter(row.segment for row in result).values()) == [1, 1, 19, 19, 20]
    assert max(row.distance for row in result) < 1e-9


def test_topics_correlate_with_channels_without_channel_features(
    spark, sample, tmp_path
):
    def same_topic_rate(topics):
        return (
            sum(n * (n - 1) for n in Counter(topics).values())
            / len(topics)
            / (len(topics) - 1)
        )

    result = video_topics(spark, sample, output=str(tmp_path)).collect()
    topic_by_video = {row.video_id: row.topic for row in result}
    query = (
        "SELECT video_id, lower(concat_ws(' ', video_name, description)) FROM videos"
    )
    texts = dict(run_sql(sample, query)[1])
    assert topic_by_video.keys() == {
        video for video in texts if re.search(r"[^\W_]", texts[video])
    }
    descriptions = {row[1:] for row in result}
    assert sorted(topic for topic, _ in descriptions) == list(range(12))
    for topic, words in descriptions:
        corpus = " ".join(
            texts[video] for video in topic_by_video if topic_by_video[video] == topic
        )
        assert len({word for word in words.split() if word in corpus}) == 5

    topics_by_channel = defaultdict(list)
    for channel, video in run_sql(
        sample, f"SELECT channel_id, video_id FROM {UPLOADS_SUBQUERY}"
    )[1]:
        if video in topic_by_video:
            topics_by_channel[channel].append(topic_by_video[video])
    in_channel_rate = np.mean(
        [
            same_topic_rate(topics)
            for topics in topics_by_channel.values()
            if len(topics) > 1
        ]
    )
    overall_rate = same_topic_rate(topic_by_video.values())
    assert in_channel_rate > 4 * overall_rate
    assert reported(spark, tmp_path)[:2] == pytest.approx(
        (in_channel_rate, overall_rate)
    )
