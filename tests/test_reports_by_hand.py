"""Test reports on a few synthetic videos against hand-calculated results."""

from datetime import datetime, timedelta

from clipyard.plans.performance import breakout_videos, view_concentration
from clipyard.plans.publishing import upload_cadence
from tests.builders import build_channel_tables, write_tables
from tests.compare import assert_rows_equal

SECONDS_PER_DAY = 86_400.0


def channels(folder, **uploads):
    """Write tables from each channel's (days since Sunday, 24 December 2023, views) pairs."""

    def build_video(video_id, days, views):
        published_at = (
            None if days is None else datetime(2023, 12, 24) + timedelta(days)
        )
        return {"video_id": video_id, "published_at": published_at, "view_count": views}

    videos_by_channel = {
        channel: [
            build_video(f"{channel}{n:02d}", *pair) for n, pair in enumerate(pairs)
        ]
        for channel, pairs in uploads.items()
    }
    return write_tables(
        folder,
        **build_channel_tables(
            {
                channel: [*videos, videos[0]]
                for channel, videos in videos_by_channel.items()
            }
        ),
    )


def test_upload_cadence(spark, tmp_path):
    # The gaps are 1, 0, 13 and 8 days. The third week is the first of 2024; the fourth is empty.
    days = [0, 1, 1, 14, 22, None]
    folder = channels(
        tmp_path, steady=[(day, 1) for day in days], single=[(0, 1), (None, 1)]
    )
    assert_rows_equal(
        upload_cadence(spark, folder),
        [("steady", 5, 4.5 * SECONDS_PER_DAY, 13 * SECONDS_PER_DAY, 3)],
    )


def test_breakout_videos(spark, tmp_path):
    # The median of the first ten is 5.5. Then 55 replaces 1 in the window, raising it to 6.5.
    views = [1, 2, 3, 4, 5, 6, 7, 8, 9, 1000, 55, 64]
    folder = channels(tmp_path, hit=enumerate(views), unseen=enumerate([0] * 10 + [99]))
    assert_rows_equal(breakout_videos(spark, folder), [("hit", "hit10", 55, 5.5, 10.0)])


def test_view_concentration(spark, tmp_path):
    # Gini: the six pairwise differences of 0, 10, 20 and 70 sum to 220, divided by 4 * 100.
    uneven = [(0, views) for views in (0, 10, 20, 70, -5, None)]
    folder = channels(tmp_path, uneven=uneven, even=[(0, 3)] * 5, unseen=[(0, 0)])
    expected = [("uneven", 4, 0.7, 2, 0.55), ("even", 5, 0.2, 4, 0.0)]
    assert_rows_equal(view_concentration(spark, folder), expected)
