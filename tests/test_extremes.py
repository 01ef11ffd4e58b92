"""Test reports with the minimum and maximum counts and timestamps that the columns can hold."""

import itertools
from datetime import datetime

import pytest
from clipyard.plans.performance import approx_video_quantiles
from tests.builders import (
    channel_item,
    build_channel_tables,
    response,
    video_item,
    write_tables,
)

EXTREME_COUNTS = [2**63 - 1, 2**63 - 2, -(2**63), 0, 1]
EXTREME_TIMESTAMPS = [
    datetime.min,
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59),
    datetime.max,
]
# The other jobs are excluded: DuckDB fails or rounds when their sums and differences overflow 64 bits.
SQL_DEFINED_JOBS = {
    "check_target_limits",
    "comment_coverage",
    "comment_delay",
    "commenter_retention",
    "stream_comment_bursts",
    "upload_cadence",
}


@pytest.fixture(scope="module")
def extreme(tmp_path_factory):
    values = itertools.product([1, 1, 1, *EXTREME_COUNTS], EXTREME_TIMESTAMPS)
    videos = [
        dict.fromkeys(
            ("view_count", "like_count", "comment_count", "duration_s"), count
        )
        | {
            "video_id": f"v{n:03}",
            "video_name": "one two #three",
            "published_at": timestamp,
        }
        for n, (count, timestamp) in enumerate(
            [(1, EXTREME_TIMESTAMPS[0])] * 9 + list(values)
        )
    ]
    polls = [
        response(
            "videos",
            "v",
            [video_item("v", viewCount=n)],
            fetched_at=datetime(2025, 3, day),
        )
        for day, n in enumerate(EXTREME_COUNTS, 1)
    ]
    channel_response = response(
        "channels", "c", [channel_item("c", subscribers=-(2**63), views=2**63 - 1)]
    )
    comments = [
        (f"m{n}", f"v00{n % 2}", "", "viewer", t)
        for n, t in enumerate(EXTREME_TIMESTAMPS * 3)
    ]
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        api_responses=[channel_response, *polls],
        video_comments=comments,
        **build_channel_tables({"c": videos}),
    )


def test_quantiles_distinguish_counts_beyond_double_precision(spark, tmp_path):
    columns = {
        "view_count": [2**60 + n for n in range(100)],
        "like_count": [
            *range(-(2**63), 60 - 2**63),
            *range(30),
            *range(2**63 - 10, 2**63),
        ],
        "comment_count": list(range(100)),
    }
    videos = [
        {"video_id": f"v{n}", "published_at": EXTREME_TIMESTAMPS[2]}
        | {c: columns[c][n] for c in columns}
        for n in range(100)
    ]
    result = approx_video_quantiles(
        spark, write_tables(tmp_path, videos=videos)
    ).collect()
    assert {row.metric: row[3:] for row in result} == {
        name: (values[49], values[89], values[98]) for name, values in columns.items()
    }
