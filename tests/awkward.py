"""Generate small tables covering a wide range of edge cases.

Includes duplicate ids, orphaned foreign keys, ties, nulls, pagination cycles, and timestamps in a
daylight-saving gap. All data, including the malformed response bodies, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.builders import (
    channel_item,
    comment_item,
    playlist_item,
    response,
    video_item,
)

# DST starts on this day in the test session's time zone: clocks skip from 02:00 to 03:00.
_DST_START = datetime(2025, 3, 9, 1, 0)

_CHANNELS = [f"c{n}" for n in range(14)] + ["C1", "é", ""]
_VIDEOS = [f"v{n}" for n in range(110)] + ["V1", "😀", "ｚ", ""]
_NAMES = [
    "Twin",
    "twin",
    "Twin ",
    "Café",
    "Café",
    "",
    "😀",
    "ｚ",
    "[Live]",
    '{"a": 1}',
]
_WORDS = "red Red green blue über зима किसाकि ミシ 42 #tag #Tag #a_b x#no #über".split()
_MESSAGES = [
    "Visit my page for a prize",
    " visit  MY page\tfor a\r\nprize ",
    "exactly twenty chars",
    "only nineteen chars",
    "<b>bold</b> &amp; 😀",
    "",
]
_AUTHORS = [f"@a{n}" for n in range(150)] + ["@bot"] * 12 + ["@Bot", ""]
_COUNTERS = [
    "0",
    7,
    " 12 ",
    "+3",
    "-4",
    "007",
    "3000000000",
    None,
    "",
    "1.5",
    "1,000",
    "9" * 19,
]
_TIMES = [
    "2022-01-01T00:00:00+05:30",
    "2021-12-31T23:59:59.999999Z",
    "2025-03-09T02:30:00",
    "2022-02-30T00:00:00Z",
    "2022-01-01 00:00:00",
    "",
]
_DURATIONS = [
    "PT1H2M3S",
    "PT",
    "P0D",
    "P1DT2H",
    "PT1M1.5S",
    "pt5s",
    "",
    f"PT{'9' * 17}H",
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"items": [',
    '{"items": []} trailing',
    '[{"items": []}]',
    "null",
    '{"items": {}}',
    '{"items": [7]}',
    '{"items": [{"snippet": "text"}]}',
    '{"nextPageToken": {}, "items": []}',
    "{}",
    '{"items": null}',
    '{"items": [null, {}]}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = _RandomDataGenerator(seed)
    return {
        "api_responses": _responses(rng),
        "channel_requests": _generate_channel_requests(rng),
        **_generate_stored_tables(rng),
    }


class _RandomDataGenerator(random.Random):
    def rarely(self, default, alternatives, probability=0.08):
        return self.choice(alternatives) if self.random() < probability else default

    def nullable(self, *values):
        return tuple(self.rarely(value, [None], 0.05) for value in values)

    def moment(self) -> datetime:
        offset = timedelta(
            days=self.choice([-3, -1, 0, 0, 1]), minutes=5 * self.randrange(24)
        )
        return (
            _DST_START + offset + timedelta(microseconds=self.rarely(0, [1, 500_000]))
        )

    def text(self, word_limit: int) -> str:
        return " ".join(self.choices(_WORDS, k=self.randrange(word_limit)))

    def repeated(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def spoil(self, item: dict) -> dict:
        """Occasionally corrupt a field at any depth: drop it, null it, or change its type."""
        if self.random() < 0.08:
            parent, key = item, self.choice(list(item))
            while isinstance(parent[key], dict) and parent[key] and self.random() < 0.8:
                parent, key = parent[key], self.choice(list(parent[key]))
            del parent[key]
            parent.update(
                self.choice([{}, {}, {key: None}, {key: None}, {key: []}, {key: {}}])
            )
        return item


def _responses(rng: _RandomDataGenerator) -> list[dict]:
    rows = []

    def add_response(endpoint, request_id, items, next_token=None, page_token=None):
        row = response(endpoint, request_id, map(rng.spoil, items), next_token)
        row["body"] = rng.rarely(row["body"], _MALFORMED_BODIES)
        row["status"] = rng.rarely(200, [None, 403, 500], 0.2)
        rows.append(row | {"page_token": page_token, "fetched_at": rng.moment()})

    for channel in [*_CHANNELS, "new1", "new2", "new3"] * 3:
        profile = channel_item(
            rng.rarely(channel, _CHANNELS),
            rng.choice(_NAMES),
            rng.rarely(f"p-{channel}", ["p-c1"]),
            rng.rarely("50", _COUNTERS),
        )
        items = rng.rarely([profile], [[], [profile, channel_item("x")]], 0.3)
        add_response("channels", channel, items)
    for channel in [*_CHANNELS, "new1", "new2", "unasked"] * 2:
        playlist = f"p-{channel}"
        tokens = [
            None,
            *["z", "", "a", "m"][: len(channel) * ord(f"_{channel}"[-1]) % 5],
            None,
        ]
        for token, next_token in zip(tokens, tokens[1:]):
            entries = [
                playlist_item(
                    rng.rarely(channel, _CHANNELS), rng.rarely(playlist, ["p-c2"]), v
                )
                for v in rng.choices([*_VIDEOS, *"abcdefghijklmno"], k=rng.randrange(7))
            ]
            next_token = rng.rarely(next_token, [None, "z", "lost"])
            add_response("playlistItems", playlist, entries, next_token, token)
    for video in [*_VIDEOS, *"abcdefghij"] * 3 + ["v1"] * 120:
        items = [
            video_item(
                rng.rarely(video, _VIDEOS),
                rng.rarely("Same", _NAMES, 0.3),
                rng.choice(_DURATIONS),
                rng.rarely(_TIMES[0], _TIMES, 0.2),
                viewCount=rng.rarely(str(10 * rng.randrange(9)), _COUNTERS, 0.2),
                likeCount=rng.rarely(None, _COUNTERS, 0.2),
            )
            for _ in range(rng.rarely(1, [0, 2, 3], 0.2))
        ]
        add_response("videos", video, items, page_token=rng.rarely(None, ["z"]))
    for video in rng.choices([*_VIDEOS, *"abcdefghij"], k=200):
        items = [
            comment_item(
                f"m{rng.randrange(1200)}",
                rng.rarely(video, _VIDEOS),
                rng.choice(_MESSAGES),
                rng.choice(_AUTHORS),
                rng.rarely(_TIMES[1], _TIMES),
            )
            for _ in range(rng.randrange(4))
        ]
        add_response(
            "commentThreads", video, items, page_token=rng.rarely(None, ["z", ""])
        )
    for video in _VIDEOS[:5]:
        comments = [comment_item(f"{video}-{n}", video) for n in range(50)]
        body = json.dumps(
            {"items": [*comments, {}, comment_item(f"{video}-late", video)]}
        )
        rows.append(
            response(
                "commentThreads", video, body=body, fetched_at=datetime(2025, 4, 1)
            )
        )
    for _ in range(5):
        add_response("search", "c1", [{"id": {"kind": "video"}}])
    return rng.repeated(rows)


def _generate_channel_requests(rng: _RandomDataGenerator) -> list[tuple]:
    raw_ids = [*_CHANNELS[1:10], "new1", "new2", " c1", "c1,c2", "unknown", "", None]
    requests = [(ticket, rng.choice(raw_ids), rng.moment()) for ticket in range(150)]
    return rng.repeated(requests)


def _generate_stored_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def random_count():
        return rng.choice([0, 0, 1, 5, 5, 5, 40, 50, 51, 900, 3_000_000_000, -2])

    def random_published_at():
        new_year = datetime(rng.choice([2022, 2023, 2024]), 1, 1)
        offset = timedelta(
            days=3 * rng.randint(-9, 9), microseconds=rng.rarely(0, [-1], 0.3)
        )
        return rng.rarely(new_year + offset, [new_year, rng.moment()], 0.3)

    def random_description():
        link = (
            f"https://video.example/channel/{rng.choice([*_CHANNELS, 'elsewhere'])}?x"
        )
        return rng.rarely(f"{rng.text(5)}\n{rng.rarely('', [link], 0.3)}", ["😀" * 256])

    channels = [
        (
            c,
            *rng.nullable(
                rng.choice(_NAMES), "x" * 300, random_published_at(), f"p-{c}"
            ),
        )
        + rng.nullable(random_count(), random_count())
        for c in _CHANNELS
    ]
    playlists = [(f"p-{c}", rng.rarely(c, [None, "gone"])) for c in _CHANNELS[1:]]
    owners = [*_CHANNELS, *["c0"] * 8, "second", "gone"]
    entries = [
        rng.nullable(rng.choice(_CHANNELS), f"p-{rng.choice(owners)}", video)
        for video in rng.choices([*_VIDEOS, "gone"], k=170)
    ]
    videos = [
        (video, *rng.nullable(rng.rarely(rng.text(6), ["one two three four"], 0.2)))
        + rng.nullable(
            random_description(),
            random_published_at(),
            random_count(),
            random_count(),
            random_count(),
            random_count(),
        )
        + rng.nullable(rng.choice([238, 239, 240, 242, 1200, 1201]), rng.choice("tf"))
        for video in _VIDEOS
    ]
    comments = [
        rng.nullable(
            f"m{rng.randrange(700)}",
            rng.rarely(rng.choice([*_VIDEOS, "gone"]), ["v1"], 0.12),
            rng.rarely(rng.text(9), _MESSAGES, 0.2),
            rng.choice(_AUTHORS),
            rng.rarely(rng.moment(), [random_published_at()], 0.3),
        )
        for _ in range(600)
    ]
    return {
        "channels": channels,
        "playlists": [
            ("p-c0", "c0"),
            ("p-second", "c0"),
            ("p-stray", "gone"),
            *playlists,
        ],
        "playlist_items": rng.repeated(entries),
        "videos": videos,
        "video_comments": rng.repeated(comments),
    }
