"""Build API responses and table directories for tests. All ids, names and texts are synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clipyard.model import CHANNEL_REQUESTS, RESPONSES, STORED_TABLES, TableSpec

ALL_TABLES = (RESPONSES, CHANNEL_REQUESTS, *STORED_TABLES)
START = datetime(2025, 3, 1)
PUBLISHED = "2022-01-02T03:04:05Z"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_id_counter = itertools.count(1)


def arrow_table(spec: TableSpec, rows) -> pa.Table:
    """Build an Arrow table from tuples of all columns, or dicts whose missing keys become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row)) for row in rows
    ]
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}
    )
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables) -> str:
    """Write all seven tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in ALL_TABLES:
        table = arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(table, folder / f"{spec.name}.parquet")
    return str(folder)


def append_stream_file(folder: Path, spec: TableSpec, rows) -> None:
    """Atomically add a Parquet file to a streaming source, so readers never see a partial file."""
    table_folder = folder / f"{spec.name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(spec, rows), table_folder / ".landing")
    (table_folder / ".landing").rename(
        table_folder / f"part-{next(_id_counter):06d}.parquet"
    )


def response(endpoint, request_id, items=(), next_token=None, **overrides) -> dict:
    """Build a successful API response with a monotonically increasing ``fetched_at``."""
    response_id = next(_id_counter)
    body = {"items": list(items)} | (
        {} if next_token is None else {"nextPageToken": next_token}
    )
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "request_id": request_id,
        "fetched_at": START + timedelta(seconds=response_id),
        "status": 200,
        "body": json.dumps(body),
        **overrides,
    }


def order(channel_id, requested_at=START) -> tuple:
    return next(_id_counter), channel_id, requested_at


def channel_item(
    channel_id, name="Name", playlist_id=None, subscribers="1", views="2"
) -> dict:
    return {
        "id": channel_id,
        "snippet": {"title": name, "description": "", "publishedAt": PUBLISHED},
        "contentDetails": {
            "relatedPlaylists": {"uploads": playlist_id or f"p-{channel_id}"}
        },
        "statistics": {"subscriberCount": subscribers, "viewCount": views},
    }


def playlist_item(channel_id, playlist_id, video_id) -> dict:
    resource = {"videoId": video_id}
    return {
        "snippet": {
            "channelId": channel_id,
            "playlistId": playlist_id,
            "resourceId": resource,
        }
    }


def video_item(
    video_id, title="Title", duration="PT1M", published=PUBLISHED, **statistics
) -> dict:
    return {
        "id": video_id,
        "snippet": {"title": title, "description": "", "publishedAt": published},
        "contentDetails": {"duration": duration, "caption": "false"},
        "statistics": statistics,
    }


def comment_item(
    comment_id, video_id, text="Text", author="viewer", published=PUBLISHED
) -> dict:
    snippet = {
        "videoId": video_id,
        "textDisplay": text,
        "authorDisplayName": author,
        "publishedAt": published,
    }
    return {"snippet": {"topLevelComment": {"id": comment_id, "snippet": snippet}}}


def build_channel_responses(channel_id, video_ids) -> list[dict]:
    """Build a complete set of successful responses for one channel, with one comment per video."""
    playlist_id = f"p-{channel_id}"
    entries = [
        playlist_item(channel_id, playlist_id, video_id) for video_id in video_ids
    ]
    return [
        response("channels", channel_id, [channel_item(channel_id)]),
        response("playlistItems", playlist_id, entries),
        *[response("videos", v, [video_item(v)]) for v in video_ids],
        *[
            response("commentThreads", v, [comment_item(f"m-{v}", v)])
            for v in video_ids
        ],
    ]


def build_channel_tables(videos_by_channel: dict[str, list[dict]]) -> dict[str, list]:
    """Build stored tables in which each channel's playlist contains the given videos."""
    pairs = [(c, video) for c, videos in videos_by_channel.items() for video in videos]
    return {
        "channels": [(c, c, "", START, f"p-{c}", 1, 1) for c in videos_by_channel],
        "playlists": [(f"p-{c}", c) for c in videos_by_channel],
        "playlist_items": [(c, f"p-{c}", video["video_id"]) for c, video in pairs],
        "videos": list({video["video_id"]: video for _, video in pairs}.values()),
    }


def write_landing_file(folder: Path, rows, name: str | None = None) -> Path:
    """Write a JSON Lines file to a landing directory. Rows are dicts or raw string lines."""
    folder.mkdir(parents=True, exist_ok=True)
    lines = [
        r if isinstance(r, str) else json.dumps(r, default=datetime.isoformat)
        for r in rows
    ]
    path = folder / (name or f"{next(_id_counter):06d}.jsonl")
    path.write_text("".join(f"{line}\n" for line in lines))
    return path
