"""Names, schemas and keys of the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """A table's name, key columns and ordered mapping of column names to data types."""

    name: str
    key: tuple[str, ...]
    types: Mapping[str, str] = field(hash=False)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


RESPONSES = TableSpec(
    "api_responses",
    key=("response_id",),
    types={
        "response_id": "bigint",
        "endpoint": "string",
        "request_id": "string",
        "page_token": "string",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "body": "string",
    },
)
COMMENT_POLLS = TableSpec("comment_polls", RESPONSES.key, RESPONSES.types)
CHANNEL_REQUESTS = TableSpec(
    "channel_requests",
    key=("ticket_id",),
    types={
        "ticket_id": "bigint",
        "channel_id": "string",
        "requested_at": "timestamp_ntz",
    },
)

CHANNELS = TableSpec(
    "channels",
    key=("channel_id",),
    types={
        "channel_id": "string",
        "channel_name": "string",
        "description": "string",
        "published_at": "timestamp_ntz",
        "uploads_playlist_id": "string",
        "subscriber_count": "bigint",
        "view_count": "bigint",
    },
)
PLAYLISTS = TableSpec(
    "playlists",
    key=("playlist_id",),
    types={"playlist_id": "string", "channel_id": "string"},
)
PLAYLIST_ITEMS = TableSpec(
    "playlist_items",
    key=("playlist_id", "video_id"),
    types={"channel_id": "string", "playlist_id": "string", "video_id": "string"},
)
VIDEOS = TableSpec(
    "videos",
    key=("video_id",),
    types={
        "video_id": "string",
        "video_name": "string",
        "description": "string",
        "published_at": "timestamp_ntz",
        "view_count": "bigint",
        "like_count": "bigint",
        "favorite_count": "bigint",
        "comment_count": "bigint",
        "duration_s": "bigint",
        "caption_status": "string",
    },
)
COMMENTS = TableSpec(
    "video_comments",
    key=("comment_id",),
    types={
        "comment_id": "string",
        "video_id": "string",
        "comment_text": "string",
        "author": "string",
        "published_at": "timestamp_ntz",
    },
)
ENGLISH_COMMENTS = TableSpec("english_comments", COMMENTS.key, COMMENTS.types)
TONE_LEXICON = TableSpec(
    "tone_lexicon",
    key=("entry_id",),
    types={
        "entry_id": "bigint",
        "term": "string",
        "weight": "int",
        "negates": "boolean",
    },
)

# In dependency order: parent tables come before their children.
STORED_TABLES = (CHANNELS, PLAYLISTS, PLAYLIST_ITEMS, VIDEOS, COMMENTS)

# These tables have unique, non-null keys. Loads never add duplicates to the other two stored
# tables, but externally written rows in those may have duplicate or null keys.
KEYED_TABLES = (CHANNELS, PLAYLISTS, VIDEOS)

QUARANTINE = TableSpec(
    "quarantine",
    key=("table_name", "request_id", "response_id", "item_no"),
    types={
        "table_name": "string",
        "request_id": "string",
        "response_id": "bigint",
        "item_no": "int",
        "reason": "string",
        "payload": "string",
    },
)
