"""API endpoint schemas and mappings from response fields to table columns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column

from clipyard.functions.conversions import to_clock_time, to_counter, to_seconds
from clipyard.model import CHANNELS, COMMENTS, PLAYLIST_ITEMS, VIDEOS, TableSpec

# Maximum number of threads loaded from a video's first comment page.
COMMENTS_PER_VIDEO = 50


@dataclass(frozen=True)
class Field:
    """A scalar field of a response item.

    The field is required unless it has a ``default``. If ``convert`` returns null for non-null
    input, the item fails validation with the error code in ``malformed``. If ``malformed`` is
    unset, the null is stored instead.
    """

    column: str
    path: str
    convert: Callable[[Column], Column] | None = None
    malformed: str | None = None
    default: str | None = None


@dataclass(frozen=True)
class Endpoint:
    """An API endpoint whose items are loaded into ``table``."""

    name: str
    table: TableSpec
    fields: tuple[Field, ...]
    required_objects: tuple[str, ...] = ()

    @property
    def item_members(self) -> list[str]:
        """The names of the fields and required objects in a flattened item."""
        return [*(field.column for field in self.fields), *self.required_objects]

    def body_ddl(self, scalar_type: str = "string") -> str:
        """Return the DDL schema of a response body, pruned to the fields in use.

        Counters also default to strings because they may arrive quoted, unquoted or malformed.
        """
        item_type = _nested_type([field.path for field in self.fields], scalar_type)
        return f"nextPageToken {scalar_type}, items array<{item_type}>"


def _nested_type(paths: Iterable[str], scalar_type: str) -> str:
    """Build the DDL for a nested struct with a scalar at each of the dotted ``paths``."""
    subpaths_by_name = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_name[name].append(subpath)
    struct_fields = [
        f"{name}: {_nested_type(subpaths, scalar_type) if any(subpaths) else scalar_type}"
        for name, subpaths in subpaths_by_name.items()
    ]
    return f"struct<{', '.join(struct_fields)}>"


def _counter_field(column: str, path: str, default: str | None = None) -> Field:
    return Field(column, path, to_counter, "bad_counter", default)


def _timestamp_field(column: str, path: str) -> Field:
    return Field(column, path, to_clock_time, "bad_time")


CHANNEL_PROFILES = Endpoint(
    "channels",
    CHANNELS,
    (
        Field("channel_id", "id"),
        Field("channel_name", "snippet.title"),
        Field("description", "snippet.description"),
        _timestamp_field("published_at", "snippet.publishedAt"),
        Field("uploads_playlist_id", "contentDetails.relatedPlaylists.uploads"),
        _counter_field("subscriber_count", "statistics.subscriberCount"),
        _counter_field("view_count", "statistics.viewCount"),
    ),
)
PLAYLIST_PAGES = Endpoint(
    "playlistItems",
    PLAYLIST_ITEMS,
    (
        Field("channel_id", "snippet.channelId"),
        Field("playlist_id", "snippet.playlistId"),
        Field("video_id", "snippet.resourceId.videoId"),
    ),
)
VIDEO_DETAILS = Endpoint(
    "videos",
    VIDEOS,
    (
        Field("video_id", "id"),
        Field("video_name", "snippet.title"),
        Field("description", "snippet.description"),
        _timestamp_field("published_at", "snippet.publishedAt"),
        _counter_field("view_count", "statistics.viewCount", default="0"),
        _counter_field("like_count", "statistics.likeCount", default="0"),
        _counter_field("favorite_count", "statistics.favoriteCount", default="0"),
        _counter_field("comment_count", "statistics.commentCount", default="0"),
        Field("duration_s", "contentDetails.duration", to_seconds),
        Field("caption_status", "contentDetails.caption"),
    ),
    required_objects=("statistics",),
)
COMMENT_THREADS = Endpoint(
    "commentThreads",
    COMMENTS,
    (
        Field("comment_id", "snippet.topLevelComment.id"),
        Field("video_id", "snippet.topLevelComment.snippet.videoId"),
        Field("comment_text", "snippet.topLevelComment.snippet.textDisplay"),
        Field("author", "snippet.topLevelComment.snippet.authorDisplayName"),
        _timestamp_field("published_at", "snippet.topLevelComment.snippet.publishedAt"),
    ),
)

ENDPOINTS = (CHANNEL_PROFILES, PLAYLIST_PAGES, VIDEO_DETAILS, COMMENT_THREADS)
