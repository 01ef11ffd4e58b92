"""Current-state views of a harvest: channels, uploads, video details and comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, expr, posexplode, when

from clipyard.model import PLAYLIST_ITEMS, RESPONSES
from clipyard.operators.joins import union_all
from clipyard.operators.lineage import materialize
from clipyard.sources.endpoints import (
    CHANNEL_PROFILES,
    COMMENT_THREADS,
    COMMENTS_PER_VIDEO,
    PLAYLIST_PAGES,
    VIDEO_DETAILS,
    Endpoint,
)
from clipyard.sources.records import (
    ItemLimits,
    get_latest_valid_records,
    page_rows,
    read_records,
)
from clipyard.sources.responses import (
    REQUEST,
    filter_by_request_ids,
    current_responses,
    is_from_endpoint,
)
from clipyard.storage.warehouse import Source, read_table

# Load only the first N items of each response. Other endpoints have no limit.
ITEM_LIMITS = {CHANNEL_PROFILES: 1, COMMENT_THREADS: COMMENTS_PER_VIDEO}

# The two low-volume endpoints that determine which videos belong to the harvest.
LISTING_ENDPOINTS = (CHANNEL_PROFILES, PLAYLIST_PAGES)


class Harvest:
    """Views over each request's current response, excluding comment pages after the first.

    Each level is filtered by its parent: playlist items by the uploads playlists of valid
    channels, and video details and comments by the videos in those playlist items.

    Endpoints in ``materialized_endpoints`` are parsed eagerly in a single scan and exposed as
    ``parsed``. Other endpoints are scanned and parsed by every action that reads them.
    """

    def __init__(
        self,
        responses: DataFrame,
        materialized_endpoints: Sequence[Endpoint] = (),
        limits: ItemLimits = ITEM_LIMITS,
    ):
        self._responses = without_later_comment_pages(responses)
        self._limits = limits
        self._parsed: dict[DataFrame, Sequence[Endpoint]] = {}
        if materialized_endpoints:
            self._parse(self._responses, materialized_endpoints)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source: Source,
        materialized_endpoints: Sequence[Endpoint] = (),
    ) -> Harvest:
        return cls(read_table(spark, source, RESPONSES), materialized_endpoints)

    @property
    def parsed(self) -> DataFrame:
        return union_all(self._parsed)

    def whole(self) -> Harvest:
        """Return the full harvest, which is ``self`` unless this instance is a subset."""
        return self

    def records(
        self, endpoint: Endpoint, request_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the endpoint's items and failures, optionally filtered to ``request_ids``."""

        def filter_requests(df: DataFrame) -> DataFrame:
            return df if request_ids is None else filter_by_request_ids(df, request_ids)

        if parsed_dfs := [
            df for df, endpoints in self._parsed.items() if endpoint in endpoints
        ]:
            return filter_requests(
                union_all(parsed_dfs).filter(is_from_endpoint(endpoint))
            )
        # Each video has one first comment page, so a join on its ID can reuse the same shuffle.
        request_key = ["request_id"] if endpoint == COMMENT_THREADS else REQUEST
        current = current_responses(
            self._responses.filter(is_from_endpoint(endpoint)), request_key
        )
        return read_records(filter_requests(current), [endpoint], self._limits)

    def channels(self) -> DataFrame:
        return get_latest_valid_records(
            self.records(CHANNEL_PROFILES), CHANNEL_PROFILES
        )

    def playlist_items(self) -> DataFrame:
        """Return all valid items from the uploads playlists, including duplicates."""
        pages = self.records(
            PLAYLIST_PAGES, self.channels().select("uploads_playlist_id")
        )
        return pages.filter("valid").select(*PLAYLIST_ITEMS.columns)

    def video_ids(self) -> DataFrame:
        return self.playlist_items().select("video_id")

    def videos(self) -> DataFrame:
        return get_latest_valid_records(
            self.records(VIDEO_DETAILS, self.video_ids()), VIDEO_DETAILS
        )

    def comments(self) -> DataFrame:
        return get_latest_valid_records(
            self.records(COMMENT_THREADS, self.video_ids()), COMMENT_THREADS
        )

    def page_audit(self, channels: DataFrame | None = None) -> DataFrame:
        """Audit pagination for the uploads playlists of ``channels`` (default: all channels).

        Each row has the counts of parseable ``pages`` and their ``items``, and a ``complete`` flag.

        Pagination is complete if there is a first page, exactly one last page, and a page for every
        next-page token. Each page is exploded into a counted row for its own token and an uncounted
        row for its next token, so two aggregations can validate any number of pages.
        """
        pages = page_rows(self.records(PLAYLIST_PAGES)).filter("failure IS NULL")
        tokens = array("page_token", coalesce("next_token", "page_token"))
        is_page_token = col("role") == 0
        is_complete = expr(
            "bool_or(token IS NULL) AND sum(last_pages) = 1 AND min(pages) > 0"
        )
        page_stats = (
            pages.select("*", posexplode(tokens).alias("role", "token"))
            .groupBy("request_id", "token")
            .agg(
                count_if(is_page_token).alias("pages"),
                count_if(is_page_token & col("next_token").isNull()).alias(
                    "last_pages"
                ),
                F.sum(when(is_page_token, col("item_count"))).alias("items"),
            )
            .groupBy(col("request_id").alias("playlist_id"))
            .agg(
                F.sum("pages").alias("pages"),
                F.sum("items").alias("items"),
                is_complete.alias("complete"),
            )
        )
        playlists = uploads_playlists(self.channels() if channels is None else channels)
        audit = playlists.select("playlist_id").join(page_stats, "playlist_id", "left")
        return audit.fillna({"pages": 0, "items": 0, "complete": False})

    def _parse(self, responses: DataFrame, endpoints: Sequence[Endpoint]) -> None:
        """Parse and materialize ``responses``, which must hold each request's full history."""
        current = current_responses(responses.filter(is_from_endpoint(*endpoints)))
        records = read_records(current, endpoints, self._limits)
        self._parsed[materialize(records, "records")] = endpoints


def without_later_comment_pages(responses: DataFrame) -> DataFrame:
    return responses.filter(
        ~is_from_endpoint(COMMENT_THREADS) | col("page_token").isNull()
    )


def uploads_playlists(channels: DataFrame) -> DataFrame:
    """Return one row per uploads playlist, assigning a shared one to the lowest ``channel_id``."""
    playlist_id = col("uploads_playlist_id").alias("playlist_id")
    return channels.groupBy(playlist_id).agg(F.min("channel_id").alias("channel_id"))


def video_observations(responses: DataFrame) -> DataFrame:
    """Return all valid video items, including superseded versions and duplicate deliveries."""
    return read_records(responses, [VIDEO_DETAILS]).filter("valid")
