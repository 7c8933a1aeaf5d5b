"""Parse the raw JSON pages from a collection run into typed records.

``parse_pages`` keeps every row and sets a rejection ``reason`` on the invalid ones.
An invalid page or item never fails the job or causes other pages or items to be rejected.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    posexplode_outer,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from threadlens.operators.joins import union_batches

HTTP_OK = 200
HTTP_FORBIDDEN = 403
HTTP_NOT_FOUND = 404

COMMENTS_DISABLED = "comments_disabled"
REQUEST_FAILED = "request_failed"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_COUNTER = "bad_counter"

_SENTINEL = f"fence_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}


@dataclass(frozen=True)
class PageLayout:
    """Schema and field mapping for one type of response page.

    ``envelope`` lists the page-level columns copied to each record, and ``fields`` maps each record
    column to its path in an item. Counters are declared as strings to distinguish invalid values
    from missing ones. Missing optional counters default to 0 and missing lists to empty arrays.
    """

    source: str
    envelope: tuple[str, ...]
    item_schema: str
    fields: Mapping[str, str]
    optional: tuple[str, ...] = ()
    counters: tuple[str, ...] = ()
    lists: tuple[str, ...] = ()
    forbidden_reason: str = REQUEST_FAILED

    @property
    def columns(self) -> list[str]:
        return ["page_id", "item_pos", *self.envelope, *self.fields]


SEARCH_PAGE = PageLayout(
    source="search_pages",
    envelope=("search_phrase", "search_year", "page_no"),
    item_schema="""struct<
        id: struct<videoId: string>,
        snippet: struct<title: string, description: string, publishedAt: string,
                        channelId: string, channelTitle: string>>""",
    fields={
        "video_id": "id.videoId",
        "title": "snippet.title",
        "description": "snippet.description",
        "published_at": "snippet.publishedAt",
        "channel_id": "snippet.channelId",
        "channel_title": "snippet.channelTitle",
    },
)

_VIDEO_SNIPPET_FIELDS = (
    "title",
    "description",
    "published_at",
    "channel_title",
    "channel_id",
    "tags",
)
_VIDEO_COUNTER_FIELDS = ("view_count", "like_count", "comment_count")

VIDEO_PAGE = PageLayout(
    source="video_pages",
    envelope=("fetched_at",),
    item_schema="""struct<
        id: string,
        snippet: struct<title: string, description: string, publishedAt: string,
                        channelTitle: string, channelId: string, tags: array<string>>,
        statistics: struct<viewCount: string, likeCount: string, commentCount: string>,
        contentDetails: struct<duration: string, definition: string>>""",
    fields={
        "video_id": "id",
        "title": "snippet.title",
        "description": "snippet.description",
        "published_at": "snippet.publishedAt",
        "channel_title": "snippet.channelTitle",
        "channel_id": "snippet.channelId",
        "tags": "snippet.tags",
        "view_count": "statistics.viewCount",
        "like_count": "statistics.likeCount",
        "comment_count": "statistics.commentCount",
        "duration": "contentDetails.duration",
        "definition": "contentDetails.definition",
    },
    optional=_VIDEO_SNIPPET_FIELDS + _VIDEO_COUNTER_FIELDS,
    counters=_VIDEO_COUNTER_FIELDS,
    lists=("tags",),
)

COMMENT_PAGE = PageLayout(
    source="comment_pages",
    envelope=("page_no", "fetched_at", "video_id"),
    item_schema="""struct<
        id: string,
        snippet: struct<topLevelComment: struct<snippet: struct<
            authorDisplayName: string, textDisplay: string,
            likeCount: string, publishedAt: string>>>>""",
    fields={
        "comment_id": "id",
        "author": "snippet.topLevelComment.snippet.authorDisplayName",
        "text": "snippet.topLevelComment.snippet.textDisplay",
        "like_count": "snippet.topLevelComment.snippet.likeCount",
        "published_at": "snippet.topLevelComment.snippet.publishedAt",
    },
    counters=("like_count",),
    forbidden_reason=COMMENTS_DISABLED,
)


# The result of ``parse_pages`` for the search, video and comment pages, each with its layout.
ParsedPages = list[tuple[DataFrame, PageLayout]]


@dataclass(frozen=True)
class RawPages:
    """The raw responses from one collection run, one row per page."""

    search: DataFrame
    videos: DataFrame
    comments: DataFrame

    def parsed(self) -> ParsedPages:
        sources = (
            (self.search, SEARCH_PAGE),
            (self.videos, VIDEO_PAGE),
            (self.comments, COMMENT_PAGE),
        )
        return [(parse_pages(pages, layout), layout) for pages, layout in sources]


def _wrap_body_with_sentinel() -> Column:
    """Wrap the response body in a JSON array, followed by a sentinel, to detect trailing content.

    Spark's parsers ignore anything after a complete value. The sentinel is the second element only
    if the body is exactly one value. Its key is randomly generated, so no body can spoof it.
    """
    return concat(lit(f'{{"{_SENTINEL}":['), "body", lit(f',{{"{_SENTINEL}":true}}]}}'))


def _explode_page_items(pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Explode pages into one row per item; an invalid or empty page yields one row with a null item."""
    page_fields = f"nextPageToken: string, items: array<{layout.item_schema}>, {_SENTINEL}: boolean"
    schema = f"{_SENTINEL} array<struct<{page_fields}>>, irregular string"
    status = col("http_status")
    matches_schema = col("parsed.irregular").isNull()
    page, sentinel = (get(f"parsed.{_SENTINEL}", index) for index in (0, 1))

    # One type mismatch invalidates the whole array, so fall back to parsing that page item by item.
    body_variant = try_parse_json(_wrap_body_with_sentinel())
    has_sentinel = try_variant_get(
        body_variant, f"$.{_SENTINEL}[1].{_SENTINEL}", "boolean"
    ).isNotNull()
    fallback_page = from_json(
        "body", "nextPageToken string, items array<string>", _STRICT_JSON_OPTIONS
    )
    fallback_items = transform(
        fallback_page["items"],
        lambda item: from_json(item, layout.item_schema, _STRICT_JSON_OPTIONS),
    )

    is_well_formed = when(
        matches_schema, page.isNotNull() & sentinel[_SENTINEL].isNotNull()
    ).otherwise(col("body").rlike(r"^\s*\{") & has_sentinel)
    page_error = (
        when(status == HTTP_FORBIDDEN, layout.forbidden_reason)
        .when(~status.eqNullSafe(HTTP_OK), REQUEST_FAILED)
        .when(~is_well_formed, BAD_JSON)
    )
    null_on_error = when(col("page_fault").isNotNull(), None)
    token = null_on_error.when(matches_schema, page["nextPageToken"]).otherwise(
        fallback_page["nextPageToken"]
    )
    items = null_on_error.when(matches_schema, page["items"]).otherwise(fallback_items)
    parsed = when(
        status == HTTP_OK,
        from_json(_wrap_body_with_sentinel(), schema, _STRICT_JSON_OPTIONS),
    )
    return (
        pages.withColumn("parsed", parsed)
        .withColumn("page_fault", page_error)
        .withColumns({"next_page_token": token, "items": items})
        .select("page_id", *layout.envelope, "page_fault", "next_page_token", "items")
        .select("*", posexplode_outer("items").alias("item_pos", "item"))
    )


def _parse_counter(raw_value: Column) -> Column:
    return when(raw_value.isNull(), 0).when(
        raw_value.rlike(r"^[+-]?\d+\z"), raw_value.try_cast("bigint")
    )


def parse_pages(pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Parse pages into one row of ``layout.columns`` per item, plus one per page with no items.

    ``reason`` holds the rejection reason, ``good_page`` whether the page was parsed successfully,
    and ``next_page_token`` the pagination token. Also supports streaming DataFrames.
    """
    raw_fields = {name: col(f"item.{path}") for name, path in layout.fields.items()}
    counters = {name: _parse_counter(raw_fields[name]) for name in layout.counters}
    arrays = {name: coalesce(raw_fields[name], array()) for name in layout.lists}
    required_fields = [
        value for name, value in raw_fields.items() if name not in layout.optional
    ]
    reject_reason = (
        when(col("item_pos").isNull(), col("page_fault"))
        .when(reduce(or_, map(isnull, required_fields)), MISSING_FIELD)
        .when(reduce(or_, map(isnull, counters.values()), lit(False)), BAD_COUNTER)
    )
    return (
        _explode_page_items(pages, layout)
        .withColumns(raw_fields | counters | arrays)
        .select(
            *layout.columns,
            reject_reason.alias("reason"),
            col("page_fault").isNull().alias("good_page"),
            "next_page_token",
        )
    )


def is_valid_record() -> Column:
    """Return a predicate that matches valid items in ``parse_pages`` output."""
    return col("item_pos").isNotNull() & col("reason").isNull()


def select_valid_records(parsed: DataFrame, layout: PageLayout) -> DataFrame:
    """Select the valid items from ``parse_pages`` output."""
    return parsed.filter(is_valid_record()).select(*layout.columns)


def _flatten_pages(pages: DataFrame, layout: PageLayout) -> DataFrame:
    return select_valid_records(parse_pages(pages, layout), layout)


def flatten_search_pages(pages: DataFrame) -> DataFrame:
    """Return one search hit per valid item, with its position in the API results."""
    return _flatten_pages(pages, SEARCH_PAGE)


def flatten_video_pages(pages: DataFrame) -> DataFrame:
    """Return one 12-field video record per valid item."""
    return _flatten_pages(pages, VIDEO_PAGE)


def flatten_comment_pages(pages: DataFrame) -> DataFrame:
    """Return one top-level comment per valid item, tagged with the requested video's ID."""
    return _flatten_pages(pages, COMMENT_PAGE)


def select_rejects(parsed: DataFrame, layout: PageLayout) -> DataFrame:
    """Select the rejected pages (null ``item_pos``) and items from ``parse_pages`` output."""
    return parsed.filter(col("reason").isNotNull()).select(
        lit(layout.source).alias("source"), "page_id", "item_pos", "reason"
    )


def get_all_rejects(parsed_pages: ParsedPages) -> DataFrame:
    """Return all rejected pages and items from a run as (source, page_id, item_pos, reason)."""
    return union_batches(
        *(select_rejects(parsed, layout) for parsed, layout in parsed_pages)
    )
