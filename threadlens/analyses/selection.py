"""Select the videos and comments that make up a corpus."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, desc_nulls_last, lit, lower

from threadlens.functions.columns import ColumnOrName
from threadlens.functions.dates import instant, utc_year
from threadlens.functions.text import holds
from threadlens.operators.joins import salted_lookup
from threadlens.operators.ranking import top_overall, top_per_group
from threadlens.operators.records import get_latest_comments, get_latest_videos
from threadlens.sources import schemas

Order = Sequence[ColumnOrName] | None


def _resolve_order(order_by: Order) -> list[ColumnOrName]:
    return list(order_by) if order_by else [desc_nulls_last("published_time")]


def _time_bound_literal(bound: datetime) -> Column:
    if bound.utcoffset() is None:
        raise ValueError(f"The publication bound {bound} needs a time zone")
    return lit(bound)


def _matching_videos(videos: DataFrame, query: str) -> DataFrame:
    """Return deduplicated videos with every ``query`` term in the title or description.

    Matching is case-insensitive.
    """
    term_conditions = [holds("_searched", term) for term in query.lower().split()]
    flagged = (
        videos.withColumn("_searched", lower(concat_ws(" ", "title", "description")))
        .withColumn("_matches", reduce(and_, term_conditions, lit(True)))
        .drop("_searched")
    )
    matches = get_latest_videos(flagged).filter("_matches").drop("_matches")
    return matches.withColumn("published_time", instant("published_at"))


def find_videos(
    videos: DataFrame,
    query: str,
    after: datetime | None = None,
    before: datetime | None = None,
    limit: int = 50,
    order_by: Order = None,
) -> DataFrame:
    """Return up to ``limit`` matching videos with their ``result_rank``, newest first by default.

    Both bounds are inclusive. Setting either excludes videos with an unparseable timestamp.
    """
    matches = _matching_videos(videos, query)
    if after:
        matches = matches.filter(col("published_time") >= _time_bound_literal(after))
    if before:
        matches = matches.filter(col("published_time") <= _time_bound_literal(before))
    return top_overall(
        matches, [*_resolve_order(order_by), "video_id"], limit, "result_rank"
    )


def videos_per_year(
    videos: DataFrame,
    query: str,
    start_year: int,
    end_year: int,
    n: int = 10,
    order_by: Order = None,
) -> DataFrame:
    """Return up to ``n`` matching videos per UTC ``year`` with their ``year_rank``.

    Videos are ranked newest first by default.
    """
    videos_in_range = (
        _matching_videos(videos, query)
        .withColumn("year", utc_year("published_time"))
        .filter(col("year").between(start_year, end_year))
    )
    return top_per_group(
        videos_in_range, ["year"], _resolve_order(order_by), "video_id", n, "year_rank"
    )


def cap_comments(
    comments: DataFrame, n: int = 1000, order_by: Order = None
) -> DataFrame:
    """Return up to ``n`` deduplicated comments per video with their ``comment_rank``.

    Comments are ranked newest first by default.
    """
    timestamped = get_latest_comments(comments).withColumn(
        "published_time", instant("published_at")
    )
    ranked = top_per_group(
        timestamped,
        ["video_id"],
        _resolve_order(order_by),
        "comment_id",
        n,
        "comment_rank",
    )
    return ranked.drop("published_time")


def enrich_hits(hits: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the latest record of each video in the search hits, dropping unmatched hits."""
    matches = get_latest_videos(videos).join(
        hits.select("video_id").distinct(), "video_id", "left_semi"
    )
    return matches.select(*schemas.VIDEO.names)


def comments_for_videos(comments: DataFrame, hits: DataFrame) -> DataFrame:
    """Filter comments to videos in the search hits. Duplicate hits do not duplicate rows."""
    return salted_lookup(
        comments, hits.select("video_id").distinct(), ["video_id"], "left_semi"
    )
