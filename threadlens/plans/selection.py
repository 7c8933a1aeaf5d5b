"""Queries that select videos and comments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from threadlens.analyses import selection
from threadlens.jobs.collection import DEFAULT_QUOTAS
from threadlens.sources import schemas
from threadlens.sources.tables import Tables

SEARCH_PHRASE = "Israel Palestine conflict"


def find_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest videos from 2023 that match the search phrase."""
    matching_videos = selection.find_videos(
        Tables(spark, data_dir).read("videos"),
        SEARCH_PHRASE,
        after=datetime(2023, 1, 1, tzinfo=UTC),
        before=datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC),
    )
    return matching_videos.select(
        "video_id", "result_rank", "title", "channel_title", "published_time"
    )


def select_latest_videos_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest matching videos for each year from 2014 to 2025."""
    latest_videos = selection.videos_per_year(
        Tables(spark, data_dir).read("videos"),
        SEARCH_PHRASE,
        DEFAULT_QUOTAS.first_year,
        DEFAULT_QUOTAS.last_year,
        DEFAULT_QUOTAS.videos_per_search,
    )
    return latest_videos.select(
        "video_id", "year", "year_rank", "title", "published_time"
    )


def cap_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the 800 latest comments per video so that no video dominates the corpus."""
    comments = Tables(spark, data_dir).read("video_comments")
    capped_comments = selection.cap_comments(
        comments, DEFAULT_QUOTAS.comments_per_video
    )
    return capped_comments.select(*schemas.COMMENT.names, "comment_rank")


def enrich_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest full record for each video in the search hits."""
    tables = Tables(spark, data_dir)
    return selection.enrich_hits(tables.read("search_hits"), tables.read("videos"))


def select_comments_for_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment rows for the videos in the search hits."""
    tables = Tables(spark, data_dir)
    return selection.comments_for_videos(
        tables.read("video_comments"), tables.read("search_hits")
    )
