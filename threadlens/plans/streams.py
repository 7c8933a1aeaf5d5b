"""Queries that replay a stored table through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.sources.tables import Tables
from threadlens.sources.workspace import generate_folder_path
from threadlens.streaming import channels, ingest, sessions, trends
from threadlens.streaming.sources import replay_table_as_stream


def stream_comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw pages as a stream and return the deduplicated comment records."""
    pages = replay_table_as_stream(Tables(spark, data_dir), "comment_pages")
    return ingest.ingest_comments(
        pages, generate_folder_path(spark, "ingest")
    ).final_result()


def stream_monthly_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly stance counts as comments arrive."""
    comments = replay_table_as_stream(Tables(spark, data_dir), "video_comments")
    return trends.follow_monthly_stance(
        comments, generate_folder_path(spark, "stance")
    ).final_result()


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily sentiment trend, deduplicating redelivered rows."""
    tables = Tables(spark, data_dir)
    comments = replay_table_as_stream(tables, "video_comments")
    lexicon = tables.read("sentiment_lexicon")
    job = trends.follow_daily_sentiment(
        comments, generate_folder_path(spark, "sentiment"), lexicon
    )
    return job.final_result()


def stream_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update total views per channel title as newer counts replace older ones."""
    videos = replay_table_as_stream(Tables(spark, data_dir), "videos")
    return channels.follow_channel_totals(
        videos, generate_folder_path(spark, "channels")
    ).final_result()


def stream_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each channel's high-activity 24-hour windows as comments arrive."""
    tables = Tables(spark, data_dir)
    comments = replay_table_as_stream(tables, "video_comments")
    videos = tables.read("videos")
    job = channels.follow_channel_activity(
        comments, videos, generate_folder_path(spark, "activity")
    )
    return job.final_result()


def stream_discussion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each video's comments, splitting on inactivity gaps of more than 30 minutes."""
    comments = replay_table_as_stream(Tables(spark, data_dir), "video_comments")
    job = sessions.follow_discussion_sessions(
        comments, generate_folder_path(spark, "sessions")
    )
    return job.final_result()
