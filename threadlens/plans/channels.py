"""Queries on channels and their audiences."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.analyses import channels
from threadlens.sources.tables import Tables


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total views and video row counts per channel title."""
    return channels.channel_totals(Tables(spark, data_dir).read("videos"))


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channel titles by views."""
    return channels.top_channels(Tables(spark, data_dir).read("videos"))


def yearly_channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten channels by views, with their share and prior-year rank."""
    return channels.yearly_channel_ranking(Tables(spark, data_dir).read("videos"))


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure audience overlap among the top 50 channels by commenter count."""
    tables = Tables(spark, data_dir)
    return channels.channel_audience_overlap(
        tables.read("videos"), tables.read("video_comments")
    )


def channel_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's PageRank in the commenter transition graph."""
    tables = Tables(spark, data_dir)
    return channels.channel_influence_rank(
        tables.read("videos"), tables.read("video_comments")
    )


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect channel communities in the commenter transition graph."""
    tables = Tables(spark, data_dir)
    return channels.channel_communities(
        tables.read("videos"), tables.read("video_comments")
    )


def channel_title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels that ranking by title merges (shared titles) or splits (renamed channels)."""
    return channels.channel_title_conflicts(Tables(spark, data_dir).read("videos"))
