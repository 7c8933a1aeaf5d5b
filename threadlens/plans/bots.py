"""Queries that detect bot activity and measure its impact."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.analyses import bots
from threadlens.operators.annotations import with_calendar, with_stance
from threadlens.sources.tables import Tables


def copy_paste_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages posted by multiple accounts across multiple videos."""
    return bots.copy_paste_campaigns(Tables(spark, data_dir).spread("video_comments"))


def stance_trend_without_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly stance counts with and without copy-paste campaign messages."""
    comments = Tables(spark, data_dir).spread("video_comments")
    return bots.stance_trend_without_campaigns(with_calendar(with_stance(comments)))


def coordinated_author_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts connected by posting the same message on the same day."""
    return bots.coordinated_author_groups(
        Tables(spark, data_dir).spread("video_comments")
    )


def rapid_posting_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that posted five or more comments within ten minutes."""
    return bots.rapid_posting_authors(Tables(spark, data_dir).read("video_comments"))
