"""Queries on publishing volume and engagement: views, likes and comments."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.analyses import commenters, engagement, trends
from threadlens.sources.files import write_table
from threadlens.sources.tables import Tables
from threadlens.sources.workspace import generate_folder_path


def monthly_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count video rows per publication month."""
    return trends.monthly_video_counts(Tables(spark, data_dir).read("videos"))


def earliest_video_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest months with videos, to show when the corpus starts."""
    return trends.first_periods(
        monthly_video_counts(spark, data_dir), ["year", "month"]
    )


def engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize view, like and comment counts across video rows, with exact quartiles."""
    return engagement.engagement_summary(
        Tables(spark, data_dir).read("videos"), exact=True
    )


def engagement_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of video engagement counts and comment likes."""
    tables = Tables(spark, data_dir)
    likes = tables.read("video_comments").withColumnRenamed(
        "like_count", "comment_likes"
    )
    video_quartiles = engagement.approximate_quartiles(
        tables.read("videos"), engagement.COUNTERS
    )
    return video_quartiles.unionByName(
        engagement.approximate_quartiles(likes, ["comment_likes"])
    )


def engagement_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, like rates and comment rates by video duration and quality."""
    return engagement.engagement_by_format(Tables(spark, data_dir).read("videos"))


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's view growth rate between consecutive fetches."""
    return engagement.video_view_growth(Tables(spark, data_dir).read("videos"))


def comment_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from video publication to comment, by the video's publication year."""
    tables = Tables(spark, data_dir)
    return engagement.comment_delay_profile(
        tables.read("videos"), tables.read("video_comments")
    )


def comment_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of days with comment spikes, with each run's peak and most commented video."""
    return trends.comment_spike_episodes(Tables(spark, data_dir).read("video_comments"))


def distinct_commenters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per month, per year and overall from stored monthly sketches."""
    sketches = commenters.monthly_commenter_sketches(
        Tables(spark, data_dir).read("video_comments")
    )
    return commenters.distinct_commenters(
        write_table(sketches, generate_folder_path(spark, "commenters"))
    )
