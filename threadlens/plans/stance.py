"""Queries on keyword-based comment stance labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlens.analyses import accuracy, reception, stance, uncertainty
from threadlens.functions.stance import CONFLICT_STANCE
from threadlens.operators.annotations import with_calendar, with_stance
from threadlens.sources.tables import Tables


def _load_labelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_calendar(with_stance(Tables(spark, data_dir).spread("video_comments")))


def comment_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment row's stance and the number of keywords matched for each side."""
    hit_counts = {
        side: col("side_scores")[index]
        for index, side in enumerate(CONFLICT_STANCE.sides)
    }
    return _load_labelled_comments(spark, data_dir).select(
        "comment_id",
        "fetched_at",
        hit_counts["Pro-Palestine"].alias("palestine_hits"),
        hit_counts["Pro-Israel"].alias("israel_hits"),
        "stance",
    )


def stance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comment rows per stance."""
    return stance.stance_distribution(_load_labelled_comments(spark, data_dir))


def dominant_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent stance and its comment row count."""
    return stance.dominant_stance(_load_labelled_comments(spark, data_dir))


def monthly_stance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comment rows per month and stance, in long format."""
    return stance.monthly_stance_counts(_load_labelled_comments(spark, data_dir))


def monthly_stance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly stance trend, pivoted to one column per label."""
    return stance.monthly_stance_pivot(_load_labelled_comments(spark, data_dir))


def stance_by_video_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment stance by the video's publication month."""
    videos = Tables(spark, data_dir).read("videos")
    return reception.stance_by_video_month(
        videos, _load_labelled_comments(spark, data_dir)
    )


def channel_audience_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and stance distribution of the commenting audience per channel and year."""
    videos = Tables(spark, data_dir).read("videos")
    return reception.channel_audience_stance(
        videos, _load_labelled_comments(spark, data_dir)
    )


def title_versus_audience_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stance of comments with the stance of their video's title."""
    videos = Tables(spark, data_dir).read("videos")
    return reception.title_versus_audience_stance(
        videos, _load_labelled_comments(spark, data_dir)
    )


def stance_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stance's share of comments and of comment likes per year."""
    return stance.stance_engagement(_load_labelled_comments(spark, data_dir))


def stance_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword matches, matches as a whole word, and determines a label."""
    return stance.stance_keyword_audit(Tables(spark, data_dir).spread("video_comments"))


def stance_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of keyword-based stance against the manual labels."""
    tables = Tables(spark, data_dir)
    return accuracy.stance_confusion(
        tables.read("video_comments"), tables.read("comment_labels")
    )


def author_stance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors per year who keep their stance, change it, or are new."""
    return stance.author_stance_changes(_load_labelled_comments(spark, data_dir))


def volume_polarization_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily comment volume with the share of comments that take a side."""
    return stance.volume_polarization_correlation(
        _load_labelled_comments(spark, data_dir)
    )


def top_comments_per_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most liked comments per month and stance."""
    return stance.top_comments_per_stance(_load_labelled_comments(spark, data_dir))


def comment_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments edited between two fetches and flag whether their stance changed."""
    return stance.comment_edits(_load_labelled_comments(spark, data_dir))


def stance_share_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly stance shares with 95% confidence intervals by resampling each month's videos."""
    return uncertainty.stance_share_intervals(_load_labelled_comments(spark, data_dir))
