"""Audience reception of videos and channels, based on deduplicated videos and comments.

Comments are aggregated before joining to videos, so heavily commented videos do not skew joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from threadlens.analyses.channels import video_channels
from threadlens.analyses.stance import STANCE_LABELS, stance_counts, stance_sums
from threadlens.functions.columns import null_if_empty
from threadlens.functions.stance import CONFLICT_STANCE, KeywordVote, label_column
from threadlens.operators.annotations import with_calendar, with_stance
from threadlens.operators.joins import salted_lookup
from threadlens.operators.ranking import share_within
from threadlens.operators.records import get_latest_comments, get_latest_videos


def video_reception(
    videos: DataFrame, annotated: DataFrame, labels: Sequence[str] = STANCE_LABELS
) -> DataFrame:
    """Return each video's view count with the stance counts and mean sentiment of its comments."""
    comment_stats = (
        get_latest_comments(annotated)
        .groupBy("video_id")
        .agg(
            count("*").alias("n_comments"),
            *stance_counts(labels),
            avg("sentiment_score").alias("mean_sentiment"),
        )
    )
    return (
        get_latest_videos(videos)
        .select("video_id", "title", "view_count")
        .join(comment_stats, "video_id", "left")
        .fillna(0, ["n_comments", *map(label_column, labels)])
    )


def channel_audience_stance(
    videos: DataFrame, annotated: DataFrame, labels: Sequence[str] = STANCE_LABELS
) -> DataFrame:
    """Count stances and distinct authors per channel and year; unknown channels share a null id."""
    per_author = (
        get_latest_comments(annotated)
        .groupBy("video_id", "year", null_if_empty("author").alias("author"))
        .agg(*stance_counts(labels))
    )
    return (
        salted_lookup(
            per_author,
            video_channels(videos),
            ["video_id"],
            "left",
            keys_like=annotated,
        )
        .groupBy("channel_id", "year")
        .agg(*stance_sums(labels), count_distinct("author").alias("n_authors"))
    )


def stance_by_video_month(
    videos: DataFrame, annotated: DataFrame, labels: Sequence[str] = STANCE_LABELS
) -> DataFrame:
    """Count stances by video publication month; unknown and undated videos share a null month."""
    video_months = get_latest_videos(with_calendar(videos)).select(
        "video_id", "year", "month"
    )
    return (
        get_latest_comments(annotated)
        .groupBy("video_id")
        .agg(*stance_counts(labels))
        .join(video_months, "video_id", "left")
        .groupBy("year", "month")
        .agg(count("*").alias("n_videos"), *stance_sums(labels))
    )


def title_versus_audience_stance(
    videos: DataFrame, annotated: DataFrame, vote: KeywordVote = CONFLICT_STANCE
) -> DataFrame:
    """Count comments and videos per combination of title stance and comment stance."""
    title_stances = get_latest_videos(with_stance(videos, vote, "title"))
    return (
        get_latest_comments(annotated)
        .groupBy("video_id", col("stance").alias("comment_stance"))
        .count()
        .join(
            title_stances.select("video_id", col("stance").alias("title_stance")),
            "video_id",
        )
        .groupBy("title_stance", "comment_stance")
        .agg(F.sum("count").alias("n_comments"), count("*").alias("n_videos"))
        .withColumn("share", share_within("n_comments", "title_stance"))
    )
