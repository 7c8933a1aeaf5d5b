"""Streaming aggregations of channel totals and channel activity from videos and comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, window

from threadlens.analyses.channels import video_channels
from threadlens.functions.columns import zero_if_null
from threadlens.functions.dates import instant
from threadlens.jobs.merging import CurrentTotals
from threadlens.operators.records import get_latest_videos
from threadlens.sources.versioned import VersionedTable
from threadlens.sources.workspace import (
    materialize,
    generate_folder_path,
    scratch_folder,
)
from threadlens.streaming.runner import (
    AVAILABLE_NOW_SETTINGS,
    StreamingJob,
    StreamSettings,
    commit_once,
    start,
)


def follow_channel_totals(
    videos: DataFrame, folder: str, settings: StreamSettings = AVAILABLE_NOW_SETTINGS
) -> StreamingJob:
    """Maintain view and video counts per channel title, using each video's latest fetch.

    A video whose channel title changes moves to the new title. Titles with no videos are deleted.
    """
    channels = CurrentTotals(
        videos.sparkSession,
        folder,
        "video_id",
        "channel_title string",
        ["views", "n_with_views"],
    )
    has_views = col("view_count").isNotNull()
    measures = {
        "views": zero_if_null("view_count"),
        "n_with_views": has_views.cast("int"),
    }

    def update_totals(batch_df: DataFrame, _: int) -> None:
        channels.apply(get_latest_videos(batch_df).withColumns(measures))

    def read_totals() -> DataFrame:
        return channels.totals.read().select(
            "channel_title",
            when(col("n_with_views") > 0, col("views")).alias("total_views"),
            col("n_records").alias("video_count"),
        )

    view_counts = videos.select("video_id", "fetched_at", "channel_title", "view_count")
    return StreamingJob(
        start(view_counts, folder, update_totals, settings), read_totals
    )


def follow_channel_activity(
    comments: DataFrame,
    videos: DataFrame,
    folder: str,
    min_comments: int = 10,
    length: str = "24 hours",
    step: str = "6 hours",
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
) -> StreamingJob:
    """Track the sliding windows in which a channel received at least ``min_comments`` comment rows.

    Each batch is pre-aggregated by video and window so that no video becomes a hot key. Only the
    buckets holding those videos' channels and those windows' existing counts are then read.
    """
    spark = comments.sparkSession
    keys = ["channel_id", "window_start"]
    schema = "channel_id string, window_start timestamp_ltz, n_comments bigint, total_likes bigint"
    table = VersionedTable(spark, folder, schema, keys, bucket_by=["window_start"])
    lookup_df = video_channels(videos)
    path = generate_folder_path(spark, "video-channels")
    channels = VersionedTable(
        spark, path, lookup_df.schema, ["video_id"], bucket_by=["video_id"]
    )
    channels.replace(lookup_df)
    sums = [F.sum(name).alias(name) for name in ("n_comments", "total_likes")]

    def upsert_activity(batch_df: DataFrame, batch_id: int) -> None:
        per_video = batch_df.groupBy("video_id", window("time", length, step)).agg(
            *sums
        )
        with scratch_folder(spark) as scratch:
            per_video = materialize(per_video, scratch)
            delta_df = materialize(
                per_video.join(
                    channels.read_matching(per_video.select("video_id")), "video_id"
                )
                .groupBy("channel_id", col("window.start").alias("window_start"))
                .agg(*sums),
                scratch,
            )
            stored_df = table.read_matching(delta_df.select(*keys))
            commit_once(
                table,
                delta_df.unionByName(stored_df).groupBy(*keys).agg(*sums),
                batch_id,
            )

    events = comments.select(
        "video_id",
        instant("published_at").alias("time"),
        lit(1).alias("n_comments"),
        zero_if_null("like_count").alias("total_likes"),
    )
    query = start(events, folder, upsert_activity, settings)
    return StreamingJob(
        query, lambda: table.read().filter(col("n_comments") >= min_comments)
    )
