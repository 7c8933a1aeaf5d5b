"""Incremental sessionization of each video's comments.

Without a watermark, Spark's session windows have to re-emit every session after each batch. This
module instead merges a batch with the stored sessions for its videos and writes only the changes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, unix_micros, when

from threadlens.functions.dates import MICROS_PER_SECOND, instant
from threadlens.sources.versioned import TOMBSTONE_COL, VersionedTable
from threadlens.sources.workspace import materialize, scratch_folder
from threadlens.streaming.repeats import deduplicate_stream
from threadlens.streaming.runner import (
    AVAILABLE_NOW_SETTINGS,
    StreamingJob,
    StreamSettings,
    commit_once,
    start,
)

SESSION_KEY = ("video_id", "session_start")
SESSION_SCHEMA = "video_id string, session_start timestamp_ltz, session_end timestamp_ltz, n_comments bigint"


def _build_partial_sessions(events: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate events into one partial session per video and gap-sized time bucket.

    Events in the same bucket always share a session. The number of partial sessions per video is
    bounded by the time range, regardless of comment volume.
    """
    micros = unix_micros("time")
    return (
        events.groupBy(
            "video_id", (micros - pmod(micros, lit(gap_micros))).alias("slot")
        )
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            count("*").alias("n_comments"),
        )
        .drop("slot")
    )


def _compute_session_changes(
    stored_df: DataFrame, partial_df: DataFrame, gap_micros: int
) -> DataFrame:
    """Return new, extended and merged sessions, plus tombstones for superseded stored sessions."""
    video_window = Window.partitionBy("video_id").orderBy("session_start", "is_new")
    prev_end = F.max("session_end").over(
        video_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("session_start") - unix_micros(prev_end)
    merged_start = F.max(when(col("opens"), col("session_start"))).over(video_window)
    session_window = Window.partitionBy("video_id", "merged_start")
    is_superseded = ~col("is_new") & (col("session_start") != col("merged_start"))
    return (
        partial_df.withColumn("is_new", lit(True))
        .unionByName(stored_df.withColumn("is_new", lit(False)))
        .withColumn("opens", coalesce(idle_micros > gap_micros, lit(True)))
        .withColumn("merged_start", merged_start)
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "n_comments": F.sum("n_comments").over(session_window),
                "changed": F.max("is_new").over(session_window),
                TOMBSTONE_COL: is_superseded,
            }
        )
        .filter(col("changed") & (col("opens") | col(TOMBSTONE_COL)))
    )


def follow_discussion_sessions(
    comments: DataFrame,
    folder: str,
    gap_seconds: int = 1_800,
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
) -> StreamingJob:
    """Maintain per-video sessions of distinct comments with gaps of at most ``gap_seconds``."""
    gap_micros = gap_seconds * MICROS_PER_SECOND
    table = VersionedTable(
        comments.sparkSession,
        folder,
        SESSION_SCHEMA,
        SESSION_KEY,
        bucket_by=["video_id"],
    )
    events = comments.select(
        "video_id", "comment_id", instant("published_at").alias("time")
    )

    def merge_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(batch_df.sparkSession) as scratch:
            partial_df = materialize(
                _build_partial_sessions(batch_df, gap_micros), scratch
            )
            stored_df = table.read_matching(partial_df.select("video_id").distinct())
            commit_once(
                table,
                _compute_session_changes(stored_df, partial_df, gap_micros),
                batch_id,
            )

    deduped_df = deduplicate_stream(events.dropna(subset="time"), events.columns)
    return StreamingJob(
        start(deduped_df, folder, merge_sessions, settings, growing_state=True),
        table.read,
    )
