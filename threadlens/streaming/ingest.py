"""Streaming ingestion of comment pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when

from threadlens.functions.columns import digest
from threadlens.sources import pages, schemas
from threadlens.sources.versioned import VersionedTable
from threadlens.streaming.repeats import deduplicate_stream
from threadlens.streaming.runner import (
    AVAILABLE_NOW_SETTINGS,
    StreamingJob,
    StreamSettings,
    commit_once,
    start,
)


def get_comments_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/comments", schemas.COMMENT)


def get_quarantine_table(spark: SparkSession, folder: str) -> VersionedTable:
    schema = "source string, page_id bigint, item_pos int, reason string"
    return VersionedTable(spark, f"{folder}/quarantine", schema)


def ingest_comments(
    comment_pages: DataFrame,
    folder: str,
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
) -> StreamingJob:
    """Append distinct comment records to a table and quarantine invalid pages and items.

    Exact duplicates from retries are dropped however late they arrive. Distinct versions are kept.
    """
    spark = comment_pages.sparkSession
    comments = get_comments_table(spark, folder)
    quarantine = get_quarantine_table(spark, folder)
    is_reject = col("reason").isNotNull()
    # Page position identifies a reject. Null it for valid records so their duplicates still match.
    position_cols = [
        when(is_reject, col(name)).alias(name) for name in ("page_id", "item_pos")
    ]
    items = (
        pages.parse_pages(comment_pages, pages.COMMENT_PAGE)
        .filter(is_reject | pages.is_valid_record())
        .select(*schemas.COMMENT.names, *position_cols, "reason")
    )
    hashed_df = items.withColumn("digest", digest(to_json(struct("*"))))
    deduped_df = deduplicate_stream(hashed_df, ["digest"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            commit_once(comments, batch_df.filter(~is_reject), batch_id)
            commit_once(
                quarantine, pages.select_rejects(batch_df, pages.COMMENT_PAGE), batch_id
            )
        finally:
            batch_df.unpersist()

    return StreamingJob(
        start(deduped_df, folder, write_batch, settings, growing_state=True),
        comments.read,
    )
