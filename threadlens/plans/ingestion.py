"""Queries that parse a collection run's raw pages into records and merge them into tables."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.jobs import collection, datasets, merging, purge
from threadlens.sources import pages
from threadlens.sources.files import write_table
from threadlens.sources.tables import Tables
from threadlens.sources.workspace import generate_folder_path


def flatten_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw search pages into search hits, with their position in the API results."""
    return pages.flatten_search_pages(Tables(spark, data_dir).read("search_pages"))


def flatten_video_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw detail pages into videos, defaulting missing counts to 0 and tags to empty."""
    return pages.flatten_video_pages(Tables(spark, data_dir).read("video_pages"))


def flatten_comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw comment pages into top-level comments, each with the requested video id."""
    return pages.flatten_comment_pages(Tables(spark, data_dir).read("comment_pages"))


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw pages and items that ingestion rejects, with the reason."""
    raw_pages = Tables(spark, data_dir).raw_pages()
    return collection.quarantine_pages(
        raw_pages, generate_folder_path(spark, "quarantine")
    )


def collect_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a run's videos and comments within the quotas, and return a per-video inventory."""
    raw_pages = Tables(spark, data_dir).raw_pages()
    return collection.corpus_inventory(
        collection.collect_corpus(raw_pages, generate_folder_path(spark, "corpus"))
    )


def comment_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's comment fetch status and, if incomplete, where to resume."""
    tables = Tables(spark, data_dir)
    search_pages = tables.read("search_pages")
    comment_pages = tables.read("comment_pages")
    return collection.plan_comment_fetches(
        search_pages, comment_pages, generate_folder_path(spark, "work-list")
    )


def append_comment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored comments with a run's comments appended, without deduplicating."""
    path = generate_folder_path(spark, "comments")
    write_table(Tables(spark, data_dir).read("video_comments"), path)
    return datasets.append_comment_batches(path, flatten_comment_pages(spark, data_dir))


def upsert_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a run's video details and return the latest record for each video."""
    tables = Tables(spark, data_dir)
    raw_pages = tables.read("video_pages")
    existing = tables.read("videos")
    return merging.upsert_videos(
        generate_folder_path(spark, "current-videos"), raw_pages, existing
    )


def upsert_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a run's comments and return the latest text and like count for each comment."""
    tables = Tables(spark, data_dir)
    raw_pages = tables.read("comment_pages")
    existing = tables.read("video_comments")
    return merging.upsert_comments(
        generate_folder_path(spark, "current-comments"), raw_pages, existing
    )


def refresh_monthly_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored monthly stance counts with new, late-arriving and edited comments."""
    tables = Tables(spark, data_dir)
    raw_pages = tables.spread("comment_pages")
    existing = tables.spread("video_comments")
    return merging.refresh_monthly_stance(
        generate_folder_path(spark, "monthly-stance"), raw_pages, existing
    )


def collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a run's pages and items by outcome: accepted, empty, or failed by error type."""
    return collection.collection_health(Tables(spark, data_dir).raw_pages())


def purge_removed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge removed videos from a corpus copy and return per-record row counts before and after."""
    tables = Tables(spark, data_dir)
    existing = {name: tables.read(name) for name in purge.RECORD_IDS}
    path = generate_folder_path(spark, "kept")
    return purge.purge_removed_videos(path, tables.read("comment_pages"), existing)
