"""Build the saved corpus and the next run's work list from a collection run's raw pages."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from threadlens.concurrency import run_concurrently
from threadlens.functions.columns import null_if_empty, zero_if_null
from threadlens.operators.joins import salted_lookup, union_with_missing_columns
from threadlens.operators.ranking import first_per_key, top_per_group
from threadlens.operators.records import get_latest_items
from threadlens.sources import pages, schemas
from threadlens.sources.corpus import Corpus, CorpusFolder
from threadlens.sources.files import write_table
from threadlens.sources.pages import ParsedPages, RawPages
from threadlens.sources.workspace import materialize, scratch_folder

UNFINISHED_STATES = ("resume", "failed", "not_started")


@dataclass(frozen=True)
class Quotas:
    """The inclusive range of search years, and limits on videos per search and comments per video."""

    first_year: int = 2014
    last_year: int = 2025
    videos_per_search: int = 50
    comments_per_video: int = 800


DEFAULT_QUOTAS = Quotas()


def _first_distinct(
    items: DataFrame, group_cols: list[str], id_col: str, n: int
) -> DataFrame:
    """Return the first occurrence of each group's first ``n`` distinct IDs, in API order."""
    api_order = ["page_no", "page_id", "item_pos"]
    deduplicated = first_per_key(items, [*group_cols, id_col], api_order)
    return top_per_group(deduplicated, group_cols, api_order, id_col, n, "position")


def _select_corpus(run: ParsedPages, quotas: Quotas, scratch: str) -> Corpus:
    """Select videos and comments within the quotas, keeping comments of videos without details."""
    hits, details, threads = (
        pages.select_valid_records(parsed, layout) for parsed, layout in run
    )
    hits = hits.filter(col("search_year").between(quotas.first_year, quotas.last_year))
    search_keys = ["search_phrase", "search_year"]
    top_hits = _first_distinct(hits, search_keys, "video_id", quotas.videos_per_search)
    video_ids = materialize(top_hits.select("video_id").distinct(), scratch)

    videos = get_latest_items(details, "video_id").join(
        video_ids, "video_id", "left_semi"
    )
    matched_threads = salted_lookup(threads, video_ids, ["video_id"], "left_semi")
    comments = _first_distinct(
        matched_threads, ["video_id"], "comment_id", quotas.comments_per_video
    )
    return Corpus(
        videos.select(*schemas.VIDEO.names), comments.select(*schemas.COMMENT.names)
    )


def quarantine_pages(run: RawPages, path: str) -> DataFrame:
    """Overwrite ``path`` with all records rejected during ingestion and return them."""
    return write_table(pages.get_all_rejects(run.parsed()), path)


def collect_corpus(
    run: RawPages, corpus_dir: str, quotas: Quotas = DEFAULT_QUOTAS
) -> Corpus:
    """Save the run's corpus, with rejects under ``quarantine``, overwriting previous output.

    Each page is parsed once, on read; valid and rejected records both come from that result.
    """
    spark, (page_dfs, layouts) = run.search.sparkSession, zip(*run.parsed())
    with scratch_folder(spark) as scratch:
        staged = run_concurrently(
            spark, *(partial(materialize, df, scratch) for df in page_dfs)
        )
        parsed = list(zip(staged, layouts))
        corpus, _ = run_concurrently(
            spark,
            lambda: CorpusFolder(spark, corpus_dir).save(
                *_select_corpus(parsed, quotas, scratch)
            ),
            lambda: write_table(
                pages.get_all_rejects(parsed), f"{corpus_dir}/quarantine"
            ),
        )
    return corpus


def corpus_inventory(corpus: Corpus) -> DataFrame:
    """Return each video's details (if any), comment count and total comment likes."""
    videos = corpus.videos.select(
        "video_id", "title", "view_count", lit(True).alias("detailed")
    )
    comment_stats = corpus.comments.groupBy("video_id").agg(
        count("*").alias("n_comments"), F.sum("like_count").alias("comment_likes")
    )
    return videos.join(comment_stats, "video_id", "full").select(
        "video_id",
        col("detailed").isNotNull().alias("has_details"),
        "title",
        "view_count",
        zero_if_null("n_comments").alias("n_comments"),
        zero_if_null("comment_likes").alias("comment_likes"),
    )


def comment_fetch_states(
    search_pages: DataFrame, comment_pages: DataFrame, quota: int
) -> DataFrame:
    """Return the comment fetch ``state`` and resume token for each found or requested video."""
    valid_page = when(col("good_page"), struct("page_no", "page_id", "next_page_token"))
    progress = pages.parse_pages(comment_pages, pages.COMMENT_PAGE).select(
        "video_id",
        when(pages.is_valid_record(), col("comment_id")).alias("comment_id"),
        valid_page.alias("page"),
        col("reason").eqNullSafe(pages.COMMENTS_DISABLED).alias("disabled"),
    )
    has_page = col("page").isNotNull()
    token = null_if_empty("page.next_page_token")
    state = (
        when((col("n_comments") >= quota) | (has_page & token.isNull()), "complete")
        .when(col("disabled"), "disabled")
        .when(has_page, "resume")
        .when(col("disabled").isNotNull(), "failed")
        .otherwise("not_started")
    )
    return (
        union_with_missing_columns(
            progress, pages.flatten_search_pages(search_pages).select("video_id")
        )
        .groupBy("video_id")
        .agg(
            count_distinct("comment_id").alias("n_comments"),
            F.max("page").alias("page"),
            F.max("disabled").alias("disabled"),
        )
        .withColumn("state", state)
        .withColumn("next_page_token", when(col("state") == "resume", token))
        .select("video_id", "n_comments", "state", "next_page_token")
    )


def plan_comment_fetches(
    search_pages: DataFrame,
    comment_pages: DataFrame,
    work_list_path: str,
    quota: int = DEFAULT_QUOTAS.comments_per_video,
) -> DataFrame:
    """Write unfinished videos to the next run's work list and return all videos' states."""
    states = materialize(comment_fetch_states(search_pages, comment_pages, quota))
    write_table(states.filter(col("state").isin(*UNFINISHED_STATES)), work_list_path)
    return states


def collection_health(run: RawPages) -> DataFrame:
    """Count pages and items by page type and ``outcome``.

    An outcome is "accepted", "empty_page" or a rejection reason. A page with both valid and invalid
    items is counted under each of their outcomes.
    """
    outcome = coalesce(
        "reason", when(pages.is_valid_record(), "accepted").otherwise("empty_page")
    )
    page_dfs = [
        df.withColumn("source", lit(layout.source)) for df, layout in run.parsed()
    ]
    return (
        union_with_missing_columns(*page_dfs)
        .groupBy("source", outcome.alias("outcome"))
        .agg(
            count_distinct("page_id").alias("n_pages"),
            count("item_pos").alias("n_items"),
        )
    )
