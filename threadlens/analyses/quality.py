"""Data quality checks for corpus size, validity and completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    struct,
    when,
)

from threadlens.analyses.stance import stance_distribution
from threadlens.functions.columns import null_if_empty, zero_if_null
from threadlens.functions.dates import written_date
from threadlens.operators.annotations import with_calendar
from threadlens.operators.joins import union_batches, union_with_missing_columns
from threadlens.operators.records import get_latest_videos


def _row_count(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()


def corpus_counts(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Return one row with the row counts ``n_videos`` and ``n_comments``."""
    video_count = videos.agg(count("*").alias("n_videos"))
    return video_count.withColumn("n_comments", _row_count(comments))


def report_facts(videos: DataFrame, annotated: DataFrame) -> DataFrame:
    """Return one row with the corpus size and most frequent stance (null if no comments exist)."""
    stats = stance_distribution(annotated).agg(
        zero_if_null(F.sum("count")).alias("n_comments"),
        min_by("stance", struct(-col("count"), "stance")).alias("top_stance"),
        F.max("count").alias("top_stance_count"),
    )
    return stats.select(_row_count(videos).alias("n_videos"), "*")


def _unpivot_checks(table_name: str, counts: DataFrame) -> DataFrame:
    table_counts = counts.withColumn("table_name", lit(table_name))
    return table_counts.unpivot("table_name", counts.columns, "check_name", "n_rows")


def _value_checks(
    table_name: str, df: DataFrame, id_col: str, **null_checks: Column
) -> DataFrame:
    """Count total rows, duplicate ids, invalid dates and nulls in each of ``null_checks``."""
    null_checks = {"bad_date": written_date("published_at"), **null_checks}
    counts = df.agg(
        count("*").alias("rows"),
        (count("*") - count_distinct(id_col)).alias("repeated_id"),
        *(
            count_if(expr.isNull()).alias(check_name)
            for check_name, expr in null_checks.items()
        ),
    )
    return _unpivot_checks(table_name, counts)


def _unknown_video_check(
    table_name: str, df: DataFrame, videos: DataFrame
) -> DataFrame:
    known_ids = videos.select("video_id").distinct()
    unmatched = df.groupBy("video_id").count().join(known_ids, "video_id", "left_anti")
    return _unpivot_checks(
        table_name, unmatched.agg(zero_if_null(F.sum("count")).alias("unknown_video"))
    )


def validate_corpus(
    videos: DataFrame, comments: DataFrame, hits: DataFrame
) -> DataFrame:
    """Run the data quality checks and return the row count (``n_rows``) per table and check."""
    return union_batches(
        _value_checks(
            "videos",
            videos,
            "video_id",
            no_channel_title=null_if_empty("channel_title"),
            no_view_count=col("view_count"),
        ),
        _value_checks(
            "video_comments", comments, "comment_id", no_text=null_if_empty("text")
        ),
        _value_checks("search_hits", hits, "video_id"),
        _unknown_video_check("video_comments", comments, videos),
        _unknown_video_check("search_hits", hits, videos),
    )


def comment_coverage(
    hits: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return comment coverage per video in any table, with flags for search hits and details."""
    hit_flags = hits.select("video_id", lit(True).alias("found"))
    video_details = get_latest_videos(videos).select(
        "video_id", "comment_count", lit(True).alias("detailed")
    )
    collected_comments = comments.select("video_id", "comment_id").distinct()
    reported_count = when(col("reported_comments") > 0, col("reported_comments"))
    return (
        union_with_missing_columns(hit_flags, video_details, collected_comments)
        .groupBy("video_id")
        .agg(
            (count("found") > 0).alias("was_found"),
            (count("detailed") > 0).alias("has_details"),
            F.max("comment_count").alias("reported_comments"),
            count("comment_id").alias("collected_comments"),
        )
        .withColumn("coverage", col("collected_comments") / reported_count)
    )


def cleaning_loss(comments: DataFrame) -> DataFrame:
    """Count rows and letters per year and text class to measure what text cleaning removes.

    Cleaning keeps ASCII letters ("plain") and strips all other letters ("other").
    """
    has_ascii = col("plain") > 0
    has_non_ascii = col("other") > 0
    text_class = (
        when(has_ascii & has_non_ascii, "mixed")
        .when(has_ascii, "plain")
        .when(has_non_ascii, "other")
        .otherwise("none")
    )
    return (
        with_calendar(comments)
        .withColumn("rest", regexp_replace("text", "[A-Za-z]+", ""))
        .select(
            "year",
            zero_if_null(octet_length("text") - octet_length("rest")).alias("plain"),
            zero_if_null(length(regexp_replace("rest", r"\P{L}+", ""))).alias("other"),
        )
        .groupBy("year", text_class.alias("text_class"))
        .agg(
            count("*").alias("n_comments"),
            F.sum("plain").alias("plain_letters"),
            F.sum("other").alias("other_letters"),
        )
    )
