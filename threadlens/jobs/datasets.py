"""Jobs that import, export and annotate whole datasets. Each returns its rows as stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.dates import written_date
from threadlens.functions.lexicon import DEFAULT_LEXICON
from threadlens.operators.annotations import LexiconSource, annotate_comments
from threadlens.operators.joins import union_batches
from threadlens.sources import schemas
from threadlens.sources.files import (
    JSON_ARRAYS,
    JSON_LINES,
    append_table,
    read_table,
    write_table,
)


def import_video_files(
    spark: SparkSession, source_path: str, table_path: str
) -> DataFrame:
    """Convert the collector's JSON array files of videos to Parquet, partitioned by ``year``."""
    videos = read_table(spark, source_path, schemas.VIDEO, JSON_ARRAYS)
    year = F.year(written_date("published_at"))
    return write_table(
        videos.withColumn("year", year), table_path, partition_by=["year"]
    )


def export_comments(comments: DataFrame, path: str) -> DataFrame:
    """Write the six collected comment fields as JSON Lines, including nulls."""
    return write_table(comments.select(*schemas.COMMENT.names), path, JSON_LINES)


def write_annotated_comments(
    comments: DataFrame, path: str, lexicon: LexiconSource = DEFAULT_LEXICON
) -> DataFrame:
    """Write each comment row's date fields, stance and sentiment, partitioned by ``year``."""
    annotated = annotate_comments(comments, lexicon).select(
        "video_id",
        "comment_id",
        "fetched_at",
        "date",
        "year",
        "month",
        "stance",
        "sentiment_score",
    )
    return write_table(annotated, path, partition_by=["year"])


def append_comment_batches(table_path: str, *batches: DataFrame) -> DataFrame:
    """Append the batches to a comment table without deduplicating, matching columns by name."""
    schema = schemas.FETCHED_COMMENT
    comments = union_batches(*(batch.select(*schema.names) for batch in batches))
    return append_table(comments, table_path, schema)
