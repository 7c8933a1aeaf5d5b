"""Corpus-level queries: reporting, imports, exports and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.analyses import quality
from threadlens.functions.sentiment import word_balance_scorer
from threadlens.jobs import datasets, report
from threadlens.operators.annotations import with_stance
from threadlens.sources import schemas
from threadlens.sources.corpus import CorpusFolder
from threadlens.sources.files import JSON_ARRAYS, write_table
from threadlens.sources.tables import Tables
from threadlens.sources.workspace import generate_folder_path


def analyze_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored tables as a JSON corpus, analyze it, and return all report metrics."""
    tables = Tables(spark, data_dir)
    corpus_dir = generate_folder_path(spark, "corpus")
    output_dir = generate_folder_path(spark, "report")
    CorpusFolder(spark, corpus_dir).save(
        tables.read("videos"), tables.spread("video_comments")
    )
    results = report.analyze_corpus(
        spark, corpus_dir, output_dir, tables.read("sentiment_lexicon")
    )
    return report.to_long_format(results)


def analyze_with_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report metrics using a Python sentiment scorer instead of the lexicon."""
    tables = Tables(spark, data_dir)
    corpus_dir = generate_folder_path(spark, "corpus")
    output_dir = generate_folder_path(spark, "report")
    CorpusFolder(spark, corpus_dir).save(
        tables.read("videos"), tables.spread("video_comments")
    )
    results = report.analyze_with_scorer(
        spark, corpus_dir, output_dir, word_balance_scorer()
    )
    return report.to_long_format(results)


def collect_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus from the raw pages, save and analyze it, and return the report metrics."""
    tables = Tables(spark, data_dir)
    corpus_dir = generate_folder_path(spark, "corpus")
    output_dir = generate_folder_path(spark, "report")
    results = report.collect_and_report(
        spark,
        corpus_dir,
        output_dir,
        tables.raw_pages(),
        tables.read("sentiment_lexicon"),
    )
    return report.to_long_format(results)


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video and comment row counts."""
    tables = Tables(spark, data_dir)
    return quality.corpus_counts(tables.read("videos"), tables.read("video_comments"))


def report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row report summary with the corpus size and the most common stance."""
    tables = Tables(spark, data_dir)
    return quality.report_facts(
        tables.read("videos"), with_stance(tables.spread("video_comments"))
    )


def annotate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each comment row's calendar fields, stance and sentiment, partitioned by year."""
    tables = Tables(spark, data_dir)
    comments = tables.spread("video_comments")
    lexicon = tables.read("sentiment_lexicon")
    return datasets.write_annotated_comments(
        comments, generate_folder_path(spark, "annotated"), lexicon
    )


def import_video_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export videos in the collector's JSON array format and import them, partitioned by year."""
    videos = Tables(spark, data_dir).read("videos").select(*schemas.VIDEO.names)
    export_dir = generate_folder_path(spark, "video-files")
    write_table(videos, export_dir, JSON_ARRAYS)
    return datasets.import_video_files(
        spark, export_dir, generate_folder_path(spark, "videos")
    )


def export_comments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comments as JSON Lines and return the exported data."""
    comments = Tables(spark, data_dir).spread("video_comments")
    return datasets.export_comments(comments, generate_folder_path(spark, "comments"))


def validate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ids, unparseable dates, missing values and unknown videos per table."""
    tables = Tables(spark, data_dir)
    checked_tables = map(
        tables.read_checked, ("videos", "video_comments", "search_hits")
    )
    return quality.validate_corpus(*checked_tables)


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each video has a search hit and details, and its comment coverage ratio."""
    tables = Tables(spark, data_dir)
    return quality.comment_coverage(
        *map(tables.read, ("search_hits", "videos", "video_comments"))
    )


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments and letters lost to English-only text cleaning, per year."""
    return quality.cleaning_loss(Tables(spark, data_dir).spread("video_comments"))
