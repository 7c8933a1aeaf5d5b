"""Queries that fit topic models and report on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from threadlens.models import lineage, topic_count, topics
from threadlens.operators.annotations import with_calendar, with_stance
from threadlens.operators.records import get_latest_comments, get_latest_videos
from threadlens.sources.files import write_table
from threadlens.sources.pages import flatten_comment_pages
from threadlens.sources.tables import Tables
from threadlens.sources.workspace import materialize, generate_folder_path


def _fit_comment_topic_model(tables: Tables) -> topics.TopicModel:
    comments = tables.spread("video_comments")
    stop_words = tables.read("stop_words")
    return topics.fit_topic_model(comments, "text", stop_words)


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-topic model on the comments and return the top five terms per topic."""
    return topics.topic_terms(_fit_comment_topic_model(Tables(spark, data_dir)))


def comment_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's distribution over the five topics and its dominant topic."""
    tables = Tables(spark, data_dir)
    mixtures = _fit_comment_topic_model(tables).with_mixtures(
        tables.spread("video_comments")
    )
    return get_latest_comments(mixtures).select(
        "comment_id", "n_terms", "mixture", "top_topic"
    )


def topic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's share across all comments."""
    tables = Tables(spark, data_dir)
    model = _fit_comment_topic_model(tables)
    mixtures = model.with_mixtures(tables.spread("video_comments"))
    shares = topics.topic_shares(mixtures, model.k)
    return shares.withColumn("top_terms", model.leading_terms_of(col("topic_id")))


def monthly_topic_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean topic shares per month and stance."""
    tables = Tables(spark, data_dir)
    model = _fit_comment_topic_model(tables)
    mixtures = model.with_mixtures(
        with_calendar(with_stance(tables.spread("video_comments")))
    )
    return topics.topic_shares(mixtures, model.k, "year", "month", "stance").drop(
        "weight"
    )


def score_new_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a topic model on the stored comments, then score new comments with the saved model."""
    tables = Tables(spark, data_dir)
    model_path = generate_folder_path(spark, "topic-model")
    topics.save_topic_model(
        _fit_comment_topic_model(tables), tables.read("stop_words"), model_path
    )
    new_comments = flatten_comment_pages(tables.spread("comment_pages"))
    scored = topics.score_with_saved_model(new_comments, model_path)
    score_columns = ["n_terms", "n_unknown_terms", "top_topic", "probability"]
    output = scored.select("page_id", "item_pos", "comment_id", *score_columns)
    return write_table(output, generate_folder_path(spark, "scored-comments"))


def video_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-topic model on titles and descriptions and return each video's dominant topic."""
    tables = Tables(spark, data_dir)
    text = concat_ws(" ", "title", "description").alias("text")
    videos = get_latest_videos(tables.read("videos"))
    documents = materialize(videos.select("video_id", text), spread=True)
    model = topics.fit_topic_model(documents, "text", tables.read("stop_words"))
    topic_terms = model.leading_terms_of(col("top_topic")).alias("topic_terms")
    mixtures = model.with_mixtures(documents)
    return mixtures.select(
        "video_id", "n_terms", "top_topic", "probability", topic_terms
    )


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models with 3, 5 and 8 topics and identify the one with the highest topic coherence."""
    tables = Tables(spark, data_dir)
    comments = tables.spread("video_comments")
    stop_words = tables.read("stop_words")
    return topic_count.choose_topic_count(comments, stop_words)


def topic_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit topics per year and track how they continue, split, merge and disappear."""
    tables = Tables(spark, data_dir)
    return lineage.topic_lineage(
        tables.spread("video_comments"), tables.read("stop_words")
    )
