"""Comment sentiment queries."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.analyses import accuracy, reception, trends
from threadlens.functions.sentiment import Scorer, external_score, word_balance_scorer
from threadlens.functions.text import clean_text
from threadlens.operators.annotations import (
    annotate_comments,
    with_calendar,
    with_sentiment,
)
from threadlens.sources.tables import Tables


def _load_scored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    scored = with_sentiment(
        tables.spread("video_comments"), tables.read("sentiment_lexicon")
    )
    return with_calendar(scored)


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment row's polarity (-1 to 1) and number of lexicon matches."""
    return _load_scored_comments(spark, data_dir).select(
        "comment_id", "fetched_at", "n_hits", "sentiment_score"
    )


def external_sentiment_scores(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Score each comment row's polarity with a Python scorer. Scorer errors fail the job."""
    score = external_score(clean_text("text"), scorer or word_balance_scorer())
    comments = Tables(spark, data_dir).spread("video_comments")
    return comments.select("comment_id", "fetched_at", score.alias("sentiment_score"))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sentiment of comment rows per day."""
    return trends.daily_sentiment(_load_scored_comments(spark, data_dir))


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, compare sentiment over the trailing week with the preceding four weeks."""
    return trends.rolling_sentiment(_load_scored_comments(spark, data_dir))


def video_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's views with the stance counts and mean sentiment of its comments."""
    tables = Tables(spark, data_dir)
    annotated = annotate_comments(
        tables.spread("video_comments"), tables.read("sentiment_lexicon")
    )
    return reception.video_reception(tables.read("videos"), annotated)


def sentiment_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of lexicon-based polarity against the manual tone labels."""
    table_names = "video_comments", "comment_labels", "sentiment_lexicon"
    return accuracy.tone_confusion(*map(Tables(spark, data_dir).read, table_names))
