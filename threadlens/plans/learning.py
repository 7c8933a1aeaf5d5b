"""Queries that train models on manual labels, word contexts and historical videos."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.models import classifiers, keywords, views
from threadlens.sources.tables import Tables


def _get_model_results(
    training_result: classifiers.TrainingResult, metric_name: str
) -> DataFrame:
    metric = training_result.test_quality
    print(
        f"{metric_name}:", "too few test labels" if metric is None else f"{metric:.4f}"
    )
    return training_result.results


def stance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each comment's stance with a classifier trained on the manual labels."""
    tables = Tables(spark, data_dir)
    training_result = classifiers.train_stance_classifier(
        tables.read("video_comments"), tables.read("comment_labels")
    )
    return _get_model_results(training_result, "Accuracy on the test fold")


def learned_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each comment's polarity with a classifier trained on the manual labels."""
    tables = Tables(spark, data_dir)
    comments = tables.read("video_comments")
    labels = tables.read("comment_labels")
    training_result = classifiers.train_sentiment_classifier(comments, labels)
    return _get_model_results(training_result, "Share of rightly ordered test pairs")


def suggest_stance_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new keywords for each stance from terms used in contexts similar to its existing ones."""
    tables = Tables(spark, data_dir)
    return keywords.suggest_keywords(
        tables.spread("video_comments"), tables.read("stop_words")
    )


def compute_video_view_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view residuals for videos from 2025 onward, using a model trained on earlier videos."""
    return views.expected_video_views(Tables(spark, data_dir).read("videos"))
