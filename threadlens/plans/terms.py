"""Queries on term, phrase, theme and tag usage."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.analyses import tags, terms, themes
from threadlens.models.vocabulary import (
    build_vocabulary,
    document_term_matrix,
    with_terms,
)
from threadlens.operators.annotations import prepare_text
from threadlens.sources.tables import Tables


def prepare_comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment row's cleaned text and its tokens before and after stop word removal."""
    tables = Tables(spark, data_dir)
    prepared = prepare_text(
        tables.spread("video_comments"), "text", tables.read("stop_words")
    )
    return prepared.select(
        "comment_id", "fetched_at", "clean_text", "words", "filtered_words"
    )


def comment_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent terms that occur in at least two comment rows."""
    tables = Tables(spark, data_dir)
    documents = with_terms(tables.spread("video_comments"))
    return build_vocabulary(documents, tables.read("stop_words")).table(spark)


def comment_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comments' document-term matrix in long format, with counts and TF-IDF weights."""
    tables = Tables(spark, data_dir)
    documents = with_terms(tables.spread("video_comments"))
    vocabulary = build_vocabulary(
        documents, tables.read("stop_words"), allow_empty=True
    )
    return document_term_matrix(documents, vocabulary, "comment_id", "fetched_at")


def custom_keyword_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each comment row by comparing keyword scores across user-defined themes."""
    tables = Tables(spark, data_dir)
    comments = tables.spread("video_comments")
    keywords = tables.read("theme_keywords")
    labelled = themes.with_theme_label(comments, keywords)
    return labelled.select("comment_id", "fetched_at", "label", "top_score")


def monthly_theme_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of comments that mention each user-defined theme."""
    tables = Tables(spark, data_dir)
    comments = tables.spread("video_comments")
    keywords = tables.read("theme_keywords")
    return themes.monthly_theme_share(comments, keywords)


def stance_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive terms in each stance's comments."""
    tables = Tables(spark, data_dir)
    return terms.stance_distinctive_terms(
        tables.read("video_comments"), tables.read("stop_words")
    )


def monthly_rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 terms whose usage grew most in each month."""
    tables = Tables(spark, data_dir)
    return terms.monthly_rising_terms(
        tables.read("video_comments"), tables.read("stop_words")
    )


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 bigrams and top 100 trigrams by frequency."""
    tables = Tables(spark, data_dir)
    return terms.top_phrases(tables.read("video_comments"), tables.read("stop_words"))


def video_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive terms in each video's comments."""
    tables = Tables(spark, data_dir)
    return terms.video_key_terms(
        tables.read("video_comments"), tables.read("stop_words")
    )


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's most frequent terms with approximate counts."""
    tables = Tables(spark, data_dir)
    return terms.frequent_terms(
        tables.spread("video_comments"), tables.read("stop_words")
    )


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of co-occurring video tags and their lift."""
    return tags.tag_pairs(Tables(spark, data_dir).read("videos"))
