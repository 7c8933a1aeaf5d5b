"""Evaluate the keyword stance classifier and sentiment lexicon against hand-labelled comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from threadlens.functions.lexicon import DEFAULT_LEXICON
from threadlens.functions.stance import CONFLICT_STANCE, KeywordVote
from threadlens.operators.annotations import LexiconSource, with_sentiment, with_stance
from threadlens.operators.ranking import share_within
from threadlens.operators.records import get_labelled_comments


def _build_confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Count comments per label and prediction. Shares on the diagonal are recall and precision."""
    return (
        df.groupBy(label_col, prediction_col)
        .agg(count("*").alias("n_comments"))
        .withColumn("share_of_hand", share_within("n_comments", label_col))
        .withColumn("share_of_rule", share_within("n_comments", prediction_col))
    )


def stance_confusion(
    comments: DataFrame, labels: DataFrame, vote: KeywordVote = CONFLICT_STANCE
) -> DataFrame:
    """Return the confusion matrix of ``hand_stance`` against the predicted ``rule_stance``."""
    classified = with_stance(
        get_labelled_comments(comments, labels.dropna(subset="hand_stance")), vote
    )
    predictions = classified.withColumnRenamed("stance", "rule_stance")
    return _build_confusion_matrix(predictions, "hand_stance", "rule_stance")


def tone_confusion(
    comments: DataFrame, labels: DataFrame, lexicon: LexiconSource = DEFAULT_LEXICON
) -> DataFrame:
    """Return the confusion matrix of ``hand_tone`` against ``rule_tone`` (sentiment score sign)."""
    scored = with_sentiment(
        get_labelled_comments(comments, labels.dropna(subset="hand_tone")), lexicon
    )
    # Round off the floating-point error that can remain when weights cancel out.
    score = F.round("sentiment_score", 9)
    tone = when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    return _build_confusion_matrix(
        scored.withColumn("rule_tone", tone), "hand_tone", "rule_tone"
    )
