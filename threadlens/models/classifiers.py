"""Stance and sentiment classifiers trained on hand labels, as keyword and lexicon alternatives.

Hand labels are a table of (comment_id, hand_stance, hand_tone, fold). Models are fitted only on
the "train" fold and evaluated on the "test" fold.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    concat,
    element_at,
    exp,
    get,
    lit,
    transform,
    unwrap_udt,
    when,
)

from threadlens.errors import NoTrainingDataError
from threadlens.functions.columns import array_sum, bind, constant
from threadlens.functions.lexicon import DEFAULT_LEXICON
from threadlens.functions.text import any_script_tokens
from threadlens.models.vocabulary import HASH_WIDTH, with_hashed_features
from threadlens.operators.records import get_latest_comments, get_labelled_comments
from threadlens.sources.workspace import materialize, scratch_folder

TONE_VALUES = {"negative": -1.0, "neutral": 0.0, "positive": 1.0}

MAX_ITERATIONS = 20
# The elastic-net penalty is fixed against the summed loss, so its effect shrinks with more labels.
REGULARIZATION_STRENGTH = 1.0
L1_RATIO = 0.5
NEGATION_WINDOW = 2


def _with_features(df: DataFrame, width: int) -> DataFrame:
    """Hash all tokens into ``raw_features``, treating those shortly after a negator as distinct."""

    def mark_negated(tokens: Column) -> Column:
        def prefix_if_negated(token: Column, index: Column) -> Column:
            preceding = (
                get(tokens, index - offset) for offset in range(1, NEGATION_WINDOW + 1)
            )
            is_negated = reduce(
                or_, (word.isin(*DEFAULT_LEXICON.negators) for word in preceding)
            )
            return when(is_negated, concat(lit("not "), token)).otherwise(token)

        return transform(tokens, prefix_if_negated)

    tokens = bind(any_script_tokens("text"), mark_negated)
    return with_hashed_features(df.withColumn("terms", tokens), width)


@dataclass(frozen=True)
class TextClassifier:
    """Multinomial logistic regression on the words of the ``text`` column.

    Every word is hashed into one of ``width`` buckets; increase it when the labelled comments
    contain many more distinct words than that. Only the fitted parameters are stored: per class,
    an intercept and a weight for each bucket.
    """

    classes: list[str]
    width: int
    weights: list[list[float]]
    intercepts: list[float]

    @classmethod
    def fit(
        cls, examples: DataFrame, label_col: str, width: int = HASH_WIDTH
    ) -> "TextClassifier":
        class_counts = dict(examples.groupBy(label_col).count().collect())
        classes = sorted(class_counts)
        if not classes:
            raise NoTrainingDataError(
                f"No comment in the training fold has a usable {label_col}"
            )
        label = array_position(lit(classes), col(label_col)) - 1
        regression = LogisticRegression(
            featuresCol="raw_features",
            family="multinomial",
            regParam=REGULARIZATION_STRENGTH / sum(class_counts.values()),
            elasticNetParam=L1_RATIO,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        vectors = _with_features(examples, width).select(
            "raw_features", label.alias("label")
        )
        with scratch_folder(examples.sparkSession) as scratch:
            model = regression.fit(materialize(vectors, scratch))
        # With only one class, the fitted intercept is infinite.
        intercepts = np.nan_to_num(model.interceptVector.toArray()).tolist()
        return cls(
            classes, width, model.coefficientMatrix.toArray().tolist(), intercepts
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array in the order of ``classes``."""

        def logit(weights: list[float], intercept: float) -> Column:
            weight_array = constant(weights, "array<double>")
            return aggregate(
                "term_ids", lit(intercept), lambda acc, i: acc + weight_array[i]
            )

        featurized = _with_features(df, self.width)
        odds = transform("logits", lambda x: exp(x - array_max("logits")))
        return (
            featurized.withColumn("term_ids", unwrap_udt("raw_features")["indices"])
            .withColumn("logits", array(*map(logit, self.weights, self.intercepts)))
            .withColumn("odds", odds)
            .withColumn(
                "probabilities", transform("odds", lambda x: x / array_sum("odds"))
            )
            .select(*df.columns, "probabilities")
        )


@dataclass(frozen=True)
class TrainingResult:
    """A model, its predictions for all current comments, and its test fold metric, if any."""

    model: TextClassifier
    results: DataFrame
    test_quality: float | None


def _in_fold(name: str) -> Column:
    return col("fold") == name


def _train_classifier(
    comments: DataFrame,
    labels: DataFrame,
    label_col: str,
    label_filter: Column,
    width: int,
    output_fn: Callable[[list[str]], dict[str, Column]],
    metric_fn: Callable[[DataFrame], float | None],
) -> TrainingResult:
    """Fit on the labels matching ``label_filter``, evaluate the model and score the comments.

    ``output_fn`` derives the output columns from the class probabilities.
    """
    labelled = get_labelled_comments(comments, labels.filter(label_filter)).select(
        "text", "fold", label_col
    )
    with scratch_folder(comments.sparkSession) as scratch:
        labelled = materialize(labelled, scratch)
        model = TextClassifier.fit(labelled.filter(_in_fold("train")), label_col, width)
        output_cols = output_fn(model.classes)
        test_predictions = model.with_probabilities(
            labelled.filter(_in_fold("test"))
        ).withColumns(output_cols)
        test_quality = metric_fn(test_predictions)
    # Score every fetched version first, so deduplication shuffles the scores instead of the texts.
    latest = get_latest_comments(
        model.with_probabilities(comments).withColumns(output_cols)
    )
    results = latest.join(labels, "comment_id", "left")
    return TrainingResult(
        model,
        results.select("comment_id", "fold", label_col, *output_cols),
        test_quality,
    )


def train_stance_classifier(
    comments: DataFrame, labels: DataFrame, width: int = HASH_WIDTH
) -> TrainingResult:
    """Train a model that gives each comment a ``predicted_stance`` and ``confidence``.

    The test metric is accuracy.
    """

    def predict_stance(classes: list[str]) -> dict[str, Column]:
        confidence = array_max("probabilities")
        argmax = array_position("probabilities", confidence).cast("int")
        return {
            "predicted_stance": element_at(lit(classes), argmax),
            "confidence": confidence,
        }

    def compute_accuracy(predictions: DataFrame) -> float | None:
        is_correct = col("predicted_stance") == col("hand_stance")
        return predictions.agg(avg(is_correct.cast("int"))).first()[0]

    has_stance = col("hand_stance").isNotNull()
    return _train_classifier(
        comments,
        labels,
        "hand_stance",
        has_stance,
        width,
        predict_stance,
        compute_accuracy,
    )


def rightly_ordered_share(scored: DataFrame) -> float | None:
    """Return the ROC AUC: how often a positive comment outscores a negative one.

    Ties count as half. It is computed by sorting, without generating the pairs.
    """
    non_neutral = scored.filter(col("hand_tone").isin("positive", "negative"))
    if non_neutral.select("hand_tone").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="sentiment_score", numBins=0
    )
    is_positive = (col("hand_tone") == "positive").cast("int")
    return evaluator.evaluate(non_neutral.withColumn("label", is_positive))


def train_sentiment_classifier(
    comments: DataFrame, labels: DataFrame, width: int = HASH_WIDTH
) -> TrainingResult:
    """Train a model that outputs each comment's expected tone value as ``sentiment_score``.

    The test metric is ROC AUC (see ``rightly_ordered_share``).
    """

    def predict_sentiment(tones: list[str]) -> dict[str, Column]:
        weighted = (
            col("probabilities")[i] * TONE_VALUES[tone] for i, tone in enumerate(tones)
        )
        return {"sentiment_score": sum(weighted)}

    has_valid_tone = col("hand_tone").isin(*TONE_VALUES)
    return _train_classifier(
        comments,
        labels,
        "hand_tone",
        has_valid_tone,
        width,
        predict_sentiment,
        rightly_ordered_share,
    )
