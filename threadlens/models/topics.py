"""Topic models: latent Dirichlet allocation on TF-IDF weights."""

from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDAModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    col,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    size,
    when,
)

from threadlens.functions.columns import constant
from threadlens.models.lda import fit_lda, with_topic_distribution
from threadlens.models.vocabulary import (
    Vocabulary,
    build_vocabulary,
    tf_idf,
    with_terms,
)
from threadlens.operators.annotations import prepare_text
from threadlens.operators.terms import StopWords
from threadlens.sources import schemas
from threadlens.sources.files import read_table

N_TOP_TERMS = 5


@dataclass(frozen=True)
class TopicSettings:
    """LDA training parameters. Set ``features`` to "raw_features" to fit on raw term counts."""

    k: int = 5
    max_iter: int = 10
    seed: int = 42
    features: str = "features"


DEFAULT_SETTINGS = TopicSettings()


@dataclass(frozen=True)
class TopicModel:
    """A fitted model and its vocabulary. ``stages`` are term counting, IDF weighting and LDA."""

    stages: PipelineModel
    vocabulary: list[str]

    @property
    def lda(self) -> LDAModel:
        return self.stages.stages[-1]

    @property
    def k(self) -> int:
        return self.lda.getK()

    @cached_property
    def term_probabilities(self) -> np.ndarray:
        """The topic-term matrix, with one row per topic and one column per term. Rows sum to 1."""
        weights = self.lda.topicsMatrix().toArray().T
        return weights / weights.sum(axis=1, keepdims=True)

    def leading_terms(self, n: int = N_TOP_TERMS) -> list[list[str]]:
        """Return each topic's top ``n`` terms in descending order of probability."""
        top_term_ids = (-self.term_probabilities).argsort(axis=1, kind="stable")[:, :n]
        return [
            [self.vocabulary[term_id] for term_id in term_ids]
            for term_ids in top_term_ids
        ]

    def leading_terms_of(self, topic_id: Column) -> Column:
        return constant(self.leading_terms(), "array<array<string>>")[topic_id]

    def with_mixtures(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``n_terms``, the topic ``mixture``, the ``top_topic`` and its ``probability``.

        Documents with no vocabulary terms get an all-zero mixture and a null top topic.
        """
        # Terms that occur in every document have zero IDF, so fall back to a uniform distribution.
        has_zero_weight = (col("n_terms") > 0) & (array_max("_inferred") == 0)
        mixture = when(has_zero_weight, lit([1 / self.k] * self.k)).otherwise(
            col("_inferred")
        )
        top_topic = array_position("mixture", col("probability")).cast("int") - 1
        return (
            with_terms(documents, text_col)
            .transform(with_topic_distribution, self.stages, "_inferred")
            .withColumn("mixture", mixture)
            .withColumn("probability", when(col("n_terms") > 0, array_max("mixture")))
            .withColumn("top_topic", top_topic)
            .drop("_inferred")
        )


def fit_topics(
    vectors: DataFrame,
    vocabulary: Vocabulary,
    settings: TopicSettings = DEFAULT_SETTINGS,
    cache: bool = True,
) -> TopicModel:
    """Fit a topic model on the output of ``tf_idf``, using a corpus-sized batch per iteration.

    ``cache`` can be disabled when the vectors are read from a materialized table.
    """
    lda = fit_lda(vectors, len(vocabulary.terms), **asdict(settings), cache=cache)
    stages = [vocabulary.counter, vocabulary.weigher, lda]
    return TopicModel(PipelineModel(stages), vocabulary.terms)


def fit_topic_model(
    documents: DataFrame,
    text_col: str = "text",
    stop_words: StopWords = None,
    settings: TopicSettings = DEFAULT_SETTINGS,
) -> TopicModel:
    """Build a vocabulary and fit a model on ``filtered_words`` if present, else on ``text_col``."""
    if "filtered_words" in documents.columns and stop_words is None:
        stop_words = []
    tokenized_df = with_terms(documents, text_col)
    vocabulary = build_vocabulary(tokenized_df, stop_words)
    return fit_topics(tf_idf(tokenized_df, vocabulary), vocabulary, settings)


def topic_terms(model: TopicModel, n: int = N_TOP_TERMS) -> DataFrame:
    """Return each topic's top ``n`` terms as (topic_id, term_rank, term, weight)."""
    return (
        model.lda.describeTopics(n)
        .select(
            "topic",
            "termWeights",
            posexplode("termIndices").alias("position", "term_id"),
        )
        .select(
            col("topic").alias("topic_id"),
            (col("position") + 1).alias("term_rank"),
            constant(model.vocabulary, "array<string>")[col("term_id")].alias("term"),
            get("termWeights", "position").alias("weight"),
        )
    )


def topic_shares(mixtures: DataFrame, k: int, *keys: str) -> DataFrame:
    """Return each topic's summed probability (``weight``) and ``share`` within each group.

    ``mixtures`` is the output of ``TopicModel.with_mixtures``. Documents with no vocabulary terms
    contribute no weight and are excluded from ``n_documents``.
    """
    weights = array(*(F.sum(col("mixture")[topic_id]) for topic_id in range(k)))
    return (
        mixtures.groupBy(*keys)
        .agg(
            count_if(col("n_terms") > 0).alias("n_documents"), weights.alias("weights")
        )
        .filter(col("n_documents") > 0)
        .select("*", posexplode("weights").alias("topic_id", "weight"))
        .select(*keys, "topic_id", "n_documents", "weight")
        .withColumn("share", col("weight") / col("n_documents"))
    )


def topics_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from per-topic ``rows`` and a DDL ``schema`` string."""
    rows_literal = constant(rows, f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(rows_literal))


def save_topic_model(model: TopicModel, stop_words: DataFrame, path: str) -> None:
    """Save the vocabulary, weights, topics and stop words needed for scoring to a new folder."""
    model.stages.save(f"{path}/stages")
    stop_words.select("word").write.parquet(f"{path}/stop_words")


def load_topic_model(path: str) -> TopicModel:
    pipeline = PipelineModel.load(f"{path}/stages")
    return TopicModel(pipeline, pipeline.stages[0].vocabulary)


def score_with_saved_model(
    documents: DataFrame, path: str, text_col: str = "text"
) -> DataFrame:
    """Score documents using ``with_mixtures`` of the model saved at ``path``.

    Also adds ``n_unknown_terms``, the number of out-of-vocabulary terms.
    """
    spark = documents.sparkSession
    stop_words = read_table(
        spark, f"{path}/stop_words", schemas.TABLE_SCHEMAS["stop_words"]
    )
    scored_df = load_topic_model(path).with_mixtures(
        prepare_text(documents, text_col, stop_words)
    )
    n_all_terms = size(array_remove("terms", ""))
    return scored_df.withColumn("n_unknown_terms", n_all_terms - col("n_terms"))
