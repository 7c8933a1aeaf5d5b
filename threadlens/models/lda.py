"""Latent Dirichlet allocation using online variational Bayes with corpus-sized batches.

Produces the same model as MLlib's ``LDA`` given the same seed and partitioning. MLlib runs
inference one document at a time, which is too slow for a large corpus.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    unwrap_udt,
)

from threadlens.models.mixtures import Topics, coalesce_batches, dirichlet_expectation
from threadlens.models.seeds import SCORING_SEED, initial_topic_weights, seed_sequence
from threadlens.operators.counting import count_terms
from threadlens.sources.shipping import ship_library
from threadlens.sources.workspace import generate_folder_path, scratch_folder


def _vector_entries(vector_col: str) -> list[Column]:
    """Return the ``indices`` and ``values`` columns of a sparse or dense vector."""
    vector = unwrap_udt(vector_col)
    indices = coalesce(vector["indices"], sequence(lit(0), size(vector["values"]) - 1))
    return [indices.alias("indices"), vector["values"].alias("values")]


def _extract_topics(model: LocalLDAModel) -> Topics:
    return Topics(
        model.topicsMatrix().toArray(), model.estimatedDocConcentration().toArray()
    )


def _init_model(spark: SparkSession, lda: LDA, n_terms: int) -> LocalLDAModel:
    """Create the untrained model, which depends on the seed but not on the documents."""
    zeros = array_to_vector(array_repeat(lit(0.0), n_terms)).alias(lda.getFeaturesCol())
    model = lda.fit(spark.range(0, 1, numPartitions=1).select(zeros), {lda.maxIter: 0})
    model.set(model.maxIter, lda.getMaxIter())
    return model


def _copy_with_topics(
    spark: SparkSession, model: LocalLDAModel, topics: Topics
) -> LocalLDAModel:
    """Copy ``model`` with new topics. MLlib can only set them by loading a saved model."""
    n_terms, k = topics.term_weights.shape
    with scratch_folder(spark) as scratch:
        path = generate_folder_path(spark, "model", scratch)
        model.save(path)
        saved_df = spark.read.parquet(f"{path}/data")
        model_data = saved_df.first().asDict() | {
            "topicsMatrix": DenseMatrix(
                n_terms, k, topics.term_weights.ravel(order="F")
            ),
            "docConcentration": DenseVector(topics.prior),
        }
        rdd = spark.sparkContext.parallelize([Row(**model_data)], 1)
        spark.createDataFrame(rdd, saved_df.schema).write.parquet(
            f"{path}/data", "overwrite"
        )
        return LocalLDAModel.load(path)


def _compute_sufficient_stats(
    batch: DataFrame, topics: Topics, seed: int
) -> np.ndarray | None:
    """Sum ``Topics.evidence`` over a batch, or return None if the batch is empty.

    Only the per-partition sums are shuffled.
    """
    n_terms, k = topics.term_weights.shape

    def aggregate_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        init_weights = initial_topic_weights(seed + TaskContext.get().partitionId(), k)
        stats, n_sampled = np.zeros((n_terms + 2) * k), 0
        for chunk in coalesce_batches(
            records.to_struct_array() for records in record_batches
        ):
            # Deduplicate so that inference runs once for a document sampled multiple times.
            _, indices, counts = np.unique(
                chunk.field("id"), return_index=True, return_counts=True
            )
            stats += topics.evidence(chunk.take(indices), counts, init_weights).ravel()
            n_sampled += len(chunk)
        if n_sampled:
            yield pa.record_batch({"slot": np.arange(len(stats)), "value": stats})

    totals_df = (
        batch.mapInArrow(aggregate_partition, "slot bigint, value double")
        .groupBy("slot")
        .sum("value")
    )
    totals = totals_df.toArrow().sort_by("slot")
    return totals.column(1).to_numpy().reshape(-1, k) if len(totals) else None


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``digamma`` using its asymptotic series at x + 50."""
    r = 1 / (x + 50)
    return (
        sum((x + step) ** -2.0 for step in range(50))
        + r
        + r**2 / 2
        + r**3 / 6
        - r**5 / 30
    )


def _update_prior(
    prior: np.ndarray, mean_log_probs: np.ndarray, rate: float
) -> np.ndarray:
    """Apply a Newton step to the document-topic prior, unless a value would become non-positive."""
    grad = mean_log_probs - dirichlet_expectation(prior)
    inv_trigamma = 1 / _trigamma(prior)
    correction = (grad * inv_trigamma).sum() / (
        inv_trigamma.sum() - 1 / _trigamma(prior.sum())
    )
    new_prior = prior + rate * (grad - correction) * inv_trigamma
    return new_prior if (new_prior > 0).all() else prior


def _train_topics(documents: DataFrame, lda: LDA, topics: Topics) -> Topics:
    # Initialization used the first seed. Each batch consumes one seed, or two if it is non-empty.
    seeds = islice(seed_sequence(lda.getSeed()), 1, None)
    seed, n_updates = next(seeds), 0
    for _ in range(lda.getMaxIter()):
        batch = documents.sample(withReplacement=True, fraction=1.0, seed=seed)
        seed = next(seeds)
        stats = _compute_sufficient_stats(batch, topics, seed)
        if stats is None:
            continue
        seed, n_updates = next(seeds), n_updates + 1
        term_stats = stats[:-2]
        log_prob_sums = stats[-2]
        n_documents = stats[-1, 0]
        if n_documents:
            rate = (lda.getLearningOffset() + n_updates) ** -lda.getLearningDecay()
            topics = Topics(
                (1 - rate) * topics.term_weights + rate * (term_stats + 1 / lda.getK()),
                _update_prior(topics.prior, log_prob_sums / n_documents, rate),
            )
    if not n_updates and documents.isEmpty():
        raise ValueError("There are no documents to fit topics on")
    return topics


def fit_lda(
    vectors: DataFrame,
    n_terms: int,
    k: int,
    max_iter: int,
    seed: int,
    features: str,
    cache: bool,
) -> LocalLDAModel:
    """Fit ``k`` topics on the column named by ``features``, whose vectors have size ``n_terms``."""
    spark = vectors.sparkSession
    ship_library(spark)
    lda = LDA(
        k=k,
        maxIter=max_iter,
        seed=seed,
        featuresCol=features,
        subsamplingRate=1.0,
        learningOffset=1.0,
    )
    initial_model = _init_model(spark, lda, n_terms)
    entries_df = vectors.select(*_vector_entries(features))
    with ExitStack() as cleanup:
        if cache:
            cleanup.callback(entries_df.persist().unpersist)
        documents = entries_df.withColumn("id", monotonically_increasing_id())
        topics = _train_topics(documents, lda, _extract_topics(initial_model))
    return _copy_with_topics(spark, initial_model, topics)


def with_topic_distribution(
    documents: DataFrame, stages: PipelineModel, name: str
) -> DataFrame:
    """Add ``n_terms`` and an array column ``name`` holding the topic distribution.

    The probabilities match ``stages.transform``, but all three stages (term counting, IDF weighting
    and inference) are vectorized over batches of the ``terms`` column.
    """
    ship_library(documents.sparkSession)
    vectorizer, idf_scaler, model = stages.stages
    vocabulary = pa.array(vectorizer.vocabulary, pa.string())
    is_weighted = model.getFeaturesCol() == idf_scaler.getOutputCol()
    weights = idf_scaler.getScalingVec().toArray() if is_weighted else None
    topics = _extract_topics(model)
    init_weights = initial_topic_weights(SCORING_SEED, model.getK())

    @arrow_udf("n_terms int, mixture array<double>")
    def infer_topics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in coalesce_batches(
            count_terms(batch, vocabulary, weights) for batch in batches
        ):
            probs = topics.mixtures(chunk, init_weights).ravel()
            mixtures = pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1) * len(init_weights), probs
            )
            fields = {"n_terms": chunk.field("n_terms"), "mixture": mixtures}
            yield pa.record_batch(fields).to_struct_array()

    scores = {"n_terms": col("_scores.n_terms"), name: col("_scores.mixture")}
    return (
        documents.withColumn("_scores", infer_topics("terms"))
        .withColumns(scores)
        .drop("_scores")
    )
