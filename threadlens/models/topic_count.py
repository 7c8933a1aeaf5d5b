"""Select the number of topics by coherence, based on co-occurrence of each topic's top terms."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import combinations
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    posexplode,
    unwrap_udt,
)

from threadlens.concurrency import run_concurrently
from threadlens.functions.columns import constant
from threadlens.models.topics import TopicSettings, fit_topics, topics_table
from threadlens.models.vocabulary import (
    Vocabulary,
    build_vocabulary,
    tf_idf,
    with_terms,
)
from threadlens.operators.terms import StopWords
from threadlens.sources.workspace import materialize, scratch_folder

CANDIDATE_SETTINGS = (TopicSettings(k=3), TopicSettings(k=5), TopicSettings(k=8))


def compute_coherence_scores(
    vectors: DataFrame, vocabulary: Vocabulary, topics: list[list[str]]
) -> list[float]:
    """Return each topic's mean pointwise mutual information (PMI) over pairs of its top terms.

    The smoothed PMI is ln((df(a, b) + 1) * N / (df(a) * df(b))), where df is document frequency.
    A single pass counts documents by the subset of a topic's top terms they contain. That gives at
    most 31 counts for five terms, from which all pairwise counts are derived.
    """
    term_ids = {term: term_id for term_id, term in enumerate(vocabulary.terms)}
    top_term_ids = [[term_ids[term] for term in terms] for terms in topics]
    top_terms = posexplode(constant(top_term_ids, "array<array<int>>")).alias(
        "topic", "leading"
    )
    subset_counts_df = (
        vectors.select(
            unwrap_udt("raw_features")["indices"].alias("present"), top_terms
        )
        .filter(arrays_overlap("leading", "present"))
        .groupBy("topic", array_intersect("leading", "present"))
        .count()
    )
    pair_counts = defaultdict(int)
    for topic, subset, doc_count in subset_counts_df.collect():
        for pair in combinations(subset, 2):
            pair_counts[topic, pair] += doc_count

    def compute_pmi(topic: int, pair: tuple[int, int]) -> float:
        doc_freq_product = math.prod(vocabulary.doc_counts[term_id] for term_id in pair)
        return math.log(
            (pair_counts[topic, pair] + 1) * vocabulary.n_documents / doc_freq_product
        )

    return [
        fmean([compute_pmi(topic, pair) for pair in combinations(ids, 2)] or [0.0])
        for topic, ids in enumerate(top_term_ids)
    ]


def choose_topic_count(
    documents: DataFrame,
    stop_words: StopWords = None,
    candidates: Sequence[TopicSettings] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Fit each candidate and return its topics with their ``coherence``.

    ``chosen`` flags the topic count with the highest mean coherence.
    """
    spark = documents.sparkSession
    tokenized_df = with_terms(documents)
    vocabulary = build_vocabulary(tokenized_df, stop_words)
    features_df = tf_idf(tokenized_df, vocabulary).select("raw_features", "features")
    with scratch_folder(spark) as scratch:
        vectors = materialize(features_df, scratch)
        fit = partial(fit_topics, vectors, vocabulary, cache=False)
        fit_jobs = [partial(fit, settings) for settings in candidates]
        topics = [
            {"n_topics": model.k, "topic_id": topic_id, "top_terms": terms}
            for model in run_concurrently(spark, *fit_jobs)
            for topic_id, terms in enumerate(model.leading_terms())
        ]
        scores = compute_coherence_scores(
            vectors, vocabulary, [topic["top_terms"] for topic in topics]
        )
    scores_by_k = defaultdict(list)
    for topic, score in zip(topics, scores):
        scores_by_k[topic["n_topics"]].append(score)
    best_k = max(sorted(scores_by_k), key=lambda k: fmean(scores_by_k[k]))
    return topics_table(
        spark,
        [
            {**topic, "coherence": score, "chosen": topic["n_topics"] == best_k}
            for topic, score in zip(topics, scores)
        ],
        "n_topics int, topic_id int, top_terms array<string>, coherence double, chosen boolean",
    )
