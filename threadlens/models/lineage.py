"""Per-year topic models and their lineage: how topics continue, split, merge and fade."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, unwrap_udt

from threadlens.concurrency import run_concurrently
from threadlens.models.topics import (
    DEFAULT_SETTINGS,
    TopicModel,
    TopicSettings,
    fit_topics,
    topics_table,
)
from threadlens.models.vocabulary import build_vocabulary, tf_idf, with_terms
from threadlens.operators.annotations import with_calendar
from threadlens.operators.terms import StopWords
from threadlens.sources.files import write_table
from threadlens.sources.workspace import generate_folder_path, scratch_folder

# With fewer documents per topic, a year's topics reflect fitting noise more than the data.
MIN_DOCUMENTS_PER_TOPIC = 100
_ORIGIN_LABELS = ("emerged", "merged", "split", "continued")
_OUTCOME_LABELS = ("fades", "splits", "merges", "continues")


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return left @ right.T / norm_products


def _link_closest_topics(scores: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return a mask of pairs that meet ``min_similarity`` where one is the other's best match."""
    is_best_match = (scores == scores.max(axis=0)) | (
        scores == scores.max(axis=1, keepdims=True)
    )
    return is_best_match & (scores >= min_similarity)


def _classify_links(
    links: np.ndarray, topic_id: int, labels: Sequence[str]
) -> tuple[list[int], str]:
    """Return the IDs linked to a topic and a label for the relationship.

    ``labels`` must be in this order: unlinked, one-to-many, many-to-one, one-to-one.
    """
    linked_ids = np.flatnonzero(links[topic_id]).tolist()
    unlinked, one_to_many, many_to_one, one_to_one = labels
    if len(linked_ids) != 1:
        return linked_ids, one_to_many if linked_ids else unlinked
    return linked_ids, many_to_one if links[:, linked_ids[0]].sum() > 1 else one_to_one


def trace_topics(
    topics_by_year: Mapping[int, np.ndarray], min_similarity: float
) -> Iterator[dict]:
    """Link each year's topics, given as term probabilities, to similar topics in adjacent years."""
    years = sorted(topics_by_year)
    for prev_year, year, next_year in zip([None, *years], years, [*years[1:], None]):
        topics = topics_by_year[year]
        for topic_id in range(len(topics)):
            row = {
                "year": year,
                "topic_id": topic_id,
                "parent_ids": [],
                "child_ids": [],
            }
            if prev_year is not None:
                similarities = _cosine_similarities(topics, topics_by_year[prev_year])
                row["similarity"] = float(similarities[topic_id].max())
                links = _link_closest_topics(similarities, min_similarity)
                row["parent_ids"], row["origin"] = _classify_links(
                    links, topic_id, _ORIGIN_LABELS
                )
            if next_year is not None:
                links = _link_closest_topics(
                    _cosine_similarities(topics, topics_by_year[next_year]),
                    min_similarity,
                )
                row["child_ids"], row["fate"] = _classify_links(
                    links, topic_id, _OUTCOME_LABELS
                )
            yield row


def topic_lineage(
    comments: DataFrame,
    stop_words: StopWords = None,
    settings: TopicSettings = DEFAULT_SETTINGS,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Fit a topic model per year and return each topic with its parent and child topics.

    All years share one vocabulary, so topics are compared by the cosine similarity of their term
    probabilities. ``parent_ids`` and ``child_ids`` list the linked topics in the previous and next
    year with comments. Two topics are linked if they meet ``min_similarity`` and one is the other's
    best match. ``similarity`` is the score of the best match in the previous year.

    ``origin`` is emerged, continued, split or merged (null in the first year). ``fate`` is fades,
    continues, splits or merges (null in the last year). ``thin_year`` flags years with too few
    documents for reliable topics.
    """
    spark = comments.sparkSession
    tokenized_df = with_terms(with_calendar(comments).dropna(subset="year"))
    vocabulary = build_vocabulary(tokenized_df, stop_words)
    features_df = tf_idf(tokenized_df, vocabulary).select("year", settings.features)
    has_terms = size(unwrap_udt(settings.features)["indices"]) > 0
    with scratch_folder(spark) as scratch:
        path = generate_folder_path(spark, "vectors", scratch)
        vectors = write_table(features_df, path, partition_by=["year"])
        doc_counts = dict(vectors.filter(has_terms).groupBy("year").count().collect())

        def fit(year: int) -> TopicModel:
            year_vectors = vectors.filter(col("year") == year)
            return fit_topics(year_vectors, vocabulary, settings, cache=False)

        years = sorted(doc_counts, key=doc_counts.get, reverse=True)
        models = dict(
            zip(years, run_concurrently(spark, *(partial(fit, year) for year in years)))
        )
    topics_by_year = {year: model.term_probabilities for year, model in models.items()}
    rows = [
        {
            **row,
            "top_terms": models[row["year"]].leading_terms()[row["topic_id"]],
            "year_documents": doc_counts[row["year"]],
            "thin_year": doc_counts[row["year"]] < MIN_DOCUMENTS_PER_TOPIC * settings.k,
        }
        for row in trace_topics(topics_by_year, min_similarity)
    ]
    return topics_table(
        spark,
        rows,
        """year int, topic_id int, top_terms array<string>, year_documents bigint,
        thin_year boolean, origin string, parent_ids array<int>, similarity double, fate string,
        child_ids array<int>""",
    )
