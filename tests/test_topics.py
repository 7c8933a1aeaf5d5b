import math
import random
from dataclasses import replace
from itertools import combinations
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import IDF, CountVectorizerModel

from tests.support import (
    column,
    comment,
    create_df,
    rows,
    sql_rows,
    table,
    create_text_df,
    write_tables,
)
from threadlens.errors import EmptyVocabularyError
from threadlens.models import mixtures as inference
from threadlens.models import topics
from threadlens.models.lineage import topic_lineage, trace_topics
from threadlens.models.topic_count import choose_topic_count
from threadlens.models.vocabulary import (
    build_vocabulary,
    term_counts,
    tf_idf,
    with_terms,
)
from threadlens.operators.terms import term_frequencies
from threadlens.plans import topics as queries

SEA_WORDS = "wave tide coral reef shore gull".split()
FARM_WORDS = "barn plough wheat goat fence hay".split()
SKY_WORDS = "star comet orbit moon nebula dawn".split()
TWO_TOPICS = topics.TopicSettings(k=2)


def generate_topic_texts(*topic_vocabularies: list[str]) -> list[str]:
    rng = random.Random(5)
    return [
        " ".join(rng.choices(words, k=8))
        for words in topic_vocabularies
        for _ in range(100)
    ]


@pytest.fixture(scope="module")
def planted(spark):
    return create_df(
        spark,
        "body string",
        zip([*generate_topic_texts(SEA_WORDS, FARM_WORDS), None, "the"]),
    ).coalesce(1)


@pytest.fixture(scope="module")
def model(planted):
    return topics.fit_topic_model(planted, "body", settings=TWO_TOPICS)


@pytest.fixture(scope="module")
def documents_with(data_dir) -> dict[str, set[int]]:
    statement = """SELECT term, list(document)
                   FROM document_terms JOIN vocabulary USING (term) GROUP BY term"""
    return {term: set(documents) for term, documents in sql_rows(data_dir, statement)}


@pytest.fixture
def mllib_iterations(monkeypatch) -> list[int]:
    """The iterations that each fit leaves to MLlib, which infers one document at a time."""
    max_iters, original_fit = [], LDA._fit

    def spy_fit(lda, documents):
        max_iters.append(lda.getMaxIter())
        return original_fit(lda, documents)

    monkeypatch.setattr(LDA, "_fit", spy_fit)
    return max_iters


@pytest.fixture
def no_mllib_scoring(monkeypatch) -> None:
    def fail_if_called(*_):
        pytest.fail("MLlib was asked to score, which it does one document at a time")

    monkeypatch.setattr(LocalLDAModel, "_transform", fail_if_called)


@pytest.fixture
def no_mllib_counting(monkeypatch) -> None:
    def fail_if_called(*_):
        pytest.fail(
            "MLlib was asked to count terms, which it does one document at a time"
        )

    monkeypatch.setattr(CountVectorizerModel, "_transform", fail_if_called)


@pytest.fixture(scope="module")
def mixed(spark):
    """Build texts of widely varying length, each from a few words sampled across topics."""
    rng = random.Random(3)
    lengths = [*rng.choices(range(25), k=300), 5_000]
    texts = [
        " ".join(rng.choices(rng.sample(SEA_WORDS + FARM_WORDS + SKY_WORDS, 9), k=n))
        for n in lengths
    ]
    return create_text_df(spark, [*texts, None, "the"]).repartition(3)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    comments = [
        comment(str(i), text)
        for i, text in enumerate(generate_topic_texts(SEA_WORDS, FARM_WORDS))
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"), {"video_comments": comments}
    )


def count_rows(folder: str, source: str) -> int:
    return sql_rows(folder, f"SELECT count(*) FROM {source}")[0][0]


def test_vocabulary_and_tf_idf_weights_match_mllib(spark):
    terms = [[*"bazzzz", ""], [*"abcb", ""], ["c"], []]
    documents = create_df(spark, "terms array<string>", zip(terms))
    vocabulary = build_vocabulary(documents, stop_words=[])
    assert rows(vocabulary.table(spark)) == [
        ("a", 1, 2, 2),
        ("b", 0, 3, 2),
        ("c", 2, 2, 2),
    ]
    assert build_vocabulary(documents, stop_words=["b"], size=1).terms == ["a"]
    vectors = tf_idf(documents, vocabulary)
    comparison_df = (
        IDF(inputCol="raw_features", outputCol="theirs").fit(vectors).transform(vectors)
    )
    for row in comparison_df.collect():
        assert row["features"].toArray() == pytest.approx(row["theirs"].toArray())


def test_model_recovers_synthetic_topics(model):
    assert sorted(map(sorted, model.leading_terms(6))) == sorted(
        [sorted(SEA_WORDS), sorted(FARM_WORDS)]
    )
    term_rows = rows(topics.topic_terms(model), "topic_id", "term_rank", "term")
    assert [term for *_, term in term_rows] == sum(model.leading_terms(), [])


def test_fit_is_deterministic_per_seed(planted, model):
    same_seed_model = topics.fit_topic_model(planted, "body", settings=TWO_TOPICS)
    other_seed_model = topics.fit_topic_model(
        planted, "body", settings=replace(TWO_TOPICS, seed=1)
    )
    assert np.allclose(same_seed_model.term_probabilities, model.term_probabilities)
    assert not np.allclose(
        other_seed_model.term_probabilities, model.term_probabilities
    )


def test_large_corpus_is_fitted_without_subsampling(spark):
    documents = create_text_df(spark, generate_topic_texts(SEA_WORDS, FARM_WORDS) * 260)
    fitted_model = topics.fit_topic_model(
        documents, settings=replace(TWO_TOPICS, max_iter=1)
    )
    assert documents.count() > 50_000 and fitted_model.lda.getSubsamplingRate() == 1


@pytest.mark.parametrize(
    ("settings", "kept"),
    [
        (topics.TopicSettings(k=3), "true"),
        (
            topics.TopicSettings(
                k=8, max_iter=3, seed=-(2**40), features="raw_features"
            ),
            "true",
        ),
        # With only two documents, some batches are empty and some have zero weight.
        (topics.TopicSettings(k=2), "text is null or length(text) > 1000"),
    ],
)
def test_batched_fit_matches_mllib(mixed, mllib_iterations, settings, kept):
    vocabulary = build_vocabulary(with_terms(mixed))
    vectors = tf_idf(with_terms(mixed.filter(kept)), vocabulary)
    batched_model = topics.fit_topics(vectors, vocabulary, settings).lda
    assert not any(mllib_iterations)
    mllib_model = LDA(
        k=settings.k,
        maxIter=settings.max_iter,
        seed=settings.seed,
        featuresCol=settings.features,
        subsamplingRate=1.0,
        learningOffset=1.0,
    ).fit(vectors)
    for method in ("topicsMatrix", "estimatedDocConcentration"):
        assert getattr(batched_model, method)().toArray() == pytest.approx(
            getattr(mllib_model, method)().toArray()
        )


def test_batched_scoring_matches_mllib(mixed, model, request):
    expected = (
        model.stages.transform(with_terms(mixed))
        .select("text", "topicDistribution")
        .collect()
    )
    request.getfixturevalue("no_mllib_scoring")
    actual = dict(model.with_mixtures(mixed).select("text", "mixture").collect())
    for text, mixture in expected:
        assert actual[text] == pytest.approx(mixture.toArray(), rel=1e-9)


def test_all_candidate_topic_counts_use_batched_fit(mixed, mllib_iterations):
    candidates = [topics.TopicSettings(k=k, max_iter=1) for k in (2, 3)]
    assert column(choose_topic_count(mixed, None, candidates), "n_topics") == [
        2,
        2,
        3,
        3,
        3,
    ]
    assert mllib_iterations == [0, 0]


def test_existing_filtered_words_column_is_used_unchanged(spark):
    words = [["Kept", "the", "", None], ["Kept", "the", ""], None]
    documents = create_df(spark, "filtered_words array<string>", zip(words))
    settings = topics.TopicSettings(k=2, max_iter=1)
    assert topics.fit_topic_model(documents, settings=settings).vocabulary == [
        "Kept",
        "the",
    ]


def test_terms_in_every_document_yield_uniform_mixture(spark):
    duplicates_df = create_text_df(spark, ["same words"] * 3)
    fitted_model = topics.fit_topic_model(
        duplicates_df, settings=topics.TopicSettings(k=2, max_iter=1)
    )
    assert (
        rows(fitted_model.with_mixtures(duplicates_df), "mixture", "top_topic")
        == [([0.5, 0.5], 0)] * 3
    )


def test_fit_raises_on_empty_vocabulary(spark):
    with pytest.raises(EmptyVocabularyError):
        topics.fit_topic_model(create_text_df(spark, ["the one", "the other", None]))


def test_saved_model_scores_match_fitted_model(spark, model, tmp_path):
    topics.save_topic_model(
        model, create_df(spark, "word string", [("the",)]), str(tmp_path)
    )
    unseen_df = create_text_df(spark, ["The wave, the  reef, a yacht", "tractor", None])
    scored_df = topics.score_with_saved_model(unseen_df, str(tmp_path))
    assert rows(scored_df, "text", "mixture") == rows(
        model.with_mixtures(unseen_df), "text", "mixture"
    )
    sea_topic_id = next(
        i for i, terms in enumerate(model.leading_terms()) if terms[0] in SEA_WORDS
    )
    expected = [(0, 0, None), (0, 1, None), (2, 2, sea_topic_id)]
    assert rows(scored_df, "n_terms", "n_unknown_terms", "top_topic") == expected


def test_sample_data_topics_are_coherent(spark, data_dir, documents_with):
    actual = rows(queries.discover_topics(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (t, rank) for t in range(5) for rank in range(1, 6)
    ]
    n = count_rows(data_dir, "video_comments")
    lifts = []
    for start in range(0, 25, 5):
        _, _, terms, weights = zip(*actual[start : start + 5])
        assert list(weights) == sorted(weights, reverse=True) and 0 < sum(weights) <= 1
        for docs_a, docs_b in combinations(map(documents_with.get, terms), 2):
            lifts.append(len(docs_a & docs_b) * n / len(docs_a) / len(docs_b))
    assert len({row[2] for row in actual}) > 15
    assert fmean(lift > 1 for lift in lifts) > 0.6


def test_selected_topic_count_maximizes_mean_coherence(spark, data_dir, documents_with):
    actual = rows(queries.choose_topic_count(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (k, topic) for k in (3, 5, 8) for topic in range(k)
    ]
    n = count_rows(data_dir, "video_comments")
    best_k = max(
        (3, 5, 8), key=lambda k: fmean(row[3] for row in actual if row[0] == k)
    )
    for k, _, terms, coherence, is_selected in actual:
        pairs = combinations(map(documents_with.get, terms), 2)
        expected = fmean(
            math.log((len(a & b) + 1) * n / len(a) / len(b)) for a, b in pairs
        )
        assert (len(set(terms)), coherence, is_selected) == (
            5,
            pytest.approx(expected),
            k == best_k,
        )


KNOWN_TERM_COUNT_SQL = (
    "(SELECT count(*) FROM unnest(words) AS w(term) JOIN vocabulary USING (term))"
)


def test_every_current_comment_has_topic_mixture(spark, odd_dir):
    actual = rows(queries.comment_topic_mixtures(spark, odd_dir))
    expected = sql_rows(
        odd_dir, f"SELECT comment_id, {KNOWN_TERM_COUNT_SQL} FROM current_comments"
    )
    assert [row[:2] for row in actual] == expected
    for _, n_terms, mixture, top_topic in actual:
        assert sum(mixture) == pytest.approx(min(n_terms, 1)) and min(mixture) >= 0
        assert top_topic == (mixture.index(max(mixture)) if n_terms else None)


def test_topic_shares_sum_to_one(spark, odd_dir):
    topic_ids, counts, weights, shares, terms = zip(
        *rows(queries.topic_shares(spark, odd_dir))
    )
    n = count_rows(odd_dir, f"comment_rows WHERE {KNOWN_TERM_COUNT_SQL} > 0")
    assert (topic_ids, set(counts)) == ((0, 1, 2, 3, 4), {n})
    assert (sum(weights), sum(shares)) == pytest.approx((n, 1))
    assert {len(set(top_terms)) for top_terms in terms} == {5}


def test_monthly_topic_shares_sum_to_one_per_group(spark, odd_dir):
    actual = rows(queries.monthly_topic_stance(spark, odd_dir))
    source_sql = f"comment_rows WHERE {KNOWN_TERM_COUNT_SQL} > 0"
    groups = sql_rows(
        odd_dir, f"SELECT year, month, stance, count() FROM {source_sql} GROUP BY ALL"
    )
    assert [row[:5] for row in actual] == [
        (*g[:3], t, g[3]) for g in groups for t in range(5)
    ]
    assert np.allclose(np.reshape([row[5] for row in actual], (-1, 5)).sum(axis=1), 1)


def test_new_comments_are_scored_with_saved_vocabulary(spark, odd_dir):
    actual = rows(queries.score_new_comment_topics(spark, odd_dir))
    term_count_sql = "(SELECT count(*) FROM unnest(words) AS w(word) ANTI JOIN stop_words USING (word))"
    expected = sql_rows(
        odd_dir,
        f"""SELECT page_id, item_pos, comment_id, {KNOWN_TERM_COUNT_SQL}, {term_count_sql} - {KNOWN_TERM_COUNT_SQL}
            FROM comment_items JOIN texts USING (text) WHERE reason IS NULL""",
    )
    assert [row[:5] for row in actual] == expected
    for *_, n_terms, _, top_topic, probability in actual:
        assert (
            0.2 <= probability <= 1
            if n_terms
            else (top_topic, probability) == (None, None)
        )


def test_videos_with_same_topic_have_same_top_terms(spark, odd_dir):
    actual = queries.video_topics(spark, odd_dir).toArrow()
    assert rows(actual, "video_id") == sql_rows(
        odd_dir, "SELECT video_id FROM current_videos"
    )
    terms_by_topic = {top_topic: terms for _, _, top_topic, _, terms in rows(actual)}
    for _, n_terms, top_topic, _, terms in rows(actual):
        assert terms == terms_by_topic[top_topic]
        assert len(terms) == 5 if n_terms else (top_topic, terms) == (None, None)


def test_lineage_labels_continuing_splitting_merging_and_fading_topics():
    a, b, c, d, e = np.eye(5)
    topics_by_year = {2020: [a + b, c, d], 2021: [a, b, c], 2023: [a + b, c, e]}
    lineage = trace_topics(
        {year: np.array(vectors) for year, vectors in topics_by_year.items()}, 0.6
    )
    assert [
        (row.get("origin"), row["parent_ids"], row.get("fate")) for row in lineage
    ] == [
        (None, [], "splits"),
        (None, [], "continues"),
        (None, [], "fades"),
        ("split", [0], "merges"),
        ("split", [0], "merges"),
        ("continued", [1], "continues"),
        ("merged", [0, 1], None),
        ("continued", [2], None),
        ("emerged", [], None),
    ]


def test_lineage_tracks_synthetic_topics_across_years(spark):
    vocabularies_by_date = {
        "2020-06-01": (SEA_WORDS, FARM_WORDS),
        "2021-06-01": (SEA_WORDS, SKY_WORDS),
        "unknown": (SKY_WORDS,),
    }
    comments = [
        comment("c", text, published_at=published_at)
        for published_at, topic_vocabularies in vocabularies_by_date.items()
        for text in generate_topic_texts(*topic_vocabularies)
    ]
    lineage = topic_lineage(table(spark, "video_comments", comments), None, TWO_TOPICS)
    topic_by_word = {
        word: words[0] for words in (SEA_WORDS, FARM_WORDS, SKY_WORDS) for word in words
    }
    actual = rows(lineage, "year", "top_terms", "origin", "fate")
    assert {
        (year, topic_by_word[terms[0]], origin, fate)
        for year, terms, origin, fate in actual
    } == {
        (2020, "wave", None, "continues"),
        (2020, "barn", None, "fades"),
        (2021, "wave", "continued", None),
        (2021, "star", "emerged", None),
    }
    assert column(lineage, "year_documents") == [200] * 4


def test_stable_topics_continue_and_low_volume_year_is_flagged(spark, tmp_path):
    rng = random.Random(8)
    topic_vocabularies = [
        [prefix + letter for letter in "abcdefgh"] for prefix in SEA_WORDS[:5]
    ]
    comments = [
        comment(
            "c",
            " ".join(rng.choices(rng.choice(topic_vocabularies), k=8)),
            published_at=f"{year}-06-01",
        )
        for year, n_comments in {2020: 900, 2021: 600, 2022: 1_500, 2023: 15}.items()
        for _ in range(n_comments)
    ]
    lineage = queries.topic_lineage(
        spark, write_tables(tmp_path, {"video_comments": comments})
    )
    assert (
        column(lineage.filter("year in (2021, 2022)"), "origin") == ["continued"] * 10
    )
    assert column(lineage.filter("thin_year"), "year") == [2023] * 5


def test_grouped_shares_use_batched_scoring(planted, model, no_mllib_scoring):
    mixtures = model.with_mixtures(planted, "body")
    labeled_df = mixtures.withColumn(
        "at_sea", mixtures["body"].rlike("|".join(SEA_WORDS))
    )
    dominant_topics = topics.topic_shares(labeled_df, model.k, "at_sea").filter(
        "share > 0.9"
    )
    assert rows(dominant_topics, "at_sea", "n_documents") == [(False, 100), (True, 100)]


def test_overall_shares_clean_and_score_each_document_once(
    mixed, model, no_mllib_scoring
):
    shares = topics.topic_shares(model.with_mixtures(mixed), model.k)
    plan = shares._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("regexp_replace(lower(text") == 1
    assert sum(column(shares, "share")) == pytest.approx(1)


def test_saved_model_uses_batched_scoring(spark, model, tmp_path, no_mllib_scoring):
    topics.save_topic_model(
        model, create_df(spark, "word string", [("the",)]), str(tmp_path)
    )
    scored_df = topics.score_with_saved_model(
        create_text_df(spark, ["wave reef", "goat hay"]), str(tmp_path)
    )
    assert column(scored_df, "top_topic") == [0, 1]


def test_yearly_models_use_batched_fit(spark, planted_dir, mllib_iterations):
    assert (
        column(queries.topic_lineage(spark, planted_dir), "year_documents") == [200] * 5
    )
    assert mllib_iterations == [0]


def test_topic_discovery_uses_batched_fit_and_unpersists_cache(
    spark, planted_dir, mllib_iterations
):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    assert queries.discover_topics(spark, planted_dir).count() == 25
    assert mllib_iterations == [0] and set(get_persistent_rdds()) <= initial_rdd_ids


def test_digamma_lookup_table_matches_series_expansion():
    x = np.concatenate([np.geomspace(1e-9, 1e14, 20_001), np.arange(1.0, 100)])
    expected = np.exp(inference.digamma(x))
    np.testing.assert_allclose(
        inference.exp_digamma(x), expected, rtol=1e-11, atol=1e-30
    )


def test_inference_iterations_do_not_evaluate_digamma_series(monkeypatch):
    fitted_model = inference.Topics(
        np.array([[9.0, 2], [3, 8], [5, 5]]), np.array([0.5, 0.5])
    )
    documents = pa.array([{"indices": [0, 1, 2], "values": [4.0, 3.0, 9.0]}])
    expected = fitted_model.mixtures(documents, np.ones(2))
    shapes = []
    original_digamma = inference.digamma
    monkeypatch.setattr(
        inference, "digamma", lambda x: shapes.append(x.shape) or original_digamma(x)
    )
    assert (fitted_model.mixtures(documents, np.ones(2)) == expected).all()
    assert shapes == [(3, 2), (1, 2)]


@pytest.mark.parametrize("features", ["features", "raw_features"])
def test_scoring_computes_term_counts_and_weights_in_batches(mixed, features, request):
    settings = replace(TWO_TOPICS, max_iter=1, features=features)
    fitted_model = topics.fit_topic_model(mixed, settings=settings)
    expected = fitted_model.stages.transform(with_terms(mixed)).collect()
    request.getfixturevalue("no_mllib_counting")
    actual = {row["text"]: row for row in fitted_model.with_mixtures(mixed).collect()}
    for row in expected:
        scored_row = actual[row["text"]]
        assert scored_row["n_terms"] == row["raw_features"].values.sum()
        assert scored_row["mixture"] == pytest.approx(
            row["topicDistribution"].toArray(), rel=1e-9
        )


def test_batched_term_counts_match_mllib(mixed, request):
    documents = with_terms(mixed)
    vocabulary = build_vocabulary(documents, size=10)
    expected = dict(
        vocabulary.counter.transform(documents).select("text", "raw_features").collect()
    )
    request.getfixturevalue("no_mllib_counting")
    actual_df = term_counts(documents, vocabulary).select("text", "raw_features")
    assert dict(actual_df.collect()) == expected


def test_term_frequencies_are_computed_without_explode(spark):
    terms = [["b", "a", None, "b"], None, [], ["b", "é"], [None]]
    counts = term_frequencies(
        create_df(spark, "terms array<string>", zip(terms)), "terms"
    )
    assert "Generate" not in counts._jdf.queryExecution().executedPlan().toString()
    assert rows(counts) == [("a", 1, 1), ("b", 3, 2), ("é", 1, 1)]
