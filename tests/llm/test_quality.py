import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from threadlens.llm.additive import fit_additive
from threadlens.llm.quality import fit_quality, score_quality, compute_text_statistics
from threadlens.llm.tables import sample_labelled_examples

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labeled_texts(seed, n):
    """Yield (text, label) pairs: 1 for clean prose, 0 for deliberately corrupted prose."""
    rng = random.Random(seed)
    corruptions = [lambda word: f"{word} |", lambda word: f"{word} " * 5, str.upper]
    for i in range(n):
        words = generate_prose(rng, rng.randint(10, 200)).split()
        is_clean = i % 3 > 0
        yield " ".join(words if is_clean else map(rng.choice(corruptions), words)), int(
            is_clean
        )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labeled_texts(1, 300))
    return fit_quality(
        create_documents_df(spark, texts),
        create_df(spark, LABELS_SCHEMA, enumerate(labels)),
    )


def test_classifies_unseen_texts_accurately(spark, model):
    texts, labels = zip(*generate_labeled_texts(2, 200))
    scored = collect_by_id(score_quality(create_documents_df(spark, texts), model))
    assert (
        np.mean(
            [
                (scored[doc_id].score >= 0.7) == label
                for doc_id, label in enumerate(labels)
            ]
        )
        >= 0.98
    )


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (4_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def accuracy(model):
        return np.mean((model.probabilities(features[3_000:]) > 0.5) == labels[3_000:])

    main_effects_model, pairwise_model = (
        fit_additive(features[:3_000], labels[:3_000], pairs=n) for n in (0, 1)
    )
    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert accuracy(main_effects_model) < 0.6 < 0.95 < accuracy(pairwise_model)


def test_text_statistics_match_expected_values():
    statistics = compute_text_statistics(pa.array(["GO GO | 42.\nGO GO | 42.", ""]))
    expected = {
        "words": 8,
        "capital_words": 0.5,
        "symbol_words": 0.25,
        "digits": 0.25,
        "distinct_words": 3 / 8,
        "doubled_words": 0.25,
        "distinct_trigrams": 4 / 6,
        "distinct_lines": 0.5,
    }
    assert {name: statistics[name][0] for name in expected} == expected
    assert {values[1] for values in statistics.values()} == {0}


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT, LONG_TEXT + " |" * 400_000]
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "score label"
    )
    scored = score_quality(docs, model).drop("text").collect()
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in scored)
    assert (
        scored[0] == scored[1]
        and scored[-3].score == scored[-2].score > scored[-1].score
    )


def test_example_sampling_respects_limit_and_skips_invalid_labels(spark):
    rows = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"), (4, "f")]
    texts = create_df(spark, "doc_id long, text string", rows)
    labels = create_df(
        spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, None), (3, 0), (None, 1), (9, 1)]
    )
    examples = sample_labelled_examples(
        texts, with_conflicting_columns(labels, "text label"), "quality", 10
    )
    assert sorted(map(tuple, examples.collect())) == [(1, "b", 1), (3, "d", 0)]
    assert sample_labelled_examples(texts, labels, "quality", 1).count() == 1


def test_empty_tables(spark):
    untrained = fit_quality(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        score_quality(create_documents_df(spark, ["a"]), untrained).first().score == 0.5
    )
    assert score_quality(create_documents_df(spark, []), untrained).collect() == []
