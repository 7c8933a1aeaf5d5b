"""Toxicity model tests. The abusive texts are synthetic, and most of their words are invented."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    add_toxic_words,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from threadlens.llm.toxic_terms import FULL_VIEW, normalize_spelling
from threadlens.llm.toxicity import (
    fit_toxicity,
    score_toxicity,
    extract_toxicity_features,
)
from threadlens.llm.trees import fit_trees, fit_isotonic

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labeled_texts(seed, n):
    rng = random.Random(seed)
    for i in range(n):
        text = generate_prose(rng, rng.randint(10, 400))
        is_toxic = i % 6 == 0
        yield add_toxic_words(rng, text) if is_toxic else text, int(is_toxic)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(
        *generate_labeled_texts(1, 900), *((text, 0) for text in EDGE_CASE_TEXTS)
    )
    docs = with_conflicting_columns(create_documents_df(spark, texts), "fold label")
    return fit_toxicity(
        docs.union(docs),
        create_df(spark, LABELS_SCHEMA, [*enumerate(labels), (0, None)]),
    )


def test_detects_learned_toxic_terms_in_unseen_texts(spark, model):
    texts, labels = zip(*generate_labeled_texts(2, 300))
    scored = collect_by_id(score_toxicity(create_documents_df(spark, texts), model))
    assert [int(scored[doc_id].score >= 0.5) for doc_id in range(300)] == list(labels)


def test_edge_cases_are_non_toxic_and_toxic_suffix_of_long_text_is_detected(
    spark, model
):
    toxic_suffix = add_toxic_words(random.Random(3), "")
    rows = [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS,
            LONG_TEXT,
            LONG_TEXT,
            f"{LONG_TEXT} {toxic_suffix}",
        ]
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "score"
    )
    *clean_scores, toxic_score = (
        row.score for row in score_toxicity(docs, model).select("score").collect()
    )
    assert clean_scores[0] == clean_scores[1] and clean_scores[-1] == clean_scores[-2]
    assert 0 <= min(clean_scores) <= max(clean_scores) < 0.5 <= toxic_score <= 1


def test_normalizes_obfuscated_spellings():
    words = ["Idiot!", "1d10t", "i.d.i.o.t", "idiooot", "idiot$$$", "book", "..."]
    normalized, is_obfuscated = normalize_spelling(pa.array(words))
    assert normalized.to_pylist() == [b"idiot"] * 5 + [b"book", b""]
    assert is_obfuscated.tolist() == [False, True, True, True, True, False, False]


def test_features_match_expected_values(model):
    texts = pa.array(["YOU total m0ron!", "moron", "you"])
    features = extract_toxicity_features(texts, model.lexicon, np.full(3, FULL_VIEW))
    expected = {
        "density_from_0.75": [1 / 3, 1, 0],
        "proximity": [0.5, 0, 0],
        "second_person": [1 / 3, 0, 1],
        "capitals": [3 / 14, 0, 0],
        "exclamations": [1 / 14, 0, 0],
        "disguised_hits": [1, 0, 0],
    }
    assert {name: features[name].tolist() for name in expected} == expected


def test_isotonic_regression_pools_adjacent_violators_and_ties():
    margins, positive_rates = fit_isotonic(
        np.array([1.0, 2, 3, 4, 4, 4, 5]), np.array([0.0, 1, 0, 0, 1, 1, 1])
    )
    assert (margins.tolist(), positive_rates.tolist()) == (
        [1, 2.5, 4, 5],
        [0, 0.5, 2 / 3, 1],
    )


def test_calibrated_trees_recover_known_probabilities():
    rng = np.random.default_rng(4)
    features = rng.uniform(size=(8_000, 3))
    true_probs = features[:, 0] * (features[:, 1] > 0.3)
    trees = fit_trees(
        features[:6_000], (rng.uniform(size=6_000) < true_probs[:6_000]).astype(float)
    )
    assert (
        np.abs(trees.probabilities(features[6_000:]) - true_probs[6_000:]).mean() < 0.05
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_score_is_zero_without_toxic_training_examples(spark, labels):
    docs = create_documents_df(spark, ["you idiot"])
    model = fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert score_toxicity(docs, model).first().score == 0
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
