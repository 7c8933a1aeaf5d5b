import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from threadlens.llm.language import _count_ngrams, fit_profiles, identify_language

SCHEMA = "lang string, text string"


def generate_samples(seed, n):
    rng = random.Random(seed)
    return [
        (lang, generate_prose(rng, rng.randint(4, 80), lang))
        for lang in list(SYLLABLES) * n
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, "qqq www"), ("silent", None), ("numeric", "1 2 3")]
    return fit_profiles(
        create_df(spark, SCHEMA, generate_samples(1, 30) + invalid_rows)
    )


def collect_predictions(docs, profiles):
    return [
        tuple(row)
        for row in identify_language(docs, profiles)["lang_pred", "score"].collect()
    ]


def test_identifies_language_of_unseen_texts(spark, profiles):
    assert profiles.grams.keys() == SYLLABLES.keys()
    rows = identify_language(
        create_df(spark, SCHEMA, generate_samples(2, 50)), profiles
    ).collect()
    assert all(row.lang == row.lang_pred and 0.3 < row.score <= 1 for row in rows)


def test_out_of_place_distance_matches_worked_example(spark):
    training_df = create_df(
        spark, SCHEMA, [("down", "ccc bb a"), ("up", "aaa bb c"), ("upper", "AAABBC")]
    )
    unigram_profiles = fit_profiles(training_df, size=3, max_n=1)
    # For "aaa zz b" against the "up" profile, b is one rank off and z is missing: distance 4 of 9.
    predictions = collect_predictions(
        create_documents_df(spark, ["aaaa bb c", "aaa zz b", "cc b", "z"]),
        unigram_profiles,
    )
    assert predictions == [
        ("up", 1),
        ("up", pytest.approx(5 / 9)),
        ("down", 1),
        ("down", 0),
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abÉé漢 .1", max_size=12), min_size=1, max_size=4),
    st.integers(1, 5),
    st.integers(1, 60),
)
def test_ngram_counts_match_brute_force(texts, max_n, window):
    row_ids, _, counts = _count_ngrams(
        pa.array(texts), np.arange(len(texts)), max_n, window
    )
    for row_id, text in enumerate(texts):
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        expected_counts = Counter(
            f" {word} "[start : start + n]
            for word in words
            for n in range(1, max_n + 1)
            for start in range(len(word) + 3 - n)
        )
        del expected_counts[" "]
        assert sorted(counts[row_ids == row_id]) == sorted(expected_counts.values())


def test_edge_case_rows_and_long_mixed_language_text(spark, profiles):
    rng = random.Random(3)
    mixed_text = (
        f"{generate_prose(rng, 20_000)} {generate_prose(rng, 200_000, 'south')}"
    )
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, mixed_text, mixed_text]]
    predictions = collect_predictions(
        with_conflicting_columns(create_df(spark, SCHEMA, rows), "lang_pred score"),
        profiles,
    )
    for text, (language, score) in zip(EDGE_CASE_TEXTS, predictions):
        assert (language == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (language != "und")
    assert predictions[-1] == predictions[-2] and predictions[-1][0] == "south"


def test_empty_tables(spark):
    empty_profiles = fit_profiles(create_df(spark, SCHEMA, []))
    assert collect_predictions(
        create_documents_df(spark, ["some text"]), empty_profiles
    ) == [("und", 0)]
    assert collect_predictions(create_documents_df(spark, []), empty_profiles) == []
