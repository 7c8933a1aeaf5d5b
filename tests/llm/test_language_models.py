import math
import random
import re
from collections import Counter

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
from threadlens.llm import context_mixing
from threadlens.llm.bit_models import BOUNDARY, Mixer, byte_events
from threadlens.llm.context_mixing import MixingModel, fit_mixing_model, score_by_mixing
from threadlens.llm.unigram import unigram_scores
from threadlens.llm.vector_sums import sum_over_partitions


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [generate_prose(rng, 400) for _ in range(300)]
    return fit_mixing_model(
        create_documents_df(spark, [*texts, *EDGE_CASE_TEXTS]).repartition(3),
        table_bits=20,
    )


def collect_bits_per_byte(docs, model):
    return [
        row.bits_per_byte
        for row in score_by_mixing(docs, model).orderBy("doc_id").collect()
    ]


def test_in_domain_text_costs_fewer_bits_than_shuffled_or_foreign_text(spark, model):
    rng = random.Random(2)
    text = generate_prose(rng, 500)
    texts = [
        text,
        "".join(rng.sample(text, len(text))),
        generate_prose(rng, 500, "south"),
    ]
    in_domain_bpb, shuffled_bpb, foreign_bpb = collect_bits_per_byte(
        create_documents_df(spark, texts), model
    )
    # The source has an entropy of about 1.5 bits per byte.
    assert 1.3 < in_domain_bpb < 1.7
    assert min(shuffled_bpb, foreign_bpb) > 4


def test_online_learning_improves_on_initial_weights(spark, model):
    initial_params = Mixer.initial_parameters(model.predictors.value.contexts)
    docs = create_documents_df(spark, [generate_prose(random.Random(3), 20_000)])
    assert collect_bits_per_byte(docs, model) < collect_bits_per_byte(
        docs, MixingModel(model.predictors, initial_params)
    )


def test_next_byte_probabilities_sum_to_one(model):
    mixer = Mixer(model.predictors.value, model.mixer_parameters)
    for context in (b"kari ", b"?????", bytes([BOUNDARY] * 5)):
        events = [
            int.from_bytes(context + bytes([byte]), "little") for byte in range(256)
        ]
        assert (2 ** -mixer.cost(np.array(events, np.uint64))).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_score_sums_over_all_bytes_and_end_marker(spark, model):
    mixer = Mixer(model.predictors.value, model.mixer_parameters)
    texts = ["kari é", "", "mos"]
    scores_by_id = collect_by_id(
        score_by_mixing(create_documents_df(spark, texts).coalesce(1), model)
    )
    for doc_id, text in enumerate(texts):
        stream = bytes([BOUNDARY] * 5) + text.encode() + bytes([BOUNDARY])
        events = [
            int.from_bytes(stream[i : i + 6], "little") for i in range(len(stream) - 5)
        ]
        assert byte_events(pa.array([text]), 5)[0].tolist() == events
        bits = sum(mixer.cost(np.array([event], np.uint64))[0] for event in events)
        assert scores_by_id[doc_id].score == pytest.approx(-bits * math.log10(2))
        assert scores_by_id[doc_id].bits_per_byte == pytest.approx(bits / len(events))


def test_edge_case_rows_have_finite_scores(spark, model):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT]]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "score bits_per_byte"
    )
    scores = [
        row.score for row in score_by_mixing(docs, model).select("score").collect()
    ]
    assert all(-math.inf < score < 0 for score in scores)
    assert scores[0] == scores[1] and scores[-1] == scores[-2] < -len(LONG_TEXT)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    empty_model = fit_mixing_model(create_documents_df(spark, []), table_bits=10)
    assert collect_bits_per_byte(
        create_documents_df(spark, ["any text", None]), empty_model
    ) == [8, 8]
    assert collect_bits_per_byte(create_documents_df(spark, []), empty_model) == []


@pytest.mark.parametrize(("order", "table_bits"), [(5, 10), (2, 1)])
def test_scores_are_independent_of_broadcast_table_size(
    spark, monkeypatch, order, table_bits
):
    monkeypatch.setattr(context_mixing, "_SHARD_EVENTS", 2_000, raising=False)
    rng = random.Random(5)
    training_texts = [generate_prose(rng, 200) for _ in range(30)]
    eval_texts = [
        *training_texts[:3],
        training_texts[0],
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 200),
        generate_prose(rng, 200, "south"),
    ]
    training_df = create_documents_df(spark, training_texts)
    docs = with_conflicting_columns(
        create_documents_df(spark, eval_texts), "score digest bits event"
    )
    broadcast_model, overflow_model = (
        fit_mixing_model(training_df, order, bits) for bits in (22, table_bits)
    )
    expected, actual = (
        collect_by_id(score_by_mixing(docs, model))
        for model in (broadcast_model, overflow_model)
    )
    assert len(actual) == len(eval_texts)
    for doc_id, row in actual.items():
        assert row.asDict() == pytest.approx(expected[doc_id].asDict())
    assert (
        len(overflow_model.predictors.value.by_length[-1].keys)
        <= 2**table_bits
        < overflow_model.overflow.count()
    )


def test_per_context_counts_are_exact(spark):
    texts = [generate_prose(random.Random(6), 300), "y" * 70_000]
    predictors = fit_mixing_model(create_documents_df(spark, texts)).predictors.value
    training_events = byte_events(pa.array(texts), 5)[0]
    query_events = byte_events(pa.array([texts[0][:40], "yyyyyyx ño kari"]), 5)[0]
    for length, counts in enumerate(predictors.by_length):
        training_keys, query_keys = (
            predictors.contexts.keys(events, length)
            for events in (training_events, query_events)
        )
        for bit, actual in enumerate(counts.zeros_and_ones(query_keys)):
            assert actual.tolist() == [
                [
                    (training_keys >> shift == key >> shift & -2 | bit).sum()
                    for shift in range(7, -1, -1)
                ]
                for key in query_keys
            ]


def test_sums_vectors_with_multilevel_aggregation(spark):
    def compute_histogram(chunks):
        ids = [row_id for chunk in chunks for row_id in chunk["id"].to_pylist()]
        return np.bincount(np.array(ids) * 7 % 70_000, minlength=70_000)

    total = sum_over_partitions(
        spark.range(30_000, numPartitions=7), compute_histogram, 70_000, fan_in=2
    )
    assert total.tolist() == [3, 0, 0, 0, 0, 0, 0] * 10_000


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), None]


@pytest.mark.parametrize("broadcast_words", [5, 500_000])
def test_unigram_scores_match_brute_force(spark, broadcast_words):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "KA Ka É",
        *(generate_prose(rng, 50) for _ in range(30)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "word n rare n_tokens"
    )
    counts = Counter(token for text in texts[::2] for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    training_df = docs.filter("doc_id % 2 = 0")
    scores_by_id = collect_by_id(
        unigram_scores(docs.union(docs), training_df, broadcast_words=broadcast_words)
    )
    for doc_id, doc_tokens in enumerate(map(tokens, texts)):
        log_prob = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
        )
        n_in_vocab = sum(token in counts for token in doc_tokens)
        assert scores_by_id[doc_id][1:] == (
            len(doc_tokens),
            n_in_vocab,
            counts.total(),
            pytest.approx(log_prob),
        )


def test_unigram_scores_with_empty_tables(spark):
    empty_df = create_documents_df(spark, [])
    single_row_df = create_documents_df(spark, ["a b"])
    assert unigram_scores(empty_df, single_row_df).collect() == []
    assert [
        tuple(row) for row in unigram_scores(single_row_df, empty_df).collect()
    ] == [(0, 3, 0, 0, 0.0)]
