import math
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from threadlens.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from threadlens.llm.segmentation import (
    decode_ids,
    load_piece_model,
    sample_segmentations,
)


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark, resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def compute_exact_distribution(processor, model, text, alpha):
    """Compute the probability of every segmentation by exhaustive enumeration."""

    def enumerate_segmentations(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:end]):
                yield from (
                    (piece_id, *tail) for tail in enumerate_segmentations(suffix[end:])
                )

    segmentations = enumerate_segmentations("▁" + text.replace(" ", "▁"))
    weights = {
        ids: math.exp(alpha * model.log_probs[list(ids)].sum()) for ids in segmentations
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def group_samples_by_document(samples):
    by_document = defaultdict(list)
    for row in sorted(samples.toArrow().to_pylist(), key=lambda row: row["sample"]):
        by_document[row["doc_id"]].append(row | {"ids": tuple(row["ids"])})
    return by_document


def test_samples_are_distinct_and_decode_to_original_text(spark, model, processor):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        "a▁b <s> 𓀀",
        generate_prose(rng, 300, "east"),
        LONG_TEXT,
    ]
    # This text has no spaces, and only its last word has multiple segmentations.
    texts.append("".join(rng.choices("的一是不了人我在有他。", k=200_000)) + "ending")
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "key seed ids sample"
    )
    samples = group_samples_by_document(sample_segmentations(docs, model, k=3))
    assert len(samples) == len(texts)
    for doc_id, rows in samples.items():
        text = texts[doc_id] or ""
        assert (
            len({row["ids"] for row in rows})
            == len(rows)
            >= (3 if len(text) > 20 else 1)
        )
        assert all(
            row["lossless"] and processor.decode(list(row["ids"])) == text
            for row in rows
        )
    assert [(row["ids"], row["log_prob"]) for row in samples[0]] == [((), 0)]


def test_large_k_returns_all_segmentations_with_inclusion_probability_one(
    spark, model, processor
):
    exact = compute_exact_distribution(processor, model, "to the", alpha=0.3)
    rows = group_samples_by_document(
        sample_segmentations(
            create_documents_df(spark, ["to the"]), model, k=99, alpha=0.3
        )
    )[0]
    assert len(rows) == len(exact) > 20
    assert {row["ids"]: math.exp(row["log_prob"]) for row in rows} == pytest.approx(
        exact
    )
    assert {row["log_inclusion"] for row in rows} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_weights(
    spark, model, processor
):
    exact = compute_exact_distribution(processor, model, "in a cat", alpha=0.15)
    n = 20_000
    docs = create_documents_df(spark, ["in a cat"] * n)
    samples = group_samples_by_document(
        sample_segmentations(docs, model, k=3, alpha=0.15)
    ).values()
    first_counts, second_counts = (
        Counter(rows[position]["ids"] for rows in samples) for position in (0, 1)
    )
    weighted_counts = Counter()
    for row in (row for rows in samples for row in rows):
        weighted_counts[row["ids"]] += math.exp(row["log_prob"] - row["log_inclusion"])
    for ids, p in exact.items():
        second_draw_prob = sum(
            q * p / (1 - q) for other_ids, q in exact.items() if other_ids != ids
        )
        assert first_counts[ids] / n == pytest.approx(p, abs=0.01)
        assert second_counts[ids] / n == pytest.approx(second_draw_prob, abs=0.01)
        assert weighted_counts[ids] / n == pytest.approx(p, abs=0.01)


def test_samples_depend_only_on_row_and_seed(spark, model):
    rng = random.Random(2)
    rows = [(doc_id, generate_prose(rng, 60)) for doc_id in ["a", "b", "c", None]]
    docs = create_df(spark, "doc_id string, text string", rows)
    baseline = group_samples_by_document(sample_segmentations(docs.coalesce(1), model))
    duplicated = group_samples_by_document(
        sample_segmentations(docs.union(docs).repartition(7), model)
    )
    assert {doc_id: rows[::2] for doc_id, rows in duplicated.items()} == baseline
    assert {doc_id: rows[1::2] for doc_id, rows in duplicated.items()} == baseline
    assert (
        group_samples_by_document(sample_segmentations(docs, model, seed=1)) != baseline
    )


def test_decoding(spark, model, processor):
    hello_ids = processor.encode("Hello, wörld 😀")
    id_lists = [
        hello_ids,
        [1, *hello_ids, 2],
        None,
        [],
        [None, 99_999],
        [processor.piece_to_id("<0xC3>")],
    ]
    df = with_conflicting_columns(
        create_df(spark, "ids array<long>", zip(id_lists)), "decoded text"
    )
    texts = [row.decoded for row in decode_ids(df, model).collect()]
    assert texts == ["Hello, wörld 😀", "Hello, wörld 😀", "", "", "⁇  ⁇ ", "�"]


def test_empty_table(spark, model):
    assert (
        decode_ids(
            sample_segmentations(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )
