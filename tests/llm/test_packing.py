import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from threadlens.llm import token_ids
from threadlens.llm.cutting_stock import _Basis, plan_bins, price_patterns
from threadlens.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from threadlens.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path

PIECES_SCHEMA = "doc_id long, start long, length long"
TRICKY_TEXTS = ["it's e ́ ΟΔΟΣ a b\x1c <|endoftext|>x", "'ll 're 'S"]


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence, asserting they are contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@pytest.mark.parametrize(
    ("name", "by_word"), [(PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, LONG_TEXT[:300_000]]
    texts += [generate_prose(rng, rng.randint(1, 300)) for _ in range(80)]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "start length ids"
    )
    pieces_df = tokenize_and_split(
        docs.union(docs), resolve_tokenizer_path(name), 2, 512, by_word
    )
    packed_df = pack_pieces(pieces_df, 512)
    rows = packed_df.collect()
    sequences = collect_by_id(assemble_sequences(packed_df, 7, 512), "sequence_id")
    assert sequences.keys() == validate_and_group_sequences(rows, 512).keys()

    tokens_by_sequence = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    for sequence_id, row in sequences.items():
        padding = 512 - row.n_tokens if row.n_tokens.bit_count() > 1 else 0
        assert tokens_by_sequence[sequence_id][row.n_tokens :] == [7] * padding
    tokens_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += tokens_by_sequence[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert tokens_by_doc == {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in enumerate(encodings)
    }
    assert all(row.doc_tokens == len(tokens_by_doc[row.doc_id]) for row in rows)


def test_word_cache_overflow_and_collisions_do_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(token_ids, "_CACHED_WORDS", 16)
    monkeypatch.setattr(token_ids, "_CACHED_IDS", 300)
    encoder = token_ids.Encoder(
        Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER)).to_str()
    )
    rng = random.Random(2)
    for _ in range(20):
        separator_text = rng.choice(["", "", "a\x01 \x01"])
        texts = pa.array(
            [generate_prose(rng, rng.randint(0, 40)), separator_text, *TRICKY_TEXTS]
        )
        cached, uncached = encoder.encode_by_word(texts), encoder.encode(texts)
        assert [part.tolist() for part in cached] == [
            part.tolist() for part in uncached
        ]


def test_padding_stays_low_with_skewed_piece_lengths(spark):
    lengths = (
        np.random.default_rng(3).lognormal(6.5, 0.9, 4_000).astype(int) % 4_096 + 1
    )
    rows = [(n, 0, length) for n, length in enumerate(lengths.tolist())]
    rows += [(None, None, 700)] * 2_000
    pieces_df = with_conflicting_columns(
        create_df(spark, PIECES_SCHEMA, rows), "size rank piece offset"
    )
    packed_rows = pack_pieces(pieces_df).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(rows)
    assert {(row.size, row.rank, row.piece) for row in packed_rows} == {("mine",) * 3}
    assert len(validate_and_group_sequences(packed_rows, 4_096)) * 4_096 < 1.01 * sum(
        row[2] for row in rows
    )


@pytest.mark.parametrize("length", [None, 0, 4_097])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_df(spark, PIECES_SCHEMA, [(1, 0, length), (2, 0, 5)]))


def test_empty_table(spark):
    pieces_df = tokenize_and_split(
        create_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 2
    )
    assert assemble_sequences(pack_pieces(pieces_df), 0).collect() == []


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)))
def test_bin_plan_covers_histogram_exactly(histogram):
    packed_counts = Counter()
    for pattern, n_bins in plan_bins(histogram, 40):
        assert sum(size * count for size, count in pattern.items()) <= 40
        packed_counts.update({size: count * n_bins for size, count in pattern.items()})
    assert packed_counts == histogram


def test_knapsack_pricing_finds_optimal_patterns():
    sizes = np.array([3, 4, 7, 11])
    prices = np.array([0.2, 0.31, -0.1, 0.8])
    feasible_patterns = [
        counts for counts in product(range(7), repeat=4) if sizes @ counts <= 19
    ]
    optimal_values = [
        max(prices @ counts for counts in feasible_patterns if counts[i])
        for i in range(4)
    ]
    assert price_patterns(sizes, prices, 19) @ prices == pytest.approx(optimal_values)


def test_column_generation_closes_greedy_optimality_gap():
    sizes = np.arange(100, 240)
    demand = np.full(140, 700)
    lower_bound = math.ceil(sizes @ demand / 512)
    planned_bins = sum(n_bins for _, n_bins in plan_bins(dict(zip(sizes, demand)), 512))
    assert lower_bound <= planned_bins < 1.001 * lower_bound
    assert _Basis(sizes, demand, 512).bins.sum() > 1.01 * lower_bound
