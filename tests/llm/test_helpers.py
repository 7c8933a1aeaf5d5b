import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import create_documents_df, create_df
from threadlens.llm import tables
from threadlens.llm.tasks import map_partitions, text_or_empty
from threadlens.llm.words import hash_strings, shingle_sets, split_words


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é", max_size=20)))
def test_hashes_are_equal_iff_strings_are_equal(strings):
    hashes = hash_strings(pa.array(["skipped", *strings])[1:]).tolist()
    assert len(set(hashes)) == len(set(zip(strings, hashes))) == len(set(strings))


@settings(deadline=None)
@given(
    st.lists(st.text("ab \t\x0b\x1c\xa0", max_size=30), min_size=1), st.integers(1, 5)
)
def test_shingle_counts_match_distinct_word_ngrams(texts, n):
    word_lists = [re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts]
    ngram_sets = [
        {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))}
        for w in word_lists
    ]
    shingles, sizes = shingle_sets(split_words(pa.array(texts)), n)
    assert sizes.tolist() == [len(ngrams) for ngrams in ngram_sets]
    assert len(set(shingles.tolist())) == len(set().union(*ngram_sets))


def test_chunks_respect_byte_limit_unless_single_row(spark):
    docs = create_documents_df(
        spark, ["a" * 40, "b" * 60, "c" * 500, None, "d"]
    ).coalesce(1)
    sizes_df = map_partitions(
        docs.select(text_or_empty("text")),
        lambda chunks: ({"size": [len(chunk)]} for chunk in chunks),
        "size int",
        chunk_bytes=100,
    )
    assert [row.size for row in sizes_df.collect()] == [2, 1, 2]


@pytest.mark.parametrize(
    ("at_most", "kept"), [(2, [9]), (3, [5, 5, 9]), (9, [1, 5, 5, 9])]
)
def test_collect_top_by_weight_respects_row_limit(spark, at_most, kept):
    df = create_df(spark, "n long", zip([5, 1, 9, 5]))
    assert sorted(tables.collect_top_by_weight(df, col("n"), at_most)["n"]) == kept


@pytest.mark.parametrize("limit", [0, 10])
def test_filter_by_ids_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", limit)
    for keep, expected in ((True, [0, 1]), (False, [2, 3])):
        filtered_df = tables.filter_by_ids(spark.range(4), spark.range(2), keep)
        assert sorted(row.id for row in filtered_df.collect()) == expected
