import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer

from tests.support import collect_ordered_rows, create_text_df
from threadlens.functions.text import (
    any_script_tokens,
    clean_text,
    clean_words,
    remove_stop_words,
    tokenize,
)
from threadlens.operators.annotations import prepare_text

PREPROCESSING_CASES = [
    ("The NEWS, today!", "the news today", ["the", "news", "today"], ["news", "today"]),
    ("war 2023 news", "war  news", ["war", "", "news"], ["war", "", "news"]),
    (" news ", " news ", ["", "news"], ["", "news"]),
    ("I don't know", "i dont know", ["i", "dont", "know"], ["dont", "know"]),
    ("cease-fire\ncafé", "ceasefire\ncaf", ["ceasefire", "caf"], ["ceasefire", "caf"]),
    ("no\u00a0break\x0bİDF", "nobreak\x0bidf", ["nobreak", "idf"], ["nobreak", "idf"]),
    ("2023", "", [""], [""]),
    ("سلام שלום", " ", [], []),
    (None, None, None, None),
]

TEXT_FRAGMENTS = st.sampled_from(
    [*string.whitespace, "The", "news", "don't", "É", "7", "\u00a0", "😀"]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=8).map("".join), min_size=30, max_size=60
)


def test_prepare_text_cleans_tokenizes_and_removes_stop_words(spark):
    assert (
        collect_ordered_rows(
            prepare_text(
                create_text_df(spark, [case[0] for case in PREPROCESSING_CASES])
            )
        )
        == PREPROCESSING_CASES
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(values=TEXTS)
def test_tokenization_and_stop_word_removal_match_mllib(spark, values):
    tokenized_df = Tokenizer(inputCol="text", outputCol="words").transform(
        create_text_df(spark, values)
    )
    mllib_df = StopWordsRemover(inputCol="words", outputCol="kept").transform(
        tokenized_df
    )
    comparison_df = mllib_df.select(
        "words", "kept", tokenize("text"), remove_stop_words(tokenize("text"))
    )
    for row in collect_ordered_rows(comparison_df):
        assert row[:2] == row[2:]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(values=st.lists(st.text(), min_size=30, max_size=60))
def test_clean_text_keeps_only_letters_and_whitespace_and_is_idempotent(spark, values):
    allowed_chars = string.ascii_lowercase + string.whitespace
    expected = [
        "".join(char for char in value.lower() if char in allowed_chars)
        for value in values
    ]
    cleaned_df = create_text_df(spark, values).select(
        clean_text("text"), clean_text(clean_text("text"))
    )
    assert collect_ordered_rows(cleaned_df) == list(zip(expected, expected))


def test_long_text_is_not_truncated(spark):
    [(words,)] = collect_ordered_rows(
        create_text_df(spark, ["filler " * 200_000 + "END"]).select(clean_words("text"))
    )
    assert (len(words), words[-1]) == (200_001, "end")


def test_any_script_tokens_handles_unicode_text(spark):
    tokens = create_text_df(spark, ["Don't, café 😀😀 שלום 42", None]).select(
        any_script_tokens("text")
    )
    assert collect_ordered_rows(tokens) == [
        (["dont", "café", "😀", "😀", "שלום"],),
        ([],),
    ]
