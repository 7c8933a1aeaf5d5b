"""A quality classifier that uses an additive model over surface statistics of the full text.

The features are language-independent. Each has its own lookup table in the model, which makes the
scores interpretable.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threadlens.llm.additive import AdditiveModel, fit_additive
from threadlens.llm.boosting import collect_features
from threadlens.llm.tables import sample_labelled_examples
from threadlens.llm.tasks import text_or_empty, with_computed_columns
from threadlens.llm.words import (
    Tokens,
    count_bytes,
    split_lines,
    shingle_sets,
    split_words,
)

MAX_EXAMPLES = 50_000
# Punctuation used in ordinary prose; all other ASCII punctuation counts as symbols.
_PROSE_MARKS = ".,;:?'\"()-"
_SYMBOLS = "".join(mark for mark in string.punctuation if mark not in _PROSE_MARKS)


def _distinct_token_ratio(tokens: Tokens) -> np.ndarray:
    return np.bincount(tokens.tally[0], minlength=len(tokens.sizes)) / np.maximum(
        tokens.sizes, 1
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the model's features, keyed by name and ordered by feature index."""
    words = split_words(texts)
    lines = split_lines(texts)
    length, line_length = (
        np.asarray(pc.utf8_length(tokens.distinct)) for tokens in (words, lines)
    )
    n_words = np.maximum(words.sizes, 1)
    n_chars = np.maximum(words.total(length), 1)
    symbol_counts = count_bytes(words.distinct, _SYMBOLS)

    rows, _, counts = words.tally
    max_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_count, rows, counts)
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    return {
        "words": words.sizes,
        "word_length": words.mean(length),
        "short_words": words.mean(length <= 3),
        "long_words": words.mean(length >= 16),
        "plain_words": words.mean(
            pc.utf8_is_alpha(pc.ascii_trim(words.distinct, _PROSE_MARKS))
        ),
        "capital_words": words.mean(pc.utf8_is_upper(words.distinct)),
        "title_words": words.mean(pc.utf8_is_title(words.distinct)),
        "symbol_words": words.mean(symbol_counts == length),
        "symbols": words.total(symbol_counts) / n_chars,
        "digits": words.total(count_bytes(words.distinct, string.digits)) / n_chars,
        "sentence_ends": words.mean(pc.ends_with(words.distinct, ".")),
        "distinct_words": _distinct_token_ratio(words),
        "commonest_word": max_word_count / n_words,
        "doubled_words": np.bincount(words.rows[1:][is_repeat], minlength=len(texts))
        / n_words,
        "distinct_trigrams": shingle_sets(words, 3)[1] / np.maximum(words.sizes - 2, 1),
        "line_length": lines.mean(line_length),
        "finished_lines": lines.mean(pc.ends_with(lines.distinct, ".")),
        "distinct_lines": _distinct_token_ratio(lines),
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> AdditiveModel:
    """Train on at most ``max_examples`` documents, joined to their labels on ``doc_id``.

    Rows with a null label or id are ignored. Duplicate ids collapse to one example with the maximum
    text and label. With no training examples, the model scores every text 0.5.
    """
    texts = docs.select("doc_id", text_or_empty(text_col))
    examples = sample_labelled_examples(texts, labels, label_col, max_examples)
    return fit_additive(
        *collect_features(examples, lambda chunk: _build_feature_matrix(chunk["text"]))
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1.

    Null text is treated as empty, and long texts are not truncated. Every row is scored regardless
    of its other columns, and identical texts get identical scores.
    """
    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        lambda texts: {"score": model.probabilities(_build_feature_matrix(texts))},
        "score double",
    )
