"""Sentiment polarity scores in [-1, 1], computed with a lexicon or a user-supplied scorer."""

import numbers
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    exists,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_keys,
    pandas_udf,
    sequence,
    size,
    transform,
    try_divide,
    try_element_at,
    when,
)

from threadlens.errors import ScorerError
from threadlens.functions.columns import (
    ColumnOrName,
    array_sum,
    bind,
    constant,
    zero_if_null,
)
from threadlens.functions.lexicon import (
    DEFAULT_LEXICON,
    INTENSIFIER,
    NEGATOR,
    POLARITY,
    Lexicon,
)
from threadlens.functions.text import split_words

NEGATION_FACTOR = -0.5

Scorer = Callable[[str], float]


@dataclass(frozen=True)
class LexiconColumns:
    """A lexicon represented as constant or per-row column expressions."""

    is_polar: Callable[[Column], Column]
    polarities: Column
    intensifiers: Column
    negators: Column

    @classmethod
    def constant(cls, lexicon: Lexicon) -> "LexiconColumns":
        # Spark map lookups are linear scans, so pre-filter the words with a hash-based IN check.
        return cls(
            lambda word: word.isin(list(lexicon.polarities)),
            constant(dict(lexicon.polarities), "map<string,double>"),
            constant(dict(lexicon.intensifiers), "map<string,double>"),
            constant(sorted(lexicon.negators), "array<string>"),
        )

    @classmethod
    def per_row(cls, entries: ColumnOrName) -> "LexiconColumns":
        """Build a per-row lexicon from an array of (word, kind, weight) structs."""

        def build_weight_map(kind: str) -> Column:
            matching_entries = F.filter(entries, lambda entry: entry["kind"] == kind)
            return map_from_arrays(matching_entries["word"], matching_entries["weight"])

        return cls(
            lambda word: exists(
                entries,
                lambda entry: (entry["word"] == word) & (entry["kind"] == POLARITY),
            ),
            build_weight_map(POLARITY),
            build_weight_map(INTENSIFIER),
            map_keys(build_weight_map(NEGATOR)),
        )


def _hit_value(words: Column, position: Column, lexicon: LexiconColumns) -> Column:
    factor = try_element_at(lexicon.intensifiers, get(words, position - 1))
    weight = try_element_at(lexicon.polarities, get(words, position))
    clamped = greatest(least(weight * coalesce(factor, lit(1.0)), lit(1.0)), lit(-1.0))
    preceding_word = get(words, position - when(factor.isNull(), 1).otherwise(2))
    is_negated = array_contains(lexicon.negators, preceding_word)
    return clamped * when(is_negated, NEGATION_FACTOR).otherwise(1.0)


def polarity_hits(cleaned_text: ColumnOrName, lexicon: LexiconColumns) -> Column:
    """Return an array with one score per occurrence of a polarity word in cleaned text.

    The word's weight is scaled by any directly preceding intensifier and clamped to [-1, 1], then
    multiplied by -0.5 if a negator directly precedes the word or its intensifier.
    """

    def score_hits(words: Column) -> Column:
        positions = sequence(lit(0), size(words))
        hit_positions = F.filter(
            positions, lambda pos: lexicon.is_polar(get(words, pos))
        )
        return transform(hit_positions, lambda pos: _hit_value(words, pos, lexicon))

    return bind(split_words(cleaned_text), score_hits)


def mean_polarity(hits: ColumnOrName) -> Column:
    """Return the mean of ``polarity_hits``, or 0 if there are none."""
    return zero_if_null(try_divide(array_sum(hits), size(hits)))


def sentiment_score(
    cleaned_text: ColumnOrName, lexicon: Lexicon = DEFAULT_LEXICON
) -> Column:
    """Return the mean polarity of cleaned text, ignoring words that are not in the lexicon."""
    return bind(
        polarity_hits(cleaned_text, LexiconColumns.constant(lexicon)), mean_polarity
    )


def external_score(cleaned_text: ColumnOrName, scorer: Scorer) -> Column:
    """Score text with ``scorer`` in a pandas UDF, treating null as an empty string.

    The scorer runs on the executors, once per distinct text in an Arrow batch. The job fails if it
    raises or returns anything but a number in [-1, 1], so that scorer failures are not mistaken
    for neutral sentiment.
    """
    if not callable(scorer):
        raise ScorerError(
            f"The sentiment scorer is missing: {scorer!r} is not a function"
        )

    def score_and_validate(text: str) -> float:
        score = scorer(text)
        if not isinstance(score, numbers.Real) or not -1 <= score <= 1:
            raise ValueError(
                f"The sentiment scorer returned {score!r}, not a number in [-1, 1]"
            )
        return float(score)

    @pandas_udf("double")
    def score_batch(texts: pd.Series) -> pd.Series:
        return texts.map({text: score_and_validate(text) for text in texts.unique()})

    return score_batch(coalesce(cleaned_text, lit("")))


def word_balance_scorer(lexicon: Lexicon = DEFAULT_LEXICON) -> Scorer:
    """Build a simple scorer for ``external_score``: (positive - negative) / matched words."""
    signs = {
        word: (weight > 0) - (weight < 0) for word, weight in lexicon.polarities.items()
    }

    def score_text(text: str) -> float:
        matched_signs = [signs[word] for word in text.split() if word in signs]
        return sum(matched_signs) / len(matched_signs) if matched_signs else 0.0

    return score_text
