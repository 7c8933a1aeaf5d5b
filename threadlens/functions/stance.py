"""Stance classification by keyword voting.

Labels reflect keyword use, not opinion: keywords match as substrings ("midfield" contains "idf"),
negation is ignored, and several keywords are used by both sides.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    element_at,
    lower,
    size,
    transform,
    when,
)

from threadlens.functions.columns import (
    ColumnOrName,
    as_column,
    bind,
    constant,
    count_occurrences,
)

NEUTRAL = "Neutral"


def unique_argmax_label(
    labels: ColumnOrName, scores: ColumnOrName, neutral: str = NEUTRAL
) -> Column:
    """Return the top-scoring label if its score is positive and untied, otherwise ``neutral``."""
    max_score = array_max(scores)
    top_label = element_at(labels, array_position(scores, max_score).cast("int"))
    return when(
        (max_score > 0) & (count_occurrences(scores, max_score) == 1), top_label
    ).otherwise(neutral)


def label_column(label: str) -> str:
    """Convert a label to a column name, e.g. "Pro-Israel" to "pro_israel"."""
    return re.sub(r"\W+", "_", label.lower())


@dataclass(frozen=True)
class KeywordVote:
    """A classifier that matches each side's keywords verbatim against cleaned text."""

    sides: Mapping[str, Sequence[str]]
    neutral: str = NEUTRAL

    @property
    def labels(self) -> list[str]:
        """All possible labels, including neutral, in alphabetical order."""
        return sorted({self.neutral, *self.sides})

    @property
    def keywords(self) -> list[tuple[str, str]]:
        """The distinct (side, keyword) pairs."""
        return [
            (side, word)
            for side, words in self.sides.items()
            for word in dict.fromkeys(words)
        ]

    @property
    def side_names(self) -> Column:
        """The side names as an array column, in the same order as ``scores``."""
        return constant(list(self.sides), "array<string>")

    def scores(self, cleaned_text: ColumnOrName) -> Column:
        """Count each side's distinct keywords found in the text. Null text scores 0."""
        keyword_lists = [list(dict.fromkeys(words)) for words in self.sides.values()]
        keywords = constant(keyword_lists, "array<array<string>>").cast(
            "array<array<binary>>"
        )

        # Iterating over an array literal keeps the query plan small for any number of keywords.
        def count_matches(text: Column) -> Column:
            return transform(
                keywords,
                lambda words: size(F.filter(words, lambda word: text.contains(word))),
            )

        return bind(as_column(cleaned_text).cast("binary"), count_matches)

    def winner(self, scores: ColumnOrName) -> Column:
        return unique_argmax_label(self.side_names, scores, self.neutral)


# Stance keywords for each side of the Israel-Palestine conflict.
CONFLICT_STANCE = KeywordVote(
    {
        "Pro-Palestine": (
            "free palestine",
            "gaza",
            "genocide",
            "occupation",
            "apartheid",
            "save palestine",
        ),
        "Pro-Israel": (
            "stand with israel",
            "hamas is isis",
            "idf",
            "right to defend",
            "zionist",
        ),
    }
)


def stance_label(text: ColumnOrName, vote: KeywordVote = CONFLICT_STANCE) -> Column:
    """Return the stance label for the lowercased text. Ties and null text are neutral."""
    return bind(vote.scores(lower(text)), vote.winner)
