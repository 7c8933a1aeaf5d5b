"""Cleaning and tokenization of English text."""

import string
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    split,
    substring,
    transform,
    when,
)

from threadlens.functions.columns import ColumnOrName, as_column

# Java matches a class of listed characters against one bit set, which is faster than ranges.
_STRIP_PATTERN = f"[^{string.ascii_lowercase}{string.whitespace}]+"
_SEPARATOR_PATTERN = f"[{string.whitespace}]"


def clean_text(text: ColumnOrName) -> Column:
    """Lowercase the text and remove everything except a-z and ASCII whitespace.

    Removed characters are not replaced: "Cease-fire" becomes "ceasefire", and text in non-Latin
    scripts is dropped.
    """
    return regexp_replace(lower(text), _STRIP_PATTERN, "")


def tokenize(text: ColumnOrName) -> Column:
    """Lowercase the text and split on each whitespace character, matching MLlib's Tokenizer.

    Leading and inner empty tokens are kept; trailing ones are dropped. Null input returns null.
    """
    lowered = lower(text)
    trimmed = rtrim(lowered, lit(string.whitespace))
    is_whitespace_only = (trimmed == "") & (lowered != "")
    empty_array = array().cast("array<string>")
    return when(is_whitespace_only, empty_array).otherwise(
        split(trimmed, _SEPARATOR_PATTERN)
    )


def split_words(cleaned_text: ColumnOrName) -> Column:
    """Split cleaned text into non-empty words. Null input returns an empty array."""
    return array_remove(split(coalesce(cleaned_text, lit("")), _SEPARATOR_PATTERN), "")


def clean_words(text: ColumnOrName) -> Column:
    """Clean raw text and split it into words."""
    return split_words(clean_text(text))


def any_script_tokens(text: ColumnOrName) -> Column:
    """Extract lowercased words in any script and single symbols such as emoji; empty for null."""
    normalized = regexp_replace(lower(coalesce(text, lit(""))), "['’]", "")
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}]+|\p{So}"), 0)


def holds(text: ColumnOrName, keyword: str) -> Column:
    """Check whether the text contains the keyword. Spark searches bytes twice as fast as strings."""
    return as_column(text).cast("binary").contains(keyword.encode())


def substrings(cleaned_text: ColumnOrName, lengths: Sequence[int]) -> Column:
    """Return all substrings of the given lengths, slicing cleaned text as bytes to avoid scans."""
    data = as_column(cleaned_text).cast("binary")

    def substrings_at(position: Column) -> Column:
        return array(
            *(substring(data, position, length).cast("string") for length in lengths)
        )

    return flatten(transform(sequence(lit(1), F.length(data) + 1), substrings_at))


def default_stop_words() -> list[str]:
    """Return the English stop words that ship with Spark."""
    return StopWordsRemover.loadDefaultStopWords("english")


def remove_stop_words(
    words: ColumnOrName, stop_words: Iterable[str] | None = None
) -> Column:
    """Drop words whose lowercase form is a stop word, preserving order and duplicates."""
    stop_list = default_stop_words() if stop_words is None else list(stop_words)
    return F.filter(words, lambda word: ~lower(word).isin(stop_list))
