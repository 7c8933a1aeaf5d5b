"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams by rank. A text's distance to a language is the
out-of-place measure: the sum of each n-gram's rank difference between the text's profile and the
language's.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from threadlens.llm.arrays import (
    mix64,
    positions_in_group,
    find_runs,
    sum_by_key,
    totals,
)
from threadlens.llm.tasks import (
    ROW_BITS,
    Columns,
    map_partitions,
    text_or_empty,
    with_computed_columns,
)

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1_000
_GRAM_BITS = 63 - ROW_BITS
# Counting takes about 100 bytes of memory per character.
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashes of each language's top ``size`` n-grams, in descending order of frequency."""

    grams: dict[str, np.ndarray]
    size: int
    max_n: int


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    letters = np.flatnonzero(np.char.isalpha(characters))
    table = np.zeros(len(characters), np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table


def _count_window_ngrams(
    code_points: np.ndarray, groups: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start in the window covered by ``groups``, by (group, hash) key.

    An n-gram lies within one run of letters and may include the word boundary at either end.
    """
    size, is_letter = len(groups), code_points > 0
    group_prefix = groups.astype(np.uint64) << _GRAM_BITS
    hashes = mix64(code_points[:size])
    keys = [(group_prefix | hashes >> 64 - _GRAM_BITS)[is_letter[:size]]]
    valid = is_letter[:size] | is_letter[1:][:size]
    for n in range(2, max_n + 1):
        hashes = mix64(hashes + code_points[n - 1 :][:size] + (n << 32))
        keys.append((group_prefix | hashes >> 64 - _GRAM_BITS)[valid])
        valid &= is_letter[n - 1 :][:size]
    keys = np.concatenate(keys).view(np.int64)
    keys.sort()
    starts, counts = find_runs(keys)
    return keys[starts], counts


def _count_ngrams(
    texts: pa.Array, groups: np.ndarray, max_n: int, window: int = 2 * _CHUNK_BYTES
) -> tuple[np.ndarray, ...]:
    """Return (group, hash, count) arrays for each text group's n-grams, sorted by group and hash."""
    joined = " ".join(["", *texts.to_pylist(), " " * max_n])
    code_points = _lowercase_letter_table()[
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ]
    groups = np.repeat(groups.astype(np.uint16), np.asarray(pc.utf8_length(texts)) + 1)
    window_counts = [
        _count_window_ngrams(
            code_points[start:][: window + max_n], groups[start:][:window], max_n
        )
        for start in range(0, len(groups), window)
    ]
    keys, counts = map(np.concatenate, zip(*window_counts))
    if len(window_counts) > 1:
        keys, counts = sum_by_key(keys, counts)
    return keys >> _GRAM_BITS, keys & (1 << _GRAM_BITS) - 1, counts


def fit_profiles(
    docs: DataFrame,
    size: int = 400,
    max_n: int = 3,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageProfiles:
    """Build a profile of each language's most frequent n-grams from the labeled texts.

    Duplicate rows are all counted, and frequency ties are broken by hash. Returns no profiles if
    there is no labeled text. Raises ValueError if the result exceeds ``MAX_LANGUAGES`` full
    profiles.
    """

    def count_partition_ngrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            encoded = chunk["lang"].dictionary_encode()
            groups, grams, counts = _count_ngrams(
                chunk["text"], np.asarray(encoded.indices), max_n
            )
            yield {"lang": encoded.dictionary.take(groups), "gram": grams, "n": counts}

    language = col(lang_col).cast("string")
    texts = docs.where(language.isNotNull()).select(
        language.alias("lang"), text_or_empty(text_col)
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    ranked = (
        map_partitions(
            texts,
            count_partition_ngrams,
            "lang string, gram long, n long",
            _CHUNK_BYTES,
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
        .where(col("rank") <= size)
        .orderBy("lang", "rank")
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
        .to_pandas()
    )
    if len(ranked) > MAX_LANGUAGES * size:
        raise ValueError(f"Column {lang_col} holds more than {MAX_LANGUAGES} languages")
    grams = {lang: rows["gram"].to_numpy() for lang, rows in ranked.groupby("lang")}
    return LanguageProfiles(grams, size, max_n)


def _predict_languages(texts: pa.Array, profiles: LanguageProfiles) -> Columns:
    rows, grams, counts = _count_ngrams(texts, np.arange(len(texts)), profiles.max_n)
    order = np.argsort((rows << 32) - counts, kind="stable")
    rank = positions_in_group(rows)
    in_profile = rank < profiles.size
    sizes = np.bincount(rows[in_profile], minlength=len(texts))
    rank = rank[in_profile]
    codes, unique_grams = pd.factorize(grams[order[in_profile]])

    max_distance = np.maximum(sizes, 1) * profiles.size
    min_distance = max_distance + (sizes > 0)
    predictions = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
    for language, profile in sorted(profiles.grams.items()):
        lang_rank = pd.Index(profile).get_indexer(unique_grams)[codes]
        distance = totals(
            np.where(lang_rank < 0, profiles.size, np.abs(lang_rank - rank)), sizes
        )
        is_closer = (distance < min_distance) & (sizes > 0)
        min_distance[is_closer], predictions[is_closer] = distance[is_closer], language
    return {
        "lang_pred": predictions,
        "score": np.maximum(1 - min_distance / max_distance, 0),
    }


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (the nearest language) and ``score`` (1 - distance / maximum distance).

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if there are
    no profiles. Long texts are not truncated, and ties go to the first language by name. Each row
    is processed regardless of its other columns. Existing columns with either name are replaced.
    """
    profiles_broadcast = docs.sparkSession.sparkContext.broadcast(profiles)
    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        lambda texts: _predict_languages(texts, profiles_broadcast.value),
        "lang_pred string, score double",
        _CHUNK_BYTES,
    )
