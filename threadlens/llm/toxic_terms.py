"""A weighted lexicon of abusive words and stems, learned from labelled texts in any language.

A term's weight, from 0 to 1, measures how strongly it indicates that a text is toxic. A term is
kept only if it ranks among the top-weighted terms of several toxic texts, which filters out benign
words that merely co-occur with abuse. The lexicon has one out-of-fold *view* per fold, so that a
classifier can be trained on lexicon hits without target leakage.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, sqrt, when

from threadlens.llm.arrays import (
    from_binaries,
    mix64,
    sizes_to_offsets,
    parent_indices,
    positions_in_group,
    find_runs,
    to_binaries,
)
from threadlens.llm.tables import collect_top_by_weight
from threadlens.llm.tasks import ROW_BITS, Columns, map_chunks
from threadlens.llm.words import Tokens, hash_strings, read_bytes, split_words
from threadlens.sources.workspace import materialize, scratch_folder

FOLDS = 4
FULL_VIEW = FOLDS
MAX_TERMS = 200_000
MIN_WEIGHT = 0.1
_STEM_BYTES = (4, 5, 6, 7, 8)
_WILSON_Z_SCORE = 2.5
_TOP_WORDS_PER_TEXT = 3
_MIN_ATTRIBUTIONS = 2
_COUNT_COLUMNS = [
    f"{kind}_{fold}" for kind in ("clean", "toxic") for fold in range(FOLDS)
]

# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_OUTER_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”„…"


def normalize_spelling(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased, deobfuscated words and a mask of those that were obfuscated.

    Handles leetspeak (``1d10t``), inner punctuation (``i.d.i.o.t``) and letters repeated three or
    more times (``idiooot``).
    """
    raw_bytes, sizes = from_binaries(
        pc.utf8_trim(pc.utf8_lower(words), _OUTER_PUNCTUATION)
    )
    translated = _LEETSPEAK_TABLE[raw_bytes]
    word_ids = parent_indices(sizes)
    drop_mask = _IS_PUNCTUATION[translated]
    is_repeat = raw_bytes[1:] == raw_bytes[:-1]
    triple_starts = np.flatnonzero(
        is_repeat[1:] & is_repeat[:-1] & (word_ids[2:] == word_ids[:-2])
    )
    drop_mask[triple_starts] = _IS_PUNCTUATION[raw_bytes[triple_starts]]
    drop_mask[triple_starts + 1] = drop_mask[triple_starts + 2] = True
    n_changes = np.bincount(
        word_ids[drop_mask | (translated != raw_bytes)], minlength=len(sizes)
    )
    new_sizes = sizes - np.bincount(word_ids[drop_mask], minlength=len(sizes))
    return to_binaries(translated[~drop_mask], new_sizes), n_changes > 0


def hash_words_and_stems(normalized: pa.Array) -> np.ndarray:
    """Hash each word and each of its stems, using 0 where the word is too short for a stem."""
    content, sizes = from_binaries(normalized)
    prefixes = read_bytes(content, sizes_to_offsets(sizes)[:-1], 8)
    stems = [mix64(prefixes << 64 - 8 * n) * (sizes >= n) for n in _STEM_BYTES]
    return (np.column_stack([hash_strings(normalized), *stems]) >> ROW_BITS + 1).view(
        np.int64
    )


def hash_whole_words(words: Sequence[str]) -> np.ndarray:
    return np.setdiff1d(
        hash_words_and_stems(normalize_spelling(pa.array(words, pa.string()))[0])[:, 0],
        [0],
    )


@dataclass(frozen=True)
class Lexicon:
    """``weights`` has one row per term, indexed by its hash, and one column per view."""

    weights: pd.DataFrame

    def weigh(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum weight among each word's ``terms`` and the matching term, per view."""
        indices = self.weights.index.get_indexer(terms.ravel()).reshape(terms.shape)
        matched = np.unique(np.nonzero(indices >= 0)[0])
        candidates = self.weights.to_numpy()[indices[matched]] * (
            indices[matched, :, None] >= 0
        )
        weights = np.zeros((len(terms), self.weights.shape[1]))
        best_terms = np.zeros(weights.shape, np.int64)
        weights[matched] = candidates.max(axis=1)
        best_terms[matched] = np.take_along_axis(
            terms[matched], candidates.argmax(axis=1), axis=1
        )
        return weights, best_terms


def top_words_by_weight(
    words: Tokens, weights: np.ndarray, tiebreaker: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and rank of each text's ``n`` highest-weighted distinct words."""
    hits = np.flatnonzero(weights)
    hits = hits[
        np.lexsort(
            (words.codes[hits], tiebreaker[hits], -weights[hits], words.rows[hits])
        )
    ]
    hits = hits[find_runs(words.rows[hits], words.codes[hits])[0]]
    rank = positions_in_group(words.rows[hits])
    return hits[rank < n], rank[rank < n]


def _count_terms(chunk: pa.RecordBatch) -> Columns:
    """Count the clean and toxic texts containing each term, per fold."""
    words = split_words(chunk["text"])
    rows, codes, _ = words.tally
    terms = hash_words_and_stems(normalize_spelling(words.distinct)[0])[codes]
    term_row_keys = np.sort((terms << ROW_BITS | rows[:, None])[terms > 0])
    terms, rows = np.divmod(term_row_keys[find_runs(term_row_keys)[0]], 1 << ROW_BITS)
    starts, sizes = find_runs(terms)
    column_ids = (np.asarray(chunk["label"]) * FOLDS + np.asarray(chunk["fold"]))[rows]
    counts = np.bincount(
        column_ids * len(starts) + parent_indices(sizes),
        minlength=2 * FOLDS * len(starts),
    )
    return {
        "term": terms[starts],
        **dict(zip(_COUNT_COLUMNS, counts.reshape(2 * FOLDS, len(starts)))),
    }


def _term_weight(view: int, base_rate: float) -> Column:
    """Rescale the Wilson lower bound of the term's toxic rate from [base_rate, 1] to [0, 1]."""
    folds = [fold for fold in range(FOLDS) if fold != view]
    toxic, clean = (
        sum(col(f"{kind}_{fold}") for fold in folds) for kind in ("toxic", "clean")
    )
    total = greatest(toxic + clean, lit(1))
    z = _WILSON_Z_SCORE
    lower_bound = (toxic + z * z / 2 - z * sqrt(toxic * clean / total + z * z / 4)) / (
        total + z * z
    )
    weight = (lower_bound - base_rate) / (1 - base_rate)
    return when(
        (weight >= MIN_WEIGHT) & (toxic >= _MIN_ATTRIBUTIONS), weight
    ).otherwise(0.0)


def _build_candidate_lexicon(examples: DataFrame) -> Lexicon:
    toxic, total = examples.agg(count_if(col("label") == 1), count("*")).first()
    views = {
        str(view): _term_weight(view, (toxic + 1) / (total + 2))
        for view in range(FOLDS + 1)
    }
    schema = ", ".join(["term long", *(f"{name} int" for name in _COUNT_COLUMNS)])
    term_weights = (
        map_chunks(examples, _count_terms, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .where(sum(map(col, _COUNT_COLUMNS[FOLDS:])) >= _MIN_ATTRIBUTIONS)
        .select("term", *(weight.alias(name) for name, weight in views.items()))
        .where(greatest(*views) > 0)
    )
    with scratch_folder(examples.sparkSession) as scratch:
        top_terms = collect_top_by_weight(
            materialize(term_weights, scratch), greatest(*views), MAX_TERMS
        )
    return Lexicon(top_terms.set_index("term").rename(columns=int))


def _attribute_toxic_terms(chunk: pa.RecordBatch, candidates: Lexicon) -> Columns:
    """Return the terms of each toxic text's top-weighted words, for every view trained on it."""
    words = split_words(chunk["text"])
    weights, best_terms = candidates.weigh(
        hash_words_and_stems(normalize_spelling(words.distinct)[0])
    )
    folds = np.asarray(chunk["fold"])[words.rows]
    attributed = []
    for view in range(FOLDS + 1):
        train_weights, terms = (
            weights[words.codes, view] * (folds != view),
            best_terms[words.codes, view],
        )
        attributed.append(
            terms[
                top_words_by_weight(words, train_weights, terms, _TOP_WORDS_PER_TEXT)[0]
            ]
        )
    return {
        "view": parent_indices([len(terms) for terms in attributed]),
        "term": np.concatenate(attributed),
    }


def learn_lexicon(examples: DataFrame, seed_words: Sequence[str]) -> Lexicon:
    """Learn a lexicon from materialized rows of ``text``, ``label`` and ``fold``.

    The ``seed_words`` always get weight 1.
    """
    candidates = _build_candidate_lexicon(examples)
    attributions = (
        map_chunks(
            examples.where("label = 1"),
            lambda chunk: _attribute_toxic_terms(chunk, candidates),
            "view long, term long",
        )
        .groupBy("view", "term")
        .count()
        .where(col("count") >= _MIN_ATTRIBUTIONS)
        .toArrow()
    )
    keep_mask = np.zeros(candidates.weights.shape, bool)
    terms = np.asarray(attributions["term"])
    views = np.asarray(attributions["view"])
    keep_mask[candidates.weights.index.get_indexer(terms), views] = True
    learned = (candidates.weights * keep_mask)[keep_mask.any(axis=1)]
    seed_terms = hash_whole_words(seed_words)
    weights = learned.reindex(np.union1d(learned.index, seed_terms))
    weights.loc[seed_terms] = 1.0
    return Lexicon(weights)
