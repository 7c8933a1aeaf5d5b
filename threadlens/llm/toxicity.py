"""A toxicity classifier: calibrated gradient-boosted trees over a few dense features.

The features measure abusive words, their proximity to second-person pronouns, capitalization,
punctuation and obfuscated spelling.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from threadlens.llm.boosting import collect_features
from threadlens.llm.tables import sample_labelled_examples
from threadlens.llm.tasks import text_or_empty, with_computed_columns
from threadlens.llm.toxic_terms import (
    FOLDS,
    FULL_VIEW,
    MIN_WEIGHT,
    Lexicon,
    top_words_by_weight,
    learn_lexicon,
    normalize_spelling,
    hash_words_and_stems,
    hash_whole_words,
)
from threadlens.llm.trees import CalibratedTrees, fit_trees
from threadlens.llm.words import Tokens, count_bytes, split_words
from threadlens.sources.workspace import materialize, scratch_folder

MAX_EXAMPLES = 40_000
# Common English insults. The rest of the lexicon is learned from the labels.
INSULTS = """
    asshole bastard bitch cretin dickhead dimwit disgusting dumb dumbass idiot idiotic idiots
    imbecile jackass jerk loser losers moron moronic morons pathetic scum scumbag stupid worthless
""".split()
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = """
    you your you're yours yourself yourselves u ur
    du dich dir dein deine euch euer
    tu toi te ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
""".split()
_WEIGHT_TIERS = (MIN_WEIGHT, 0.25, 0.5, 0.75)
_N_TOP_WORDS = 3
_PROXIMITY_WINDOW = 4


def _distance_to_marked_word(
    words: Tokens, positions: np.ndarray, is_marked: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest marked word in its text."""
    distance = np.full(len(positions), np.inf)
    marked_positions = np.flatnonzero(is_marked)
    if len(marked_positions):
        next_idx = np.searchsorted(marked_positions, positions)
        for neighbour in marked_positions.take([next_idx - 1, next_idx], mode="clip"):
            same_text = words.rows[neighbour] == words.rows[positions]
            np.minimum(
                distance, np.abs(neighbour - positions), out=distance, where=same_text
            )
    return distance


def extract_toxicity_features(
    texts: pa.Array, lexicon: Lexicon, views: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the features by name, looking up each text in its own view of the lexicon."""
    words = split_words(texts)
    normalized, is_obfuscated = normalize_spelling(words.distinct)
    terms = hash_words_and_stems(normalized)
    weights = lexicon.weigh(terms)[0][words.codes, views[words.rows]]
    is_second_person = np.isin(terms[:, 0], hash_whole_words(SECOND_PERSON))
    hits = np.flatnonzero(weights)
    distance = _distance_to_marked_word(words, hits, is_second_person[words.codes])
    n_words = np.maximum(words.sizes, 1)
    n_chars = np.maximum(words.total(pc.utf8_length(words.distinct)), 1)

    def sum_over_hits(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows[hits], values, len(texts))

    def char_ratio(characters: str) -> np.ndarray:
        return words.total(count_bytes(words.distinct, characters)) / n_chars

    top_weights = np.zeros((_N_TOP_WORDS, len(texts)))
    positions, rank = top_words_by_weight(words, weights, words.codes, _N_TOP_WORDS)
    top_weights[rank, words.rows[positions]] = weights[positions]
    tier_counts = {tier: sum_over_hits(weights[hits] >= tier) for tier in _WEIGHT_TIERS}
    return {
        **{f"hits_from_{tier}": count for tier, count in tier_counts.items()},
        **{
            f"density_from_{tier}": count / n_words
            for tier, count in tier_counts.items()
        },
        **{f"weight_{i}": weight for i, weight in enumerate(top_weights, 1)},
        "leading_weight": top_weights.sum(axis=0),
        "second_person": words.mean(is_second_person),
        "aimed_hits": sum_over_hits(distance <= _PROXIMITY_WINDOW),
        "proximity": sum_over_hits(weights[hits] / np.maximum(distance, 1)),
        "capitals": char_ratio(string.ascii_uppercase),
        "capital_words": words.mean(pc.utf8_is_upper(words.distinct)),
        "exclamations": char_ratio("!?"),
        "punctuation": char_ratio(string.punctuation),
        "disguised_words": words.mean(is_obfuscated),
        "disguised_hits": sum_over_hits(is_obfuscated[words.codes[hits]]),
    }


def _build_feature_matrix(
    texts: pa.Array, lexicon: Lexicon, views: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        list(extract_toxicity_features(texts, lexicon, views).values())
    )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: CalibratedTrees

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        views = np.full(len(texts), FULL_VIEW)
        return self.trees.probabilities(
            _build_feature_matrix(texts, self.lexicon, views)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    text_col: str = "text",
    seed_words: Sequence[str] = tuple(INSULTS),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents, joined to their labels on ``doc_id``.

    ``seed_words`` are words known to be abusive. Rows with a null label or id are ignored.
    Duplicate ids are reduced to one example with the maximum text and label. Without toxic
    examples, the model scores every text 0.
    """
    texts = docs.select("doc_id", text_or_empty(text_col))
    # Put duplicate texts in the same fold to prevent leakage across folds.
    fold = pmod(xxhash64("text"), FOLDS)
    examples = sample_labelled_examples(
        texts, labels, label_col, max_examples
    ).withColumn("fold", fold)
    with scratch_folder(docs.sparkSession) as scratch:
        examples = materialize(examples, scratch, spread=True)
        lexicon = learn_lexicon(examples, seed_words)
        features, targets = collect_features(
            examples,
            lambda chunk: _build_feature_matrix(
                chunk["text"], lexicon, np.asarray(chunk["fold"])
            ),
        )
    return ToxicityModel(lexicon, fit_trees(features, targets))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the calibrated probability of label 1.

    Null texts are scored as empty, and long texts are not truncated. Every row is scored
    independently of its other columns, and identical texts get identical scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        lambda texts: {"score": broadcast_model.value.probabilities(texts)},
        "score double",
    )
