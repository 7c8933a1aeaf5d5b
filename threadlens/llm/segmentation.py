"""SentencePiece encoding via Gumbel top-k sampling without replacement, plus decoding.

Adding Gumbel noise to the log probability of every segmentation and keeping the top k samples them
without replacement (Kool, van Hoof and Welling, 2019). An A* search finds those k without
enumerating the rest by sampling the noise top-down (Maddison, Tarlow and Minka, 2014): the key of a
partial path is the maximum perturbed score of its completions. One child, sampled according to its
probability, inherits the key, so the search always descends to a complete path. Its siblings get
Gumbel keys truncated at the parent's key and are added to the search frontier.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, transform, when, xxhash64

from threadlens.llm.arrays import (
    from_lists,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    to_lists,
)
from threadlens.llm.lattice import END, Lattice, PieceModel
from threadlens.llm.tasks import (
    Columns,
    map_partitions,
    text_or_empty,
    with_computed_columns,
)
from threadlens.sources.filesystem import Location

# Upper bound on a Gumbel variate generated from 53 random bits.
_MAX_GUMBEL = 37.0
_STEPS_PER_BATCH = 192
_CHUNK_BYTES = 1 << 20


class _Branch(NamedTuple):
    """The set of paths that start with the prefix ``shared``, followed by ``edge``."""

    key: float
    shared: np.ndarray
    edge: int


class _SampledPath(NamedTuple):
    """A complete path whose first ``depth`` edges are fixed, with the log mass of each prefix."""

    key: float
    depth: int
    path: np.ndarray
    masses: np.ndarray


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a SentencePiece model with byte fallback from any file system Spark can access."""
    return PieceModel.parse(Location(spark, path).read_bytes())


def _log_inclusion(log_prob: float, threshold: float) -> float:
    """Return the log probability that a path's perturbed score exceeds the threshold."""
    gap = log_prob - threshold
    return gap if gap < -30 else math.log(-math.expm1(-math.exp(min(gap, 30))))


def _add_branches(
    frontier: list[_Branch],
    max_branches: int,
    lattice: Lattice,
    sample: _SampledPath,
    rng: np.random.Generator,
) -> None:
    """Add a sampled path's unexplored siblings to the frontier and keep the top ``max_branches``."""
    for start in range(sample.depth, len(sample.path), _STEPS_PER_BATCH):
        cutoff = frontier[-1].key if len(frontier) == max_branches else -math.inf
        if sample.masses[start] + _MAX_GUMBEL <= cutoff:
            return
        path_edges = sample.path[start : start + _STEPS_PER_BATCH]
        children, step = lattice.siblings(path_edges)
        keys = sample.masses[start:][step] + lattice.log_chance[children]
        keys -= np.log(rng.standard_exponential(len(keys)))
        for _ in range(min(max_branches, len(keys))):
            if keys[best := keys.argmax()] <= cutoff:
                break
            truncated, keys[best] = -np.logaddexp(-sample.key, -keys[best]), -math.inf
            frontier.append(
                _Branch(truncated, sample.path[: start + step[best]], children[best])
            )
        frontier.sort(key=lambda branch: -branch.key)
        del frontier[max_branches:]


def _search_top_paths(
    lattice: Lattice,
    walks: list[tuple[np.ndarray, np.ndarray]],
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, float, float]]:
    """Return one text's top perturbed paths as (path, log probability, log inclusion probability).

    Words are independent, so each path is completed from the next word onward using a pre-sampled
    random walk. Each walk is a pair of its edges and the offset of each word within them.
    """
    key, prefix, depth = rng.gumbel(), np.zeros(0, np.int64), 0
    frontier, samples = [], []
    for edges, word_starts in walks:
        completed_words = np.count_nonzero(lattice.target[prefix] == END)
        path = np.concatenate(
            [prefix, edges[word_starts[completed_words] : word_starts[-1]]]
        )
        log_masses = np.zeros(len(path) + 1)
        lattice.log_chance[path].cumsum(out=log_masses[1:])
        samples.append(_SampledPath(key, depth, path, log_masses))
        _add_branches(
            frontier, len(walks) + 1 - len(samples), lattice, samples[-1], rng
        )
        if not frontier:
            key = -math.inf
            break
        key, shared, edge = frontier.pop(0)
        prefix = np.concatenate([shared, lattice.finish_word(edge, rng)])
        depth = len(shared) + 1
    return ((s.path, s.masses[-1], _log_inclusion(s.masses[-1], key)) for s in samples)


def _sample_chunk(
    chunk: pa.RecordBatch, model: PieceModel, k: int, alpha: float
) -> Columns:
    words = model.words(chunk["text"])
    seeds = np.asarray(chunk["seed"]).view(np.uint64)
    lattice = Lattice(model, words.distinct, alpha)
    word_seeds = seeds[words.rows] + (k * concat_ranges(0, words.sizes)).view(np.uint64)
    walks = [
        lattice.walk(lattice.entry[words.codes], mix64(word_seeds + n))
        for n in range(k)
    ]

    samples = []
    first_word = sizes_to_offsets(words.sizes).tolist()
    for row, seed in enumerate(seeds.tolist()):
        row_walks = [
            (edges, offsets[first_word[row] : first_word[row + 1] + 1])
            for edges, offsets in walks
        ]
        top_paths = _search_top_paths(lattice, row_walks, np.random.default_rng(seed))
        samples += [(row, rank, *sample) for rank, sample in enumerate(top_paths, 1)]
    rows, ranks, paths, log_probs, log_inclusions = map(list, zip(*samples))
    ids = lattice.piece[np.concatenate(paths)]
    sizes = np.array([len(path) for path in paths])
    originals = chunk["text"].cast("large_binary").take(rows)
    return {
        "key": chunk["key"].take(rows),
        "sample": ranks,
        "ids": to_lists(ids, sizes),
        "log_prob": log_probs,
        "log_inclusion": log_inclusions,
        "lossless": pc.equal(model.spell(ids, sizes), originals),
    }


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    k: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample ``k`` distinct segmentations of each full text, or all of them if fewer exist.

    Each row has the key, ``sample`` (one-based draw order), ``ids``, the natural logarithms
    ``log_prob`` and ``log_inclusion``, and ``lossless`` (whether the ids decode back to the text).
    Weighting samples by probability / inclusion probability gives unbiased estimates. A smaller
    ``alpha`` flattens the distribution. Texts are not normalised beyond the model's leading space.

    Sampling is deterministic given the key, text and ``seed``, so duplicate rows and task retries
    produce the same samples; null keys are allowed. A null or empty text yields one sample with no
    ids. The noise breaks all ties. Other columns are ignored, and empty input produces no rows.
    """
    if k < 1:
        raise ValueError("At least one sample must be drawn")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    row_seed = xxhash64(lit(seed), key_col).alias("seed")
    texts = docs.select(col(key_col).alias("key"), row_seed, text_or_empty(text_col))
    samples = map_partitions(
        texts,
        lambda chunks: (
            _sample_chunk(chunk, broadcast_model.value, k, alpha) for chunk in chunks
        ),
        f"key {texts.dtypes[0][1]}, sample int, ids array<int>, log_prob double,"
        " log_inclusion double, lossless boolean",
        _CHUNK_BYTES,
    )
    return samples.withColumnRenamed("key", key_col)


def decode_ids(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from each list of ids.

    Null lists and control pieces decode to empty strings. Null or out-of-vocabulary ids map to the
    unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    max_id = len(model.surfaces) - 1
    ids = transform(
        ids_col, lambda i: when(i.between(0, max_id), i).otherwise(model.unknown_id)
    )
    decoded = with_computed_columns(
        df,
        ids.alias("ids"),
        lambda id_lists: {
            "decoded": broadcast_model.value.spell(*from_lists(id_lists))
        },
        "decoded binary",
    )
    return decoded.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))
