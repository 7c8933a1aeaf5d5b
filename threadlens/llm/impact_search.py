"""Exact top-k inner product search over an impact-ordered index (Anh and Moffat, 2006).

Vectors are hash-partitioned into shards of bounded size. Within a shard, each component is
quantised to an *impact*, and vectors with the same impact in the same dimension form a *segment* of
postings. Each query block traverses the segments score-at-a-time, by descending absolute impact.

A vector's residual (the part not yet read) bounds its score by the Cauchy-Schwarz inequality. A
query terminates early once the bound puts all but a few vectors below its current k-th best exact
score. The remaining candidates are rescored in integer arithmetic, so rounding never affects the
results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from threadlens.llm.arrays import (
    from_lists,
    sizes_to_offsets,
    parent_indices,
    positions_in_group,
    concat_ranges,
    find_runs,
    to_lists,
)
from threadlens.llm.tables import deduplicate_by_id
from threadlens.llm.tasks import Columns, map_groups, map_partitions
from threadlens.operators.skew import get_shuffle_partitions
from threadlens.sources.workspace import materialize

SHARD_VECTORS = 4_096
BLOCK_QUERIES = 8_192
_QUERY_BATCH_SIZE = 512
_IMPACT_LEVELS = 16
# Try early termination once the unread fraction of the vectors' norm drops to _UNREAD_FRACTION,
# and accept it if at most _RESCORE_FRACTION of the shard is left to rescore.
_UNREAD_FRACTION = 0.4
_RESCORE_FRACTION = 0.03
_RESCORE_BATCH_SIZE = 1 << 20

_VECTORS_SCHEMA = "part long, ids array<long>, components array<long>"
_INDEX_SCHEMA = (
    f"{_VECTORS_SCHEMA}, earlier_copies array<int>, impacts array<double>, dimensions array<int>,"
    " segment_sizes array<int>, postings array<int>"
)


def quantise(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` to each component; return null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _assign_partitions(
    vectors: DataFrame, partition_size: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a ``part`` column, and the partition count."""
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_partitions = max(1, -(-df.count() // partition_size))
    valid_df = deduplicate_by_id(df, "vec_id", "vector").filter(squared_norm < 2.0**62)
    return (
        valid_df.withColumn("part", pmod(xxhash64("vec_id"), n_partitions)),
        n_partitions,
    )


def _to_matrix(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    group = group.sort_by("vec_id")
    components, sizes = from_lists(group["vector"])
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[parent_indices(sizes), concat_ranges(0, sizes)] = components
    return np.asarray(group["vec_id"]), matrix


def _pack_row(group: pa.Table, **arrays: np.ndarray) -> Columns:
    lists = {
        name: to_lists(values.ravel(), [values.size]) for name, values in arrays.items()
    }
    return {"part": group["part"][:1], **lists}


def _build_query_block(group: pa.Table) -> Columns:
    ids, matrix = _to_matrix(group)
    return _pack_row(group, ids=ids, components=matrix)


def _build_index_shard(group: pa.Table) -> Columns:
    ids, matrix = _to_matrix(group)
    step = max(1.0, np.abs(matrix).max() / _IMPACT_LEVELS)
    quantised = np.rint(matrix / step) * step
    rows, dimensions = np.nonzero(quantised)
    impacts = quantised[rows, dimensions]
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    starts, sizes = find_runs(impacts[order], dimensions[order])

    unique_idx = np.unique(matrix, axis=0, return_inverse=True)[1].ravel()
    earlier_copies = np.zeros(len(ids), np.int64)
    earlier_copies[np.argsort(unique_idx, kind="stable")] = positions_in_group(
        np.sort(unique_idx)
    )
    return _pack_row(
        group,
        ids=ids,
        components=matrix,
        earlier_copies=earlier_copies,
        impacts=impacts[order[starts]],
        dimensions=dimensions[order[starts]],
        segment_sizes=sizes,
        postings=rows[order],
    )


def _compute_exact_scores(
    vectors: np.ndarray,
    queries: np.ndarray,
    vector_idx: np.ndarray,
    query_idx: np.ndarray,
) -> np.ndarray:
    scores = np.zeros(len(vector_idx), np.int64)
    step = max(1, _RESCORE_BATCH_SIZE // vectors.shape[1])
    for start in range(0, len(vector_idx), step):
        batch = slice(start, start + step)
        scores[batch] = np.einsum(
            "ij,ij->i", vectors[vector_idx[batch]], queries[query_idx[batch]]
        )
    return scores


def _top_k_candidate_mask(
    vectors: np.ndarray,
    residuals: np.ndarray,
    queries: np.ndarray,
    partial_scores: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a mask of the vectors that can still reach each query's top k."""
    top_idx = np.argpartition(partial_scores.T, -min(k, len(vectors)))[:, -k:]
    query_idx = np.broadcast_to(np.arange(len(queries))[:, None], top_idx.shape)
    scores = _compute_exact_scores(
        vectors, queries, top_idx.ravel(), query_idx.ravel()
    ).reshape(top_idx.shape)
    cutoff = np.where(
        partial_scores[top_idx, query_idx] > -np.inf, scores, -np.inf
    ).min(axis=1)
    # The second term of the error bound covers float32 rounding in the partial scores.
    tolerance = np.finfo(np.float32).eps * 2 * (vectors.shape[1] + 8)
    error_bound = np.linalg.norm(residuals, axis=1) + tolerance * np.linalg.norm(
        vectors, axis=1
    )
    margin = np.outer(
        error_bound.astype(np.float32),
        np.linalg.norm(queries, axis=1).astype(np.float32),
    )
    return (partial_scores + margin >= cutoff) & (partial_scores > -np.inf)


def _traverse_segments(
    shard: dict[str, np.ndarray],
    vectors: np.ndarray,
    queries: np.ndarray,
    partial_scores: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the segments, yielding candidate (vector, query) pairs as queries terminate."""
    residuals = vectors.astype(float)
    pending = np.arange(len(queries))
    weights = queries.T.astype(np.float32, order="C")
    offsets = sizes_to_offsets(shard["segment_sizes"])
    residual_threshold = _UNREAD_FRACTION * np.linalg.norm(residuals)
    for start, n_segments in zip(*find_runs(np.abs(shard["impacts"]))):
        if np.linalg.norm(residuals) <= residual_threshold:
            candidates = _top_k_candidate_mask(
                vectors, residuals, queries[pending], partial_scores, k
            )
            is_done = candidates.sum(axis=0) <= max(
                2 * k, _RESCORE_FRACTION * len(vectors)
            )
            vector_idx, query_idx = np.nonzero(candidates & is_done)
            yield vector_idx, pending[query_idx]
            if is_done.all():
                return
            partial_scores = partial_scores.compress(~is_done, axis=1)
            weights = weights.compress(~is_done, axis=1)
            pending = pending[~is_done]
        for segment in range(start, start + n_segments):
            rows = shard["postings"][offsets[segment] : offsets[segment + 1]]
            impact = float(shard["impacts"][segment])
            dimension = shard["dimensions"][segment]
            partial_scores[rows] += impact * weights[dimension]
            residuals[rows, dimension] -= impact
    vector_idx, query_idx = np.nonzero(
        _top_k_candidate_mask(vectors, residuals, queries[pending], partial_scores, k)
    )
    yield vector_idx, pending[query_idx]


def _search_shard(
    shard: dict[str, np.ndarray], query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Columns:
    vectors = shard["components"].reshape(len(shard["ids"]), -1)
    n_dims = vectors.shape[1]
    queries = np.pad(
        queries[:, :n_dims], [(0, 0), (0, max(0, n_dims - queries.shape[1]))]
    )
    # A vector with more than k lower-id duplicates loses the tie-break and can't reach the top k.
    excluded = (shard["ids"][:, None] == query_ids) | (shard["earlier_copies"] > k)[
        :, None
    ]
    partial_scores = np.where(excluded, np.float32(-np.inf), np.float32(0))
    vector_idx, query_idx = map(
        np.concatenate,
        zip(*_traverse_segments(shard, vectors, queries, partial_scores, k)),
    )
    scores = _compute_exact_scores(vectors, queries, vector_idx, query_idx)
    order = np.lexsort((vector_idx, -scores, query_idx))
    top_k = order[positions_in_group(query_idx[order]) < k]
    return {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": shard["ids"][vector_idx[top_k]],
        "score": scores[top_k],
    }


def _search_tiles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    def unpack_row(row: pa.StructScalar) -> dict[str, np.ndarray]:
        return {
            name: np.asarray(value.values)
            for name, value in row.items()
            if name != "part"
        }

    for batch in batches:
        for shard, block in zip(
            map(unpack_row, batch["shard"]), map(unpack_row, batch["block"])
        ):
            ids = block["ids"]
            n_slices = -(-len(block["ids"]) // _QUERY_BATCH_SIZE)
            queries = block["components"].reshape(len(ids), -1)
            for offset in range(n_slices):
                yield _search_shard(
                    shard, ids[offset::n_slices], queries[offset::n_slices], k
                )


def build_index(vectors: DataFrame, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """Build an index with one row per shard from ``vec_id`` and integer ``vector`` columns.

    Rows with a null id are dropped, as are vectors that are null, contain a null or could overflow
    64-bit scores (a norm of 2**31 or more). Duplicate ids keep their greatest vector, and vectors
    with fewer dimensions are zero-padded. Other columns are ignored.
    """
    partitioned, _ = _assign_partitions(vectors, shard_vectors)
    return materialize(
        map_groups(partitioned, ["part"], _build_index_shard, _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries follow the same schema and rules as the input to ``build_index``. A query never matches
    its own id, and ties go to the smaller id. A query with fewer than ``k`` candidates returns
    fewer rows, and the result is empty if either input is. Every query block is joined with every
    shard, and neither side is broadcast.
    """
    partitioned, n_blocks = _assign_partitions(queries, block_queries)
    n_shards = (index.agg(F.max("part")).first()[0] or 0) + 1
    first_tile = col("part") * n_blocks
    n_tiles = n_shards * n_blocks
    shards = index.select(
        struct("*").alias("shard"),
        explode(sequence(first_tile, first_tile + n_blocks - 1)).alias("tile"),
    )
    blocks = map_groups(
        partitioned, ["part"], _build_query_block, _VECTORS_SCHEMA
    ).select(
        struct("*").alias("block"),
        explode(sequence("part", lit(n_tiles - 1), lit(n_blocks))).alias("tile"),
    )
    # Tiles are small but compute-heavy, so fix the partition count to stop AQE coalescing by size.
    n_partitions = get_shuffle_partitions(index.sparkSession)
    candidates = map_partitions(
        shards.repartition(n_partitions, "tile").hint("merge").join(blocks, "tile"),
        partial(_search_tiles, k=k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)
