"""Prefix-filter blocking of the document-by-shingle matrix, so similar rows always share a block.

Each column gets a ``rarity`` (its document frequency bucket; lower is rarer) and a ``leader`` (the
minimum id of the documents containing it), and columns are ordered by both. Two similar sets share
at least ``threshold`` times the size of either, so at least that many of a set's columns lie at or
after their first shared column. A set therefore uses only the leaders of its prefix columns as
blocking keys, and a set with too many unique columns gets no block. Boilerplate sorts last and so
creates no blocks.

This holds for any rarity and leader that depend only on the column. Approximate counts and
truncated hashes can therefore add candidates, but never cause false negatives.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
)

from threadlens.llm.arrays import from_lists, parent_indices, find_runs, to_lists
from threadlens.llm.tables import collect_top_by_weight
from threadlens.llm.tasks import ROW_BITS, Columns, map_chunks, map_groups
from threadlens.operators.joins import salted_lookup
from threadlens.operators.skew import get_shuffle_partitions
from threadlens.sources.workspace import materialize

COLUMN_COUNTS_TYPE = "array<struct<column: long, documents: long>>"
BUCKET_ENTRIES = 1_500_000
MAX_COMMON_COLUMNS = 250_000
_CHUNK_COMMON_THRESHOLD = 3
_CORPUS_COMMON_THRESHOLD = 200
_GROUPS_SCHEMA = "doc_id long, rarity long, leader long, columns long"

Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def sightings(shingles: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Count a chunk's frequent columns, listing each under the first row that contains it."""
    entries = np.sort(
        shingles >> ROW_BITS << ROW_BITS | parent_indices(sizes).view(np.uint64)
    )
    starts, counts = find_runs(entries >> ROW_BITS)
    is_frequent = counts >= _CHUNK_COMMON_THRESHOLD
    columns, rows = np.divmod(entries[starts[is_frequent]], 1 << ROW_BITS)
    doc_freqs = pa.StructArray.from_arrays(
        [columns, counts[is_frequent]], ["column", "documents"]
    )
    row_sizes = np.bincount(rows.view(np.int64), minlength=len(sizes))
    return to_lists(doc_freqs.take(np.argsort(rows)), row_sizes)


def _frequency_bucket(documents: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(documents)).astype(np.int64)


def _find_common_columns(sets: DataFrame, scratch: str) -> pd.DataFrame:
    """Collect columns frequent enough to skew a bucket. Any over the limit are counted normally."""
    doc_freqs = (
        sets.select("doc_id", inline("sightings"))
        .groupBy("column")
        .agg(F.sum("documents").alias("documents"), F.min("doc_id").alias("leader"))
        .where(col("documents") >= _CORPUS_COMMON_THRESHOLD)
    )
    common_columns = collect_top_by_weight(
        materialize(doc_freqs, scratch), col("documents"), MAX_COMMON_COLUMNS
    )
    return common_columns.set_index("column")


def _count_column_groups(
    doc_ids: np.ndarray, freq_buckets: np.ndarray, min_doc_ids: np.ndarray
) -> pa.Table:
    entries = pa.table(
        {"doc_id": doc_ids, "rarity": freq_buckets, "leader": min_doc_ids}
    )
    groups = entries.group_by(entries.column_names, use_threads=False)
    return groups.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "columns"}
    )


def _split_into_cells(
    chunk: pa.RecordBatch,
    shingler: Shingler,
    common_columns: pd.DataFrame,
    n_buckets: int,
) -> Columns:
    """Split a chunk into one cell per column bucket, pre-aggregating common columns map-side."""
    shingles, sizes = shingler(chunk["text"])
    doc_ids = np.repeat(np.asarray(chunk["doc_id"]), sizes)
    common_idx = common_columns.index.get_indexer((shingles >> ROW_BITS).view(np.int64))
    matched = common_columns.iloc[common_idx[common_idx >= 0]]
    unmatched_idx = np.flatnonzero(common_idx < 0)
    common_counts = _count_column_groups(
        doc_ids[common_idx >= 0],
        _frequency_bucket(matched["documents"].to_numpy()),
        matched["leader"].to_numpy(),
    )

    packed_keys = np.sort(
        ((shingles[unmatched_idx] >> 32) * n_buckets >> 32).view(np.int64) << 32
        | unmatched_idx
    )
    bucket_ids = packed_keys >> 32
    entry_idx = packed_keys & 0xFFFFFFFF
    row_starts, row_sizes = find_runs(bucket_ids, doc_ids[entry_idx])
    cell_starts, cell_rows = find_runs(bucket_ids[row_starts])
    # Append one extra cell that holds only the pre-aggregated counts.
    cell_rows = np.append(cell_rows, 0)
    cell_sizes = np.append(find_runs(bucket_ids)[1], 0)
    return {
        "bucket": np.append(
            bucket_ids[row_starts[cell_starts]], len(shingles) % n_buckets
        ),
        "doc_ids": to_lists(doc_ids[entry_idx[row_starts]], cell_rows),
        "sizes": to_lists(row_sizes, cell_rows),
        "columns": to_lists(shingles[entry_idx].astype(np.int32), cell_sizes),
        "settled": to_lists(
            pa.StructArray.from_arrays(
                map(np.asarray, common_counts.columns), common_counts.column_names
            ),
            np.append(np.zeros_like(cell_starts), len(common_counts)),
        ),
    }


def _count_bucket_columns(cells: pa.Table) -> Columns:
    """Count each document's shared columns in this bucket, grouped by ``rarity`` and ``leader``."""
    doc_ids = from_lists(cells["doc_ids"])[0]
    sizes = from_lists(cells["sizes"])[0]
    entries = np.sort(
        from_lists(cells["columns"])[0].astype(np.int64) << 32 | parent_indices(sizes)
    )
    _, counts = find_runs(entries >> 32)
    postings = doc_ids[entries[np.repeat(counts > 1, counts)] & 0xFFFFFFFF]
    counts = counts[counts > 1]
    min_doc_ids = np.minimum.reduceat(postings, np.cumsum(counts) - counts)
    group_counts = _count_column_groups(
        postings, _frequency_bucket(counts).repeat(counts), min_doc_ids.repeat(counts)
    )
    common_counts = pc.list_flatten(cells["settled"])
    return {
        name: np.concatenate([group_counts[name], pc.struct_field(common_counts, name)])
        for name in group_counts.column_names
    }


def _merge_overlapping_blocks(memberships: DataFrame) -> DataFrame:
    """Drop singleton blocks and merge each block into the lowest-id block that it overlaps.

    Near-duplicates share many blocking keys and would otherwise be compared once per key.
    """
    assignments = memberships.withColumn("block", explode("blocks"))
    block_mapping = (
        assignments.groupBy("block")
        .agg(F.min(array_min("blocks")).alias("merged"), count("*").alias("members"))
        .where("members > 1")
    )
    return (
        salted_lookup(assignments.drop("blocks"), block_mapping, ["block"])
        .groupBy("doc_id", "n_shingles", "copies")
        .agg(collect_set("merged").alias("blocks"))
    )


def find_candidate_blocks(
    texts: DataFrame,
    sets: DataFrame,
    distinct_sets: DataFrame,
    shingler: Shingler,
    threshold: Fraction,
    scratch: str,
) -> DataFrame:
    """Return the candidate ``blocks`` for each distinct set that may be similar to another."""
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_common_columns(sets, scratch)
    )
    n_entries = sets.agg(F.sum("n_shingles")).first()[0]
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    n_buckets = max(n_partitions, -(-(n_entries or 0) // BUCKET_ENTRIES))
    cells = map_chunks(
        texts,
        lambda chunk: _split_into_cells(
            chunk, shingler, common_broadcast.value, n_buckets
        ),
        "bucket int, doc_ids array<long>, sizes array<int>, columns array<int>,"
        f" settled array<struct<{_GROUPS_SCHEMA}>>",
    )
    partitioned = cells.repartitionById(min(n_buckets, 4 * n_partitions), col("bucket"))
    shared_counts = map_groups(
        partitioned, ["bucket"], _count_bucket_columns, _GROUPS_SCHEMA
    )

    suffix_window = Window.partitionBy("doc_id").orderBy(desc("rarity"), desc("leader"))
    memberships = (
        shared_counts.repartition("doc_id")
        .groupBy("doc_id", "rarity", "leader")
        .agg(F.sum("columns").alias("columns"))
        .withColumn("reach", F.sum("columns").over(suffix_window))
        .join(distinct_sets, "doc_id")
        .where(
            col("reach") * threshold.denominator
            >= col("n_shingles") * threshold.numerator
        )
        .groupBy("doc_id", "n_shingles", "copies")
        .agg(collect_set("leader").alias("blocks"))
    )
    return materialize(
        _merge_overlapping_blocks(materialize(memberships, scratch)), scratch
    )
