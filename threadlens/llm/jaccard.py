"""Exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product.

If A is the binary document-by-shingle matrix, A times its transpose gives all intersection sizes.
Identical rows are deduplicated, the rest are assigned to blocks so that every similar pair shares
one (``jaccard_blocks``), and each block is multiplied in tiles of bounded size (``jaccard_tiles``).
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from threadlens.graph.components import connected_components
from threadlens.llm.arrays import mix64, to_binaries, to_lists, totals
from threadlens.llm.jaccard_blocks import (
    COLUMN_COUNTS_TYPE,
    Shingler,
    find_candidate_blocks,
    sightings,
)
from threadlens.llm.jaccard_tiles import PANEL_ROWS, BlockedProduct
from threadlens.llm.tables import filter_by_ids, deduplicate_by_id
from threadlens.llm.tasks import Columns, map_chunks, text_or_empty
from threadlens.llm.words import shingle_sets, split_words
from threadlens.operators.joins import salted_lookup
from threadlens.sources.workspace import materialize, scratch_folder


def _shingle_texts(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(split_words(pc.ascii_lower(texts)), n)


def _summarize_shingle_sets(chunk: pa.RecordBatch, shingler: Shingler) -> Columns:
    shingles, sizes = shingler(chunk["text"])
    hashes = mix64(shingles)
    digests = np.column_stack([totals(hashes, sizes), totals(mix64(hashes), sizes)])
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": sizes,
        "digest": to_binaries(digests, np.full(len(sizes), 16)),
        "sightings": sightings(shingles, sizes),
    }


def _build_matrix_rows(chunk: pa.RecordBatch, shingler: Shingler) -> Columns:
    shingles, sizes = shingler(chunk["text"])
    return {
        "doc_id": chunk["doc_id"],
        "shingles": to_lists(shingles.view(np.int64), sizes),
    }


def _similarity_join(
    docs: DataFrame,
    n: int,
    threshold: float,
    text_col: str,
    panel_rows: int,
    count_links: bool,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    shingler = partial(_shingle_texts, n=n)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty(text_col))

    with scratch_folder(docs.sparkSession) as scratch:
        summaries = map_chunks(
            texts,
            partial(_summarize_shingle_sets, shingler=shingler),
            f"doc_id long, n_shingles long, digest binary, sightings {COLUMN_COUNTS_TYPE}",
        )
        sets = materialize(summaries, scratch)
        by_digest = sets.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        distinct_sets = materialize(
            by_digest.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies")),
            scratch,
        )

        members = find_candidate_blocks(
            texts, sets, distinct_sets, shingler, min_similarity, scratch
        )
        matrix = map_chunks(
            filter_by_ids(texts, members.select("doc_id"), keep=True),
            partial(_build_matrix_rows, shingler=shingler),
            "doc_id long, shingles array<long>",
        )
        product = BlockedProduct(matrix, members, min_similarity, panel_rows, scratch)
        output_cols = {"component_id": coalesce("least", "first_copy", "doc_id")}
        if count_links:
            links = product.all_links()
            degrees = links.groupBy("source").sum("links").toDF("doc_id", "links")
            components = connected_components(links, scratch).toDF("doc_id", "least")
            linked_sets = components.join(degrees, "doc_id")
            output_cols["n_links"] = zeroifnull("links") + zeroifnull(col("copies") - 1)
        else:
            linked_sets = product.components().toDF("doc_id", "least")

        set_results = distinct_sets.drop("n_shingles").join(
            linked_sets, "doc_id", "left"
        )
        set_results = set_results.withColumnRenamed("doc_id", "first_copy")
        joined = salted_lookup(sets.drop("sightings"), set_results, ["digest"], "left")
        return materialize(
            joined.withColumns(output_cols).select("doc_id", "n_shingles", *output_cols)
        )


def jaccard_components(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    text_col: str = "text",
    panel_rows: int = PANEL_ROWS,
) -> DataFrame:
    """Cluster documents by linking pairs with a Jaccard similarity of at least ``threshold``.

    Shingles are a text's distinct word n-grams, ASCII-lowercased and compared by 64-bit hash. A
    text with fewer than ``n`` words forms a single shingle. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in the connected component) and ``n_links`` (the number of
    other documents linked directly, including exact duplicates).

    Null, empty and blank texts have no shingles and no links. Long texts are not truncated, and the
    threshold is inclusive. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the greatest text. Other columns are ignored, and empty input gives an
    empty result.
    """
    texts = deduplicate_by_id(docs.select("doc_id", text_col), "doc_id", text_col)
    return _similarity_join(texts, n, threshold, text_col, panel_rows, count_links=True)


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    text_col: str = "text",
    panel_rows: int = PANEL_ROWS,
) -> DataFrame:
    """Keep the lowest-id row of each ``jaccard_components`` component, with all its columns.

    Counting a component's links requires comparing all its distinct sets pairwise. Finding the
    component doesn't, so this stays roughly linear even if near-duplicates of one text make up much
    of the corpus.
    """
    docs = deduplicate_by_id(docs, "doc_id", text_col)
    components = _similarity_join(
        docs, n, threshold, text_col, panel_rows, count_links=False
    )
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    return filter_by_ids(docs, duplicate_ids, keep=False)
