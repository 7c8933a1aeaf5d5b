"""Vectorized term counting over Arrow batches of documents, for use inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _count_document_term_pairs(
    documents: pa.ListArray, term_ids: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return row indices, non-null term ids and counts for the sorted, distinct pairs."""
    lengths = np.asarray(documents.value_lengths().fill_null(0))
    rows = np.repeat(np.arange(len(documents), dtype=np.int64), lengths)
    ids = np.asarray(term_ids.fill_null(-1))
    pairs, counts = np.unique((rows << 32 | ids).compress(ids >= 0), return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts


def count_terms(
    documents: pa.ListArray, vocabulary: pa.Array, weights: np.ndarray | None = None
) -> pa.StructArray:
    """Return a sparse vector (``indices``, ``values``) of vocabulary term counts per document.

    If ``weights`` is given, each count is multiplied by its term's weight. ``n_terms`` is the sum
    of the unweighted counts.
    """
    terms = documents.flatten()
    rows, term_ids, counts = _count_document_term_pairs(
        documents, pc.index_in(terms, vocabulary.cast(terms.type))
    )
    values = counts.astype(float) if weights is None else counts * weights[term_ids]
    offsets = rows.searchsorted(np.arange(len(documents) + 1))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, elements) for elements in (term_ids, values)
    ]
    n_terms = np.bincount(rows, counts, len(documents)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [*list_arrays, n_terms], ["indices", "values", "n_terms"]
    )


def term_totals(documents: pa.ListArray) -> pa.RecordBatch:
    """Return the total count and document frequency of each ``term`` in the batch."""
    encoded = documents.flatten().dictionary_encode()
    _, term_ids, counts = _count_document_term_pairs(documents, encoded.indices)
    totals = {
        "term_count": np.bincount(term_ids, counts),
        "doc_count": np.bincount(term_ids),
    }
    int_totals = {name: total.astype(np.int64) for name, total in totals.items()}
    return pa.record_batch({"term": encoded.dictionary, **int_totals})
