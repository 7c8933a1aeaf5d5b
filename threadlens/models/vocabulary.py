"""Vocabulary building and document vectorization with term counts and TF-IDF weights."""

import math
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    desc,
    inline,
    unwrap_udt,
)

from threadlens.errors import EmptyVocabularyError
from threadlens.functions.columns import constant, null_if_empty
from threadlens.functions.text import clean_words
from threadlens.operators.counting import count_terms
from threadlens.operators.terms import StopWords, term_frequencies, without_stop_words
from threadlens.sources.shipping import ship_library

VOCABULARY_SIZE = 5_000
MIN_DOCUMENTS = 2
HASH_WIDTH = 1 << 16


def with_terms(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``terms`` from ``filtered_words`` if present, otherwise by tokenizing the cleaned text.

    Stop words may remain, because they are excluded when the vocabulary is built.
    """
    if "filtered_words" in documents.columns:
        filtered_words = coalesce(array_compact("filtered_words"), array())
        return documents.withColumn("terms", filtered_words)
    return documents.withColumn("terms", clean_words(text_col))


@dataclass(frozen=True)
class Vocabulary:
    """Terms ordered by ID, with their term and document counts in a corpus of ``n_documents``."""

    terms: list[str]
    term_counts: list[int]
    doc_counts: list[int]
    n_documents: int

    @property
    def idf(self) -> list[float]:
        """Each term's inverse document frequency, ln((N + 1) / (df + 1))."""
        return [
            math.log((self.n_documents + 1) / (count + 1)) for count in self.doc_counts
        ]

    @cached_property
    def counter(self) -> CountVectorizerModel:
        """The transformer that converts ``terms`` to the sparse count vector ``raw_features``."""
        # MLlib rejects an empty vocabulary. A space is a safe placeholder: no cleaned word matches.
        return CountVectorizerModel.from_vocabulary(
            self.terms or [" "], "terms", "raw_features"
        )

    @cached_property
    def weigher(self) -> ElementwiseProduct:
        """The transformer that converts ``raw_features`` to the TF-IDF vector ``features``."""
        return ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf),
            inputCol="raw_features",
            outputCol="features",
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame of (term, term_id, term_count, doc_count)."""
        columns = {
            "term": self.terms,
            "term_id": pa.array(range(len(self.terms)), pa.int32()),
            "term_count": self.term_counts,
            "doc_count": self.doc_counts,
        }
        return spark.createDataFrame(pa.table(columns))


def build_vocabulary(
    documents: DataFrame,
    stop_words: StopWords = None,
    size: int = VOCABULARY_SIZE,
    min_df: int = MIN_DOCUMENTS,
    allow_empty: bool = False,
) -> Vocabulary:
    """Build a vocabulary of the ``size`` most frequent ``terms``, breaking ties alphabetically.

    Stop words and terms that occur in fewer than ``min_df`` documents are excluded.
    """
    # Append an empty-string sentinel to every document to count the documents in the same pass.
    counts_df = term_frequencies(documents, array_append("terms", ""))
    is_term = col("term") != ""
    ranked = (
        without_stop_words(
            counts_df.withColumn("word", null_if_empty("term")), stop_words, "word"
        )
        .filter(~is_term | (col("doc_count") >= min_df))
        .orderBy(is_term, desc("term_count"), "term")
        .limit(size + 1)
        .toArrow()
        .to_pydict()
    )
    vocab_columns = [
        ranked[column][1:] for column in ("term", "term_count", "doc_count")
    ]
    vocabulary = Vocabulary(*vocab_columns, n_documents=sum(ranked["doc_count"][:1]))
    if not vocabulary.terms and not allow_empty:
        raise EmptyVocabularyError(
            f"The vocabulary is empty: no term but stop words occurs in {min_df} or more documents"
        )
    return vocabulary


def term_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``raw_features``, a sparse vector of each vocabulary term's count in ``terms``.

    Produces the same vectors as ``vocabulary.counter``, but processes documents in batches.
    """
    ship_library(documents.sparkSession)
    vocab_terms = pa.array(vocabulary.terms or [" "], pa.string())

    @arrow_udf(VectorUDT())
    def vectorize(terms: pa.Array) -> pa.Array:
        counts = count_terms(terms, vocab_terms)
        vector_fields = {
            "type": pa.repeat(pa.scalar(0, pa.int8()), len(terms)),
            "size": pa.repeat(pa.scalar(len(vocab_terms), pa.int32()), len(terms)),
            "indices": counts.field("indices"),
            "values": counts.field("values"),
        }
        return pa.record_batch(vector_fields).to_struct_array()

    vectors = documents.withColumn("raw_features", vectorize("terms"))
    return vectors.withMetadata(
        "raw_features", {"ml_attr": {"num_attrs": len(vocab_terms)}}
    )


def with_hashed_features(
    documents: DataFrame, num_features: int = HASH_WIDTH
) -> DataFrame:
    """Add ``raw_features``, a binary vector of ``terms`` hashed into ``num_features`` buckets.

    Unlike a fixed vocabulary, feature hashing drops no terms, regardless of cardinality.
    """
    hasher = HashingTF(
        numFeatures=num_features,
        binary=True,
        inputCol="terms",
        outputCol="raw_features",
    )
    return hasher.transform(documents)


def tf_idf(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``raw_features`` (term counts) and ``features`` (unnormalized TF-IDF weights)."""
    return vocabulary.weigher.transform(term_counts(documents, vocabulary))


def document_term_matrix(
    documents: DataFrame, vocabulary: Vocabulary, *keep_cols: str
) -> DataFrame:
    """Return ``term_count`` and ``tf_idf`` for each document and vocabulary ``term`` in it."""
    counts = unwrap_udt("raw_features")
    entries = inline(arrays_zip(counts["indices"], counts["values"])).alias(
        "term_id", "count"
    )
    term_id, count = col("term_id"), col("count")
    return (
        term_counts(documents, vocabulary)
        .select(*keep_cols, entries)
        .select(
            *keep_cols,
            constant(vocabulary.terms, "array<string>")[term_id].alias("term"),
            count.cast("int").alias("term_count"),
            (count * constant(vocabulary.idf, "array<double>")[term_id]).alias(
                "tf_idf"
            ),
        )
    )
