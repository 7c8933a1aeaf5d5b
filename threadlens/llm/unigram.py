"""A word unigram model with add-one smoothing, used as a baseline for language model scores.

The vocabulary grows with the corpus, so it stays in a DataFrame. The most frequent words are
broadcast for a map-side lookup, which removes the hot keys from the join used for all other words.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, zeroifnull

from threadlens.llm.arrays import to_lists
from threadlens.llm.tables import collect_top_by_weight, deduplicate_by_id
from threadlens.llm.tasks import Columns, map_chunks, text_or_empty
from threadlens.llm.words import Tokens, hash_strings, split_words
from threadlens.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

BROADCAST_WORDS = 500_000


def _tokenize_and_hash(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Tokenize each text, append an empty end-of-text token, and hash the distinct tokens."""
    words = split_words(pc.ascii_lower(texts))
    distinct = pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)])
    codes = np.insert(words.codes, np.cumsum(words.sizes), len(words.distinct))
    return Tokens(distinct, codes, words.sizes + 1), hash_strings(distinct).view(
        np.int64
    )


def _count_words(chunk: pa.RecordBatch) -> Columns:
    tokens, hashes = _tokenize_and_hash(chunk["text"])
    counts = np.bincount(tokens.codes)
    return {"word": hashes[counts > 0], "n": counts[counts > 0]}


def _score_common_words(chunk: pa.RecordBatch, common_counts: pd.Series) -> Columns:
    tokens, hashes = _tokenize_and_hash(chunk["text"])
    counts = common_counts.reindex(hashes, fill_value=0).to_numpy()
    n_known = tokens.total(counts > 0)
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": tokens.sizes,
        "n_known": n_known,
        "log_counts": tokens.total(np.log10(counts + 1)),
        "rare": to_lists(
            hashes[tokens.codes[(counts == 0)[tokens.codes]]], tokens.sizes - n_known
        ),
    }


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    text_col: str = "text",
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and log10 ``base_score`` per ``doc_id``.

    Tokens are the ASCII-lowercased words, compared by 64-bit hash, plus one end-of-text token. A
    token seen c times among N training tokens with vocabulary size V has probability
    (c + 1) / (N + V + 1). A null or empty text has only the end-of-text token. All training rows
    are used. In ``docs``, rows with a null id are dropped and duplicate ids keep the maximum text.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty(text_col))
    partial_counts = map_chunks(
        train_docs.select(text_or_empty(text_col)), _count_words, "word long, n long"
    )
    with scratch_folder(docs.sparkSession) as scratch:
        vocabulary, metrics = materialize_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")),
            scratch,
            tokens=zeroifnull(F.sum("n")),
            words=count("*"),
        )
        top_words = collect_top_by_weight(vocabulary, col("n"), broadcast_words)
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(
            top_words.set_index("word")["n"]
        )
        scored = map_chunks(
            deduplicate_by_id(texts, "doc_id", "text"),
            lambda chunk: _score_common_words(chunk, broadcast_counts.value),
            "doc_id long, n_tokens long, n_known long, log_counts double, rare array<long>",
        )
        scored = materialize(scored, scratch)
        rare_scores = (
            scored.select("doc_id", explode("rare").alias("word"))
            .join(vocabulary, "word")
            .groupBy("doc_id")
            .agg(
                count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare")
            )
        )
        log_denominator = col("n_tokens") * log10(
            lit(metrics["tokens"] + metrics["words"] + 1)
        )
        return materialize(
            scored.join(rare_scores, "doc_id", "left").select(
                "doc_id",
                "n_tokens",
                (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
                lit(metrics["tokens"]).cast("long").alias("train_tokens"),
                (col("log_counts") + zeroifnull("log_rare") - log_denominator).alias(
                    "base_score"
                ),
            )
        )
