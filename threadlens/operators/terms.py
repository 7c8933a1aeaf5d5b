"""Term frequency counting and stop word filtering."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, posexplode_outer

from threadlens.functions.columns import ColumnOrName, as_column
from threadlens.functions.text import default_stop_words
from threadlens.operators.counting import term_totals
from threadlens.operators.word_lists import MAX_INLINE_WORDS, collect_if_small
from threadlens.sources.shipping import ship_library

# A DataFrame with a ``word`` column, a list of words, or None for Spark's English stop words.
StopWords = DataFrame | list[str] | None


def without_stop_words(
    rows: DataFrame, stop_words: StopWords, *columns: str
) -> DataFrame:
    """Drop rows that have a stop word in any of ``columns`` (``term`` by default)."""
    if not isinstance(stop_words, DataFrame):
        words = pa.array(
            default_stop_words() if stop_words is None else stop_words, pa.string()
        )
        stop_words = rows.sparkSession.createDataFrame(pa.table({"word": words}))
    if collect_if_small(stop_words, MAX_INLINE_WORDS) is not None:
        stop_words = broadcast(stop_words)
    for column in columns or ["term"]:
        rows = rows.join(
            stop_words.select(col("word").alias(column)), column, "left_anti"
        )
    return rows


def explode_terms(documents: DataFrame, terms: Column, *keep: str) -> DataFrame:
    """Explode the ``terms`` array into one row per ``term``, with its ``position``."""
    # Plain posexplode makes Spark infer a non-empty filter, which tokenizes each text again.
    return (
        documents.select(*keep, terms.alias("terms"))
        .select("*", posexplode_outer("terms").alias("position", "term"))
        .filter(col("term").isNotNull())
    )


def is_first_occurrence() -> Column:
    """Flag each term's first row per document in ``explode_terms`` output; terms must be sorted."""
    return ~col("term").eqNullSafe(get("terms", col("position") - 1))


def term_frequencies(documents: DataFrame, terms: ColumnOrName) -> DataFrame:
    """Return the total count (``term_count``) and document frequency (``doc_count``) per ``term``.

    Terms are pre-aggregated per Arrow batch, so only each task's partial counts are shuffled.
    """
    ship_library(documents.sparkSession)

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (term_totals(batch["terms"]) for batch in batches)

    return (
        documents.select(as_column(terms).alias("terms"))
        .mapInArrow(
            count_batch_terms, "term string, term_count bigint, doc_count bigint"
        )
        .groupBy("term")
        .agg(
            F.sum("term_count").alias("term_count"),
            F.sum("doc_count").alias("doc_count"),
        )
    )
