"""Training corpus table schemas, with helpers to read, deduplicate, filter and sample rows."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    floor,
    log2,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from threadlens.sources.files import read_spread, read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "embeddings": "vec_id long, embedding array<double>",
    "conversations": "conv_id long, turn long, role string, text string",
}
MAX_BROADCAST_IDS = 2_000_000


def read(
    spark: SparkSession, data_dir: str, name: str, spread: bool = True
) -> DataFrame:
    """Read ``<name>.parquet``. With ``spread``, even a small documents table uses all cores."""
    reader = read_spread if spread and name == "documents" else read_table
    return reader(
        spark, f"{data_dir}/{name}.parquet", StructType.fromDDL(SCHEMAS[name])
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows in ``fold``, by CRC-32 of the ``doc_id`` string mod ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def deduplicate_by_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, with the maximum ``value_col``.

    Checks the id column for duplicates first, to avoid shuffling a table that is already unique.
    """
    df = df.where(col(id_col).isNotNull())
    if df.groupBy(col(id_col).alias("id")).count().where("count > 1").isEmpty():
        return df
    max_row = max_by(struct("*"), struct(value_col)).alias("row")
    return df.groupBy(col(id_col).alias("id")).agg(max_row).select("row.*")


def filter_by_ids(df: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the rows that match a materialized single-column table of ids.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling wide rows. Larger id tables use
    a shuffle join, with the same result.
    """
    lookup = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return df.join(lookup, ids.columns, "left_semi" if keep else "left_anti")


def collect_top_by_weight(df: DataFrame, weight: Column, max_rows: int) -> pd.DataFrame:
    """Collect up to ``max_rows`` top rows by weight, cutting off between narrow log-scale buckets.

    Expects materialized input with positive weights. Avoids a sort with a limit, which would send
    ``max_rows`` rows from every partition to a single task.
    """
    bucket = floor(16 * log2(weight))
    histogram = sorted(df.groupBy(bucket).count().collect())
    n_selected = 0
    while histogram and n_selected + histogram[-1][1] <= max_rows:
        n_selected += histogram.pop()[1]
    return (
        (df.where(bucket > histogram[-1][0]) if histogram else df).toArrow().to_pandas()
    )


def sample_labelled_examples(
    texts: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents as ``doc_id``, ``text`` and 0/1 ``label``.

    Selects the ids with the smallest hashes, so the sample is independent of partitioning. Null
    labels are ignored, and a document with multiple labels gets the maximum.
    """
    eligible = (
        labels.select(
            "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    # Pre-filter with a loose hash threshold; otherwise every task would send a full-size sample.
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = eligible.where(
        uniform_hash * eligible.count() <= 1.2 * max_examples + 200
    )
    sampled = candidates.orderBy(uniform_hash, "doc_id").limit(max_examples)
    return deduplicate_by_id(texts, "doc_id", "text").join(broadcast(sampled), "doc_id")
