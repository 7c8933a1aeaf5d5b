"""Word list lookups: small lists are inlined in expressions and large ones are joined."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_list,
    explode,
    monotonically_increasing_id,
    struct,
)

from threadlens.operators.joins import salted_lookup
from threadlens.sources.workspace import materialize

MAX_INLINE_WORDS = 10_000
# Whole words use a hash lookup, but each substring requires a scan of the text. Above roughly
# this many substrings, a join is faster.
MAX_INLINE_SUBSTRINGS = 1_000


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect the rows to the driver, or return None if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def with_lookup_entries(
    df: DataFrame, probe_keys: Column, table: DataFrame, key: Column
) -> DataFrame:
    """Add ``entries``, the distinct rows of ``table`` whose ``key`` is in the ``probe_keys`` array.

    Each row receives only its matching entries, so the lookup table can be of any size.
    """
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
    probes = indexed.select("_row", explode(array_distinct(probe_keys)).alias("_probe"))
    entries = table.distinct().select(key.alias("_probe"), struct("*").alias("_entry"))
    matches = (
        salted_lookup(probes, entries, ["_probe"])
        .groupBy("_row")
        .agg(collect_list("_entry").alias("entries"))
    )
    return (
        indexed.join(matches, "_row", "left")
        .withColumn("entries", coalesce("entries", array()))
        .drop("_row")
    )
