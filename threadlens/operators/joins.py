"""Joins and unions."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from threadlens.operators.skew import (
    HotKeys,
    hot_keys,
    key_hash,
    key_types,
    partitions_for_key,
    salt,
)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, using null-safe equality.

    Integer join keys of any width are compatible; other type mismatches raise a TypeError. Keys in
    ``hot`` are salted across several tasks, and their lookup rows are replicated for each salt.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if both sides come directly from a shuffle, and a table that
    was just grouped by the key would reuse its partitioning. Adding the key's hash to the join
    condition forces the shuffle that the skew join optimization needs.
    """
    if (left_types := key_types(rows, keys)) != (right_types := key_types(table, keys)):
        raise TypeError(
            f"The keys {list(keys)} have the types {left_types} here and {right_types} in the table"
        )
    if hot:
        salts = sequence(lit(0), partitions_for_key(table, keys, hot) - 1)
        rows = rows.withColumn("_salt", salt(partitions_for_key(rows, keys, hot)))
        table, keys = table.withColumn("_salt", explode(salts)), [*keys, "_salt"]
    key_aliases = {key: f"_table_{key}" for key in keys}
    table = table.withColumnsRenamed(key_aliases)
    condition = [
        key_hash(rows, keys) == key_hash(table, list(key_aliases.values())),
        *(col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    ]
    joined = rows.join(table, condition, how).drop(*key_aliases.values())
    return joined.drop("_salt") if hot else joined


def _is_broadcast(joined: DataFrame) -> bool:
    """Return whether every join is planned as a broadcast hash join from static size estimates."""
    plan = joined.sparkSession.sql(
        "EXPLAIN SELECT * FROM {joined}", joined=joined
    ).collect()[0][0]
    return set(re.findall(r"\b(\w+Join)\b", plan)) == {"BroadcastHashJoin"}


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup``, detecting and salting skewed join keys.

    AQE measures skew in compressed bytes, so it misses large numbers of near-identical rows. Hot
    keys are therefore detected up front; pass ``keys_like`` if it is cheaper to scan than ``rows``.
    Detection is skipped for broadcast joins, which need no shuffle.
    """
    if _is_broadcast(unsalted := lookup(rows, table, keys, how)):
        return unsalted
    return lookup(
        rows, table, keys, how, hot_keys(rows if keys_like is None else keys_like, keys)
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def union_with_missing_columns(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null.

    Grouping the result by a shared key replaces full outer joins with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
