"""Data skew mitigation: hot key detection, salting and limits on the number of sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    map_from_arrays,
    octet_length,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

MAX_HOT_KEYS = 100
MAX_SKETCHES = 4_096
SALTS = 256
_TRACKED_KEYS = 10_000
_NARROW_INTEGER_TYPES = ("tinyint", "smallint", "int")

# Maps each hot key's hash to the number of partitions it needs.
HotKeys = dict[int, int]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_text_partitions(df: DataFrame, text_col: str, bytes_per_task: int) -> int:
    """Return the partition count for about ``bytes_per_task`` of text each, at least 1 per core."""
    n_bytes = df.agg(F.sum(octet_length(text_col))).first()[0] or 0
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(n_bytes / bytes_per_task))


def salt(n_salts: Column | int = SALTS) -> Column:
    """Return a salt in ``[0, n_salts)`` derived from the row's partition id.

    Unlike a hash, it can separate identical rows. Unlike a random number, it is stable across task
    retries.
    """
    return spark_partition_id() % n_salts


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce a scan of narrow columns so that one task can merge all per-partition sketches."""
    return df.coalesce(MAX_SKETCHES)


def key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the data types of the key columns, widening integer types to bigint."""
    dtypes = dict(df.dtypes)
    return [
        "bigint" if dtypes[key] in _NARROW_INTEGER_TYPES else dtypes[key]
        for key in keys
    ]


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the key columns, giving the same result for integers of any width."""
    return xxhash64(
        *(col(key).cast(dtype) for key, dtype in zip(keys, key_types(df, keys)))
    )


def hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect keys that have more rows than an average shuffle partition.

    Scans the key columns once using fixed-size sketches, which are merged in two stages.
    """
    sketch = expr(f"approx_top_k_accumulate(key_hash, {_TRACKED_KEYS})")
    merge_expr = f"approx_top_k_combine(sketch, {_TRACKED_KEYS})"
    estimates = (
        df.select(key_hash(df, keys).alias("key_hash"), salt().alias("salt"))
        .groupBy("salt")
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        .groupBy(lit(True))
        .agg(expr(f"approx_top_k_estimate({merge_expr}, {MAX_HOT_KEYS})"), F.sum("n"))
        .collect()
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    shares = {key: n / total for _, counts, total in estimates for key, n in counts}
    return {
        key: math.ceil(n_partitions * share)
        for key, share in shares.items()
        if n_partitions * share > 1
    }


def partitions_for_key(df: DataFrame, keys: Sequence[str], hot: HotKeys) -> Column:
    """Return the number of partitions needed for each row's key, which is 1 unless it is hot."""
    if not hot:
        return lit(1)
    partitions_by_hash = map_from_arrays(lit(list(hot)), lit(list(hot.values())))
    return coalesce(try_element_at(partitions_by_hash, key_hash(df, keys)), lit(1))
