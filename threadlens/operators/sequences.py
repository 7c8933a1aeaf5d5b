"""Window operators over time-ordered events that handle keys too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from threadlens.functions.columns import zero_if_null
from threadlens.functions.dates import MICROS_PER_SECOND
from threadlens.operators.skew import hot_keys, partitions_for_key

SPANS_PER_BUCKET = 6


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    lag_cols: Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of ``lag_cols`` from the key's preceding row, or null if none.

    ``order_by`` must be unique within a key. Most keys need one shuffle; only hot keys are range
    partitioned. Pass ``keys_like`` for hot key detection if it is cheaper to scan than ``df``.
    """
    hot = hot_keys(df if keys_like is None else keys_like, [key])
    lag_struct = struct(*lag_cols)
    is_hot = partitions_for_key(df, [key], hot) > 1
    key_window = Window.partitionBy(key).orderBy(*order_by)
    unskewed = df.filter(~is_hot).withColumn(
        "previous", lag(lag_struct).over(key_window)
    )
    return (
        unskewed.union(
            _lag_by_range_partition(df.filter(is_hot), key, order_by, lag_struct)
        )
        if hot
        else unskewed
    )


def _lag_by_range_partition(
    df: DataFrame, key: str, order_by: Sequence[str], lag_struct: Column
) -> DataFrame:
    """Compute the lag over evenly sized range partitions, which may split a key.

    Most rows have their predecessor in the same partition. Only the first and last rows of each
    range are then windowed together by key to fill in the lag across partition boundaries.
    """
    range_window = Window.partitionBy(key, "_range").orderBy(*order_by)
    boundary_window = Window.partitionBy(key, "_inner_range").orderBy(*order_by)
    is_interior = col("previous").isNotNull() & col("_has_next")
    return (
        df.repartitionByRange(key, *order_by)
        .withColumn("_range", spark_partition_id())
        .withColumns(
            {
                "previous": lag(lag_struct).over(range_window),
                "_has_next": lead("_range").over(range_window).isNotNull(),
            }
        )
        .withColumn("_inner_range", when(is_interior, col("_range")))
        .withColumn(
            "previous", coalesce("previous", lag(lag_struct).over(boundary_window))
        )
        .drop("_range", "_inner_range", "_has_next")
    )


def trailing_counts(
    events: DataFrame, key: str, ts_col: str, span_seconds: int
) -> DataFrame:
    """Count events in the trailing ``span_seconds`` (inclusive) per key and time as ``n_recent``.

    Events are bucketed by time, and timestamps near the end of a bucket are replicated into the
    next, so each window partition holds only one bucket's distinct timestamps. The count is a
    difference of cumulative sums, which keeps the cost linear regardless of event density.
    """
    span = span_seconds * MICROS_PER_SECOND
    width = SPANS_PER_BUCKET * max(span, MICROS_PER_SECOND)
    micros = col("_micros")
    bucket_start = micros - pmod(micros, lit(width))
    overlaps_next = micros + span >= bucket_start + width
    buckets = when(overlaps_next, array(bucket_start, bucket_start + width)).otherwise(
        array(bucket_start)
    )

    window = Window.partitionBy(key, "_bucket").orderBy("_micros")
    running_count = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, -span - 1)
    )
    return (
        events.groupBy(key, unix_micros(ts_col).alias("_micros"))
        .count()
        .withColumn("_bucket", explode(buckets))
        .withColumn("n_recent", running_count - zero_if_null(expired_count))
        .filter(col("_bucket") == bucket_start)
        .select(key, timestamp_micros(micros).alias(ts_col), "n_recent")
    )
