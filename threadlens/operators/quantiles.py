"""Exact quantiles of integer counters, without moving all of a group's values to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, lit, log1p, signum

from threadlens.operators.joins import lookup
from threadlens.sources.workspace import materialize

# Each bucket has a relative width of about 1 / BUCKET_RESOLUTION, so all positive 64-bit
# integers fit in fewer than 180,000 buckets.
BUCKET_RESOLUTION = 4096


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Materialize the count ``n`` of each non-null ``value`` per group."""
    values = df.select(*keys, col(value_col).alias("value")).dropna(subset="value")
    return materialize(values.groupBy(*keys, "value").agg(count("*").alias("n")))


def _contains_position(pos_col: str) -> Column:
    return (col("up_to") - col("n") < col(pos_col)) & (col(pos_col) <= col("up_to"))


def compute_exact_quantiles(
    counts: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the ``value`` at rank ceil(percent% of total) per ``histogram`` group and ``percent``.

    Cumulative counts over log-scale buckets locate the bucket containing each rank, so only the
    distinct values in that bucket need to be sorted.
    """
    magnitude = floor(log1p(F.abs(col("value").cast("double"))) * BUCKET_RESOLUTION)
    bucketed = counts.withColumn("bucket", signum("value").cast("bigint") * magnitude)

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumn("up_to", F.sum("n").over(group_window.orderBy("bucket")))
        .withColumn("total", F.sum("n").over(group_window))
        .withColumn("percent", explode(lit(list(percentiles))))
        .withColumn("position", expr("greatest((total * percent + 99) div 100, 1)"))
        .filter(_contains_position("position"))
        .select(
            *keys, "bucket", "percent", expr("position - (up_to - n)").alias("offset")
        )
    )
    bucket_window = Window.partitionBy(*keys, "percent").orderBy("value")
    return (
        lookup(bucketed, target_buckets, [*keys, "bucket"])
        .withColumn("up_to", F.sum("n").over(bucket_window))
        .filter(_contains_position("offset"))
        .select(*keys, "percent", "value")
    )
