"""Top-N rows per group, without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from threadlens.functions.columns import ColumnOrName
from threadlens.operators.skew import salt, get_shuffle_partitions

MAX_ROWS_PER_TASK = 1_000_000


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key. Each task emits at most one row per key."""
    return _rank_and_limit(df, keys, order_by, 1, "_position").drop("_position")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    tiebreak_col: str,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1 in ``rank_col``.

    ``tiebreak_col`` must be unique within a group, and breaks ties in ascending order.

    Up to the window group limit threshold, Spark limits each group to ``n`` rows per task before
    the shuffle. Above it, or if the combined output is still too large for one task, a salted pass
    first reduces each group to at most ``n`` rows per salt.
    """
    spark = df.sparkSession
    sort_cols = [*order_by, tiebreak_col]
    has_limit_pushdown = n <= int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not has_limit_pushdown or n * get_shuffle_partitions(spark) > MAX_ROWS_PER_TASK:
        salted = df.withColumn("_salt", salt())
        df = _rank_and_limit(salted, [*keys, "_salt"], sort_cols, n, rank_col).drop(
            "_salt", rank_col
        )
    return _rank_and_limit(df, keys, sort_cols, n, rank_col)


def top_overall(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Only those rows move to a single partition."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def share_within(value_col: str, *keys: str) -> Column:
    """Return each row's share of its group total, or null if the total is 0.

    Intended for small groups of aggregated rows.
    """
    return try_divide(value_col, F.sum(value_col).over(Window.partitionBy(*keys)))
