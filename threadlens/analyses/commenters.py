"""Approximate distinct commenter counts from monthly sketches that can be stored and merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from threadlens.functions.dates import month_label
from threadlens.operators.annotations import with_calendar
from threadlens.operators.records import has_author
from threadlens.operators.skew import coalesce_for_sketching

# A HyperLogLog sketch with 2^14 registers uses at most 16 KB, with about 0.8% relative error.
SKETCH_BITS = 14


def monthly_commenter_sketches(comments: DataFrame) -> DataFrame:
    """Return monthly counts of rows with an author (``n_rows``) and HLL sketches (``authors``)."""
    return (
        with_calendar(coalesce_for_sketching(comments))
        .filter(col("year").isNotNull() & has_author())
        .groupBy("year", "month")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("author", SKETCH_BITS).alias("authors"),
        )
    )


def distinct_commenters(sketches: DataFrame) -> DataFrame:
    """Count rows and estimate distinct authors per ``period``: month (yyyy-MM), year and "all"."""
    month = month_label("year", "month")
    return (
        sketches.withColumn(
            "period", explode(array(month, month.substr(1, 4), lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("n_authors"),
        )
    )
