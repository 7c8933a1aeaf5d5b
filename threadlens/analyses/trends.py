"""Time series of videos, comments and sentiment.

The broadcast table and the unpartitioned windows hold at most one row per calendar day, regardless
of corpus size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from threadlens.functions.columns import zero_if_null
from threadlens.operators.annotations import with_calendar
from threadlens.operators.records import get_latest_comments
from threadlens.sources.workspace import materialize


def _day_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a range window between two inclusive day offsets from each row's date."""
    return Window.orderBy(unix_date("date")).rangeBetween(start_offset, end_offset)


def monthly_video_counts(videos: DataFrame) -> DataFrame:
    """Return the row ``count`` per publication month in chronological order, undated rows first."""
    return (
        with_calendar(videos).groupBy("year", "month").count().orderBy("year", "month")
    )


def first_periods(series: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """Return the ``n`` earliest rows of a time series, excluding rows with null keys."""
    return series.dropna(subset=list(keys)).orderBy(*keys).limit(n)


def daily_sentiment(annotated: DataFrame) -> DataFrame:
    """Return the daily mean ``sentiment_score``, including zero scores, ordered by date."""
    mean_score = avg("sentiment_score").alias("sentiment_score")
    return annotated.groupBy("date").agg(mean_score).orderBy("date")


def rolling_sentiment(
    annotated: DataFrame, week_days: int = 7, baseline_days: int = 28
) -> DataFrame:
    """Return each calendar day's trailing-week mean sentiment and the preceding baseline mean."""

    def mean_over(window: WindowSpec) -> Column:
        return try_divide(
            F.sum("score_sum").over(window), F.sum("n_comments").over(window)
        )

    daily_totals = (
        get_latest_comments(annotated)
        .dropna(subset="date")
        .groupBy(col("date").alias("observed"))
        .agg(
            count("*").alias("n_comments"), F.sum("sentiment_score").alias("score_sum")
        )
        .withColumn(
            "gap_end", date_sub(lead("observed").over(Window.orderBy("observed")), 1)
        )
    )
    is_observed = col("date") == col("observed")
    gap_filled = (
        daily_totals.withColumn("gap_end", coalesce("gap_end", "observed"))
        .withColumn("date", explode(sequence("observed", "gap_end")))
        .withColumn("n_comments", when(is_observed, col("n_comments")).otherwise(0))
        .withColumn("score_sum", when(is_observed, col("score_sum")))
    )
    return gap_filled.select(
        "date",
        "n_comments",
        mean_over(_day_range_window(1 - week_days, 0)).alias("week_score"),
        mean_over(_day_range_window(1 - week_days - baseline_days, -week_days)).alias(
            "baseline_score"
        ),
    )


def comment_spike_episodes(
    comments: DataFrame,
    min_comments: int = 10,
    factor: float = 3,
    baseline_days: int = 28,
) -> DataFrame:
    """Group consecutive spike days into episodes, with their peak date and most commented video.

    A day is a spike if its deduplicated comment count is at least ``min_comments`` and at least
    ``factor`` times the daily mean of the preceding ``baseline_days``.
    """
    dated_comments = get_latest_comments(with_calendar(comments)).dropna(subset="date")
    video_day_counts = materialize(dated_comments.groupBy("date", "video_id").count())

    volume = col("volume")
    episode_window = Window.partitionBy("run")
    spike_days = (
        video_day_counts.groupBy("date")
        .agg(F.sum("count").alias("volume"))
        .withColumn(
            "before",
            zero_if_null(F.sum(volume).over(_day_range_window(-baseline_days, -1))),
        )
        .filter(
            (volume >= min_comments)
            & (volume * baseline_days >= col("before") * factor)
        )
        .withColumn(
            "run", unix_date("date") - row_number().over(Window.orderBy("date"))
        )
        .select(
            "date",
            F.min("date").over(episode_window).alias("start_date"),
            F.max("date").over(episode_window).alias("end_date"),
            F.sum(volume).over(episode_window).alias("n_comments"),
            min_by("date", struct(-volume, "date"))
            .over(episode_window)
            .alias("peak_date"),
        )
    )
    episode_keys = ["start_date", "end_date", "n_comments", "peak_date"]
    return (
        video_day_counts.join(broadcast(spike_days), "date")
        .groupBy(*episode_keys, "video_id")
        .agg(F.sum("count").alias("count"))
        .groupBy(*episode_keys)
        .agg(
            min_by("video_id", struct(-col("count"), "video_id")).alias("top_video_id")
        )
    )
