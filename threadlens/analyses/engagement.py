"""Distribution, growth and drivers of view, like and comment counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    stddev,
    struct,
    try_divide,
    when,
)

from threadlens.functions.columns import constant, zero_if_null
from threadlens.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    duration_seconds,
    instant,
    seconds_between,
    utc_year,
)
from threadlens.operators.joins import salted_lookup
from threadlens.operators.quantiles import compute_exact_quantiles, histogram
from threadlens.operators.ranking import share_within
from threadlens.operators.records import get_latest_comments, get_latest_videos
from threadlens.operators.sequences import with_previous
from threadlens.operators.skew import coalesce_for_sketching

COUNTERS = ("view_count", "like_count", "comment_count")
QUARTILES = (25, 50, 75)

# The rank error of an approximate quartile is at most about n / accuracy.
QUARTILE_ACCURACY = 40_000

SHORT_BELOW_SECONDS = 4 * 60
MEDIUM_UP_TO_SECONDS = 20 * 60

# Maps each delay bucket to its exclusive upper bound in seconds.
DELAY_BUCKETS = {
    "before": 0,
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
    "week": 7 * SECONDS_PER_DAY,
    "month": 30 * SECONDS_PER_DAY,
    "year": 365 * SECONDS_PER_DAY,
}


def _sketched_quartiles(counter: str) -> Column:
    return percentile_approx(
        counter, [percent / 100 for percent in QUARTILES], QUARTILE_ACCURACY
    )


def _exact_quartiles(videos: DataFrame) -> Column:
    """Return a scalar subquery with one array of quartiles per counter, in ``COUNTERS`` order."""
    unpivoted = videos.unpivot([], COUNTERS, "counter", "value")
    quartiles = compute_exact_quantiles(
        histogram(unpivoted, ["counter"], "value"), ["counter"], QUARTILES
    )
    per_counter = [
        sort_array(collect_list(when(col("counter") == counter, col("value"))))
        for counter in COUNTERS
    ]
    return quartiles.agg(array(*per_counter)).scalar()


def engagement_summary(videos: DataFrame, exact: bool = False) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, quartiles and max of each counter.

    Quartiles are observed values, never interpolated. Unless ``exact`` is set, they are
    approximate and need no extra pass over the data.
    """
    basic_aggs = [
        array(count(name), avg(name), stddev(name), F.min(name), F.max(name)).alias(
            name
        )
        for name in COUNTERS
    ]
    if exact:
        stats = videos.agg(*basic_aggs).withColumn(
            "quartiles", _exact_quartiles(videos)
        )
    else:
        approx_quartiles = array(*map(_sketched_quartiles, COUNTERS))
        stats = coalesce_for_sketching(videos).agg(
            *basic_aggs, approx_quartiles.alias("quartiles")
        )

    def get_stat(counter: str) -> Column:
        quartile = get(col("quartiles")[COUNTERS.index(counter)], "at")
        is_quartile = col("summary").endswith("%")
        return when(is_quartile, quartile).otherwise(get(counter, "at")).alias(counter)

    # Map each statistic to its index in either the basic aggregates or the quartiles array.
    stat_indices = {
        "count": 0,
        "mean": 1,
        "stddev": 2,
        "min": 3,
        "25%": 0,
        "50%": 1,
        "75%": 2,
        "max": 4,
    }
    exploded_indices = explode(constant(stat_indices, "map<string,int>")).alias(
        "summary", "at"
    )
    return stats.select("*", exploded_indices).select(
        "summary", *map(get_stat, COUNTERS)
    )


def approximate_quartiles(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the exact ``n_values`` and an approximate ``value`` per ``metric`` and ``percent``."""
    metric_aggs = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("n_values"),
            _sketched_quartiles(metric).alias("quartiles"),
        )
        for metric in metrics
    ]
    return (
        coalesce_for_sketching(df)
        .agg(array(*metric_aggs).alias("metrics"))
        .select(inline("metrics"))
        .select("*", posexplode(lit(list(QUARTILES))).alias("position", "percent"))
        .select(
            "metric", "percent", "n_values", get("quartiles", "position").alias("value")
        )
    )


def engagement_by_format(videos: DataFrame) -> DataFrame:
    """Aggregate deduplicated videos by length class and ``definition`` (picture quality).

    Returns the video count, total views, and likes and comments per view.
    """
    seconds = col("seconds")
    length_class = (
        when(zero_if_null(seconds) == 0, "unknown")
        .when(seconds < SHORT_BELOW_SECONDS, "short")
        .when(seconds <= MEDIUM_UP_TO_SECONDS, "medium")
        .otherwise("long")
    )
    views, likes, comments = (F.sum(zero_if_null(counter)) for counter in COUNTERS)
    return (
        get_latest_videos(videos)
        .withColumn("seconds", duration_seconds("duration"))
        .groupBy(length_class.alias("length_class"), "definition")
        .agg(
            count("*").alias("n_videos"),
            views.alias("total_views"),
            try_divide(likes, views).alias("like_rate"),
            try_divide(comments, views).alias("comment_rate"),
        )
    )


def video_view_growth(videos: DataFrame) -> DataFrame:
    """Compute views gained between consecutive fetches of a video, skipping hidden view counts."""
    snapshot_cols = ["fetched_at", "view_count"]
    snapshots = (
        videos.filter(col("view_count") > 0)
        .select("video_id", *snapshot_cols)
        .distinct()
    )
    views_gained = col("view_count") - col("previous.view_count")
    elapsed_days = (
        seconds_between("previous.fetched_at", "fetched_at") / SECONDS_PER_DAY
    )
    return (
        with_previous(
            snapshots, "video_id", ["fetched_at"], snapshot_cols, keys_like=videos
        )
        .dropna(subset="previous")
        .select(
            "video_id",
            "fetched_at",
            col("previous.fetched_at").alias("previous_fetched_at"),
            views_gained.alias("views_gained"),
            (views_gained / elapsed_days).alias("views_per_day"),
        )
    )


def comment_delay_profile(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Count deduplicated comments by video publication year and delay since publication."""
    latest_videos = get_latest_videos(
        videos.withColumn("video_time", instant("published_at"))
    )
    latest_comments = get_latest_comments(
        comments.withColumn("time", instant("published_at"))
    )
    delay = seconds_between("video_time", "time")
    bucket_exprs = [
        when(delay < upper_bound, name) for name, upper_bound in DELAY_BUCKETS.items()
    ]
    return (
        salted_lookup(
            latest_comments.select("video_id", "time").dropna(),
            latest_videos.select("video_id", "video_time").dropna(),
            ["video_id"],
            keys_like=comments,
        )
        .groupBy(
            utc_year("video_time").alias("video_year"),
            coalesce(*bucket_exprs, lit("later")).alias("delay_class"),
        )
        .agg(count("*").alias("n_comments"))
        .withColumn("share", share_within("n_comments", "video_year"))
    )
