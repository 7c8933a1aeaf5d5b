"""Predict video view counts with a model trained on earlier videos."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    greatest,
    lit,
    ln,
    log2,
    lower,
    transform,
    trim,
    unix_date,
    unix_seconds,
    when,
)

from threadlens.errors import NoTrainingDataError
from threadlens.functions.dates import SECONDS_PER_DAY, duration_seconds
from threadlens.functions.text import any_script_tokens
from threadlens.models.vocabulary import HASH_WIDTH, with_hashed_features
from threadlens.operators.annotations import with_calendar
from threadlens.operators.joins import salted_lookup
from threadlens.operators.records import get_latest_videos
from threadlens.sources.workspace import materialize_with_metrics

# Prior strengths, as pseudo-counts of average videos, that shrink feature and channel effects
# towards 0.
TRAIT_PRIOR_VIDEOS = 200
CHANNEL_PRIOR_VIDEOS = 1


def _log2_bucket(value: Column) -> Column:
    return floor(log2(greatest(value, lit(0)) + 1)).cast("string")


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    return transform(tokens, lambda x: concat_ws(":", lit(prefix), trim(lower(x))))


def _feature_tokens() -> Column:
    """Encode video metadata as prefixed tokens, excluding the channel and engagement counts."""
    age_days = unix_seconds("fetched_at") / SECONDS_PER_DAY - unix_date("date")
    return array_distinct(
        concat(
            _prefix_tokens("length", array(_log2_bucket(duration_seconds("duration")))),
            _prefix_tokens("age", array(_log2_bucket(age_days))),
            _prefix_tokens("definition", array("definition")),
            _prefix_tokens("title", any_script_tokens("title")),
            _prefix_tokens("tag", coalesce("tags", array())),
        )
    )


def _channel_effects(videos: DataFrame, global_mean: float) -> DataFrame:
    effect = F.sum(col("log_views") - global_mean) / (count("*") + CHANNEL_PRIOR_VIDEOS)
    return (
        videos.dropna(subset="channel_id")
        .groupBy("channel_id")
        .agg(effect.alias("effect"))
    )


def expected_video_views(
    videos: DataFrame, first_scored_year: int = 2025, num_features: int = HASH_WIDTH
) -> DataFrame:
    """Return actual and predicted ln(views) and the residual (``surprise``) for each scored video.

    Scores the latest record of each video from ``first_scored_year`` onwards. The prediction adds a
    channel effect to a ridge regression on duration, age, definition, title words and tags, hashed
    into ``num_features`` buckets. Both are trained only on earlier videos; unseen channels have an
    effect of 0.
    """
    is_train = col("year") < first_scored_year
    tokenized_df, metrics = materialize_with_metrics(
        with_calendar(get_latest_videos(videos))
        .filter(col("year").isNotNull() & (col("view_count") > 0))
        .withColumns({"log_views": ln("view_count"), "terms": _feature_tokens()})
        .select("video_id", "channel_id", "year", "log_views", "terms"),
        mean=avg(when(is_train, col("log_views"))),
        n_earlier=count_if(is_train),
    )
    if metrics["mean"] is None:
        raise NoTrainingDataError(
            f"No video with views is dated before {first_scored_year}"
        )

    effects_df = _channel_effects(tokenized_df.filter(is_train), metrics["mean"])
    joined_df = salted_lookup(tokenized_df, effects_df, ["channel_id"], "left").fillna(
        0.0, "effect"
    )
    vectors = with_hashed_features(joined_df, num_features)
    model = LinearRegression(
        featuresCol="raw_features",
        regParam=TRAIT_PRIOR_VIDEOS / metrics["n_earlier"],
        standardization=False,
    ).fit(
        vectors.filter(is_train).withColumn("label", col("log_views") - col("effect"))
    )

    expected = col("prediction") + col("effect")
    return model.transform(vectors.filter(~is_train)).select(
        "video_id",
        "log_views",
        expected.alias("expected_log_views"),
        (col("log_views") - expected).alias("surprise"),
    )
