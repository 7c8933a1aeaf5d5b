"""Bot signals in deduplicated comments: copy-paste campaigns, coordinated accounts and bursts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    size,
    struct,
    when,
)

from threadlens.functions.columns import digest, null_if_empty
from threadlens.functions.dates import instant
from threadlens.functions.text import split_words
from threadlens.graph.components import connected_components
from threadlens.operators.annotations import with_calendar, with_clean_text
from threadlens.operators.joins import salted_lookup
from threadlens.operators.ranking import first_per_key
from threadlens.operators.records import get_latest_comments, has_author
from threadlens.operators.sequences import trailing_counts
from threadlens.sources.workspace import materialize, scratch_folder


@dataclass(frozen=True)
class CampaignRule:
    """Minimum word, author and video counts for a message to qualify as a campaign."""

    min_words: int = 5
    min_authors: int = 3
    min_videos: int = 2


DEFAULT_RULE = CampaignRule()


def _with_message(cleaned: DataFrame, min_words: int) -> DataFrame:
    """Add a whitespace-normalized ``message`` and its ``digest``, both null below ``min_words``."""
    message = when(size("_words") >= min_words, array_join("_words", " "))
    return (
        cleaned.withColumn("_words", split_words("clean_text"))
        .withColumn("message", message)
        .withColumn("digest", digest("message"))
        .drop("_words")
    )


def _aggregate_campaigns(
    posts: DataFrame, key: str, rule: CampaignRule, *extra_aggs: Column
) -> DataFrame:
    """Aggregate comment, author and video counts per campaign. Scans ``posts`` twice.

    Nearly all messages are unique, so a plain count filters them out before the more expensive
    distinct counts run.
    """
    posts = posts.dropna(subset="digest")
    meets_min_count = col("count") >= max(rule.min_authors, rule.min_videos)
    repeated_digests = (
        posts.groupBy("digest").count().filter(meets_min_count).select("digest")
    )
    return (
        salted_lookup(posts, repeated_digests, ["digest"], "left_semi")
        .groupBy(key)
        .agg(
            count("*").alias("n_comments"),
            count_distinct(null_if_empty("author")).alias("n_authors"),
            count_distinct("video_id").alias("n_videos"),
            *extra_aggs,
        )
        .filter(
            (col("n_authors") >= rule.min_authors)
            & (col("n_videos") >= rule.min_videos)
        )
    )


def copy_paste_campaigns(
    comments: DataFrame, rule: CampaignRule = DEFAULT_RULE
) -> DataFrame:
    """Return messages posted by multiple authors on multiple videos, with counts and date ranges.

    Campaigns are detected by digest. The message text is then joined back from one example comment.
    """
    fetch_keys = ["comment_id", "fetched_at"]
    messages = _with_message(with_calendar(with_clean_text(comments)), rule.min_words)
    latest = get_latest_comments(messages).select(
        *fetch_keys, "digest", "author", "video_id", "date"
    )
    date_aggs = F.min("date").alias("first_date"), F.max("date").alias("last_date")
    example_agg = F.min(struct(*fetch_keys)).alias("example")
    with scratch_folder(comments.sparkSession) as scratch_dir:
        totals = _aggregate_campaigns(
            materialize(latest, scratch_dir), "digest", rule, *date_aggs, example_agg
        )
        campaigns = materialize(
            totals.select("*", "example.*").drop("digest", "example")
        )
    examples = salted_lookup(
        comments.select(*fetch_keys, "text"), campaigns, fetch_keys
    )
    campaign_messages = _with_message(with_clean_text(examples), rule.min_words)
    return campaign_messages.select(
        "message", *campaigns.drop(*fetch_keys).columns
    ).distinct()


def stance_trend_without_campaigns(
    annotated: DataFrame, rule: CampaignRule = DEFAULT_RULE
) -> DataFrame:
    """Count all comments and non-campaign comments (``n_organic``) per month and stance."""
    group_keys = ["year", "month", "stance"]
    latest = get_latest_comments(_with_message(annotated, rule.min_words))
    posts = materialize(latest.select("digest", "author", "video_id", *group_keys))
    campaigns = _aggregate_campaigns(posts, "digest", rule).select(
        "digest", lit(True).alias("pasted")
    )
    return (
        salted_lookup(posts, campaigns, ["digest"], "left")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_comments"),
            count_if(isnull("pasted")).alias("n_organic"),
        )
    )


def coordinated_author_groups(
    comments: DataFrame, min_words: int = DEFAULT_RULE.min_words
) -> DataFrame:
    """Group authors linked, directly or transitively, by posting the same message on the same day.

    Each author is linked only to the message's alphabetically first author that day. This yields
    the same connected components as linking every pair, with just one edge per post.
    """
    join_keys = ["digest", "date"]
    messages = _with_message(with_calendar(with_clean_text(comments)), min_words)
    authored = get_latest_comments(messages).filter(has_author())
    with scratch_folder(comments.sparkSession) as scratch_dir:
        posts = materialize(authored.select(*join_keys, "author").dropna(), scratch_dir)
        shared_messages = (
            posts.groupBy(*join_keys)
            .agg(F.min("author").alias("first"), F.max("author").alias("last"))
            .filter(col("first") != col("last"))
        )
        edges = salted_lookup(posts, shared_messages, join_keys).select(
            "author", "first"
        )
        components = connected_components(edges.toDF("source", "target"))
    group_sizes = components.groupBy("component").agg(count("*").alias("group_size"))
    return salted_lookup(components, group_sizes, ["component"], "left").select(
        col("node").alias("author"), col("component").alias("group_id"), "group_size"
    )


def rapid_posting_authors(
    comments: DataFrame, min_burst: int = 5, span_seconds: int = 600
) -> DataFrame:
    """Return authors who posted at least ``min_burst`` comments within ``span_seconds``."""
    timestamped = get_latest_comments(
        comments.withColumn("time", instant("published_at"))
    )
    posts = materialize(
        timestamped.filter(has_author()).select("author", "time", "video_id").dropna()
    )
    rolling_counts = trailing_counts(posts, "author", "time", span_seconds)
    bursts = rolling_counts.filter(col("n_recent") >= min_burst)
    peak_bursts = first_per_key(bursts, ["author"], [desc("n_recent"), "time"]).select(
        "author", col("n_recent").alias("max_burst"), col("time").alias("burst_end")
    )
    return (
        salted_lookup(posts, peak_bursts, ["author"])
        .groupBy("author", "max_burst", "burst_end")
        .agg(
            count("*").alias("n_comments"), count_distinct("video_id").alias("n_videos")
        )
    )
