"""Channel view totals, rankings and audience overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_get,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
)

from threadlens.functions.columns import zero_if_null
from threadlens.functions.dates import instant
from threadlens.graph.communities import find_communities
from threadlens.graph.pagerank import pagerank
from threadlens.operators.annotations import with_calendar
from threadlens.operators.joins import lookup, salted_lookup
from threadlens.operators.ranking import top_overall, top_per_group
from threadlens.operators.records import (
    get_latest_comments,
    get_latest_videos,
    has_author,
)
from threadlens.operators.sequences import with_previous
from threadlens.sources.workspace import materialize

MAX_COMPARED_CHANNELS = 64


def _order_by_views_desc(key: str) -> list[Column]:
    return [desc_nulls_last("total_views"), asc_nulls_first(key)]


def channel_totals(videos: DataFrame, key: str = "channel_title") -> DataFrame:
    """Return total views and video row counts per channel, ordered by views descending.

    Grouping by title merges channels that share a title.
    """
    return (
        videos.groupBy(key)
        .agg(F.sum("view_count").alias("total_views"), count("*").alias("video_count"))
        .orderBy(*_order_by_views_desc(key))
    )


def top_channels(
    videos: DataFrame, k: int = 10, key: str = "channel_title"
) -> DataFrame:
    """Return the top ``k`` rows of ``channel_totals`` with their ``channel_rank``."""
    ranked = top_overall(
        channel_totals(videos, key), _order_by_views_desc(key), k, "channel_rank"
    )
    return ranked.select("channel_rank", key, "total_views", "video_count")


def _previous_ranks(totals: DataFrame, top_ranked: DataFrame) -> DataFrame:
    """Compute each top channel's prior-year rank by counting channels sorted at or before it."""
    sort_key = struct((-col("total_views")).alias("fewer_views"), "channel_id").alias(
        "place"
    )
    prior_year = totals.select((col("year") + 1).alias("year"), "channel_id", sort_key)
    top_sort_keys = prior_year.join(
        broadcast(top_ranked), ["year", "channel_id"], "left_semi"
    )
    thresholds = top_sort_keys.select("year", col("place").alias("leader"))
    return (
        prior_year.join(broadcast(thresholds), "year")
        .filter(col("place") <= col("leader"))
        .groupBy("year", col("leader.channel_id").alias("channel_id"))
        .agg(count("*").cast("int").alias("previous_rank"))
    )


def yearly_channel_ranking(videos: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` channels by views per publication year, with share and prior-year rank.

    Avoids a full sort of each year's channels. Every broadcast has at most ``n`` rows per year.
    """
    totals = materialize(
        get_latest_videos(with_calendar(videos))
        .dropna(subset=["year", "channel_id"])
        .groupBy("year", "channel_id")
        .agg(
            F.sum(zero_if_null("view_count")).alias("total_views"),
            count("*").alias("n_videos"),
        )
    )
    by_views = [desc("total_views")]
    top_ranked = top_per_group(
        totals, ["year"], by_views, "channel_id", n, "channel_rank"
    )
    year_views = totals.groupBy("year").agg(F.sum("total_views").alias("year_views"))
    return (
        top_ranked.join(broadcast(year_views), "year")
        .join(
            broadcast(_previous_ranks(totals, top_ranked)),
            ["year", "channel_id"],
            "left",
        )
        .select(
            "year",
            "channel_rank",
            "channel_id",
            "total_views",
            "n_videos",
            try_divide("total_views", "year_views").alias("view_share"),
            "previous_rank",
        )
    )


def video_channels(videos: DataFrame) -> DataFrame:
    """Return the ``channel_id`` from each video's latest record, dropping nulls."""
    return get_latest_videos(videos).select("video_id", "channel_id").dropna()


def _authored_comments_with_channel(
    videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Join deduplicated comments that have an author to their video's channel."""
    authored = get_latest_comments(comments).filter(has_author())
    return salted_lookup(
        authored, video_channels(videos), ["video_id"], keys_like=comments
    )


def _count_shared_authors(memberships: DataFrame, n_bits: int) -> DataFrame:
    """Count ``shared_authors`` per (``bit_a``, ``bit_b``) pair from (author, bit) rows.

    Each author's channels are encoded as a bitmask. Summing the bits per channel gives its overlap
    with every other channel without exploding authors into channel pairs.
    """
    overlaps = array(
        *(expr(f"sum(bit_get(channels, {bit}) * count)") for bit in range(n_bits))
    )
    return (
        memberships.groupBy("author")
        .agg(expr("bit_or(shiftleft(1L, bit))").alias("channels"))
        .groupBy("channels")
        .count()
        .withColumn("bit_a", explode(sequence(lit(0), lit(n_bits - 1))))
        .filter(bit_get("channels", "bit_a") == 1)
        .groupBy("bit_a")
        .agg(overlaps.alias("overlaps"))
        .select("bit_a", posexplode("overlaps").alias("bit_b", "shared_authors"))
    )


def channel_audience_overlap(
    videos: DataFrame, comments: DataFrame, n: int = 50
) -> DataFrame:
    """Compute pairwise commenter overlap for the ``n`` channels with the most commenters."""
    if not 1 <= n <= MAX_COMPARED_CHANNELS:
        raise ValueError(
            f"Between 1 and {MAX_COMPARED_CHANNELS} channels can be compared, not {n}"
        )
    channel_authors = _authored_comments_with_channel(videos, comments).select(
        "channel_id", "author"
    )
    memberships = materialize(channel_authors.distinct())
    audience_sizes = memberships.groupBy("channel_id").agg(count("*").alias("audience"))
    ranked = top_overall(audience_sizes, [desc("audience"), "channel_id"], n, "rank")
    channel_bits = materialize(
        ranked.select("channel_id", "audience", (col("rank") - 1).alias("bit"))
    )

    def broadcast_with_suffix(suffix: str) -> DataFrame:
        return broadcast(
            channel_bits.toDF(
                f"channel_{suffix}", f"audience_{suffix}", f"bit_{suffix}"
            )
        )

    union_size = col("audience_a") + col("audience_b") - col("shared_authors")
    return (
        _count_shared_authors(
            memberships.join(broadcast(channel_bits), "channel_id"), n
        )
        .join(broadcast_with_suffix("a"), "bit_a")
        .join(broadcast_with_suffix("b"), "bit_b")
        .filter("shared_authors > 0 AND channel_a < channel_b")
        .select("channel_a", "channel_b", "audience_a", "audience_b", "shared_authors")
        .withColumn("jaccard", col("shared_authors") / union_size)
    )


def channel_moves(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Count channel transitions between each author's consecutive comments.

    Returns one edge per ``source`` and ``target`` channel, with the count as ``weight``.
    """
    timestamped = _authored_comments_with_channel(
        videos, comments.withColumn("time", instant("published_at"))
    )
    events = timestamped.select("author", "time", "comment_id", "channel_id").dropna(
        subset="time"
    )
    return (
        with_previous(
            events, "author", ["time", "comment_id"], ["channel_id"], keys_like=comments
        )
        .select(
            col("previous.channel_id").alias("source"),
            col("channel_id").alias("target"),
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def channel_influence_rank(
    videos: DataFrame, comments: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return each channel's weighted in-degree and PageRank in the ``channel_moves`` graph."""
    edges = materialize(channel_moves(videos, comments))
    nodes = video_channels(videos).select(col("channel_id").alias("node")).distinct()
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return (
        pagerank(nodes, edges, iterations)
        .join(in_degrees, "node", "left")
        .select(
            col("node").alias("channel_id"),
            zero_if_null("moves_in").alias("moves_in"),
            col("rank").alias("influence"),
        )
    )


def channel_communities(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Detect channel communities with more commenter transitions within them than between them."""
    communities = find_communities(channel_moves(videos, comments))
    return communities.withColumnsRenamed(
        {"node": "channel_id", "community": "community_id"}
    )


def channel_title_conflicts(videos: DataFrame) -> DataFrame:
    """Find shared titles and renamed channels, both of which distort rankings by title.

    Returns one row per conflicting title and channel id, with its video row count and total views.
    """
    pairs = materialize(
        videos.dropna(subset=["channel_title", "channel_id"])
        .groupBy("channel_title", "channel_id")
        .agg(count("*").alias("video_count"), F.sum("view_count").alias("total_views"))
    )
    per_title = pairs.groupBy("channel_title").agg(
        count("*").alias("channels_with_title")
    )
    per_channel = pairs.groupBy("channel_id").agg(count("*").alias("titles_of_channel"))
    pairs_with_counts = lookup(
        lookup(pairs, per_title, ["channel_title"]), per_channel, ["channel_id"]
    )
    return pairs_with_counts.filter("channels_with_title > 1 OR titles_of_channel > 1")
