"""Tag co-occurrence analysis for videos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from threadlens.operators.joins import salted_lookup
from threadlens.operators.records import get_latest_videos
from threadlens.sources.workspace import materialize_with_metrics

TAGS_PER_BLOCK = 128


def _tag_sets(videos: DataFrame) -> DataFrame:
    """Return the distinct sets of normalized ``tags``, with their video counts as ``weight``."""
    normalized = transform("tags", lambda tag: trim(lower(tag)))
    tag_set = sort_array(array_distinct(F.filter(normalized, lambda tag: tag != "")))
    return (
        get_latest_videos(videos)
        .groupBy(tag_set.alias("tags"))
        .agg(count("*").alias("weight"))
        .withColumn("set_id", monotonically_increasing_id())
    )


def _build_tag_block_pairs(tag_sets: DataFrame, min_videos: int) -> DataFrame:
    """Hash each set's frequent tags into blocks and return one row per set and block pair."""
    n_blocks = ceil(size("tags") / TAGS_PER_BLOCK).alias("n_blocks")
    exploded = tag_sets.select(
        "set_id", "weight", n_blocks, explode("tags").alias("tag")
    )
    tag_counts = exploded.groupBy("tag").agg(F.sum("weight").alias("videos"))
    return (
        salted_lookup(exploded, tag_counts.filter(col("videos") >= min_videos), ["tag"])
        .withColumn("block", pmod(F.hash("tag"), "n_blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("n_blocks") - 1)))
        .groupBy(
            "set_id", "weight", least("block", "partner"), greatest("block", "partner")
        )
        .agg(collect_list(struct("tag", "videos", "block", "partner")).alias("tags"))
        .select("weight", sort_array("tags").alias("tags"))
    )


def tag_pairs(videos: DataFrame, min_videos: int = 3) -> DataFrame:
    """Return tag pairs that co-occur on at least ``min_videos`` deduplicated videos, with lift.

    As in frequent-itemset mining, candidates are pruned before counting: videos with identical
    tags collapse into one weighted set, and tags below the minimum support are dropped. Pairs are
    then counted in bounded-size block pairs, which spreads very long tag lists across tasks.
    """
    n_tagged = F.sum(when(size("tags") > 0, col("weight")))
    tag_sets, metrics = materialize_with_metrics(_tag_sets(videos), tagged=n_tagged)
    later_tags = F.slice("tags", col("position") + 2, size("tags"))
    expected = col("a.videos").cast("double") * col("b.videos") / lit(metrics["tagged"])
    return (
        _build_tag_block_pairs(tag_sets, min_videos)
        .select("weight", "tags", posexplode("tags").alias("position", "a"))
        .select("weight", "a", explode(later_tags).alias("b"))
        .filter(col("a.partner") == col("b.block"))
        .groupBy(col("a.tag").alias("tag_a"), col("b.tag").alias("tag_b"))
        .agg(F.sum("weight").alias("n_videos"), F.max(expected).alias("expected"))
        .filter(col("n_videos") >= min_videos)
        .select("tag_a", "tag_b", "n_videos", expr("n_videos / expected").alias("lift"))
    )
