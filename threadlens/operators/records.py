"""Deduplication of records that were fetched more than once, keeping the latest version.

Derive narrow columns, such as stance, before calling these functions. Spark can then prune the
text and shuffle only the columns used downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, struct

from threadlens.operators.joins import salted_lookup
from threadlens.operators.ranking import first_per_key


def has_author() -> Column:
    return col("author") != ""


def get_latest_videos(videos: DataFrame) -> DataFrame:
    """Return the latest record for each video by ``fetched_at``."""
    return first_per_key(videos, ["video_id"], [desc("fetched_at")])


def get_latest_comments(comments: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest record for each comment by ``fetched_at``.

    Input already partitioned by ``partition_cols`` is not shuffled again. These columns must be
    functionally dependent on ``comment_id``.
    """
    return first_per_key(
        comments, [*partition_cols, "comment_id"], [desc("fetched_at")]
    )


def get_labelled_comments(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join comments to ``labels`` and return the latest record for each comment."""
    return get_latest_comments(salted_lookup(comments, labels, ["comment_id"]))


def get_latest_items(items: DataFrame, key: str) -> DataFrame:
    """Return the latest flattened page item per ``key``, keeping the last ingested on ties."""
    order_by = [desc("fetched_at"), desc("page_id"), desc("item_pos")]
    return first_per_key(items, [key], order_by)


def get_new_or_updated_records(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    replaced_cols: Sequence[str] = (),
) -> DataFrame:
    """Return incoming records that are new or were fetched strictly later than the existing ones.

    Both inputs must have one row per ``key``. The added ``replaced`` struct holds the existing
    row's ``fetched_at`` and ``replaced_cols``; it is null for new records.
    """
    previous = existing.select(
        key, struct("fetched_at", *replaced_cols).alias("replaced")
    )
    is_newer = col("replaced").isNull() | (
        col("fetched_at") > col("replaced.fetched_at")
    )
    return incoming.join(previous, key, "left").filter(is_newer)
