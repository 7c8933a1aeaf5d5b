"""Cluster bootstrap confidence intervals for monthly stance shares.

Comments on the same video are correlated, so the bootstrap resamples whole videos. Videos with
identical stance counts are interchangeable and collapse into one weighted *profile*. Each month's
profiles are sharded. Every shard uses the month's seed to derive the same allocation of draws
across shards, then samples its own portion. This gives an exact resample without any single task
holding all of it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from threadlens.functions.stance import CONFLICT_STANCE, KeywordVote
from threadlens.operators.records import get_latest_comments
from threadlens.sources.workspace import materialize, scratch_folder

PROFILES_PER_SHARD = 2_000
_MONTH_KEYS = ["year", "month"]


def _stance_count_profiles(annotated: DataFrame, labels: list[str]) -> DataFrame:
    """Count the ``videos`` in each month that share the same array of per-stance ``counts``."""
    counts = array(*(count_if(col("stance") == label) for label in labels))
    return (
        get_latest_comments(annotated)
        .dropna(subset="year")
        .groupBy(*_MONTH_KEYS, "video_id")
        .agg(counts.alias("counts"), count("*").alias("size"))
        .groupBy(*_MONTH_KEYS, "counts", "size")
        .agg(count("*").alias("videos"))
    )


def _resampled_shares(profiles: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute the ``share`` for each month, ``resample`` and stance index (``place``)."""
    n_shards = ceil(count("*") / PROFILES_PER_SHARD).alias("shards")
    sharded = profiles.join(
        broadcast(profiles.groupBy(*_MONTH_KEYS).agg(n_shards)), _MONTH_KEYS
    )
    sharded = sharded.withColumn("shard", pmod(xxhash64("counts"), "shards"))
    shard_sizes = sharded.groupBy(*_MONTH_KEYS, "shard").agg(
        F.sum("videos").alias("videos")
    )
    shard_layouts = (
        shard_sizes.groupBy(*_MONTH_KEYS)
        .agg(sort_array(collect_list(struct("shard", "videos"))).alias("all"))
        .select(*_MONTH_KEYS, posexplode("all.shard"), "all.videos")
        .toDF(*_MONTH_KEYS, "position", "shard", "sizes")
    )
    column_names = [*_MONTH_KEYS, "resample", "place", "part", "whole"]
    keys = [*_MONTH_KEYS, "shard"]

    def resample_shard(shard: pa.Table, layout: pa.Table) -> pa.Table:
        [(year, month, position, _, sizes)] = (
            row.values() for row in layout.to_pylist()
        )
        month_rng = np.random.default_rng([seed, year, month])
        draws = month_rng.multinomial(
            sum(sizes), np.divide(sizes, sum(sizes)), resamples
        )
        counts, weights = zip(
            *sorted(zip(shard["counts"].to_pylist(), shard["videos"].to_pylist()))
        )
        shard_rng = np.random.default_rng([seed, year, month, position + 1])
        totals = (
            shard_rng.multinomial(draws[:, position], np.divide(weights, sum(weights)))
            @ counts
        )
        resample_idx, stance_idx = np.indices(totals.shape).reshape(2, -1)
        columns = [
            year,
            month,
            resample_idx,
            stance_idx,
            totals.ravel(),
            totals.sum(axis=1)[resample_idx],
        ]
        return pa.table(
            list(map(np.array, np.broadcast_arrays(*columns))), column_names
        )

    return (
        sharded.groupBy(*keys)
        .cogroup(shard_layouts.groupBy(*keys))
        .applyInArrow(
            resample_shard, ", ".join(f"{name} bigint" for name in column_names)
        )
        .groupBy(*_MONTH_KEYS, "place", "resample")
        .agg((F.sum("part") / F.sum("whole")).alias("share"))
    )


def stance_share_intervals(
    annotated: DataFrame,
    vote: KeywordVote = CONFLICT_STANCE,
    confidence: float = 0.95,
    resamples: int = 1_500,
    seed: int = 0,
) -> DataFrame:
    """Return each stance's monthly ``share`` of deduplicated comments with a bootstrap interval."""
    labels = list(vote.labels)
    tail_size = round((1 - confidence) / 2 * (resamples - 1))
    bound_indices = {"share_low": tail_size, "share_high": resamples - 1 - tail_size}
    with scratch_folder(annotated.sparkSession) as scratch:
        profiles = materialize(_stance_count_profiles(annotated, labels), scratch)
        intervals = (
            _resampled_shares(profiles, resamples, seed)
            .groupBy(*_MONTH_KEYS, "place")
            .agg(sort_array(collect_list("share")).alias("shares"))
            .select(
                *_MONTH_KEYS,
                "place",
                *(col("shares")[i].alias(name) for name, i in bound_indices.items()),
            )
        )
        n_comments = F.sum(col("videos") * col("size"))
        observed = (
            profiles.select("*", posexplode("counts").alias("place", "count"))
            .groupBy(*_MONTH_KEYS, "place", lit(labels)[col("place")].alias("stance"))
            .agg(
                n_comments.alias("n_comments"),
                F.sum("videos").alias("n_videos"),
                (F.sum(col("videos") * col("count")) / n_comments).alias("share"),
            )
        )
        return materialize(
            observed.join(intervals, [*_MONTH_KEYS, "place"]).drop("place")
        )
