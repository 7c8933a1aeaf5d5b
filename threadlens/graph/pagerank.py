"""Weighted PageRank as a series of sparse matrix-vector products over edges partitioned once.

Each iteration redistributes some rank uniformly, through teleportation and dangling nodes. Since
the update is linear, it is enough to propagate a single uniform vector along the edges. The ranks
are the sum of that vector after each step k, weighted by the mass redistributed k iterations ago.
The weights follow from per-step totals, so no iteration needs a global aggregate or a sink node.
"""

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from threadlens.functions.columns import constant
from threadlens.operators.joins import union_batches, lookup
from threadlens.operators.skew import (
    HotKeys,
    hot_keys,
    partitions_for_key,
    get_shuffle_partitions,
)
from threadlens.sources.workspace import materialize, scratch_folder

ROUNDS_PER_TABLE = 3


@dataclass(frozen=True)
class Transitions:
    """Damped transition probabilities (``share``) per edge. Only hot nodes' edges are salted."""

    edges: DataFrame
    hubs: HotKeys

    @classmethod
    def of(cls, edges: DataFrame, damping: float) -> "Transitions":
        edges = edges.select(col("source").alias("node"), "target", "weight")
        hot_nodes = hot_keys(edges, ["node"])
        out_weights = edges.groupBy("node").agg(F.sum("weight").alias("sent"))
        probabilities = lookup(edges, out_weights, ["node"], hot=hot_nodes).select(
            "node",
            pmod(
                F.hash("target"), partitions_for_key(edges, ["node"], hot_nodes)
            ).alias("salt"),
            "target",
            (damping * col("weight") / col("sent")).alias("share"),
        )
        partitioned = probabilities.repartition(
            get_shuffle_partitions(edges.sparkSession), "node", "salt"
        )
        cached = partitioned.sortWithinPartitions("node", "salt").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        # Spark only reuses a cache's partitioning and sort order once it is materialized.
        cached.count()
        return cls(cached, hot_nodes)

    def carry(self, ranks: DataFrame) -> DataFrame:
        """Propagate ``rank`` one step along the edges and sum the contributions per target."""
        salts = sequence(lit(0), partitions_for_key(ranks, ["node"], self.hubs) - 1)
        return (
            self.edges.join(ranks.withColumn("salt", explode(salts)), ["node", "salt"])
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("share") * col("rank")).alias("rank"))
        )


def _compute_mass_by_age(rank_by_age: dict[int, float], iterations: int) -> list[float]:
    """Return the mass redistributed 0, 1, ... iterations ago, given the rank left at each age."""
    masses = [1.0]
    for _ in range(iterations):
        propagated = math.fsum(
            mass * rank_by_age.get(age, 0) for age, mass in enumerate(masses, 1)
        )
        masses.insert(0, 1 - propagated)
    return masses


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s ``rank`` after exactly ``iterations`` steps from a uniform start.

    Ranks sum to 1. ``nodes`` must be distinct and non-null. ``edges`` must be a materialized table
    with a ``weight`` column and reference only those nodes.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        nodes = materialize(nodes.select("node"), scratch)
        tables = [
            nodes.withColumns({"rank": lit(1 / max(nodes.count(), 1)), "age": lit(0)})
        ]
        transitions = Transitions.of(edges, damping)
        try:
            for start_age in range(0, iterations, ROUNDS_PER_TABLE):
                steps = [tables[-1].filter(col("age") == start_age)]
                for age in range(
                    start_age + 1, min(start_age + ROUNDS_PER_TABLE, iterations) + 1
                ):
                    steps.append(
                        transitions.carry(steps[-1]).withColumn("age", lit(age))
                    )
                tables.append(materialize(union_batches(*steps[1:]), scratch))
        finally:
            transitions.edges.unpersist()
        all_steps = union_batches(*tables)
        masses = _compute_mass_by_age(
            dict(all_steps.groupBy("age").sum("rank").collect()), iterations
        )
        rank = F.sum(col("rank") * constant(masses, "array<double>")[col("age")])
        return materialize(all_steps.groupBy("node").agg(rank.alias("rank")))
