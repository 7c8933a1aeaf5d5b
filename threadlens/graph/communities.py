"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Two phases alternate: nodes move between communities, then communities are merged by moving them as
nodes of a coarsened graph. In each sweep, all nodes choose a move simultaneously. These moves can
conflict, so a sweep is accepted only if modularity increases; otherwise it retries with fewer moves.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from threadlens.functions.columns import zero_if_null
from threadlens.operators.joins import lookup, salted_lookup
from threadlens.operators.skew import HotKeys, hot_keys
from threadlens.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

# Skipping most moves into lower-weight communities prevents two nodes from swapping places. This
# isn't needed if the target's weight exceeds STABLE_FROM times the node's strength.
LIGHTER_MOVE_PROBABILITY = 0.3
STABLE_FROM = 10
# A phase converges once a sweep adds less than this fraction of the phase's cumulative gain.
CONVERGENCE_RATIO = 0.2
_EPSILON = 1e-13
_RANDOM_RANGE = 2**32


def _make_edge(node_col: str, neighbour_col: str, weight: Column) -> Column:
    endpoints = col(node_col).alias("node"), col(neighbour_col).alias("neighbour")
    return struct(*endpoints, weight.alias("weight"))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


@dataclass(frozen=True)
class _Graph:
    """A symmetric (node, neighbour, weight) edge list with a self-loop on every node."""

    ties: DataFrame
    total_weight: float
    scratch: str

    @classmethod
    def undirected(cls, edges: DataFrame, scratch: str) -> "_Graph":
        edge_structs = array(
            _make_edge("source", "target", col("weight")),
            _make_edge("target", "source", col("weight")),
            _make_edge("source", "source", lit(0)),
            _make_edge("target", "target", lit(0)),
        )
        summed = _sum_edge_weights(edges.select(inline(edge_structs)))
        materialized, metrics = materialize_with_metrics(
            summed, scratch, weight=F.sum("weight")
        )
        return cls(materialized, float(metrics["weight"] or 1), scratch)

    @cached_property
    def hubs(self) -> HotKeys:
        return hot_keys(self.ties, ["node"])

    def singletons(self) -> DataFrame:
        strengths = self.ties.groupBy("node").agg(F.sum("weight").alias("strength"))
        return strengths.withColumn("community", xxhash64("node"))

    def coarsened(self, members: DataFrame) -> "_Graph":
        """Return the graph with each community in ``members`` collapsed into a single node."""
        edges = self.ties
        for endpoint in ("node", "neighbour"):
            communities = members.select(col("node").alias(endpoint), "community")
            edges = lookup(edges, communities, [endpoint], hot=self.hubs)
            edges = edges.drop(endpoint).withColumnRenamed("community", endpoint)
        return replace(self, ties=materialize(_sum_edge_weights(edges), self.scratch))


@dataclass(frozen=True)
class _Sweep:
    """Assignments as (node, strength, community), with each node's best move and its ``gain``."""

    members: DataFrame
    modularity: float
    best_gain: float
    total_gain: float
    best_node: object


def _candidate_communities(graph: _Graph, members: DataFrame) -> DataFrame:
    """Return each node's adjacent communities, including its own through the self-loop.

    ``appeal`` is the node's edge weight to the other members minus the expected weight. ``surplus``
    also includes the node itself; summed over current assignments, it gives unnormalized modularity.
    """
    sizes = members.groupBy("community").agg(F.sum("strength").alias("size"))
    neighbours = salted_lookup(members, sizes, ["community"]).withColumnRenamed(
        "node", "neighbour"
    )
    is_self_loop = col("node") == col("neighbour")
    candidates = (
        lookup(graph.ties, neighbours, ["neighbour"], hot=graph.hubs)
        .groupBy("node", "community", "size")
        .agg(
            F.max(is_self_loop).alias("is_home"),
            F.sum("weight").alias("to_all"),
            F.sum(when(is_self_loop, 0).otherwise(col("weight"))).alias("to_others"),
        )
    )
    strength_share = col("strength") / graph.total_weight
    others_strength = col("size") - when(col("is_home"), col("strength")).otherwise(0)
    return lookup(
        candidates, members.select("node", "strength"), ["node"], hot=graph.hubs
    ).withColumns(
        {
            "appeal": col("to_others") - strength_share * others_strength,
            "surplus": col("to_all") - strength_share * col("size"),
        }
    )


def _evaluate_moves(graph: _Graph, members: DataFrame) -> _Sweep:
    """Compute modularity and each node's best move. A null ``target`` means a new singleton."""
    is_current = col("is_home")
    candidate = struct("appeal", "size", "community")
    stable_size = least("home.size", STABLE_FROM * col("strength"))
    best_moves = (
        _candidate_communities(graph, members)
        .groupBy("node", "strength")
        .agg(
            F.max(when(is_current, candidate)).alias("home"),
            F.max(when(~is_current & (col("appeal") > 0), candidate)).alias("away"),
            F.sum(when(is_current, col("surplus"))).alias("surplus"),
        )
        .select(
            "node",
            "strength",
            "home.community",
            "surplus",
            col("away.community").alias("target"),
            (col("away.size") > stable_size).alias("is_safe"),
            (zero_if_null("away.appeal") - col("home.appeal")).alias("advantage"),
        )
        .withColumn("gain", 2 * greatest("advantage", lit(0.0)) / graph.total_weight)
    )
    materialized, metrics = materialize_with_metrics(
        best_moves,
        graph.scratch,
        modularity=zero_if_null(F.sum("surplus") / graph.total_weight),
        best_gain=zero_if_null(F.max("gain")),
        total_gain=zero_if_null(F.sum("gain")),
        best_node=max_by("node", struct("gain", "node")),
    )
    return _Sweep(materialized, **metrics)


def _apply_moves(sweep: _Sweep, move_prob: float, seed: int) -> DataFrame:
    """Apply the best move and a deterministic sample of the other improving moves."""
    node_hash = xxhash64("node", lit(seed))
    draw = pmod(node_hash, lit(_RANDOM_RANGE)) / _RANDOM_RANGE
    sampled = draw < move_prob * when(col("is_safe"), 1.0).otherwise(
        LIGHTER_MOVE_PROBABILITY
    )
    should_move = (col("gain") > _EPSILON) & (
        sampled | (col("node") == lit(sweep.best_node))
    )
    community = when(should_move, coalesce("target", node_hash)).otherwise(
        col("community")
    )
    return sweep.members.select("node", "strength", community.alias("community"))


def _optimize_modularity(
    graph: _Graph, members: DataFrame, tolerance: float, seeds: Iterator[int]
) -> tuple[DataFrame, bool]:
    """Run sweeps until modularity converges. Return the assignments and whether any node moved.

    The gain per move shrinks as degrees grow, so convergence is relative to this phase's cumulative
    gain. ``tolerance`` can extend a phase but never ends one on its own.
    """
    initial = current = _evaluate_moves(graph, members)
    move_prob = 1.0
    while current.best_gain > 2 * _EPSILON:
        trial = _evaluate_moves(graph, _apply_moves(current, move_prob, next(seeds)))
        gain = trial.modularity - current.modularity
        if gain <= _EPSILON:
            move_prob /= 2
            continue
        current = trial
        phase_gain = trial.modularity - initial.modularity
        converged = min(gain, current.total_gain) < min(
            CONVERGENCE_RATIO * phase_gain, tolerance
        )
        if converged and current.best_gain <= tolerance:
            break
    return (
        current.members.select("node", "strength", "community"),
        current is not initial,
    )


def _relabel_communities(members: DataFrame, label_mapping: DataFrame) -> DataFrame:
    labelled = salted_lookup(
        members, label_mapping.toDF("community", "label"), ["community"]
    )
    return labelled.select("node", "strength", col("label").alias("community"))


def find_communities(edges: DataFrame, tolerance: float = 0.008) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community``, labelled by its minimum node ID.

    Edges are weighted and treated as undirected. In the result, no merge of two communities
    increases modularity, and no single-node move increases it by more than ``tolerance``.
    """
    seeds = count()
    with scratch_folder(edges.sparkSession) as scratch:
        graph = _Graph.undirected(edges, scratch)
        members = graph.singletons()
        while True:
            members, _ = _optimize_modularity(graph, members, tolerance, seeds)
            coarse = graph.coarsened(members)
            merged, any_merged = _optimize_modularity(
                coarse, coarse.singletons(), tolerance, seeds
            )
            if not any_merged:
                min_nodes = members.groupBy("community").agg(F.min("node"))
                return materialize(_relabel_communities(members, min_nodes))
            members = _relabel_communities(members, merged.select("node", "community"))
