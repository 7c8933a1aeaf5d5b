"""Test the graph algorithms against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import create_df, rows, session_settings, sql_rows
from threadlens.graph.communities import find_communities
from threadlens.graph.components import connected_components
from threadlens.graph.pagerank import Transitions, pagerank
from threadlens.plans.channels import channel_communities

EDGES_SCHEMA = "source string, target string, weight bigint"


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = [f"chain{number:03d}" for number in range(150)]
    random.Random(3).shuffle(chain)
    star = ["star9", *(f"star{number}" for number in range(5))]
    ring = ["～", "😀", "é"]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring),
        ("alone", "alone"),
    ]
    actual = rows(
        connected_components(create_df(spark, "source string, target string", edges))
    )
    assert actual == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    )


@pytest.mark.parametrize("iterations", [0, 8])
def test_pagerank_with_dangling_and_isolated_nodes(spark, iterations):
    nodes = "abcdef"
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("c", "d", 2), ("e", "a", 5)]
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(ranks[n] for n in nodes if not out_weights[n]) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}

    graph = create_df(spark, "node string", zip(nodes)), create_df(
        spark, EDGES_SCHEMA, edges
    )
    assert dict(rows(pagerank(*graph, iterations))) == pytest.approx(ranks, abs=1e-14)


def node_names(plan) -> list[str]:
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    return [
        plan.nodeName(),
        *(name for child in children for name in node_names(child)),
    ]


def test_pagerank_iteration_avoids_edge_shuffle_and_sort_and_splits_skewed_node(spark):
    star = [("hub", f"n{n}", 1) for n in range(900)] + [
        (f"n{n}", "hub", 1) for n in range(300)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        transitions = Transitions.of(create_df(spark, EDGES_SCHEMA, star), 0.85)
        ranks = create_df(spark, "node string, rank double", [("hub", 1.0)])
        plan = (
            transitions.carry(ranks)._jdf.queryExecution().executedPlan().initialPlan()
        )
        hub_partition_counts = (
            transitions.edges.filter("node = 'hub'")
            .groupBy(spark_partition_id())
            .count()
        )
        assert max(
            n for _, n in rows(hub_partition_counts)
        ) <= 600 and transitions.edges.count() == len(star)
    transitions.edges.unpersist()
    # The ranks need one shuffle and one sort for the join; summing contributions adds one shuffle.
    assert (node_names(plan).count("Exchange"), node_names(plan).count("Sort")) == (
        2,
        1,
    )


def modularity(edges, community: dict) -> float:
    total_weight = sum(weight for *_, weight in edges)
    internal_weight, strengths = 0, Counter()
    for source, target, weight in edges:
        internal_weight += weight * (community[source] == community[target])
        strengths[community[source]] += weight
        strengths[community[target]] += weight
    return internal_weight / total_weight - sum(
        (strength / total_weight / 2) ** 2 for strength in strengths.values()
    )


def candidate_merges(community: dict):
    for target_label, source_label in combinations(sorted(set(community.values())), 2):
        yield {
            node: target_label if label == source_label else label
            for node, label in community.items()
        }


def candidate_moves(community: dict):
    for node in community:
        for label in {*community.values(), None}:
            yield {**community, node: label}


def sequential_modularity(edges) -> float:
    """Return the modularity achieved by greedy single-node moves and community merges."""
    neighbours = defaultdict(set)
    for source, target, _ in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    community, best_modularity = {node: node for node in neighbours}, -1.0
    while modularity(edges, community) > best_modularity:
        best_modularity = modularity(edges, community)
        for node, adjacent_nodes in neighbours.items():
            labels = sorted({community[neighbour] for neighbour in adjacent_nodes})
            candidates = [community, *({**community, node: label} for label in labels)]
            community = max(
                candidates, key=lambda candidate: modularity(edges, candidate)
            )
        community = max(
            [community, *candidate_merges(community)],
            key=lambda candidate: modularity(edges, candidate),
        )
    return best_modularity


def assert_good_communities(edges, assignments) -> None:
    community = {node: label for node, _, label in assignments}
    for node, strength, label in assignments:
        assert strength == sum(
            weight for *endpoints, weight in edges if node in endpoints
        )
        assert label == min(
            member for member in community if community[member] == label
        )
    actual_modularity = modularity(edges, community)
    candidates = [*candidate_moves(community), *candidate_merges(community)]
    assert (
        max(modularity(edges, candidate) for candidate in candidates)
        <= actual_modularity + 0.01
    )
    assert actual_modularity >= sequential_modularity(edges) - 0.05


def test_channel_communities_are_near_local_optimum(spark, data_dir):
    edges = sql_rows(data_dir, "SELECT * FROM channel_moves")
    assert_good_communities(edges, rows(channel_communities(spark, data_dir)))


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([("a", "b", 1)], id="pair"),
        pytest.param([(a, b, 1) for a in "abc" for b in "xyz"], id="bipartite"),
        pytest.param(
            [(f"{n:02d}", f"{(n + 1) % 40:02d}", 1) for n in range(40)], id="ring"
        ),
    ],
)
def test_communities_do_not_oscillate_on_symmetric_graphs(spark, edges):
    assert_good_communities(
        edges, rows(find_communities(create_df(spark, EDGES_SCHEMA, edges)))
    )


def test_empty_graph_has_no_communities(spark):
    assert rows(find_communities(create_df(spark, EDGES_SCHEMA, []))) == []


def louvain_modularity(edges) -> float:
    """Return the modularity achieved by the sequential multilevel Louvain method."""
    while True:
        adjacency = defaultdict(Counter)
        for source, target, weight in edges:
            adjacency[source][target] += weight
            adjacency[target][source] += weight
        community = {node: node for node in adjacency}
        strength = {
            node: edge_weights.total() for node, edge_weights in adjacency.items()
        }
        community_strength, total_strength, moved = (
            dict(strength),
            sum(strength.values()),
            True,
        )
        while moved:
            moved = False
            for node, edge_weights in adjacency.items():
                old_label, weight_by_label = community[node], Counter(
                    {community[node]: 0}
                )
                for neighbour, weight in edge_weights.items():
                    weight_by_label[community[neighbour]] += weight * (
                        neighbour != node
                    )
                community_strength[old_label] -= strength[node]
                community[node] = max(
                    weight_by_label,
                    key=lambda c: weight_by_label[c] * total_strength
                    - community_strength[c] * strength[node],
                )
                community_strength[community[node]] += strength[node]
                moved |= community[node] != old_label
        if len(set(community.values())) == len(community):
            return modularity(edges, community)
        edges = [
            (community[source], community[target], weight)
            for source, target, weight in edges
        ]


def test_two_large_cliques_form_two_communities(spark):
    cliques = [[f"{prefix}{number:03d}" for number in range(300)] for prefix in "ab"]
    edges = [(*pair, 1) for clique in cliques for pair in combinations(clique, 2)]
    assignments = rows(find_communities(create_df(spark, EDGES_SCHEMA, edges)))
    assert assignments == [
        (node, 299, clique[0]) for clique in cliques for node in clique
    ]


def test_modularity_is_close_to_louvain_on_dense_noisy_graph(spark):
    rng = random.Random(1)
    edges = [
        (str(a), str(b), 1)
        for a, b in combinations(range(1_500), 2)
        if rng.random() < (0.85 if a % 3 == b % 3 else 0.15)
    ]
    assignments = rows(find_communities(create_df(spark, EDGES_SCHEMA, edges)))
    assert min(strength for _, strength, _ in assignments) > 500
    actual_modularity = modularity(
        edges, {node: label for node, _, label in assignments}
    )
    assert actual_modularity >= louvain_modularity(edges) - 0.02
