"""Compare graph algorithms with pure Python on a graph with a hub, long chains, sinks and multiple components."""

import random
from itertools import pairwise
from unittest.mock import Mock

import pytest

from skyledger.operators.graph import paths
from skyledger.operators.graph.components import connected_components
from skyledger.operators.graph.paths import shortest_paths
from skyledger.operators.graph.ranking import pagerank
from skyledger.operators.graph.triangles import two_hop_alternatives
from skyledger.sources.scratch import materialize
from tests.support import assert_same_rows

Network = dict[str, set[str]]


def make_network(chain_length: int, spokes: int = 40) -> Network:
    """Build a directed test graph as an adjacency map from each node to its successors."""
    random_choice = random.Random(1).choice
    core_nodes = ["hub", "", "～", "𝒱", *(f"core{i}" for i in range(20))]
    edges = {(random_choice(core_nodes), random_choice(core_nodes)) for _ in range(110)}
    edges |= {("hub", f"spoke{i}") for i in range(spokes)}
    edges |= set(
        pairwise(["hub", *(f"chain{i}" for i in range(chain_length)), "～ fork", "end"])
    )
    edges |= {
        (f"chain{chain_length - 1}", "𝒱 fork"),
        ("𝒱 fork", "end"),
        ("end", "chain2"),
        ("upstream", "end"),
    }
    edges |= {("isle b", "isle a"), ("isle a", "isle b"), ("isle c", "isle b")}
    network = {node: set() for edge in edges for node in edge}
    for src, dest in edges:
        network[src] |= {dest} - {src}
    return network


def create_edges_df(spark, network: Network):
    edges = [(src, dest) for src, dests in network.items() for dest in dests]
    return materialize(spark.createDataFrame(edges, "src string, dest string"))


@pytest.mark.parametrize("chain_length", [12, 3000])
def test_connected_components(spark, chain_length):
    network = make_network(chain_length)
    component_by_node = {node: {node} for node in network}
    for src, dests in network.items():
        for dest in dests:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dest]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    expected = [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]
    assert_same_rows(connected_components(create_edges_df(spark, network)), expected)


@pytest.mark.parametrize(
    ("chain_length", "both_ways"), [(7, False), (12, True), (3000, False), (3000, True)]
)
def test_shortest_paths_converge_in_logarithmic_steps_on_chains(
    spark, monkeypatch, chain_length, both_ways
):
    network = make_network(chain_length)
    if both_ways:
        for src, dest in pairwise(
            [*(f"chain{i}" for i in range(chain_length)), "～ fork", "end"]
        ):
            network[dest].add(src)
    monkeypatch.setattr(
        paths, "_brought_nearer", relaxation_spy := Mock(wraps=paths._brought_nearer)
    )
    hops, queue = {"hub": 0}, ["hub"]
    for node in queue:
        for dest in network[node] - hops.keys():
            hops[dest] = hops[node] + 1
            queue.append(dest)
    predecessor_pairs = sorted(
        (dest, src)
        for src in hops
        for dest in network[src]
        if hops[dest] == hops[src] + 1
    )
    predecessors = dict(reversed(predecessor_pairs))
    start_df = spark.createDataFrame([("hub",)], "node string")
    paths_df = shortest_paths(create_edges_df(spark, network), start_df)
    assert_same_rows(
        paths_df, [(node, hops[node], predecessors.get(node)) for node in hops]
    )
    assert relaxation_spy.call_count <= 2 * chain_length.bit_length() + 4


def test_pagerank_with_hub_adjacency_list_split_across_rows(spark):
    network = make_network(chain_length=5, spokes=5000)
    scores = dict.fromkeys(network, 1 / len(network))
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if not network[node]
        )
        contributions = dict.fromkeys(network, dangling_mass / len(network))
        for src, dests in network.items():
            for dest in dests:
                contributions[dest] += scores[src] / len(dests)
        scores = {
            node: 0.15 / len(network) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    expected = [(node, score, len(network[node])) for node, score in scores.items()]
    assert_same_rows(pagerank(create_edges_df(spark, network), iterations=7), expected)


def test_two_hop_alternatives(spark):
    network = make_network(chain_length=5)
    expected = []
    for src, dests in network.items():
        for dest in dests:
            intermediate_nodes = [via for via in dests if dest in network[via]]
            expected.append(
                (
                    src,
                    dest,
                    len(intermediate_nodes),
                    min(intermediate_nodes, default=None),
                )
            )
    assert_same_rows(two_hop_alternatives(create_edges_df(spark, network)), expected)
