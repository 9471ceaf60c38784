"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph.links import with_endpoint_attribute
from skyledger.operators.joins import join_dimension
from skyledger.sources.scratch import materialize, materialize_with_count


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node in the component) and ``component_size``.

    Edges are treated as undirected. Each node is grouped under its minimum-hash neighbour, and the groups become the
    nodes of the next graph. The graph shrinks by a constant factor per iteration, so even a long chain takes a
    logarithmic number of iterations. The first iteration orders by node id instead of by hash, which immediately
    resolves groups whose members all link to their smallest node.
    """
    mappings, remaining_links = [], math.inf
    while remaining_links:
        # Reuse each seed for two iterations so that the group that absorbed a hub also absorbs all its neighbours.
        mappings.append(
            materialize(_group_by_min_neighbour(links, seed=(len(mappings) + 1) // 2))
        )
        links, remaining_links = materialize_with_count(
            _contract_edges(links, mappings[-1])
        )

    # Compose the mappings starting from the smallest graph, so each is joined once, at its own size.
    groups = mappings.pop()
    for mapping in reversed(mappings):
        merged = join_dimension(mapping, groups.toDF("group", "merged_into"), "group")
        groups = merged.select(
            "node", F.coalesce("merged_into", "group").alias("group")
        )
    groups = materialize(groups)
    components = groups.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return join_dimension(groups, components, "group").drop("group")


def _group_by_min_neighbour(links: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    min_endpoint = F.least(sort_key("src"), sort_key("dest"))
    return (
        links.select(
            min_endpoint.alias("least"), F.explode(F.array("src", "dest")).alias("node")
        )
        .groupBy("node")
        .agg(F.min("least")["node"].alias("group"))
    )


def _contract_edges(links: DataFrame, groups: DataFrame) -> DataFrame:
    src_group = F.col("src_group")
    dest_group = F.col("dest_group")
    cross_links = with_endpoint_attribute(links, groups, "group").filter(
        src_group != dest_group
    )
    return cross_links.select(
        F.least(src_group, dest_group).alias("src"),
        F.greatest(src_group, dest_group).alias("dest"),
    ).distinct()
