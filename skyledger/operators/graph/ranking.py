"""PageRank using one join and one aggregation per iteration."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph.links import compute_degrees
from skyledger.operators.joins import join_dimension
from skyledger.operators.unions import union_all
from skyledger.sources.scratch import materialize

# Number of hops per query before the result is materialized to truncate the lineage.
_HOPS_PER_QUERY = 4
# Approximate maximum number of destinations per adjacency list row; a hub is split across several rows.
_DESTS_PER_ROW = 2000


def pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``score`` and ``out_links`` after exactly ``iterations`` steps from uniform scores.

    A dangling node distributes its score to all nodes. Each iteration therefore gives every node a uniform share
    on top of its incoming contributions, and the final score is a weighted sum of walks: the mass that arrives
    after 0, 1, 2, ... damped hops if every node starts with 1. The walks need no intermediate global total, so
    each is just a join and a sum; the weights are derived at the end from one total per walk.
    """
    # Numeric ids are cheaper to shuffle than names. Materializing them keeps them stable across task retries.
    nodes = materialize(
        compute_degrees(links).select(
            "node", F.monotonically_increasing_id().alias("id"), "out_links"
        )
    )
    adjacency = materialize(_build_adjacency_lists(links, nodes, damping))

    walks = [nodes.select("id", F.lit(1.0).alias("amount"), F.lit(0).alias("hops"))]
    for completed_hops in range(0, iterations, _HOPS_PER_QUERY):
        walk = walks[-1].filter(F.col("hops") == completed_hops)
        new_walks = []
        for hops in range(
            completed_hops + 1, min(completed_hops + _HOPS_PER_QUERY, iterations) + 1
        ):
            walk = _propagate_scores(walk, adjacency)
            new_walks.append(walk.withColumn("hops", F.lit(hops)))
        walks.append(materialize(union_all(new_walks)))

    all_walks = union_all(walks)
    totals = dict(all_walks.groupBy("hops").sum("amount").collect())
    weight = F.get(F.lit(_walk_weights(totals, iterations)), "hops")
    scores = all_walks.groupBy("id").agg(F.sum(weight * F.col("amount")).alias("score"))
    return scores.join(nodes, "id").select("node", "score", "out_links")


def _build_adjacency_lists(
    links: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Return rows of a node's ``id``, a chunk of its ``dests``, and the ``share`` of its amount sent to each."""
    indexed = join_dimension(links, nodes.withColumnRenamed("node", "src"), "src")
    indexed = join_dimension(
        indexed, nodes.selectExpr("node AS dest", "id AS dest_id"), "dest"
    )
    bucket = F.pmod(F.xxhash64("dest_id"), F.ceil(F.col("out_links") / _DESTS_PER_ROW))
    return (
        indexed.groupBy("id", "out_links", bucket)
        .agg(F.collect_list("dest_id").alias("dests"))
        .select("id", "dests", (damping / F.col("out_links")).alias("share"))
    )


def _propagate_scores(walk: DataFrame, adjacency: DataFrame) -> DataFrame:
    contribs = join_dimension(adjacency, walk, "id", "inner").selectExpr(
        "explode(dests) AS id", "amount * share AS amount"
    )
    # Filter here, or the next hop's join would add this filter only to its own copy and compute the walk twice.
    return (
        contribs.filter("id IS NOT NULL")
        .groupBy("id")
        .sum("amount")
        .toDF("id", "amount")
    )


def _walk_weights(totals: dict[int, float], iterations: int) -> list[float]:
    """Return, per hop count, the uniform share added that many iterations ago to make the scores sum to 1."""
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = math.fsum(
            weight * totals.get(hops, 0.0)
            for hops, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / totals.get(0, 1.0))
    return weights
