"""Two-hop alternatives to direct edges, found by degree-ordered triangle enumeration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph.links import with_endpoint_attribute, compute_degrees
from skyledger.sources.scratch import materialize


def two_hop_alternatives(links: DataFrame) -> DataFrame:
    """Return each edge with its number of two-hop paths (``vias``) and smallest intermediate node (``first_via``).

    An edge and an intermediate node form a triangle, which is found from the edge between its two lowest-degree
    nodes: the third is a higher-degree neighbour of both. With m edges, no node has more than sqrt(2m) such
    neighbours, and a hub has almost none. The lists stay short, and a hub's neighbour pairs are never enumerated.
    """
    triangles = with_endpoint_attribute(
        links, materialize(_higher_degree_neighbours(links)), "busier"
    ).select(
        "src",
        "dest",
        F.array_intersect("src_busier.outbound", "dest_busier.inbound").alias(
            "between"
        ),
        F.array_intersect("src_busier.outbound", "dest_busier.outbound").alias("after"),
        F.array_intersect("src_busier.inbound", "dest_busier.inbound").alias("before"),
    )

    def build_count(
        src: Column, dest: Column, via_count: Column, min_via: Column
    ) -> Column:
        return F.struct(
            src.alias("src"),
            dest.alias("dest"),
            via_count.alias("vias"),
            min_via.alias("first_via"),
        )

    # The third node lies between, after or before the edge's endpoints, which makes the edge the direct flight,
    # the first hop or the second hop. Every edge emits a count for itself, so edges with no alternative are kept.
    src = F.col("src")
    dest = F.col("dest")
    one = F.lit(1)
    partial_counts = F.concat(
        F.array(
            build_count(
                src,
                dest,
                F.coalesce(F.array_size("between"), F.lit(0)),
                F.array_min("between"),
            )
        ),
        F.transform(
            F.coalesce("after", F.array()),
            lambda neighbour: build_count(src, neighbour, one, dest),
        ),
        F.transform(
            F.coalesce("before", F.array()),
            lambda neighbour: build_count(neighbour, dest, one, src),
        ),
    )
    return (
        triangles.select(F.inline(partial_counts))
        .groupBy("src", "dest")
        .agg(F.sum("vias").alias("vias"), F.min("first_via").alias("first_via"))
    )


def _higher_degree_neighbours(links: DataFrame) -> DataFrame:
    """Collect the higher-degree ``outbound`` and ``inbound`` neighbours of each ``node`` into a ``busier`` struct."""
    dest_is_higher = F.expr(
        "src_degree < dest_degree OR (src_degree = dest_degree AND src < dest)"
    )
    neighbours = F.struct(
        F.collect_list(F.when(dest_is_higher, F.col("dest"))).alias("outbound"),
        F.collect_list(F.when(~dest_is_higher, F.col("src"))).alias("inbound"),
    )
    return (
        with_endpoint_attribute(links, compute_degrees(links), "degree")
        .groupBy(
            F.when(dest_is_higher, F.col("src")).otherwise(F.col("dest")).alias("node")
        )
        .agg(neighbours.alias("busier"))
    )
