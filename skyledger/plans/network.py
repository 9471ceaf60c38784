"""Graph analysis of the route network across all airlines. ``tables`` is the archive directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import ROUTE
from skyledger.functions.text import NULL_MARKER
from skyledger.operators.graph.components import connected_components
from skyledger.operators.graph.links import compute_degrees
from skyledger.operators.graph.paths import shortest_paths
from skyledger.operators.graph.ranking import pagerank
from skyledger.operators.graph.triangles import two_hop_alternatives
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import materialize


def build_route_edges(routes: DataFrame) -> DataFrame:
    """Materialize the distinct directed edges between airports for reuse, excluding self-loops and missing codes."""
    src = F.col("src_airport")
    dest = F.col("dest_airport")
    filtered_df = routes.filter(
        (src != dest) & (src != NULL_MARKER) & (dest != NULL_MARKER)
    )
    return materialize(
        filtered_df.select(src.alias("src"), dest.alias("dest")).distinct()
    )


def _links(spark: SparkSession, tables: str) -> DataFrame:
    return build_route_edges(Archive(spark, tables).valid(ROUTE))


def one_stop_alternatives(spark: SparkSession, tables: str) -> DataFrame:
    """Count the airports that offer a one-stop connection for each directly connected airport pair."""
    alternatives_df = two_hop_alternatives(_links(spark, tables))
    return alternatives_df.withColumnsRenamed(
        {"src": "src_airport", "dest": "dest_airport"}
    )


def route_network_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components, labelled by their smallest airport code, to identify isolated subnetworks."""
    return connected_components(_links(spark, tables)).withColumnRenamed(
        "node", "airport"
    )


def fewest_legs_from_hub(spark: SparkSession, tables: str) -> DataFrame:
    """Find the shortest path in legs to each airport from the one with the highest out-degree; null if unreachable."""
    edges_df = _links(spark, tables)
    degrees_df = compute_degrees(edges_df)
    hub_df = degrees_df.orderBy(F.desc("out_links"), "node").limit(1)
    paths_df = degrees_df.select("node").join(
        shortest_paths(edges_df, hub_df), "node", "left"
    )
    return paths_df.toDF("airport", "legs", "previous_airport")


def airport_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """Score each airport's importance in the network with 20 iterations of PageRank. Scores sum to 1."""
    return pagerank(_links(spark, tables)).withColumnRenamed("node", "airport")
