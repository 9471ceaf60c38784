"""Shared graph helpers for computing node degrees and joining node attributes to edge endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_dimension


def compute_degrees(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its out-degree as ``out_links`` and its total degree as ``degree``."""
    return (
        links.select(F.posexplode(F.array("src", "dest")).alias("end", "node"))
        .groupBy("node")
        .agg(
            F.count_if(F.col("end") == 0).alias("out_links"),
            F.count("*").alias("degree"),
        )
    )


def with_endpoint_attribute(
    links: DataFrame, nodes: DataFrame, column: str
) -> DataFrame:
    """Join a column of ``nodes`` to both endpoints of each edge, as ``src_<column>`` and ``dest_<column>``."""
    for endpoint in ("src", "dest"):
        links = join_dimension(
            links,
            nodes.select(
                F.col("node").alias(endpoint),
                F.col(column).alias(f"{endpoint}_{column}"),
            ),
            endpoint,
        )
    return links
