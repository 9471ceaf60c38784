"""Rule-based entity resolution: group rows that match exactly on any one of several sets of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph.components import connected_components
from skyledger.operators.joins import join_dimension
from skyledger.sources.scratch import materialize


def find_match_groups(
    df: DataFrame, id_column: str, rules: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each id that matches another, with its ``group_id`` (the group's smallest id) and ``group_size``.

    Two rows match if all string columns of any one rule are equal and non-null; matches are transitive.
    Matching rows are linked only to the smallest id among them rather than pairwise, so the number of edges
    is linear, not quadratic, even for a value shared by millions of rows.
    """
    signatures = [
        F.struct(F.lit(i).alias("rule"), F.array(*rule).alias("values"))
        for i, rule in enumerate(rules)
    ]
    match_keys = df.select(
        F.col(id_column).alias("src"),
        F.explode(F.array(*signatures)).alias("signature"),
    )
    match_keys = materialize(
        match_keys.filter(F.forall("signature.values", F.isnotnull))
    )
    shared_keys = (
        match_keys.groupBy("signature")
        .agg(F.min("src").alias("dest"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    links = join_dimension(match_keys, shared_keys, "signature", "inner").filter(
        F.col("src") != F.col("dest")
    )
    groups = connected_components(materialize(links.select("src", "dest").distinct()))
    return groups.toDF(id_column, "group_id", "group_size")
