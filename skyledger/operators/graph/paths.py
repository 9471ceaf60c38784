"""Shortest paths by frontier search, using pointer doubling to skip along chains."""

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph.links import with_endpoint_attribute
from skyledger.operators.joins import join_dimension
from skyledger.parallel import run_concurrently
from skyledger.sources.files import WriteResult, read_table, store_counted
from skyledger.sources.scratch import materialize, create_scratch_dir


def shortest_paths(links: DataFrame, start: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from any ``node`` in ``start``, with its shortest distance in ``hops``.

    ``previous`` is the node's smallest predecessor on a shortest path. Each step expands the nodes whose distance
    improved in the last step, until none remain. In addition to the edges, the search follows shortcuts over
    non-branching chains. Shortcut length doubles every step, so a chain of n edges takes about log(n) steps.
    """
    spark = links.sparkSession
    scratch_dir = create_scratch_dir(links.sparkSession)

    def append_to_tables(step: int, **dfs_by_table: DataFrame) -> list[WriteResult]:
        """Concurrently append each DataFrame to the scratch table named by its keyword."""
        writes = [
            (df, f"{scratch_dir}/{table}/{step}") for table, df in dfs_by_table.items()
        ]
        return run_concurrently(
            spark, [partial(store_counted, df, path, "parquet") for df, path in writes]
        )

    single_hops = links.selectExpr("src", "dest", "0L AS further")
    source_nodes = start.selectExpr("node", "0L AS hops").distinct()
    frontier, jumps = append_to_tables(
        0, arrivals=source_nodes, jumps=_find_unique_successors(links)
    )
    max_chain_length = jumps.row_count
    for step in itertools.count(1):
        arrivals = read_table(
            spark, f"{scratch_dir}/arrivals", "parquet", frontier.rows.schema
        )
        if not frontier.row_count:
            return _with_predecessors(
                links,
                materialize(arrivals.groupBy("node").agg(F.min("hops").alias("hops"))),
            )
        shortcuts = read_table(
            spark, f"{scratch_dir}/jumps", "parquet", jumps.rows.schema
        )
        moves = single_hops.union(shortcuts.select("link.src", "last.dest", "further"))
        next_frontier = _brought_nearer(moves, frontier.rows, arrivals)
        # Only a cycle can yield a jump longer than the number of edges with a unique successor.
        if jumps.row_count and 2**step <= max_chain_length:
            frontier, jumps = append_to_tables(
                step, arrivals=next_frontier, jumps=_double_jump_pointers(jumps.rows)
            )
        else:
            (frontier,) = append_to_tables(step, arrivals=next_frontier)


def _find_unique_successors(links: DataFrame) -> DataFrame:
    """Return each ``link`` that has exactly one non-backtracking successor edge, with that successor as ``last``."""
    out_stats = links.groupBy(F.col("src").alias("node")).agg(
        F.min("dest"), F.max("dest"), F.count("*")
    )
    candidates = join_dimension(
        links,
        out_stats.toDF("dest", "one", "other", "exits").filter("exits <= 2"),
        "dest",
        "inner",
    )
    successors = F.array_remove(F.array_distinct(F.array("one", "other")), F.col("src"))
    return candidates.filter(F.size(successors) == 1).select(
        F.struct("src", "dest").alias("link"),
        F.struct(F.col("dest").alias("src"), successors[0].alias("dest")).alias("last"),
        F.lit(1).cast("long").alias("further"),
    )


def _double_jump_pointers(jumps: DataFrame) -> DataFrame:
    chained = join_dimension(
        jumps, jumps.selectExpr("link AS last", "last AS beyond"), "last", "inner"
    )
    return chained.selectExpr("link", "beyond AS last", "2 * further AS further")


def _brought_nearer(
    moves: DataFrame, frontier: DataFrame, arrivals: DataFrame
) -> DataFrame:
    expanded = join_dimension(
        moves, frontier.withColumnRenamed("node", "src"), "src", "inner"
    )
    candidates = expanded.selectExpr("dest AS node", "hops + 1 + further AS offered")
    min_distances = (
        candidates.unionByName(arrivals, allowMissingColumns=True)
        .groupBy("node")
        .min("offered", "hops")
    )
    return (
        min_distances.toDF("node", "hops", "known")
        .filter("hops < known OR known IS NULL")
        .drop("known")
    )


def _with_predecessors(links: DataFrame, distances: DataFrame) -> DataFrame:
    shortest_path_links = with_endpoint_attribute(links, distances, "hops").filter(
        "src_hops + 1 = dest_hops"
    )
    predecessors = shortest_path_links.groupBy(F.col("dest").alias("node")).agg(
        F.min("src").alias("previous")
    )
    return distances.join(predecessors, "node", "left").withColumn(
        "hops", F.col("hops").cast("int")
    )
