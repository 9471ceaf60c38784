"""Shared similarity join helpers: group exact duplicates, tile large blocks and aggregate match counts.

A group of n near-duplicates has n(n-1)/2 matching pairs. Each task emits only a match count and a component root
per member instead of listing the pairs, so its output is linear in n.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.joins import broadcast_or_bloom_join
from skyledger.operators.graph.components import connected_components
from skyledger.operators.joins import join_dimension
from skyledger.sources.scratch import materialize, materialize_with_count

TILE_KEYS = ("block", "low", "high")
MATCH_COUNTS_SCHEMA = "id long, root long, links long"


class MatchAccumulator:
    """Tracks match counts and components within a tile, where each member represents ``copies`` exact duplicates."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray) -> None:
        self._ids, self._copies = ids, copies
        self._roots = ids.copy()
        self._links = np.zeros(len(ids), np.int64)

    def link(self, member: int, matches: np.ndarray) -> None:
        """Record matches between one member and at least one other, all given by index."""
        self._links[matches] += self._copies[member]
        self._links[member] += self._copies[matches].sum()
        roots = self._roots[matches]
        if len(other_roots := roots[roots != self._roots[member]]):
            merged_roots = np.append(np.unique(other_roots), self._roots[member])
            self._roots[np.isin(self._roots, merged_roots, kind="sort")] = (
                merged_roots.min()
            )

    def rows(self) -> pa.RecordBatch:
        """Return each matched member's match count (``links``) and the minimum id in its component (``root``)."""
        has_matches = self._links > 0
        return pa.record_batch(
            {
                "id": self._ids[has_matches],
                "root": self._roots[has_matches],
                "links": self._links[has_matches],
            }
        )


def group_exact_duplicates(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Group by non-null ``digest`` and ``group_cols``, returning the minimum ``id`` and row count (``copies``)."""
    valid_rows = rows.filter("digest IS NOT NULL")
    return valid_rows.groupBy("digest", *group_cols).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )


def assign_tiles(members: DataFrame, weight: Column, slice_weight: int) -> DataFrame:
    """Replicate the members of each ``block`` across tiles so that every pair is compared in exactly one tile.

    Each block is hash-partitioned by ``id`` into slices of about ``slice_weight``; most blocks need only one. Tile
    (``low``, ``high``) compares a slice with itself or with another, in which case members of the higher slice are
    flagged as ``second``.
    """
    slice_counts = members.groupBy("block").agg(
        F.ceil(F.sum(weight) / slice_weight).alias("slices")
    )
    with_slice_counts = broadcast_or_bloom_join(
        members,
        materialize_with_count(slice_counts.filter("slices > 1")),
        "block",
        "left",
    ).fillna({"slices": 1})
    own_slice = F.pmod(F.xxhash64("id"), "slices")
    other_slice = F.col("other")
    replicated = with_slice_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    tile_columns = {
        "low": F.least(own_slice, other_slice),
        "high": F.greatest(own_slice, other_slice),
        "second": own_slice > other_slice,
    }
    return replicated.withColumns(tile_columns).drop("slices", "other")


def comparison_limits(tile: pa.RecordBatch) -> np.ndarray:
    """Return how many leading rows each member is compared with. ``second`` members must be sorted last."""
    positions = np.arange(tile.num_rows)
    if tile["low"][0] == tile["high"][0]:
        return positions
    low_slice_size = tile["second"].false_count
    return np.where(positions < low_slice_size, 0, low_slice_size)


def with_components(
    rows: DataFrame, duplicate_groups: DataFrame, match_counts: DataFrame
) -> DataFrame:
    """Add each row's match count (``n_links``) and the minimum id in its connected component (``component_id``)."""
    match_counts = materialize(match_counts)
    components = connected_components(
        match_counts.filter("id != root").selectExpr("id AS src", "root AS dest")
    )
    group_matches = duplicate_groups.join(
        match_counts.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    group_matches = group_matches.join(
        components.selectExpr("node AS id", "component"), "id", "left"
    ).select(
        "digest",
        (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    filled_columns = {
        "n_links": F.zeroifnull("n_links"),
        "component_id": F.coalesce("component_id", "id"),
    }
    return (
        join_dimension(rows, group_matches, "digest")
        .withColumns(filled_columns)
        .drop("digest")
    )
