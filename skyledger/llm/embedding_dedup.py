"""Deduplicate embeddings using blocked cosine similarity within spherical k-means cells (Abbas et al., 2023).

Each vector is assigned to its few nearest cells, so a near-duplicate pair is missed only if it shares no cell.
Each matched pair is counted once, in the shared cell with the lowest id.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import Batches, limit_arrow_batch_size, map_groups
from skyledger.llm.linking import (
    MATCH_COUNTS_SCHEMA,
    TILE_KEYS,
    MatchAccumulator,
    group_exact_duplicates,
    comparison_limits,
    assign_tiles,
    with_components,
)
from skyledger.llm.vector_cells import MATMUL_BATCH_ROWS, to_matrix, assign_cells
from skyledger.sources.scratch import materialize, materialize_with_count


def dedup_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    cell_vectors: int = 500,
    probes: int = 3,
    sample_vectors: int = 65_536,
    slice_vectors: int = 2048,
    fanout: int = 256,
) -> DataFrame:
    """Match rows with the same ``label`` whose ``embedding`` cosine similarity (float64) is at least ``min_cosine``.

    Returns each row's ``vec_id``, its match count (``n_links``), the lowest id in its connected component
    (``component_id``), and whether it is that representative (``kept``). There is one cell per ``cell_vectors``
    distinct vectors, and each vector is assigned to ``probes`` cells. The initial centroids are fitted on at most
    ``sample_vectors`` vectors, with at least eight per centroid; all rows are then assigned. Oversized cells are split
    recursively into at most ``fanout`` subcells, fitted on about 32 vectors each. Cells larger than ``slice_vectors``
    are compared in tiles.

    A row never matches if its id or label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different lengths never match. A repeated row counts as an exact duplicate.
    """
    if (
        not -1 <= min_cosine < 1
        or min(cell_vectors, probes, sample_vectors, slice_vectors, fanout - 1) < 1
    ):
        raise ValueError(
            "the cosine must be from -1 to below 1, all sizes positive, and the fanout at least 2"
        )
    limit_arrow_batch_size(embeddings.sparkSession)
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.when(
        is_valid,
        F.struct(*(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2))),
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        "label",
        "embedding",
        digest.alias("digest"),
    )
    row_digests = materialize(vectors.select("id", "digest"))
    distinct_vectors = materialize_with_count(
        group_exact_duplicates(vectors, "label", "embedding")
    )

    cell_assignments = assign_cells(
        distinct_vectors, min_cosine, cell_vectors, probes, sample_vectors, fanout
    )
    cell_members = cell_assignments.select(
        "id", "copies", "embedding", "cells", F.explode("cells").alias("block")
    )
    cell_members = cell_members.withColumn(
        "cells", F.concat("cells", F.array_repeat("block", probes - F.size("cells")))
    )
    tiles = assign_tiles(cell_members, F.lit(1), slice_vectors)
    match_counts = map_groups(
        tiles, TILE_KEYS, partial(_find_cosine_matches, min_cosine), MATCH_COUNTS_SCHEMA
    )
    components = with_components(
        row_digests,
        distinct_vectors.rows.select("digest", "id", "copies"),
        match_counts,
    )
    return components.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _find_cosine_matches(min_cosine: float, tile: pa.RecordBatch) -> Batches:
    tile = tile.sort_by([("second", "ascending"), ("id", "ascending")])
    vectors = to_matrix(tile["embedding"], len(tile["embedding"][0]))
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    cells = tile["cells"].flatten().to_numpy().reshape(tile.num_rows, -1)
    current_cell = tile["block"][0].as_py()
    limits = comparison_limits(tile)
    accumulator = MatchAccumulator(tile["id"].to_numpy(), tile["copies"].to_numpy())
    for start in range(0, tile.num_rows, MATMUL_BATCH_ROWS):
        row_slice = slice(start, start + MATMUL_BATCH_ROWS)
        width = limits[row_slice][-1]
        cosines = (
            vectors[row_slice]
            @ vectors[:width].T
            / np.sqrt(np.outer(squared_norms[row_slice], squared_norms[:width]))
        )
        match_mask = (cosines >= min_cosine) & (
            np.arange(width) < limits[row_slice, None]
        )
        for row_index in start + np.flatnonzero(match_mask.any(axis=1)):
            neighbors = np.flatnonzero(match_mask[row_index - start])
            for earlier_cell in cells[row_index][cells[row_index] < current_cell]:
                neighbors = neighbors[(cells[neighbors] != earlier_cell).all(axis=1)]
            if len(neighbors):
                accumulator.link(row_index, neighbors)
    yield accumulator.rows()
