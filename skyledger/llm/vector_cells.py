"""Partition similar vectors into cells with hierarchical spherical k-means (Dhillon and Modha, 2001).

The top-level centroids are small enough to broadcast. An oversized cell is split with its own centroids, which are
sent only to its members. A vector keeps a fixed number of nearest cells at every level, which bounds its replication.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import Batches, to_list_array, map_groups
from skyledger.llm.joins import broadcast_or_bloom_join
from skyledger.sources.files import WriteResult
from skyledger.sources.scratch import materialize, materialize_with_count

# Number of vectors per matrix multiplication against all centroids or a whole tile.
MATMUL_BATCH_ROWS = 512
_KMEANS_ITERATIONS = 8
# The multiple of its target size above which a cell is split, and the sample size for each new centroid.
_CROWDING, _SAMPLE_PER_CENTROID = 4, 32
# Number of vectors in an oversized cell that share one copy of its centroids.
_VECTORS_PER_SLICE = 4096
_NEAREST_CENTROIDS_SCHEMA = "nearest array<struct<cosine: float, centroid: long>>"


def assign_cells(
    vectors: WriteResult,
    min_cosine: float,
    cell_vectors: int,
    probes: int,
    sample_vectors: int,
    fanout: int,
) -> DataFrame:
    """Add the ids of up to ``probes`` nearest ``cells`` to each row. Rows must have a unique ``digest``.

    Only vectors with the same ``label`` and dimension share a cell. A group of near-duplicates is never split, so its
    cells remain as large as the group.
    """
    num_cells = max(
        1, min(math.ceil(vectors.row_count / cell_vectors), sample_vectors // 8)
    )
    centroids = fit_centroids(
        _sample_unit_vectors(vectors, min(sample_vectors, 256 * num_cells)), num_cells
    )
    centroids_bc = vectors.rows.sparkSession.sparkContext.broadcast(
        _prune_centroids(centroids, min_cosine)
    )
    with_nearest = vectors.rows.mapInArrow(
        partial(_assign_batches, centroids_bc, probes),
        f"{vectors.rows.schema.toDDL()}, {_NEAREST_CENTROIDS_SCHEMA}",
    )
    root_cell = F.xxhash64("label", F.size("embedding"))
    assigned = materialize(
        with_nearest.withColumn("cells", _child_cells(root_cell)).drop("nearest")
    )

    for _ in range(
        math.ceil(math.log(max(1, vectors.row_count / cell_vectors), fanout))
    ):
        cell_sizes = (
            assigned.select(F.inline("cells"))
            .groupBy("cell")
            .agg(F.count("*").alias("members"))
        )
        oversized = materialize_with_count(
            cell_sizes.filter(F.col("members") > _CROWDING * probes * cell_vectors)
        )
        if not oversized.row_count:
            break
        child_cells = _split_oversized_cells(
            assigned, oversized, min_cosine, cell_vectors, probes, fanout
        )
        unsplit_cells = broadcast_or_bloom_join(
            assigned.select("digest", F.inline("cells")), oversized, "cell", "anti"
        )
        nearest = F.slice(
            F.sort_array(F.collect_list(F.struct("cosine", "cell")), asc=False),
            1,
            probes,
        )
        top_cells = (
            unsplit_cells.unionByName(child_cells)
            .groupBy("digest")
            .agg(nearest.alias("cells"))
        )
        assigned = materialize(assigned.drop("cells").join(top_cells, "digest"))
    return assigned.withColumn("cells", F.col("cells.cell"))


def fit_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Run spherical k-means on randomly ordered unit vectors, initialised with the first ``num_cells`` of them."""
    centroids = sample[:num_cells].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(sample, centroids, 1).ravel(), sample)
        nonzero = sums.any(axis=1)
        centroids[nonzero] = _l2_normalize(sums[nonzero])
    return centroids


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to float64 rows, truncated or zero-padded to ``width`` and scaled by powers of two to avoid overflow."""
    lengths = vectors.value_lengths().to_numpy()
    columns = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()[
        columns < width
    ]
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _split_oversized_cells(
    assigned: DataFrame,
    oversized: WriteResult,
    min_cosine: float,
    cell_vectors: int,
    probes: int,
    fanout: int,
) -> DataFrame:
    """Assign members of oversized cells to their nearest child cells, returning ``digest``, ``cosine`` and ``cell``."""
    members = broadcast_or_bloom_join(
        assigned.select("digest", "embedding", F.explode("cells.cell").alias("cell")),
        oversized,
        "cell",
    )
    row_hash = F.xxhash64("digest", "cell")
    num_slices = F.ceil(F.col("members") / _VECTORS_PER_SLICE)
    num_children = F.least(F.ceil(F.col("members") / cell_vectors), F.lit(fanout))
    sample = members.filter(
        F.pmod(row_hash, "members") < num_children * _SAMPLE_PER_CENTROID
    )
    sample = sample.select(
        "cell",
        "embedding",
        row_hash.alias("draw"),
        num_children.alias("parts"),
        num_slices.alias("slices"),
    )
    centroids = map_groups(
        sample,
        ["cell"],
        partial(_fit_cell, min_cosine),
        "cell long, slices long, centroids binary",
    )

    replicated = centroids.select(
        "cell",
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        "centroids",
    )
    salted_members = members.select(
        "cell", F.pmod(row_hash, num_slices).alias("slice"), "digest", "embedding"
    )
    combined = salted_members.unionByName(replicated, allowMissingColumns=True)
    schema = f"{combined.select('digest', 'cell').schema.toDDL()}, {_NEAREST_CENTROIDS_SCHEMA}"
    with_nearest = map_groups(
        combined, ["cell", "slice"], partial(_assign_slice, probes), schema
    )
    return with_nearest.select("digest", F.inline(_child_cells(F.col("cell"))))


def _child_cells(parent: Column) -> Column:
    def to_child_cell(candidate: Column) -> Column:
        return F.struct(
            candidate["cosine"].alias("cosine"),
            F.xxhash64(parent, candidate["centroid"]).alias("cell"),
        )

    return F.transform("nearest", to_child_cell)


def _sample_unit_vectors(vectors: WriteResult, size: int) -> np.ndarray:
    """Sample up to ``size`` vectors by hash, resize them to their most common dimension and L2-normalise them."""
    bucket = F.pmod(F.xxhash64("digest"), max(1, vectors.row_count))
    sample = (
        vectors.rows.filter(bucket < size)
        .orderBy(bucket, "digest")
        .limit(size)
        .select("embedding")
        .toArrow()
    )
    embeddings = sample["embedding"].combine_chunks()
    return _l2_normalize(
        to_matrix(
            embeddings,
            np.bincount(embeddings.value_lengths().to_numpy(), minlength=1).argmax(),
        )
    )


def _fit_cell(min_cosine: float, sample: pa.RecordBatch) -> Batches:
    vectors = sample.sort_by("draw")["embedding"]
    centroids = fit_centroids(
        _l2_normalize(to_matrix(vectors, len(vectors[0]))), sample["parts"][0].as_py()
    )
    serialized = pa.array([_prune_centroids(centroids, min_cosine).tobytes()])
    yield sample.select(["cell", "slices"]).slice(0, 1).append_column(
        "centroids", serialized
    )


def _prune_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop centroids that are within twice the ``min_cosine`` angle of a retained centroid.

    A large group of near-duplicates attracts many centroids, whose cell boundaries would separate most of its pairs.
    """
    two_hop_cosine = math.cos(min(math.pi, 2 * math.acos(min_cosine)))
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < two_hop_cosine
    return centroids[keep_mask]


def _assign_batches(centroids: Broadcast, probes: int, batches: Batches) -> Batches:
    for batch in batches:
        yield from _with_nearest_centroids(batch, centroids.value, probes)


def _assign_slice(probes: int, group: pa.RecordBatch) -> Batches:
    members = group.filter(group["centroids"].is_null())
    if members.num_rows:
        centroids = np.frombuffer(group["centroids"].drop_null()[0].as_py(), np.float32)
        for chunk in _with_nearest_centroids(
            members, centroids.reshape(-1, len(members["embedding"][0])), probes
        ):
            yield chunk.select(["digest", "cell", "nearest"])


def _with_nearest_centroids(
    batch: pa.RecordBatch, centroids: np.ndarray, probes: int
) -> Batches:
    for start in range(0, batch.num_rows, MATMUL_BATCH_ROWS):
        chunk = batch.slice(start, MATMUL_BATCH_ROWS)
        vectors = _l2_normalize(to_matrix(chunk["embedding"], centroids.shape[1]))
        centroid_ids = _find_nearest_centroids(vectors, centroids, probes)
        cosines = np.einsum("ij,ikj->ik", vectors, centroids[centroid_ids])
        nearest = pa.StructArray.from_arrays(
            [cosines.ravel(), centroid_ids.ravel()], ["cosine", "centroid"]
        )
        yield chunk.append_column(
            "nearest",
            to_list_array(nearest, [centroid_ids.shape[1]] * len(centroid_ids)),
        )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    nearest = np.empty((len(vectors), min(k, len(centroids))), np.int64)
    for start in range(0, len(vectors), MATMUL_BATCH_ROWS):
        distances = -(vectors[start : start + MATMUL_BATCH_ROWS] @ centroids.T)
        nearest[start : start + MATMUL_BATCH_ROWS] = np.argpartition(
            distances, nearest.shape[1] - 1
        )[:, : nearest.shape[1]]
    return nearest
