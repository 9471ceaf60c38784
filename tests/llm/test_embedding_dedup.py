"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.embedding_dedup import dedup_embeddings
from skyledger.llm.vector_cells import assign_cells
from skyledger.sources.scratch import materialize_with_count
from tests.llm.support import compute_degrees_and_components
from tests.support import assert_same_rows, rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_embedding_dedup(vectors):
    ids, embeddings, labels = zip(*vectors)
    unit_vectors = np.array(embeddings) / np.linalg.norm(
        embeddings, axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    ).tolist()
    node_stats = compute_degrees_and_components(ids, lambda i, j: adjacency[i][j])
    return [
        (vec_id, degree, component, vec_id == component)
        for vec_id, (degree, component) in zip(ids, node_stats)
    ]


@pytest.fixture(scope="module")
def clustered():
    """Return clusters with similarities near the threshold, where misses are likeliest. One has a third of the rows."""
    rng = np.random.default_rng(1)
    cluster_ids = np.where(np.arange(1500) % 3 == 0, 0, rng.integers(1, 300, 1500))
    embeddings = rng.normal(size=(300, 48))[cluster_ids] + 0.14 * rng.normal(
        size=(1500, 48)
    )
    return [
        (n, vector.tolist(), int(cluster_id % 2))
        for n, (vector, cluster_id) in enumerate(zip(embeddings, cluster_ids))
    ]


def test_probing_all_cells_counts_every_edge_once(table, clustered):
    result_df = dedup_embeddings(
        table(clustered, SCHEMA), cell_vectors=500, probes=3, slice_vectors=200
    )
    assert_same_rows(result_df, brute_force_embedding_dedup(clustered))


def test_many_cells_from_small_sample_give_high_recall_without_false_positives(
    table, clustered
):
    results = rows(
        dedup_embeddings(table(clustered, SCHEMA), cell_vectors=15, sample_vectors=800)
    )
    degrees = np.array(
        [
            (actual[1], expected[1])
            for actual, expected in zip(results, brute_force_embedding_dedup(clustered))
        ]
    )
    assert (degrees[:, 0] <= degrees[:, 1]).all()
    for group in (degrees[::3], np.delete(degrees, np.s_[::3], axis=0)):
        assert group[:, 0].sum() >= 0.95 * group[:, 1].sum()


def test_splitting_cells_twice_keeps_high_recall_without_double_counting(
    table, clustered
):
    results = rows(
        dedup_embeddings(
            table(clustered, SCHEMA), cell_vectors=6, sample_vectors=16, fanout=16
        )
    )
    degrees = np.array(
        [
            (actual[1], expected[1])
            for actual, expected in zip(results, brute_force_embedding_dedup(clustered))
        ]
    )
    assert (degrees[:, 0] <= degrees[:, 1]).all()
    for group in (degrees[::3], np.delete(degrees, np.s_[::3], axis=0)):
        assert group[:, 0].sum() >= 0.95 * group[:, 1].sum()


def test_cell_size_is_bounded_with_too_few_initial_centroids(spark):
    embeddings = np.random.default_rng(2).normal(size=(8000, 24)).tolist()
    schema = "digest long, embedding array<double>, label int"
    vectors = materialize_with_count(
        spark.createDataFrame(
            [(n, vector, 0) for n, vector in enumerate(embeddings)], schema
        )
    )
    assigned_df = assign_cells(
        vectors, 0.98, cell_vectors=10, probes=3, sample_vectors=32, fanout=32
    )
    cells = np.array([row.cells for row in assigned_df.select("cells").collect()])
    assert cells.shape == (8000, 3)
    assert np.unique(cells, return_counts=True)[1].max() <= 150


def test_handles_edge_case_rows(table):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors = [(n, vector, 1) for n, vector in enumerate(invalid_embeddings * 2)]
    vectors += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0], 2),
    ]
    vectors += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    vectors += [
        (40, [1.0, 2.0, 0.0], 1),
        (41, [7.0, 1.0, 0.0], 1),
        (42, [7.0, 0.0, 1.0], 1),
    ]
    expected = [(n, 0, n, True) for n in (*range(12), 20, 21, None, 22, 40)]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert_same_rows(
        dedup_embeddings(table(vectors, SCHEMA)),
        [*expected, (41, 1, 41, True), (42, 1, 41, False)],
    )


def test_handles_empty_input(table):
    assert rows(dedup_embeddings(table([], SCHEMA))) == []


def test_query_matches_brute_force_on_sample_data(spark, sample_tables):
    vectors = queries.read_corpus_table(spark, sample_tables, "embeddings")[
        "vec_id", "embedding", "label"
    ].collect()
    assert_same_rows(
        queries.similar_embeddings(spark, sample_tables),
        brute_force_embedding_dedup(vectors),
    )
