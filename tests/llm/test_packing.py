"""Tests that sequence packing places every token exactly once with little padding."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from tests.support import rows

SCHEMA = "doc_id long, n_tokens long"


def check_packing_utilisation(placements, lengths, allowed_capacities):
    """Assert that the placements are a valid packing of the documents and return the fraction of capacity used."""
    max_capacity = max(allowed_capacities)
    sequences = defaultdict(list)
    chunks = [
        (doc_id, start, min(max_capacity, size - start))
        for doc_id, size in lengths
        for start in range(0, size or 0, max_capacity)
    ]
    assert Counter(
        placement[:3] for placement in placements if placement[2]
    ) == Counter(chunks)
    for _, _, size, sequence_id, capacity, offset in placements:
        if size:
            sequences[sequence_id, capacity].append((offset, size))
    assert len({sequence_id for sequence_id, _ in sequences}) == len(sequences)
    for (_, capacity), spans in sequences.items():
        offsets, sizes = zip(*sorted(spans))
        assert list(offsets) == list(itertools.accumulate(sizes[:-1], initial=0))
        assert capacity == min(
            length for length in allowed_capacities if length >= sum(sizes)
        )
    return sum(size for *_, size in chunks) / sum(capacity for _, capacity in sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_single_capacity_loads_match_naive_best_fit(sizes):
    sizes.sort(reverse=True)
    loads = []
    for size in sizes:
        best_load = max((load for load in loads if load + size <= 20), default=0)
        loads = (
            [*loads[: loads.index(best_load)], *loads[loads.index(best_load) + 1 :]]
            if best_load
            else loads
        )
        loads.append(best_load + size)
    assert sorted(
        np.bincount(pack_best_fit(np.array(sizes, np.int64), {20: 1.0}).bins, sizes)
    ) == sorted(loads)


def test_selects_bin_capacity_by_cost_and_shrinks_last_bin():
    sizes = np.array([4, 4, 4, 4, 3])
    assert pack_best_fit(sizes, {4: 4, 8: 9}).capacities.tolist() == [4, 4, 4, 4, 4]
    assert pack_best_fit(sizes, {4: 5, 8: 9}).capacities.tolist() == [8, 8, 4]
    assert pack_best_fit(
        np.array([5, 5, 5]), {5: 7, 10: 12, 14: 14}
    ).capacities.tolist() == [10, 5]


def test_selects_best_fit_bin_across_capacities():
    packing = pack_best_fit(np.array([13, 6, 2]), {8: 8, 16: 20})
    assert (packing.bins.tolist(), packing.capacities.tolist()) == ([0, 1, 1], [16, 8])


def test_sharded_packing_is_efficient_and_independent_of_input_order_and_partitioning(
    table,
):
    rng = random.Random(1)
    lengths = [(n, int(rng.lognormvariate(6.3, 1.2))) for n in range(4000)] + [
        (-1, 300)
    ] * 2000
    placements = rows(pack_sequences(table(lengths, SCHEMA), shard_pieces=1000))
    assert check_packing_utilisation(placements, lengths, SEQUENCE_COSTS) > 0.95
    assert (
        max(
            Counter(
                sequence_id % 7 for _, _, size, sequence_id, _, _ in placements if size
            ).values()
        )
        < 1000
    )
    assert (
        rows(
            pack_sequences(
                table(lengths[::-1], SCHEMA).repartition(5), shard_pieces=1000
            )
        )
        == placements
    )


def test_handles_edge_case_rows(table):
    lengths = [
        (1, None),
        (2, 0),
        (3, -5),
        (None, 7),
        (None, 7),
        (4, 16),
        (5, 17),
        (6, 1000),
        (7, 8),
        (7, 8),
    ]
    placements = rows(pack_sequences(table(lengths, SCHEMA), {8: 8, 16: 15}))
    check_packing_utilisation(placements, lengths, (8, 16))
    assert [row for row in placements if not row[2]] == [
        (doc_id, 0, 0, None, None, None) for doc_id in (1, 2, 3)
    ]


def test_handles_empty_input(table):
    assert rows(pack_sequences(table([], SCHEMA))) == []


def test_query_has_high_utilisation_on_sample_data(spark, sample_tables):
    lengths = rows(queries.document_tokens(spark, sample_tables)["doc_id", "n_tokens"])
    assert (
        check_packing_utilisation(
            rows(queries.packed_sequences(spark, sample_tables)),
            lengths,
            SEQUENCE_COSTS,
        )
        > 0.99
    )
