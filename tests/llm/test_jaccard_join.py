"""Tests for the prefix-tree Jaccard similarity join, checked against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm import jaccard_join as joining
from skyledger.llm import queries
from skyledger.llm.jaccard_join import drop_near_duplicates, jaccard_join
from skyledger.llm.linking import assign_tiles
from skyledger.llm.prefix_tree import PrefixTree, Probes
from tests.llm.support import (
    perturb_text,
    compute_degrees_and_components,
    generate_text,
)
from tests.support import assert_same_rows, rows


def brute_force_jaccard_join(documents, n, percent):
    ngram_sets = []
    for _, text in documents:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        ngram_sets.append(
            {
                b" ".join(words[start : start + n])
                for start in range(max(1, len(words) - n + 1))
            }
            - {b""}
        )

    def is_similar(i, j):
        min_size, max_size = sorted((len(ngram_sets[i]), len(ngram_sets[j])))
        overlap = (
            len(ngram_sets[i] & ngram_sets[j])
            if 100 * min_size >= percent * max_size
            else 0
        )
        return overlap > 0 and 100 * overlap >= percent * (
            min_size + max_size - overlap
        )

    ids = [doc_id for doc_id, _ in documents]
    node_stats = compute_degrees_and_components(ids, is_similar)
    return [
        (doc_id, len(ngrams), component, degree)
        for doc_id, ngrams, (degree, component) in zip(ids, ngram_sets, node_stats)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.sampled_from([0, 1, 2, 63, 64, 65, 200]), min_size=1), min_size=1
    ),
    st.integers(1, 100),
)
def test_prefix_tree_search_matches_brute_force(sets, percent):
    sets.sort(key=sorted)
    paths = [np.array(sorted(elements)) for elements in sets]
    set_ids = range(len(sets))
    tree = PrefixTree(paths, np.array(list(map(len, sets))), set_ids, percent)
    matches = tree.search(Probes.of(paths, set_ids, 201), np.array(set_ids))
    assert sorted((j, i) for j, neighbours in matches for i in neighbours) == [
        (j, i)
        for j in set_ids
        for i in range(j)
        if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]


@pytest.mark.parametrize(
    ("n", "percent", "slice_ngrams"), [(3, 90, 10**6), (5, 80, 4000), (1, 50, 3000)]
)
def test_clusters_near_duplicates_with_shared_boilerplate(
    table, monkeypatch, n, percent, slice_ngrams
):
    monkeypatch.setattr(joining, "_PROBE_BITS", 2000)
    rng = random.Random(n)
    originals = [
        f"{generate_text(0, 30)} {generate_text(seed, rng.choice([3, 40, 150]))}"
        for seed in range(1, 12)
    ]
    texts = [
        perturb_text(rng.choice(originals + originals[:1] * 5), seed, rng.randrange(5))
        for seed in range(330)
    ]
    texts += [
        generate_text(seed, rng.randrange(1, 9), vocabulary=3) for seed in range(70)
    ]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_same_rows(
        jaccard_join(table(documents), n, percent, slice_ngrams),
        brute_force_jaccard_join(documents, n, percent),
    )


def test_handles_edge_case_text_exact_threshold_and_transitive_matches(table):
    words = generate_text(1, 400, vocabulary=10**9).split()
    long_text = generate_text(2, 100_000)
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "One",
        "one\x0b",
        "one two",
        "ONE\x0cTWO",
        "one\xa0two",
        "É",
        "é",
    ]
    texts += [
        " ".join(words[:12]),
        " ".join(words[:11]),
        " ".join(words[:9]),
        long_text,
        perturb_text(long_text, 1, 500),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(100, 300, 5)]
    documents = list(enumerate(texts))
    expected = brute_force_jaccard_join(documents, 3, 90)
    assert expected[11:14] == [(11, 10, 11, 1), (12, 9, 11, 1), (13, 7, 13, 0)]
    assert_same_rows(jaccard_join(table(documents), 3, 90), expected)


def test_repeated_rows_are_duplicates_and_null_ids_never_match(table, monkeypatch):
    monkeypatch.setattr("skyledger.llm.joins.BROADCAST_ROWS", -1)
    text = generate_text(1, 204)
    documents_df = table(
        [(4, text), (4, text), (None, text), (7, f"{text} more"), (9, None), (9, None)]
    )
    expected = [
        (4, 200, 4, 2),
        (4, 200, 4, 2),
        (None, 200, None, 0),
        (7, 201, 4, 2),
        (9, 0, 9, 0),
        (9, 0, 9, 0),
    ]
    assert_same_rows(jaccard_join(documents_df), expected)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df["doc_id", "text"], [(None, text), (4, text), (9, None)]
    )


def test_splits_skewed_block_into_bounded_tiles_covering_each_pair_once(spark):
    members_df = spark.range(300).withColumn(
        "block", F.when(F.col("id") < 200, 0).otherwise(F.col("id"))
    )
    tiles = (
        assign_tiles(members_df, F.lit(1), 25)
        .filter("block = 0")
        .groupBy("low", "high")
    )
    side_counts = rows(tiles.agg(F.count_if(~F.col("second")), F.count_if("second")))
    assert max(first + second for _, _, first, second in side_counts) < 80
    assert (
        sum(
            a * (a - 1) // 2 if low == high else a * b
            for low, high, a, b in side_counts
        )
        == 200 * 199 // 2
    )


def test_handles_empty_input(table):
    assert rows(jaccard_join(table([]))) == []


def test_query_matches_brute_force_on_sample_data(
    spark, sample_tables, sample_documents
):
    assert_same_rows(
        queries.similar_documents(spark, sample_tables),
        brute_force_jaccard_join(sample_documents, 3, 90),
    )
