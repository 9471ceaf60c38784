"""Tests for benchmark decontamination, checked against a brute-force comparison of every window with every item."""

import math
import random
import re
from collections import Counter

import pytest

from skyledger.llm import decontamination, joins, queries
from skyledger.llm.decontamination import (
    MatchConfig,
    decontaminate,
    detect_contamination,
    build_hamming_index,
    build_hamming_probes,
)
from tests.llm.support import perturb_text, generate_text
from tests.support import assert_same_rows, get_final_plan, rows

ITEM_SCHEMA = "item_id long, text string"


def build_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def brute_force_contamination(documents, items):
    item_frequency = Counter(
        shingle for _, text in items for shingle in set(build_shingles(text))
    )

    def sum_weights(counts):
        return sum(
            count * round(1000 / (1 + math.log(item_frequency[shingle] or 1)))
            for shingle, count in counts.items()
        )

    for doc_id, text in documents:
        doc_shingles, matches = build_shingles(text), []
        for item_id, item_text in items:
            item_counts = Counter(build_shingles(item_text))
            for start in (
                range(max(1, len(doc_shingles) - item_counts.total() + 1))
                if item_counts.keys() & doc_shingles
                else ()
            ):
                window = Counter(doc_shingles[start : start + item_counts.total()])
                matches.append(
                    (
                        -sum_weights(window & item_counts)
                        / sum_weights(window | item_counts),
                        item_id,
                        start,
                    )
                )
        matches = [match for match in matches if -match[0] >= 0.8]
        neg_similarity, item_id, start = min(matches, default=(None, None, None))
        yield doc_id, bool(matches), len(
            {match[1] for match in matches}
        ), item_id, neg_similarity and -neg_similarity, start


@pytest.fixture(scope="module")
def corpus():
    """Return documents with exact, edited, truncated or no copies of benchmark items, and the items, which share text."""
    rng = random.Random(1)
    items = [
        (
            n,
            f"{generate_text(0, 8 * (n % 2))} {generate_text(n, rng.choice([5, 6, 14, 40, 120]))}",
        )
        for n in range(1, 21)
    ]
    items.append((21, "again and again " * 9))
    documents = []
    for n in range(300):
        leaked_text = perturb_text(rng.choice(items)[1], n, rng.randrange(3))
        padding = [
            generate_text(1000 + 2 * n + side, rng.choice([0, 3, 50]))
            for side in (0, 1)
        ]
        documents.append(
            (
                n,
                f"{padding[0]} {leaked_text} {padding[1]} {rng.choice(items)[1] if n % 9 == 0 else ''}",
            )
        )
    return documents, items


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_large_hamming_radius_matches_brute_force(
    table, corpus, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    result_df = detect_contamination(
        table(corpus[0]),
        table(corpus[1], ITEM_SCHEMA),
        MatchConfig(radius=31, blocks=16),
    )
    assert_same_rows(result_df, brute_force_contamination(*corpus))


def test_default_radius_keeps_clean_documents_and_drops_nearly_all_contaminated(
    table, corpus
):
    documents_df = table(corpus[0])
    decontaminated_df = decontaminate(documents_df, table(corpus[1], ITEM_SCHEMA))
    clean_ids = {
        doc_id
        for doc_id, contaminated, *_ in brute_force_contamination(*corpus)
        if not contaminated
    }
    retained_ids = {row.doc_id for row in decontaminated_df.collect()}
    assert decontaminated_df.columns == documents_df.columns
    assert clean_ids <= retained_ids and len(retained_ids - clean_ids) <= 0.01 * (
        len(corpus[0]) - len(clean_ids)
    )


def test_hamming_index_finds_all_pairs_within_radius(spark):
    def create_fingerprints_df(values):
        signed_rows = [
            (n, 1, value - 2**64 * (value >> 63)) for n, value in enumerate(values)
        ]
        return spark.createDataFrame(
            signed_rows, "pair int, size int, fingerprint long"
        )

    rng = random.Random(1)
    index_values = [rng.getrandbits(64) for _ in range(300)]
    probe_values = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), 17))
        for value in index_values
    ]
    matched_df = build_hamming_probes(create_fingerprints_df(probe_values), 6).join(
        build_hamming_index(create_fingerprints_df(index_values), 17, 6),
        ["probe", "pair"],
    )
    assert matched_df.select("pair").distinct().count() == 300


def test_handles_edge_case_rows(table):
    item = "Quel été! What is the answer, then?"
    items = [
        (5, item),
        (5, item),
        (3, item.upper()),
        (None, generate_text(1, 9)),
        (6, None),
        (7, ""),
        (8, "far too short"),
    ]
    contaminated_docs = [
        (1, "quel ÉTÉ what\nis the | answer then"),
        (2, item),
        (2, item),
        (None, item),
    ]
    clean_docs = [
        (2, "same id, other text"),
        (None, "far too short"),
        (4, None),
        (5, ""),
    ]
    other_docs = [(6, f"{generate_text(2, 100_000)} {item}"), (7, generate_text(1, 9))]
    expected = [(doc_id, True, 1, 3, 1.0, 0) for doc_id, _ in contaminated_docs]
    expected += [(doc_id, False, 0, None, None, None) for doc_id, _ in clean_docs]
    expected += [(6, True, 1, 3, 1.0, 100_000), (7, True, 1, None, 1.0, 0)]
    assert_same_rows(
        detect_contamination(
            table(contaminated_docs + clean_docs + other_docs),
            table(items, ITEM_SCHEMA),
        ),
        expected,
    )


def test_handles_empty_inputs(table):
    assert (
        rows(
            detect_contamination(
                table([]), table([(1, generate_text(1, 9))], ITEM_SCHEMA)
            )
        )
        == []
    )
    assert rows(
        detect_contamination(table([(1, generate_text(1, 9))]), table([], ITEM_SCHEMA))
    ) == [(1, False, 0, None, None, None)]


def test_query_matches_brute_force_on_sample_data(
    spark, sample_tables, sample_documents
):
    items = rows(
        queries.read_corpus_table(spark, sample_tables, "benchmark")["item_id", "text"]
    )
    assert_same_rows(
        queries.benchmark_leaks(spark, sample_tables),
        brute_force_contamination(sample_documents, items),
    )


def test_window_shingles_are_not_shuffled(table, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    documents_df = table([(1, generate_text(1, 90))])
    benchmark_df = table([(1, generate_text(1, 30))], "item_id long, text string")
    plan = get_final_plan(
        decontamination._find_verified_matches(
            documents_df, benchmark_df, MatchConfig()
        )
    )
    assert "Exchange hashpartitioning(key" in plan
    assert not re.search("Exchange hashpartitioning.*first_word", plan)
