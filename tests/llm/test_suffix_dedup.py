"""Tests for substring deduplication, compared with a brute-force reference implementation."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries, suffix_dedup
from skyledger.llm.suffix_bundles import BundleLayout, multikey_quicksort
from skyledger.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import perturb_text, generate_text
from tests.support import assert_same_rows, rows


def brute_force_suffix_dedup(documents, length):
    seen, results = set(), []
    for doc_id, text in sorted(documents):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                deduped,
            )
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=11, max_size=11), max_size=60
    )
)
def test_multikey_quicksort_is_stable_and_flags_first_occurrences(strings):
    strings += strings[::3]
    order, is_first = multikey_quicksort(np.array(strings, np.uint8).reshape(-1, 11))
    assert order.tolist() == sorted(range(len(strings)), key=strings.__getitem__)
    assert is_first.sum() == len(set(map(tuple, strings)))


def test_bundles_cover_each_suffix_once_and_packing_round_trips():
    texts = [
        generate_text(1, 15_000).encode(),
        b"",
        b"short",
        b"\0" * 300,
        generate_text(2, 40).encode(),
    ]
    layout = BundleLayout(100)
    offsets = np.cumsum([0, *map(len, texts)])
    bundles = np.concatenate(
        list(
            layout.bundle(
                np.arange(5), np.frombuffer(b"".join(texts), np.uint8), offsets
            )
        )
    )
    suffixes = [
        (doc_id, pos)
        for doc_id, start, end in zip(*layout.extents(bundles))
        for pos in range(start, end - 99)
    ]
    assert suffixes == [
        (doc_id, pos)
        for doc_id, text in enumerate(texts)
        for pos in range(len(text) - 99)
    ]
    assert (
        layout.unpack(
            *zip(layout.pack(bundles[:9]), layout.pack(bundles[9:]))
        ).tobytes()
        == bundles.tobytes()
    )


@pytest.mark.parametrize("bucket_bytes", [2**22, 2000])
def test_matches_brute_force_on_edge_cases_and_overlaps(table, bucket_bytes):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "ab" * 400,
        "é😀" * 90,
        "\0" * 250,
        passage[:99],
        passage[:100],
    ]
    texts += [
        passage[:150],
        passage[150:],
        passage,
        passage,
        long_text,
        perturb_text(long_text, 3, 200),
        f"{long_text[:500]}|{long_text[:500]}",
    ]
    documents = [(10 - 3 * i, text) for i, text in enumerate(texts)]
    assert_same_rows(
        remove_duplicate_substrings(table(documents), 100, bucket_bytes),
        brute_force_suffix_dedup(documents, 100),
    )


@pytest.mark.parametrize("length", [1, 9, 14])
def test_matches_brute_force_on_two_letter_alphabet(table, length):
    rng = random.Random(length)
    documents = [
        (n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(60)
    ]
    assert_same_rows(
        remove_duplicate_substrings(table(documents), length, bucket_bytes=150),
        brute_force_suffix_dedup(documents, length),
    )


def test_frequent_passage_is_split_and_deduplicated_across_buckets(table):
    documents = [
        (
            n,
            f"{generate_text(n, 6)} {generate_text(-1, 30)} {generate_text(n + 999, 6)}",
        )
        for n in range(400)
    ]
    binary_df = table(documents).selectExpr("doc_id", "CAST(text AS binary) AS text")
    range_bounds = suffix_dedup._sample_range_bounds(binary_df, BundleLayout(100), 2000)
    assert np.unique(range_bounds, return_counts=True)[1].max() > 3
    assert_same_rows(
        remove_duplicate_substrings(table(documents), 100, 2000),
        brute_force_suffix_dedup(documents, 100),
    )


def test_duplicate_ids_count_as_one_document_and_null_id_rows_are_unchanged(table):
    text = generate_text(1, 40)
    result_df = remove_duplicate_substrings(
        table([(1, text), (None, text), (2, text), (1, text), (2, text), (2, "other")])
    )
    unchanged = ([], text.encode())
    removed = ([(0, len(text))], b"")
    expected = [
        (doc_id, len(text), *outcome)
        for doc_id, outcome in [
            (None, unchanged),
            (1, unchanged),
            (1, unchanged),
            (2, removed),
            (2, removed),
        ]
    ]
    assert_same_rows(result_df, [*expected, (2, 5, [(0, 5)], b"")])


def test_empty_input_returns_no_rows(table):
    assert rows(remove_duplicate_substrings(table([]))) == []


def test_repeated_passages_query_matches_reference_on_sample(
    spark, sample_tables, sample_documents
):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_suffix_dedup(
            sample_documents, 100
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_tables), expected)
