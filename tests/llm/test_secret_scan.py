"""Tests for secret scanning, compared with Python regex matching. All credentials are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.secret_scan import max_window_entropy, redact_secrets, scan_secrets
from tests.support import assert_same_rows, get_final_plan, rows

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
HIGH_ENTROPY_TOKEN = "q7Zp2LxV9mKd4TwB8nRf3YhC"


def shaped_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(table, texts, **options):
    return [
        list(map(tuple, secrets))
        for _, secrets in rows(scan_secrets(table(enumerate(texts)), **options))
    ]


def test_pattern_spans_match_python_regex_on_edge_cases(table):
    fragments = ["token", "API_key", "PassWd", "ſecret", "=", ": ", " ", '"', "'"]
    fragments += ["AKIA", "X7Q2P9", "0123abcd" * 2, "é😀\n"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token: abcdefghij",
        "a" * 31,
        "a" * 32,
        "AKIA" + "A" * 11,
        "AKIA" + "A" * 12,
    ]
    actual = [
        [span for span in spans if span[0] != "entropy"]
        for spans in run_secret_scan(table, texts)
    ]
    assert actual == list(map(shaped_spans, texts))


def test_sliding_window_entropy_matches_brute_force(table):
    def entropy(window):
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits + "+/_=-"
    texts = [
        "".join(rng.choices(alphabet[-num_symbols:], k=rng.randrange(20, 90)))
        for num_symbols in range(1, 100)
    ]
    actual = rows(
        table(enumerate(texts)).select("doc_id", max_window_entropy(F.col("text")))
    )
    expected = [
        max(entropy(text[start : start + 20]) for start in range(len(text) - 19))
        for text in texts
    ]
    assert [bits for _, bits in actual] == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_strings_with_per_charset_thresholds(table):
    secrets = [
        HIGH_ENTROPY_TOKEN,
        "9F3C71E0B8A45D26C7E1",
        "K7Q2ZX4MB6TNW3YHR5JD",
        "Z" * 200 + HIGH_ENTROPY_TOKEN + "Z" * 200,
    ]
    assert run_secret_scan(table, [f"é {text}." for text in secrets]) == [
        [("entropy", 2, 2 + len(text))] for text in secrets
    ]


def test_ignores_words_numbers_and_allow_listed_strings(table):
    uuid = "3f2b8c1e-9d4a-47e6-b05c-7a1d6e8f2c93"
    non_secrets = [
        "pneumonoultramicroscopicsilicovolcanoconiosis",
        "31415926535897932384626",
        "=" * 40,
        HIGH_ENTROPY_TOKEN[:19],
        uuid,
    ]
    non_secrets += [
        f"sha256-{HIGH_ENTROPY_TOKEN}",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        "QuickBrownFoxJumpsOverTheLazyDog",
    ]
    non_secrets += ["org/blog/2024/quick-fix_v2"]
    assert run_secret_scan(table, non_secrets) == [[]] * len(non_secrets)
    assert run_secret_scan(table, [f"sha256-{HIGH_ENTROPY_TOKEN}"], allow_list=()) == [
        [("entropy", 0, 31)]
    ]
    assert run_secret_scan(table, ["token: placeholder"], allow_list=["."]) == [
        [("assign", 0, 18)]
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(table):
    before = [
        None,
        "",
        "clean",
        HIGH_ENTROPY_TOKEN,
        f"é token={HIGH_ENTROPY_TOKEN}\ufeff 😀 {'ab12' * 8}",
        f"{HIGH_ENTROPY_TOKEN} {HIGH_ENTROPY_TOKEN}!",
    ]
    after = [None, "", "clean", "#", "é #\ufeff 😀 #", "# #!"]
    documents = table(
        [*enumerate(before), (None, HIGH_ENTROPY_TOKEN), (3, HIGH_ENTROPY_TOKEN)]
    )
    redacted = redact_secrets(documents, "#")
    assert redacted.columns == documents.columns
    assert_same_rows(
        redacted["doc_id", "text"], [*enumerate(after), (None, "#"), (3, "#")]
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_final_plan(redacted))


def test_handles_long_text_with_many_secrets_and_long_candidate(table):
    text = "é secret: hunter2hunter2 " * 20_000 + "ab1" * 20_000 + "z"
    assert run_secret_scan(table, [text]) == [shaped_spans(text)]
    assert (
        redact_secrets(table([(1, text)]), "#").first().text == "é # " * 20_000 + "#z"
    )


def test_empty_input_returns_no_rows(table):
    assert rows(scan_secrets(table([]))) == []


def test_secret_spans_query_matches_reference_on_sample(
    spark, sample_tables, sample_documents
):
    expected = []
    for doc_id, text in sample_documents:
        spans = shaped_spans(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind, *_ in SECRET_PATTERNS
                ),
                digest,
            )
        )
    assert_same_rows(
        queries.secret_spans(spark, sample_tables).drop("spans", "n_entropy"), expected
    )
