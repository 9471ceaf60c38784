"""Tests for token counting, compared with tokenizing each text without chunking."""

import os
import random
from unittest.mock import Mock

import pytest
from tokenizers import Tokenizer

from skyledger.llm import queries, token_counts
from skyledger.llm.token_counts import count_tokens
from tests.llm.support import generate_text
from tests.support import assert_same_rows, rows

# Edge cases for the pre-tokenizer regex and special token handling.
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\u3000",
    "\u2003",
    "\x1c",
    "\0",
    "\u0301",
    "\ufeff",
]
FRAGMENTS += [
    "'",
    "'ll",
    "'s",
    "l",
    "12",
    ",",
    ".",
    "!!",
    "<|endoftext|>",
    "<|endof",
    "|>",
]
FRAGMENTS += ["word", "à", "í", "×", "ώж", "中文", "😀"]


def count_tokens_unchunked(documents, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = [text or "" for _, text in documents]
    counts = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    return [
        (doc_id, len(text.encode()), count)
        for (doc_id, _), text, count in zip(documents, texts, counts)
    ]


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(2**16, 256), (37, 24)])
def test_chunked_counts_match_unchunked_on_edge_cases(
    table, tokenizer_path, chunk_chars, overlap_chars
):
    rng = random.Random(1)
    documents = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(120)))) for n in range(600)
    ]
    result_df = count_tokens(
        table(documents), tokenizer_path, chunk_chars, overlap_chars
    )
    assert_same_rows(result_df, count_tokens_unchunked(documents, tokenizer_path))


def test_overlap_grows_until_chunks_share_a_split_point(
    table, tokenizer_path, monkeypatch
):
    monkeypatch.setattr(
        token_counts,
        "_count_in_chunks",
        count_spy := Mock(wraps=token_counts._count_in_chunks),
    )
    documents = [
        (1, generate_text(1, 900)),
        (2, f"{generate_text(2, 900)} {'ab' * 300} {generate_text(3, 900)}"),
        (3, "x" * 3000),
    ]
    assert_same_rows(
        count_tokens(table(documents), tokenizer_path, 200, 40),
        count_tokens_unchunked(documents, tokenizer_path),
    )
    assert [call.args[-1] for call in count_spy.call_args_list] == [40, 320, 2560]


def test_counts_rows_with_null_or_duplicate_ids(table, tokenizer_path):
    long_text = generate_text(1, 40_000)
    other_text = generate_text(2, 20_000)
    documents = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, other_text),
        (None, long_text),
        (None, other_text),
        (4, "a"),
        (4, "a"),
    ]
    assert_same_rows(
        count_tokens(table(documents), tokenizer_path),
        count_tokens_unchunked(documents, tokenizer_path),
    )


def test_rejects_tokenizer_without_known_safe_split_points(table, tokenizer_path):
    with pytest.raises(ValueError, match="cannot be spliced"):
        count_tokens(
            table([]),
            os.path.join(os.path.dirname(tokenizer_path), "word_bpe_49k.json"),
        )


def test_empty_input_returns_no_rows(table, tokenizer_path):
    assert rows(count_tokens(table([]), tokenizer_path)) == []


def test_document_tokens_query_matches_reference_on_sample(
    spark, sample_tables, sample_documents, tokenizer_path
):
    expected = [
        (*counts, counts[2] > 1024)
        for counts in count_tokens_unchunked(sample_documents, tokenizer_path)
    ]
    assert_same_rows(queries.document_tokens(spark, sample_tables), expected)
