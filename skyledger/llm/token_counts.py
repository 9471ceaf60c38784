"""Exact token counts for byte-level BPE, with large documents distributed across tasks as overlapping chunks.

A byte-level tokenizer first splits the text into pre-tokens using a regex with no lookbehind, and no token crosses
a pre-token boundary. Two encodings that share a boundary therefore agree from that position on. A large document is
encoded in overlapping chunks, and adjacent chunks are spliced at their first shared boundary. If an overlap has none,
for example within a very long word, the document is retried with a larger overlap.
"""

import codecs
import itertools
import json
import re
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.batches import (
    Batches,
    limit_arrow_batch_size,
    split_batches,
    run_start_mask,
    to_utf8_buffers,
)
from skyledger.llm.columns import document_key, null_to_empty
from skyledger.llm.joins import broadcast_or_bloom_join
from skyledger.operators.unions import union_all
from skyledger.parallel import get_shuffle_partitions
from skyledger.sources.files import WriteResult
from skyledger.sources.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 8
# Maximum lookahead the pre-tokenizer regex needs to place a boundary: the length of a contraction such as 'll.
_LOOKAHEAD = 3
# Limits for the per-task token count cache: number of words, and characters per word.
_REMEMBERED_WORDS = 150_000
_REMEMBERED_LENGTH = 40
# The second-to-last UTF-8 byte of each non-ASCII whitespace character, in any version of Unicode.
_UNICODE_SPACE_BYTES = [
    space.encode()[-2] for space in "\x85\xa0\u1680\u180e\u2000\u2028\u202f\u205f\u3000"
]
# Latin, Greek and Cyrillic letters with an optional leading space.
_SINGLE_PRETOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſά-ώЀ-џ]+")
# Byte-to-Unicode mapping of byte-level BPE: printable bytes map to themselves, the rest to U+0100 onwards in order.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

_TOKEN_COUNTS_SCHEMA = "doc_id long, n_bytes long, n_tokens long"
_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
_CHUNK_SCHEMA = f"{_KEY_SCHEMA}, start long, next_start long, text string"
_ENCODED_CHUNK_SCHEMA = f"{_KEY_SCHEMA}, start long, next_start long, n_tokens long, head map<long, long>, tail map<long, long>"


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 2**16,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its ``text``, both 0 if null or empty.

    Counts match the ``tokenizers`` library for the given JSON file, without added special tokens, truncation or
    padding. Special tokens within a text count as one token each. Every row gets its own result, even if its id is
    null or duplicated. Only plain byte-level BPE tokenizers are accepted, as splitting is not proven safe for others.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        _load_tokenizer(tokenizer_file)
    )
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    is_large = F.octet_length("text") > chunk_chars
    counts = [
        texts.filter(~is_large).mapInArrow(
            partial(_count_short_text_tokens, tokenizer), _TOKEN_COUNTS_SCHEMA
        )
    ]

    pending = large_texts = texts.filter(is_large).select(
        document_key().alias("key"), "text"
    )
    while True:
        spliced = materialize(
            _count_in_chunks(
                pending, tokenizer, max(chunk_chars, overlap_chars), overlap_chars
            )
        )
        aligned_rows = spliced.filter("aligned").withColumn(
            "row", F.explode(F.sequence(F.lit(1), "copies"))
        )
        counts.append(aligned_rows.select("key.doc_id", "n_bytes", "n_tokens"))
        failed_keys = spliced.filter("NOT aligned").select("key")
        if not (num_failed := failed_keys.count()):
            return union_all(counts)
        pending = broadcast_or_bloom_join(
            large_texts, WriteResult(failed_keys, num_failed), "key", "semi"
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR


def _load_tokenizer(tokenizer_file: str) -> Tokenizer:
    """Validate that the tokenizer supports splicing, then load it without truncation, padding or post-processing."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or config["model"].get("dropout")
    )
    alters_boundaries = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[ \n,.]|^\w+$", token["content"])
        for token in config["added_tokens"]
    )
    if not is_byte_level or alters_text or alters_boundaries:
        raise ValueError(
            f"{tokenizer_file} is no plain byte-level BPE tokenizer, so its encodings cannot be spliced"
        )
    return Tokenizer.from_str(
        json.dumps(config | dict.fromkeys(("truncation", "padding", "post_processor")))
    )


def _count_in_chunks(
    texts: DataFrame, tokenizer: Broadcast, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return, per ``key``, the number of ``copies``, whether all chunks ``aligned``, and counts (valid if aligned)."""
    chunks = texts.mapInArrow(
        partial(_split_into_chunks, chunk_chars, overlap_chars),
        f"{_CHUNK_SCHEMA}, n_bytes long",
    )
    shuffled = chunks.repartition(
        get_shuffle_partitions(texts.sparkSession),
        "key",
        "start",
        F.spark_partition_id(),
    )
    encoded = shuffled.mapInArrow(
        partial(_encode_chunks, tokenizer, overlap_chars),
        f"{_ENCODED_CHUNK_SCHEMA}, n_bytes long",
    )
    first_values = [
        F.first(name).alias(name)
        for name in ("next_start", "n_tokens", "n_bytes", "head", "tail")
    ]
    deduplicated = encoded.groupBy("key", "start").agg(
        F.count("*").alias("copies"), *first_values
    )

    paired = deduplicated.withColumn(
        "next_head", F.lead("head").over(Window.partitionBy("key").orderBy("start"))
    )
    splice_offset = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    # Subtract the next chunk's tokens before the splice point to avoid double counting the overlap.
    net_tokens = F.try_element_at("tail", splice_offset) - F.try_element_at(
        "next_head", splice_offset
    )
    chunk_counts = paired.withColumn(
        "share", F.when(F.isnull("next_start"), F.col("n_tokens")).otherwise(net_tokens)
    )
    return chunk_counts.groupBy("key").agg(
        F.max("copies").alias("copies"),
        F.every(F.isnotnull("share")).alias("aligned"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("share").alias("n_tokens"),
    )


def _split_into_chunks(
    chunk_chars: int, overlap_chars: int, batches: Batches
) -> Batches:
    for batch in batches:
        for row in range(batch.num_rows):
            text = batch["text"][row].as_py()
            starts = range(0, max(1, len(text) - overlap_chars), chunk_chars)
            for start, next_start in zip(starts, [*starts[1:], None]):
                yield pa.record_batch(
                    {
                        "key": batch["key"].slice(row, 1),
                        "start": [start],
                        "next_start": pa.array([next_start], pa.int64()),
                        "text": [text[start : start + chunk_chars + overlap_chars]],
                        "n_bytes": [len(text[start:next_start].encode())],
                    }
                )


def _encode_chunks(shared: Broadcast, overlap_chars: int, batches: Batches) -> Batches:
    """Yield each chunk's token count and the token index at each boundary in its ``head`` and ``tail`` overlaps."""
    tokenizer = shared.value
    map_type = pa.map_(pa.int64(), pa.int64())
    # Boundaries this close to the end are unreliable, as the chunk may truncate a special token or contraction.
    special_lengths = [
        len(token.content) for token in tokenizer.get_added_tokens_decoder().values()
    ]
    margin = _LOOKAHEAD + max(special_lengths, default=0)
    for batch in split_batches(batches):
        counts, heads, tails = [], [], []
        for start, next_start, text in zip(
            *(batch[name].to_pylist() for name in ("start", "next_start", "text"))
        ):
            encoding = tokenizer.encode(text, add_special_tokens=False)
            offsets = encoding.offsets
            pretoken_starts = np.flatnonzero(
                run_start_mask(np.array(encoding.word_ids))
            ).tolist()
            boundaries = [
                (start + offsets[token_index][0], token_index)
                for token_index in pretoken_starts
            ]
            counts.append(len(encoding))
            heads.append([b for b in boundaries if b[0] < start + overlap_chars])
            tails.append(
                [
                    b
                    for b in boundaries
                    if next_start and next_start <= b[0] < start + len(text) - margin
                ]
            )
        token_columns = {
            "n_tokens": counts,
            "head": pa.array(heads, map_type),
            "tail": pa.array(tails, map_type),
        }
        chunk_columns = {name: batch[name] for name in ("key", "start", "next_start")}
        yield pa.record_batch(
            {**chunk_columns, **token_columns, "n_bytes": batch["n_bytes"]}
        )


def _count_short_text_tokens(shared: Broadcast, batches: Batches) -> Batches:
    """Count tokens in texts that fit in one chunk, encoding each distinct word separately and caching its count."""
    tokenizer, cache = shared.value, {}
    for batch in split_batches(batches):
        data, offsets = to_utf8_buffers(batch["text"])
        boundaries = _find_safe_boundaries(data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(cache.get, distinct_words, itertools.repeat(0)),
            np.int64,
            len(distinct_words),
        )
        uncached_words = distinct_words[counts == 0].tolist()
        counts[counts == 0] = new_counts = _count_word_tokens(tokenizer, uncached_words)
        if len(cache) < _REMEMBERED_WORDS:
            cache.update(
                pair
                for pair in zip(uncached_words, new_counts)
                if len(pair[0]) <= _REMEMBERED_LENGTH
            )
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(counts[words.indices.to_numpy()])]
        )
        n_tokens = np.diff(cumulative_counts[np.searchsorted(boundaries, offsets)])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_tokens": n_tokens,
            }
        )


def _count_word_tokens(tokenizer: Tokenizer, words: list[str]) -> list[int]:
    """Count tokens per word. A letters-only word is one pre-token and goes straight to the BPE model (4x as fast)."""
    bpe_tokenize = tokenizer.model.tokenize
    return [
        (
            len(
                bpe_tokenize(
                    codecs.charmap_decode(word.encode(), "strict", _BYTE_SYMBOLS)[0]
                )
            )
            if _SINGLE_PRETOKEN_PATTERN.fullmatch(word)
            else len(tokenizer.encode(word, add_special_tokens=False))
        )
        for word in words
    ]


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are pre-token boundaries regardless of context.

    These fall at text boundaries, before whitespace, and between a lowercase letter and a comma or full stop.
    """
    before, after = data[1:-1], data[2:]
    spaces = np.flatnonzero(((after == 0x20) | (after == 0x0A)) & (before > 0x20)) + 2
    follows_unicode_space = (data[spaces - 1] >= 0x80) & np.isin(
        data[spaces - 2], _UNICODE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (
        ((after == ord(",")) | (after == ord(".")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
    is_boundary[spaces[~follows_unicode_space]] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
