"""Exact substring deduplication with a distributed suffix array (after Lee et al., 2022).

Suffixes are range-partitioned by minimiser (see ``suffix_bundles``) using sampled splitters. Each range is a bucket
that one task sorts with multikey quicksort, making equal suffixes adjacent with the earliest first. A skewed
minimiser is salted across several buckets, whose first occurrences are then compared across buckets.
Equality is checked on bytes, never hashes, so the result is exact and does not depend on the sample.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    Batches,
    to_list_array,
    limit_arrow_batch_size,
    map_groups,
    split_batches,
    run_start_mask,
    iter_run_bounds,
    to_utf8_buffers,
)
from skyledger.llm.joins import bloom_filter_join
from skyledger.llm.suffix_bundles import (
    BundleLayout,
    content_hashes,
    multikey_quicksort,
    split_duplicates,
)
from skyledger.sources.scratch import materialize, materialize_with_count

_SAMPLES_PER_BUCKET = 64
# Caps the splitters, which every task holds in memory, at 100 MB. Beyond this limit the buckets grow instead.
_MAX_BUCKETS = 2**22
# Number of bundles a task buffers before deduplicating them and shuffling the remainder.
_BUNDLES_PER_DISPATCH = 2**17

_DISPATCH_SCHEMA = (
    "doc_id long, start long, end long, numbers binary, texts binary, bucket long"
)
_SORTED_BUCKET_SCHEMA = "doc_id long, start long, end long, open_suffix binary"


def remove_duplicate_substrings(
    documents: DataFrame, length: int = 100, bucket_bytes: int = 2**22
) -> DataFrame:
    """Remove from each ``text`` every byte covered by a ``length``-byte substring that also occurs earlier.

    An earlier occurrence is in a document with a smaller ``doc_id``, or at a smaller offset in the same document;
    the two may overlap. Returns each row's ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of UTF-8 bytes, and
    the ``kept`` bytes, which may not end on character boundaries. Each task sorts the suffixes of about
    ``bucket_bytes`` of text at a time, using twenty times that much memory.

    A null text is treated as empty. A row with a null id is kept whole and does not affect other rows. Rows with the
    same id count as one document: they are not duplicates of each other, and the same spans are removed from each.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    eligible_texts = texts.filter(
        F.col("doc_id").isNotNull() & (F.length("text") >= length)
    )
    spans = _find_duplicate_spans(eligible_texts, BundleLayout(length), bucket_bytes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return bloom_filter_join(
        texts, materialize_with_count(spans_by_doc), "doc_id", "left"
    ).mapInArrow(_remove_spans, schema)


def _find_duplicate_spans(
    texts: DataFrame, bundling: BundleLayout, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover all duplicate substrings."""
    splitters = texts.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(texts, bundling, bucket_bytes)
    )
    bucketed = texts.mapInArrow(
        partial(_partition_bundles, bundling, splitters), _DISPATCH_SCHEMA
    )
    spans = materialize(
        map_groups(
            bucketed,
            ["bucket"],
            partial(_sort_bucket, bundling, splitters),
            _SORTED_BUCKET_SCHEMA,
        )
    )
    # Each bucket emits a given open_suffix at most once, which bounds the size of these window partitions.
    rank = F.rank().over(Window.partitionBy("open_suffix").orderBy("doc_id", "start"))
    cross_bucket_duplicates = (
        spans.filter("open_suffix IS NOT NULL")
        .withColumn("rank", rank)
        .filter("rank > 1")
    )
    return (
        spans.filter("open_suffix IS NULL")
        .unionByName(cross_bucket_duplicates.drop("rank"))
        .drop("open_suffix")
    )


def _sample_range_bounds(
    texts: DataFrame, bundling: BundleLayout, bucket_bytes: int
) -> np.ndarray:
    """Return sorted minimisers that split the suffixes into even ranges. A skewed one repeats per range it fills."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = min(math.ceil(total_bytes / bucket_bytes), _MAX_BUCKETS)
    if num_buckets < 2:
        return np.array([], f"S{bundling.lead}")

    def extract_minimisers(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            for bundles in bundling.bundle(
                np.arange(batch.num_rows), *to_utf8_buffers(batch["text"])
            ):
                yield pa.record_batch(
                    {"lead": pa.array(map(bytes, bundling.leads(bundles)), pa.binary())}
                )

    stride = F.lit(max(1, total_bytes // (num_buckets * _SAMPLES_PER_BUCKET)))
    first = F.pmod(F.xxhash64("doc_id"), stride) + 1
    last = F.length("text") - bundling.length + 1
    starts = texts.select(
        "text",
        F.explode(F.when(first <= last, F.sequence(first, last, stride))).alias(
            "start"
        ),
    )
    suffixes = starts.select(
        F.substring("text", F.col("start").cast("int"), bundling.length).alias("text")
    )
    sorted_samples = materialize(
        suffixes.mapInArrow(extract_minimisers, "lead binary")
    ).orderBy("lead")
    numbered_samples = sorted_samples.withColumn(
        "number", F.monotonically_increasing_id()
    )
    bounds = numbered_samples.filter(
        F.col("number") % _SAMPLES_PER_BUCKET == _SAMPLES_PER_BUCKET // 2
    )
    return np.sort(np.array(bounds.toArrow()["lead"].to_pylist(), f"S{bundling.lead}"))


def _bucket_range(
    minimisers: np.ndarray, splitters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each minimiser's last bucket and the number of consecutive buckets it is salted across."""
    keys = minimisers.view(splitters.dtype).ravel()
    last_bucket = np.searchsorted(splitters, keys, "right")
    return last_bucket, np.maximum(
        1, last_bucket - np.searchsorted(splitters, keys, "left")
    )


def _partition_bundles(
    bundling: BundleLayout, splitters: Broadcast, batches: Batches
) -> Batches:
    """Yield compressed bundles for each bucket. Duplicates are resolved to spans map-side to avoid skew."""
    compressor = zstandard.ZstdCompressor(level=3)
    for buffered in _buffer_bundles(bundling, batches):
        bundles, duplicates = split_duplicates(buffered)
        spans = _spans_to_batch(
            *_merge_spans(*bundling.extents(duplicates)), numbers=None, texts=None
        )
        yield spans.append_column(
            "bucket", pa.array(spans["doc_id"].to_numpy() % (len(splitters.value) + 1))
        )

        minimisers = bundling.leads(bundles)
        last_bucket, num_buckets = _bucket_range(minimisers, splitters.value)
        buckets = (
            last_bucket - (content_hashes(bundles) >> 33).astype(np.int64) % num_buckets
        )
        order = np.lexsort((*minimisers[:, :6].T[::-1], buckets))
        payloads = [
            bundling.pack(bundles[order[start:end]])
            for start, end in iter_run_bounds(buckets[order])
        ]
        metadata, texts = (
            list(map(compressor.compress, buffers)) for buffers in zip(*payloads)
        )
        null_spans = dict.fromkeys(
            ("doc_id", "start", "end"), pa.nulls(len(payloads), pa.int64())
        )
        yield pa.record_batch(
            {
                **null_spans,
                "numbers": metadata,
                "texts": texts,
                "bucket": np.unique(buckets),
            }
        )


def _buffer_bundles(bundling: BundleLayout, batches: Batches) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for batch in batches:
        for bundles in bundling.bundle(
            batch["doc_id"].to_numpy(), *to_utf8_buffers(batch["text"])
        ):
            buffer += bundles.tobytes()
            if len(buffer) >= _BUNDLES_PER_DISPATCH * bundling.dtype.itemsize:
                yield np.frombuffer(buffer, bundling.dtype)
                buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, bundling.dtype)


def _sort_bucket(
    bundling: BundleLayout, splitters: Broadcast, bucket: pa.RecordBatch
) -> Batches:
    """Yield duplicate spans, plus ``open_suffix`` rows for suffixes that may occur earlier in another bucket."""
    resolved_spans = bucket.filter(bucket["texts"].is_null())
    yield resolved_spans.drop_columns(["numbers", "bucket"]).rename_columns(
        {"texts": "open_suffix"}
    )
    payloads = (
        map(zstandard.decompress, bucket[name].drop_null().to_pylist())
        for name in ("numbers", "texts")
    )
    bundles, duplicates = split_duplicates(bundling.unpack(*payloads))
    yield _spans_to_batch(
        *_merge_spans(*bundling.extents(duplicates)), open_suffix=None
    )

    # Sort by minimiser to skip bundles whose minimiser is unique, as they cannot contain duplicates.
    minimisers = bundling.leads(bundles)
    order, is_first = multikey_quicksort(minimisers)
    is_salted = _bucket_range(minimisers, splitters.value)[1][order] > 1
    is_candidate = is_salted | ~(is_first & np.roll(is_first, -1))
    bundles = bundles[order[is_candidate]]
    groups = np.cumsum(is_first)[is_candidate]
    is_salted = is_salted[is_candidate]

    doc_ids = bundles["doc_id"]
    context_starts = bundles["position"].astype(np.int64) - bundling.reach
    min_shift = bundling.reach - bundles["before"]
    max_shift = bundles["after"].copy()
    duplicate_mask = np.zeros((len(bundles), bundling.reach + 1), np.int8)
    for shift in range(bundling.reach + 1):
        rows = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        suffixes = bundles["context"][rows, shift : shift + bundling.length]
        order, is_first = multikey_quicksort(suffixes, groups[rows])
        duplicate_mask[rows[order[~is_first]], shift] = 1
        if len(earliest := order[is_first & is_salted[rows[order]]]):
            starts = context_starts[rows[earliest]] + shift
            open_suffixes = list(map(bytes, suffixes[earliest]))
            yield _spans_to_batch(
                doc_ids[rows[earliest]],
                starts,
                starts + bundling.length,
                open_suffix=open_suffixes,
            )

    edges = np.diff(np.pad(duplicate_mask, ((0, 0), (1, 1))))
    (rows, starts), (_, stops) = np.nonzero(edges > 0), np.nonzero(edges < 0)
    ends = context_starts[rows] + stops - 1 + bundling.length
    yield _spans_to_batch(
        *_merge_spans(doc_ids[rows], context_starts[rows] + starts, ends),
        open_suffix=None,
    )


def _spans_to_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **binary_columns: list | None,
) -> pa.RecordBatch:
    binary_arrays = {
        name: (
            pa.nulls(len(starts), pa.binary())
            if values is None
            else pa.array(values, pa.binary())
        )
        for name, values in binary_columns.items()
    }
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "end": ends, **binary_arrays}
    )


def _merge_spans(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans by key and start, merging adjacent or overlapping spans with the same key."""
    order = np.lexsort((starts, keys))
    keys = keys[order]
    starts = starts[order]
    ends = ends[order]
    key_offsets = np.cumsum(run_start_mask(keys)) << 32
    max_ends = np.maximum.accumulate(key_offsets + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (key_offsets + starts)[1:] > max_ends[:-1]
    return (
        keys[is_new_span],
        starts[is_new_span],
        (max_ends - key_offsets)[np.roll(is_new_span, -1)],
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        data, offsets = to_utf8_buffers(batch["text"])
        sizes = np.diff(offsets)
        spans = batch["spans"].flatten()
        rows = np.repeat(
            np.arange(batch.num_rows), batch["spans"].value_lengths().fill_null(0)
        )
        starts, ends = spans.field("start").to_numpy(), np.minimum(
            spans.field("end").to_numpy(), sizes[rows]
        )
        rows, starts, ends = _merge_spans(
            *(values[starts < ends] for values in (rows, starts, ends))
        )

        bounds = np.column_stack([offsets[rows] + starts, offsets[rows] + ends]).ravel()
        keep_mask = np.repeat(
            np.arange(len(bounds) + 1) % 2 == 0,
            np.diff(bounds, prepend=0, append=len(data)),
        )
        bytes_removed = np.bincount(rows + 1, ends - starts, len(offsets)).cumsum()
        buffers = [
            None,
            pa.py_buffer((offsets - bytes_removed).astype(np.int32)),
            pa.py_buffer(data[keep_mask]),
        ]
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "removed": to_list_array(
                    removed_spans, np.bincount(rows, minlength=batch.num_rows)
                ),
                "kept": pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers),
            }
        )
