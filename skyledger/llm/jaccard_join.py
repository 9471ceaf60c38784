"""Exact Jaccard similarity self-join on word n-grams, using prefix filtering and prefix trees.

1. Digest each n-gram set so exact duplicates are joined only once, and count n-grams in a fixed-size hash table.
2. Order n-grams globally, rarest first. Under this order, similar sets share an n-gram in their short prefixes.
3. Group documents that share a prefix n-gram into a block keyed by their minimum id. Near-duplicates share most of
   their prefix, so most of it maps to the same block: a set is shuffled a few times rather than once per n-gram.
4. Build and search a prefix tree for each tile of a block. A pair is counted only in its lowest shared block.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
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
    words,
)
from skyledger.llm.joins import broadcast_or_bloom_join
from skyledger.llm.linking import (
    MATCH_COUNTS_SCHEMA,
    TILE_KEYS,
    MatchAccumulator,
    group_exact_duplicates,
    comparison_limits,
    assign_tiles,
    with_components,
)
from skyledger.llm.prefix_tree import PrefixTree, Probes
from skyledger.operators.joins import join_dimension
from skyledger.sources.scratch import materialize, materialize_with_count

# Each n-gram is packed into one integer. From high to low bits: frequency rank, length rank (longest first), hash.
_COMMONNESS_SHIFT, _SHORTNESS_SHIFT = 59, 54
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of cells (hash buckets) in the count table, and number of strips it is split into for aggregation.
_CELLS, _STRIPS = 2**20, 32
# Extend each prefix by this percentage of the set size to prune most dissimilar sets early.
_PREFIX_EXTENSION_PERCENT = 5
# Fixed weight added to each set's n-gram count, which caps the number of tiny sets per tile.
_SET_OVERHEAD = 64
_PROBE_BITS = 2**27


def jaccard_join(
    documents: DataFrame, n: int = 5, percent: int = 80, slice_ngrams: int = 1_000_000
) -> DataFrame:
    """Match documents whose ``n``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of other rows it matches). Text is split on ASCII whitespace and A-Z is
    lowercased. A text with fewer than ``n`` words is a single shingle. Shingles are compared by a 54-bit hash.
    Each task holds at most about ``2 * slice_ngrams`` n-grams.

    Null or blank text has an empty set and no matches. A row with a null id has no matches and a null component.
    Repeated rows count as exact duplicates. Different texts should not share an id, or their matches are merged.
    """
    if n < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 100"
        )
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    ngram_stats = materialize(
        texts.mapInArrow(
            partial(_compute_ngram_stats, n),
            "id long, size long, digest binary, counts binary",
        )
    )
    set_digests = ngram_stats.filter("counts IS NULL").selectExpr(
        "id", "size", "if(id IS NULL, NULL, digest) AS digest"
    )
    commonness = documents.sparkSession.sparkContext.broadcast(
        _compute_frequency_ranks(ngram_stats.filter("counts IS NOT NULL"))
    )
    duplicate_groups = materialize(group_exact_duplicates(set_digests, "size"))

    excluded_ids = materialize_with_count(
        set_digests.select("id").distinct().join(duplicate_groups, "id", "anti")
    )
    representatives = broadcast_or_bloom_join(
        texts.filter("id IS NOT NULL"), excluded_ids, "id", "anti"
    )
    prefixes = representatives.mapInArrow(
        partial(_extract_prefixes, n, percent, commonness),
        "id long, prefix array<long>",
    )
    members = materialize(
        _assign_candidate_blocks(
            _find_shared_postings(materialize(prefixes)), duplicate_groups, percent
        )
    )

    tiled_texts = _assign_texts_to_tiles(texts, members, slice_ngrams)
    schema = f"{tiled_texts.drop('text').schema.toDDL()}, ngrams array<long>"
    tiles = tiled_texts.mapInArrow(
        partial(_add_ngram_sets, n, commonness), schema
    ).select("*", F.inline("tiles"))
    earlier_blocks = F.sort_array(
        F.array_distinct(F.filter("tiles.block", lambda block: block < F.col("block")))
    )
    tiles = tiles.withColumn("earlier", earlier_blocks).drop("tiles")
    joined = with_components(
        set_digests,
        duplicate_groups,
        map_groups(tiles, TILE_KEYS, partial(_join_tile, percent), MATCH_COUNTS_SCHEMA),
    )
    return joined.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row per ``jaccard_join`` component: the one with the minimum id, with all its columns.

    Rows with a null id are always kept. If several rows share the retained id, the one whose JSON sorts last is kept.
    """
    components = (
        jaccard_join(documents, n, percent)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    components = components.agg(
        F.count("*").alias("rows"), F.min("component_id").alias("kept")
    )
    duplicate_ids = materialize_with_count(
        components.filter("rows > 1 OR kept != doc_id")
    )
    rows = documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    deduplicated = broadcast_or_bloom_join(rows, duplicate_ids, "doc_id", "anti")
    tied_ids = materialize_with_count(duplicate_ids.rows.filter("kept = doc_id"))
    if tied_ids.row_count:
        tied_rows = broadcast_or_bloom_join(rows, tied_ids, "doc_id", "semi").groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.unionByName(
            tied_rows.agg(F.max_by("row", F.to_json("row")).alias("row"))
        )
    return deduplicated.select("row.*")


def _iter_ngram_sets(
    texts: pa.Array, n: int, commonness: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield each text's sorted distinct n-grams, in global order if frequency ranks (``commonness``) are given."""
    row_indices, tokens = words(pc.ascii_lower(texts))
    vocabulary = tokens.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    indices = tokens.indices.to_numpy()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that n-grams never span two texts and a short text still fills one n-gram.
    positions = np.arange(len(row_indices)) + (n - 1) * row_indices
    total = len(row_indices) + (n - 1) * len(texts)
    hashes = np.zeros(total + n, np.uint64)
    word_lengths = np.zeros(total + n, np.int64)
    hashes[positions], word_lengths[positions] = (
        word_hashes[indices],
        pc.binary_length(tokens.dictionary).to_numpy()[indices],
    )
    ngram_hashes = np.zeros(total, np.uint64)
    ngram_lengths = np.zeros(total, np.int64)
    for offset in range(n):
        ngram_hashes = (
            (ngram_hashes ^ (ngram_hashes >> 32)) + hashes[offset : offset + total]
        ) * _HASH_MULTIPLIER
        ngram_lengths += word_lengths[offset : offset + total]
    # Longer words tend to be rarer, so length breaks ties among the many n-grams with counts below the noise floor.
    length_ranks = 31 - np.minimum(31, 2 * ngram_lengths // n)
    ngrams = (ngram_hashes >> (64 - _SHORTNESS_SHIFT)).view(np.int64) | (
        length_ranks << _SHORTNESS_SHIFT
    )
    if commonness is not None:
        ngrams |= (
            commonness[ngrams & (_CELLS - 1)].astype(np.int64) << _COMMONNESS_SHIFT
        )

    start = 0
    for word_count in np.bincount(row_indices, minlength=len(texts)).tolist():
        sorted_ngrams = np.sort(
            ngrams[start : start + max(word_count - n + 1, min(word_count, 1))]
        )
        yield sorted_ngrams[run_start_mask(sorted_ngrams)]
        start += word_count + n - 1


def _compute_ngram_stats(n: int, batches: Batches) -> Batches:
    """Yield each set's size and digest, followed by the task's n-gram counts as one row per strip ``id``."""
    counts = np.zeros(_CELLS, np.uint32)
    for batch in split_batches(batches):
        sets = list(_iter_ngram_sets(batch["text"], n))
        np.add.at(counts, np.concatenate(sets) & (_CELLS - 1), np.uint32(1))
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(ngrams) if len(ngrams) else None
                for ngrams in sets
            ],
            pa.binary(),
        )
        null_counts = pa.nulls(len(sets), pa.binary())
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": list(map(len, sets)),
                "digest": digests,
                "counts": null_counts,
            }
        )
    if counts.any():
        strips = [
            zstandard.compress(strip.tobytes(), 1)
            for strip in np.split(counts, _STRIPS)
        ]
        null_columns = {
            "size": pa.nulls(_STRIPS, pa.int64()),
            "digest": pa.nulls(_STRIPS, pa.binary()),
        }
        yield pa.record_batch(
            {"id": np.arange(_STRIPS), **null_columns, "counts": strips}
        )


def _compute_frequency_ranks(partial_counts: DataFrame) -> np.ndarray:
    """Return each cell's frequency rank: 0 if its count is within hash collision noise, else its log-scaled excess.

    Any global order produces the same matches. Ordering by frequency keeps boilerplate out of the prefixes.
    """

    def aggregate_ranks(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for strip, compressed in zip(batch["id"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(
                    zstandard.decompress(compressed.as_buffer()), np.uint32
                )
                totals[strip] = totals.get(strip, 0) + counts.astype(np.int64)
        for strip, total in totals.items():
            noise_floor = np.median(total)
            excess = np.maximum(total - noise_floor, 0) // (
                6 * np.sqrt(noise_floor + 1)
            )
            ranks = np.minimum(15, np.ceil(np.log2(excess + 1))).astype(np.uint8)
            yield pa.record_batch({"strip": [strip], "levels": [ranks.tobytes()]})

    ranks = np.zeros((_STRIPS, _CELLS // _STRIPS), np.uint8)
    strip_ranks = (
        partial_counts.select("id", "counts")
        .repartition("id")
        .mapInArrow(aggregate_ranks, "strip long, levels binary")
    )
    for strip, rank_bytes in strip_ranks.collect():
        ranks[strip] = np.frombuffer(rank_bytes, np.uint8)
    return ranks.ravel()


def _extract_prefixes(
    n: int, percent: int, commonness: Broadcast, batches: Batches
) -> Batches:
    """Yield each set's prefix: one more n-gram than a similar set can be missing, plus the prefix extension."""
    for batch in split_batches(batches):
        prefixes = [
            ngrams[
                : len(ngrams) * (100 - percent) // 100
                + 1
                + len(ngrams) * _PREFIX_EXTENSION_PERCENT // 100
            ]
            for ngrams in _iter_ngram_sets(batch["text"], n, commonness.value)
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "prefix": to_list_array(
                    np.concatenate(prefixes), list(map(len, prefixes))
                ),
            }
        )


def _find_shared_postings(prefixes: DataFrame) -> DataFrame:
    """Return (``id``, ``ngram``) postings for n-grams in several prefixes, with the n-gram's minimum id as ``block``.

    To avoid skew, an n-gram's postings are shuffled to a single task only if the counts show that it is rare.
    """
    postings = prefixes.select("id", F.explode("prefix").alias("ngram"))
    is_common = F.shiftright("ngram", _COMMONNESS_SHIFT) > 0
    rare = postings.filter(~is_common)
    common = postings.filter(is_common)
    ngram_window = Window.partitionBy("ngram")
    rare = rare.withColumns(
        {
            "block": F.min("id").over(ngram_window),
            "last": F.max("id").over(ngram_window),
        }
    )
    id_bounds = common.groupBy("ngram").agg(
        F.min("id").alias("block"), F.max("id").alias("last")
    )
    return (
        rare.unionByName(join_dimension(common, id_bounds, "ngram", "inner"))
        .filter("block < last")
        .drop("last")
    )


def _assign_candidate_blocks(
    shared_postings: DataFrame, duplicate_groups: DataFrame, percent: int
) -> DataFrame:
    """Assign each set to every ``block`` that could contain the first n-gram it shares with a similar set.

    The prefix extension guarantees that more shared n-grams follow that one in both prefixes. A set's last few
    shared n-grams can therefore be skipped, and a set that shares only a short passage is assigned to no block.
    """
    block_lists = shared_postings.groupBy("id").agg(
        F.sort_array(F.collect_set(F.struct("ngram", "block")))["block"].alias("blocks")
    )
    num_trailing = F.expr(
        f"(size * {percent} div 100) * {_PREFIX_EXTENSION_PERCENT} div 100"
    )
    candidate_blocks = F.slice(
        "blocks", 1, F.greatest(F.size("blocks") - num_trailing, F.lit(0)).cast("int")
    )
    block = F.explode(F.array_distinct(candidate_blocks)).alias("block")
    return block_lists.join(duplicate_groups, "id").select(
        "id", "size", "copies", block
    )


def _assign_texts_to_tiles(
    texts: DataFrame, members: DataFrame, slice_ngrams: int
) -> DataFrame:
    """Return the ``text`` and list of ``tiles`` for each set that belongs to at least one block."""
    tiles = assign_tiles(members, F.col("size") + _SET_OVERHEAD, slice_ngrams).groupBy(
        "id"
    )
    tiles = tiles.agg(
        F.max("copies").alias("copies"),
        F.collect_set(F.struct(*TILE_KEYS, "second")).alias("tiles"),
    )
    candidates = broadcast_or_bloom_join(
        texts, materialize_with_count(members.select("id").distinct()), "id", "semi"
    )
    return candidates.groupBy("id").agg(F.max("text").alias("text")).join(tiles, "id")


def _add_ngram_sets(n: int, commonness: Broadcast, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        sets = list(_iter_ngram_sets(batch["text"], n, commonness.value))
        yield batch.drop_columns("text").append_column(
            "ngrams", to_list_array(np.concatenate(sets), list(map(len, sets)))
        )


def _join_tile(percent: int, tile: pa.RecordBatch) -> Batches:
    sizes = tile["ngrams"].value_lengths().to_numpy().astype(np.int64)
    paths, vocab_size = _reindex_shared_ngrams(
        tile["ngrams"].flatten().to_numpy(), sizes
    )
    group_keys = list(
        zip(tile["second"].to_pylist(), map(tuple, tile["earlier"].to_pylist()))
    )
    candidates = [
        member
        for member, path in enumerate(paths)
        if 100 * len(path) >= percent * sizes[member]
    ]
    if len(candidates) < 2:
        return
    order = sorted(
        candidates,
        key=lambda member: (group_keys[member], paths[member].astype(">u4").tobytes()),
    )
    tile, sizes = tile.drop_columns("ngrams").take(order), sizes[order]
    paths, group_keys = [paths[member] for member in order], [
        group_keys[member] for member in order
    ]
    limits = comparison_limits(tile)
    accumulator = MatchAccumulator(tile["id"].to_numpy(), tile["copies"].to_numpy())

    # Sets with the same earlier blocks share a tree. Probes already compared in one of those blocks skip that tree.
    trees = []
    for (_, earlier_blocks), group in itertools.groupby(
        range(len(order)), key=group_keys.__getitem__
    ):
        start, *rest = group
        members = range(start, start + len(rest) + 1)
        if limits[members[-1]]:
            trees.append(
                (
                    PrefixTree(paths, sizes, members, percent),
                    set(earlier_blocks),
                    limits[members[-1]],
                )
            )

    batch_size = max(1, _PROBE_BITS // vocab_size)
    for start in range(0, limits[-1], batch_size):
        probes = Probes.of(
            paths, range(start, min(start + batch_size, limits[-1])), vocab_size
        )
        for tree, seen_blocks, limit in trees:
            probe_indices = [
                probe
                for probe in range(start, min(start + batch_size, limit))
                if seen_blocks.isdisjoint(group_keys[probe][1])
            ]
            for member, matches in tree.search(
                probes, np.array(probe_indices, np.int64)
            ):
                accumulator.link(member, matches)
    yield accumulator.rows()


def _reindex_shared_ngrams(
    ngrams: np.ndarray, sizes: np.ndarray
) -> tuple[list[np.ndarray], int]:
    """Drop n-grams that occur in only one set and reindex the rest in order. Return the sets and vocabulary size."""
    _, ngram_ids, counts = np.unique(ngrams, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    keep_mask = is_shared[ngram_ids]
    end_offsets = np.cumsum(keep_mask)[np.cumsum(sizes) - 1]
    return np.split(
        (np.cumsum(is_shared) - 1)[ngram_ids[keep_mask]], end_offsets[:-1]
    ), int(is_shared.sum())
