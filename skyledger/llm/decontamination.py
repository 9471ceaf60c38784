"""Finding benchmark items inside documents, by SimHash of item-sized windows. Built-in functions only.

Windows and items get 64-bit SimHash fingerprints of their weighted word shingles (Charikar, 2002). Multi-index
hashing (Norouzi et al., 2012) pairs all fingerprints within a Hamming radius, and the exact weighted Jaccard
similarity decides each pair.

Fingerprinting every window at every item size would cost thousands of operations per word. But a window can only
reach a similarity of t if a share t of its shingles occurs in items of its size, so the others are passed over.
That changes no result. Of the corpus, only the places of such shingles and the texts with such a window are shuffled.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.columns import document_key, let
from skyledger.llm.joins import broadcast_or_bloom_join
from skyledger.operators.joins import join_dimension
from skyledger.sources.files import WriteResult
from skyledger.sources.scratch import materialize, materialize_with_count

_FINGERPRINT_BITS = 64
# The weight of a shingle that at most one item holds. Wording that many items share weighs less.
_MAX_SHINGLE_WEIGHT = 1000


@dataclass(frozen=True)
class MatchConfig:
    """When a window matches an item, and into how many ``blocks`` the index cuts a fingerprint.

    At a ``similarity`` of 0.8 fingerprints differ in 10 bits on average, and in more than 17 for one pair in 160.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if not (
            0 < self.similarity <= 1
            and self.shingle_words > 0
            and self.radius >= 0
            and 2 <= self.blocks <= _FINGERPRINT_BITS
        ):
            raise ValueError(f"{self} is out of range")


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Each row's ``doc_id``, whether its ``text`` is ``contaminated``, and by how many different items (``n_items``).

    ``item_id``, ``similarity`` and ``first_word`` describe the best match, and are null without one. Ties go to the
    least item id, then to the earliest window. Words are runs of letters, marks and digits, in any case. A window has
    as many words as the item, or all words of a shorter document.

    Texts that are null or shorter than one shingle match nothing, on either side. Items with the same words count
    once, under their least id. Every row gets its own result, also if its id is null or repeated.
    """
    best = F.min(
        F.struct((-F.col("similarity")).alias("distance"), "item_id", "first_word")
    )
    leaks = _find_verified_matches(documents, benchmark, matching).groupBy("key")
    leaks = leaks.agg(F.count_distinct("item").alias("n_items"), best.alias("best"))
    return broadcast_or_bloom_join(
        documents.select(document_key().alias("key")),
        materialize_with_count(leaks),
        "key",
        "left",
    ).select(
        "key.doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        (-F.col("best.distance")).alias("similarity"),
        "best.first_word",
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows that ``find_leaks`` finds clean, with all their columns."""
    leaking = materialize_with_count(
        _find_verified_matches(documents, benchmark, matching).select("key").distinct()
    )
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return broadcast_or_bloom_join(keyed, leaking, "key", "anti").select("row.*")


def build_hamming_index(fingerprints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """The rows once for every ``probe`` under which a ``fingerprint`` of their ``size`` must find them.

    Fingerprints within the radius differ by at most ``radius // blocks`` bits in at least one block, so each block
    is listed with all its values that near.
    """
    flips = [
        F.lit(
            [
                sum(1 << bit for bit in bits)
                for bits in _subsets(range(width), radius // blocks)
            ]
        ).cast("array<long>")
        for _, width in _block_layout(blocks)
    ]
    probes = build_hamming_probes(fingerprints, blocks).withColumn(
        "flip", F.explode(F.array(*flips)[F.col("probe.block")])
    )
    near = F.col("probe").withField(
        "value", F.col("probe.value").bitwiseXOR(F.col("flip"))
    )
    return probes.withColumn("probe", near).drop("flip")


def build_hamming_probes(fingerprints: DataFrame, blocks: int) -> DataFrame:
    """The rows once for each block of their ``fingerprint``, with the ``probe`` to look up in a ``hamming_index``."""
    probes = [
        F.struct("size", F.lit(number).alias("block"), value.alias("value"))
        for number, value in enumerate(_block_values(F.col("fingerprint"), blocks))
    ]
    return fingerprints.withColumn("probe", F.explode(F.array(*probes)))


def _block_layout(count: int) -> list[tuple[int, int]]:
    edges = [_FINGERPRINT_BITS * number // count for number in range(count + 1)]
    return [(start, end - start) for start, end in itertools.pairwise(edges)]


def _block_values(bits: Column, count: int) -> list[Column]:
    return [
        F.shiftrightunsigned(bits, start).bitwiseAND(2**width - 1)
        for start, width in _block_layout(count)
    ]


def _subsets(bits: range, most: int) -> list[tuple[int, ...]]:
    return [
        subset
        for size in range(most + 1)
        for subset in itertools.combinations(bits, size)
    ]


def _find_verified_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Every verified pair of a window (``key``, ``first_word``) and an ``item``, with its ``similarity``."""
    item_shingles = materialize(
        _build_benchmark_shingles(benchmark, matching.shingle_words)
    )
    weights = materialize_with_count(item_shingles.select("hash", "weight").distinct())
    sizes = materialize_with_count(item_shingles.select("hash", "size").distinct())
    items = materialize(_compute_simhashes(item_shingles, "item", "item_id", "size"))
    index = build_hamming_index(
        items.select("item", "size", "fingerprint"), matching.radius, matching.blocks
    )
    index = materialize_with_count(
        index.select("probe", "item", F.col("fingerprint").alias("item_fingerprint"))
    )

    shingles = _explode_shingles(
        _extract_candidate_windows(documents, sizes, matching), matching.shingle_words
    ).drop("words")
    weighted = broadcast_or_bloom_join(shingles, weights, "hash", "left").fillna(
        {"weight": _MAX_SHINGLE_WEIGHT}
    )
    windows = _compute_simhashes(weighted, "key", "size", "first_word")
    near = broadcast_or_bloom_join(
        build_hamming_probes(windows, matching.blocks), index, "probe"
    )
    difference = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    block_radius = matching.radius // matching.blocks
    close_blocks = [
        F.bit_count(bits) <= block_radius
        for bits in _block_values(difference, matching.blocks)
    ]
    # A pair may meet in several blocks. It goes on from the first of them only.
    first_meeting = (
        F.array_position(F.array(*close_blocks), True) == F.col("probe.block") + 1
    )
    candidates = near.filter(
        (F.bit_count(difference) <= matching.radius) & first_meeting
    )

    item_bags = items.select("item", "item_id", F.col("bag").alias("item_bag"))
    pairs = join_dimension(
        candidates.select("key", "first_word", "item", "bag"),
        item_bags,
        "item",
        "inner",
    )
    scored = pairs.withColumn(
        "similarity", _weighted_jaccard(F.col("bag"), F.col("item_bag"))
    )
    return scored.filter(F.col("similarity") >= matching.similarity).drop(
        "bag", "item_bag"
    )


def _tokenize_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _explode_shingles(rows: DataFrame, width: int) -> DataFrame:
    """The rows once for each ``shingle`` of their ``words``, with its ``position`` and ``hash``."""
    last = F.size("words") - width
    placed = rows.withColumn(
        "position", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    )
    words = [F.get("words", F.col("position") + step) for step in range(width)]
    return placed.withColumns(
        {"hash": F.xxhash64(*words), "shingle": F.concat_ws(" ", *words)}
    )


def _build_benchmark_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """The shingles of each distinct ``item`` with their ``weight``, and how many the item has as its ``size``."""
    items = benchmark.groupBy(_tokenize_words("text").alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    items = items.withColumns(
        {"item": F.xxhash64("words"), "size": F.size("words") - width + 1}
    )
    shingles = _explode_shingles(items, width).drop("words", "position")
    weight = F.round(_MAX_SHINGLE_WEIGHT / (1 + F.ln(F.count_distinct("item")))).cast(
        "long"
    )
    return join_dimension(
        shingles, shingles.groupBy("hash").agg(weight.alias("weight")), "hash", "inner"
    )


def _extract_candidate_windows(
    documents: DataFrame, sizes: WriteResult, matching: MatchConfig
) -> DataFrame:
    """The ``words`` of every window that holds enough shingles of items of its ``size`` to match one."""
    texts = documents.select(document_key().alias("key"), "text")
    places = _find_window_positions(texts, sizes, matching).groupBy("key")
    places = materialize_with_count(
        places.agg(
            F.collect_list(F.struct("size", "first_word", "span")).alias("windows")
        )
    )
    suspects = broadcast_or_bloom_join(
        texts, WriteResult(places.rows.select("key"), places.row_count), "key", "semi"
    )
    # Grouping by the key alone leaves a text's windows in one task, so their many shingles need no shuffle.
    together = suspects.unionByName(places.rows, allowMissingColumns=True).groupBy(
        "key"
    )
    worded = together.agg(
        F.max("windows").alias("windows"), _tokenize_words(F.max("text")).alias("words")
    )
    words = F.slice(
        "words", F.col("first_word") + 1, F.col("span") + matching.shingle_words - 1
    )
    return worded.select("key", "words", F.inline("windows")).select(
        "key", "size", "first_word", words.alias("words")
    )


def _find_window_positions(
    texts: DataFrame, sizes: WriteResult, matching: MatchConfig
) -> DataFrame:
    """The ``first_word`` of each such window, and the number of its shingles as ``span``.

    A shingle travels as a few numbers, without its text, also when the benchmark is too large to be broadcast.
    """
    shingles = _explode_shingles(
        texts.select("key", _tokenize_words("text").alias("words")),
        matching.shingle_words,
    )
    total = (F.size("words") - matching.shingle_words + 1).alias("total")
    hits = (
        broadcast_or_bloom_join(
            shingles.select("key", "position", "hash", total), sizes, "hash"
        )
        .drop("hash")
        .distinct()
    )
    position = F.col("position")
    span = F.col("span")
    spare = F.col("spare")
    hits = hits.withColumn("span", F.least("size", "total"))
    hits = hits.withColumn(
        "spare", F.floor(span * (1 - matching.similarity) + 1e-9).cast("int")
    )

    in_order = Window.partitionBy("key", "size").orderBy("position")
    earliest = F.greatest(
        position - spare, F.lag("position", default=-1).over(in_order) + 1
    )
    hits = hits.withColumns(
        {"earliest": earliest, "number": F.row_number().over(in_order)}
    )
    # Hit n and hit n + needed - 1 are neighbours among the hits with the same remainder.
    stride = span - spare - 1
    strided = Window.partitionBy(
        "key", "size", F.col("number") % F.greatest(stride, F.lit(1))
    ).orderBy("number")
    last_needed = F.when(stride > 0, F.lead("position").over(strided)).otherwise(
        position
    )
    hits = hits.withColumn("last_needed", last_needed).filter("last_needed IS NOT NULL")

    first = F.greatest("earliest", F.col("last_needed") - span + 1)
    last = F.least(position, F.col("total") - span)
    starts = F.explode(F.when(first <= last, F.sequence(first, last)))
    return hits.select("key", "size", "span", starts.alias("first_word"))


def _compute_simhashes(shingles: DataFrame, *keys: str) -> DataFrame:
    """Per key the SimHash ``fingerprint`` of its shingles, and their ``bag``: each with the sum of its weights."""
    masses = shingles.groupBy(*keys, "shingle", "hash").agg(
        F.sum("weight").alias("mass")
    )
    votes = [
        F.sum(F.getbit("hash", F.lit(bit)) * F.col("mass"))
        for bit in range(_FINGERPRINT_BITS)
    ]
    counted = masses.groupBy(*keys).agg(
        F.array(*reversed(votes)).alias("votes"),
        F.sum("mass").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("shingle", "mass"))).alias("bag"),
    )

    def append_bit(bits: Column, vote: Column) -> Column:
        return F.shiftleft(bits, 1).bitwiseOR((2 * vote > F.col("total")).cast("long"))

    return counted.select(
        *keys,
        F.aggregate("votes", F.lit(0).cast("long"), append_bit).alias("fingerprint"),
        "bag",
    )


def _weighted_jaccard(one: Column, other: Column) -> Column:
    def total(bag: Column) -> Column:
        return F.aggregate(
            F.map_values(bag), F.lit(0).cast("long"), lambda so_far, mass: so_far + mass
        )

    shared = total(
        F.map_zip_with(
            one, other, lambda _, a, b: F.least(F.zeroifnull(a), F.zeroifnull(b))
        )
    )
    return let(shared, lambda common: common / (total(one) + total(other) - common))
