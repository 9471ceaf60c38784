"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing."""

import bisect
import math
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import Batches, map_groups
from skyledger.sources.scratch import materialize_with_count

# Cost in tokens per sequence length: a fixed overhead, the length itself and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_SCHEMA = "doc_id long, token_start long, n_tokens long, sequence_id long, capacity long, offset long"


class PackingResult(NamedTuple):
    """The bin index and offset of each item, and the capacity of each bin."""

    bins: np.ndarray
    offsets: np.ndarray
    capacities: np.ndarray


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Pack documents of ``n_tokens`` tokens into sequences whose allowed lengths are the keys of ``costs``.

    Returns one row per piece: ``n_tokens`` tokens of ``doc_id`` starting at ``token_start``, placed at ``offset`` in
    sequence ``sequence_id`` of length ``capacity``. Only documents over the maximum length are split, into full
    sequences and a remainder. Pieces are hash-partitioned into shards of about ``shard_pieces``, and each shard is
    packed independently.

    A document with null, zero or negative ``n_tokens`` gets one row with zero tokens and a null sequence. Rows with
    null or duplicate ids are still packed. Pieces of equal length are placed in ascending id order.
    """
    if not costs or min(costs) < 1:
        raise ValueError("give at least one sequence length, and only positive ones")
    max_length = max(costs)
    doc_lengths = lengths.select(
        F.col("doc_id").cast("long"),
        F.greatest("n_tokens", F.lit(0)).cast("long").alias("total"),
    )
    # Number duplicate rows to spread them across shards in a way that is deterministic across task retries.
    numbered = (
        doc_lengths.groupBy("doc_id", "total")
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    piece_size = F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    split_docs = numbered.withColumn("token_start", F.explode(starts)).withColumn(
        "n_tokens", piece_size
    )
    pieces, num_pieces = materialize_with_count(
        split_docs.select("doc_id", "token_start", "n_tokens", "total", "copy")
    )

    shards = max(1, math.ceil(num_pieces / shard_pieces))
    sharded = pieces.filter("n_tokens > 0").withColumn(
        "shard", F.pmod(F.xxhash64(*pieces.columns), shards)
    )
    placements = map_groups(
        sharded.drop("total", "copy"),
        ["shard"],
        partial(_pack_shard, dict(costs), shards),
        _PLACEMENT_SCHEMA,
    )
    return placements.unionByName(
        pieces.filter("n_tokens = 0").drop("total", "copy"), allowMissingColumns=True
    )


def pack_best_fit(sizes: np.ndarray, costs: Mapping[int, float]) -> PackingResult:
    """Pack items, sorted by descending size, into bins with the capacities and costs in ``costs``.

    Each item goes into the open bin where it leaves the least free space, regardless of capacity. If none fits, a
    new bin is opened at the capacity with the lowest cost per token that this item and the remaining ones can fill.
    Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    ascending_sizes = sizes[::-1].tolist()
    prefix_sums = np.concatenate([[0], np.cumsum(ascending_sizes)]).tolist()

    def estimate_cost_per_token(capacity: int, size: int, num_remaining: int) -> float:
        num_fitting = bisect.bisect_right(
            ascending_sizes, capacity - size, hi=num_remaining
        )
        max_items = (capacity - size) // ascending_sizes[0]
        max_fill = min(
            prefix_sums[num_fitting], max_items * ascending_sizes[num_fitting - 1]
        )
        return costs[capacity] / min(capacity, size + max_fill)

    allowed_capacities = sorted(costs)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    loads, bins, offsets = [], [], []
    for num_placed, size in enumerate(sizes.tolist(), start=1):
        position = bisect.bisect_left(free_spaces, size)
        if position < len(free_spaces):
            free_space = free_spaces[position]
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[position]
        else:
            candidate_capacities = allowed_capacities[
                bisect.bisect_left(allowed_capacities, size) :
            ]
            free_space = min(
                candidate_capacities,
                key=partial(
                    estimate_cost_per_token,
                    size=size,
                    num_remaining=len(sizes) - num_placed,
                ),
            )
            bin_index = len(loads)
            loads.append(0)
        bins.append(bin_index)
        offsets.append(loads[bin_index])
        loads[bin_index] += size
        if not bins_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_index)

    capacities = [
        min(
            allowed_capacities[bisect.bisect_left(allowed_capacities, load) :],
            key=costs.get,
        )
        for load in loads
    ]
    return PackingResult(
        *(np.array(values, np.int64) for values in (bins, offsets, capacities))
    )


def _pack_shard(
    costs: Mapping[int, float], shards: int, pieces: pa.RecordBatch
) -> Batches:
    pieces = pieces.sort_by(
        [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
    )
    bins, offsets, capacities = pack_best_fit(pieces["n_tokens"].to_numpy(), costs)
    piece_columns = {
        name: pieces[name] for name in ("doc_id", "token_start", "n_tokens")
    }
    sequence_ids = bins * shards + pieces["shard"].to_numpy()
    yield pa.record_batch(
        {
            **piece_columns,
            "sequence_id": sequence_ids,
            "capacity": capacities[bins],
            "offset": offsets,
        }
    )
