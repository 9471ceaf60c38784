"""A compact suffix encoding for shuffles, and a multikey quicksort to order the suffixes.

Only the first ``length`` bytes of a suffix matter, but shuffling those for every suffix would multiply the corpus
size by ``length``. Instead, each suffix is keyed by its minimiser (Roberts et al., 2004): the ``lead``-byte substring
with the smallest hash within those bytes. Equal suffixes have the same minimiser at the same offset, and adjacent
suffixes usually share one. Those that do are shuffled as one bundle: the minimiser and the text on both sides of it.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.batches import run_start_mask

# Long enough that unrelated texts rarely share a minimiser.
_PREFIX_BYTES = 24
# Number of suffixes bundled at a time, chosen to keep the working set in the CPU cache.
_CHUNK_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**24 - 1)


class BundleLayout:
    """The record layout of bundles whose suffixes are compared on their first ``length`` bytes.

    A bundle's ``context`` holds its minimiser at index ``reach``, surrounded by ``before`` and ``after`` bytes of
    text, and is zero-padded elsewhere. ``position`` is the minimiser's byte offset in its document.
    """

    def __init__(self, length: int) -> None:
        if not 0 < length <= 4096:
            raise ValueError("the length of a repeat must be between 1 and 4096 bytes")
        self.length = length
        self.lead = min(_PREFIX_BYTES, (length + 3) // 4)
        self.reach = length - self.lead
        self.width = -(-(length + self.reach) // 8) * 8
        self.dtype = np.dtype(
            [
                ("context", "u1", self.width),
                ("before", "i2"),
                ("after", "i2"),
                ("position", "i4"),
                ("doc_id", "i8"),
            ]
        )

    def lead_positions(self, data: np.ndarray) -> np.ndarray:
        """Return the offset in ``data`` of each full-length suffix's minimiser, taking the leftmost on ties."""
        count = len(data) - self.lead + 1
        prefixes = np.ndarray(
            count, "<u8", np.pad(data, (0, 8)), strides=1
        ) & np.uint64(256 ** min(8, self.lead) - 1)
        ranks = (prefixes * _HASH_MULTIPLIER & ~_POSITION_MASK) | np.arange(
            count, dtype=np.uint64
        )
        window_size = 1
        while window_size <= self.reach:
            step = min(window_size, self.reach + 1 - window_size)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            window_size += step
        return (ranks & _POSITION_MASK).view(np.int64)

    def bundle(
        self, doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield bundles that contain each full-length suffix of the concatenated texts in ``data`` exactly once."""
        for base in range(0, len(data) - self.length + 1, _CHUNK_SIZE):
            chunk = data[base : base + _CHUNK_SIZE + self.length - 1]
            positions = self.lead_positions(chunk)
            first = np.flatnonzero(run_start_mask(positions))
            last, positions = np.append(first[1:], len(positions)) - 1, positions[first]
            rows = np.searchsorted(offsets, base + positions, "right") - 1
            first = np.maximum(first, offsets[rows] - base)
            last = np.minimum(last, offsets[rows + 1] - base - self.length)
            first, last, positions, rows = (
                values[first <= last] for values in (first, last, positions, rows)
            )

            bundles = np.empty(len(positions), self.dtype)
            bundles["before"], bundles["after"] = (
                positions - first,
                last + self.reach - positions,
            )
            bundles["doc_id"], bundles["position"] = (
                doc_ids[rows],
                base + positions - offsets[rows],
            )
            contexts = sliding_window_view(
                np.pad(chunk, (self.reach, self.width)), self.width
            )[positions]
            bundles["context"] = contexts * self._filled(bundles)
            yield bundles

    def leads(self, bundles: np.ndarray) -> np.ndarray:
        """Return the minimisers as a byte matrix with one row per bundle."""
        return np.ascontiguousarray(bundles["context"][:, self.reach : self.length])

    def extents(self, bundles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document id, start and end of the span covered by each bundle's suffixes."""
        position = bundles["position"].astype(np.int64)
        return (
            bundles["doc_id"],
            position - bundles["before"],
            position + self.lead + bundles["after"],
        )

    def pack(self, bundles: np.ndarray) -> tuple[bytes, bytes]:
        """Serialise bundles into two buffers that compress well: numeric fields by byte plane, and unpadded text."""
        metadata = bundles.view(np.uint8).reshape(len(bundles), -1)[:, self.width :]
        return metadata.T.tobytes(), bundles["context"][self._filled(bundles)].tobytes()

    def unpack(self, metadata: Iterable[bytes], texts: Iterable[bytes]) -> np.ndarray:
        """Deserialise any number of ``pack`` outputs into one array of bundles."""
        metadata_size = self.dtype.itemsize - self.width
        planes = [
            np.frombuffer(buffer, np.uint8).reshape(metadata_size, -1)
            for buffer in (b"", *metadata)
        ]
        bundles = (
            np.pad(np.hstack(planes).T, ((0, 0), (self.width, 0)))
            .ravel()
            .view(self.dtype)
        )
        bundles["context"][self._filled(bundles)] = np.frombuffer(
            b"".join(texts), np.uint8
        )
        return bundles

    def _filled(self, bundles: np.ndarray) -> np.ndarray:
        index = np.arange(self.width, dtype=np.int16)
        return (index >= self.reach - bundles["before"][:, None]) & (
            index < self.length + bundles["after"][:, None]
        )


def content_hashes(bundles: np.ndarray) -> np.ndarray:
    """Hash each bundle's text to group candidate duplicates. A matching hash is never treated as proof of equality."""
    words = bundles["context"].view(np.uint64)
    factors = np.cumprod(np.full(words.shape[1], _HASH_MULTIPLIER))
    return (
        words @ factors
        + (bundles["before"].astype(np.uint64) << 16)
        + bundles["after"].astype(np.uint64)
    )


def split_duplicates(bundles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split bundles into first occurrences, in corpus order, and duplicates that occur later in the corpus."""
    corpus_order = np.lexsort((bundles["position"], bundles["doc_id"]))
    hashes = content_hashes(bundles)
    order = corpus_order[np.argsort(hashes[corpus_order], kind="stable")]
    is_first = run_start_mask(hashes[order])
    candidate_rows = order[~is_first]
    later = bundles[candidate_rows]
    earliest = bundles[order[is_first][np.cumsum(is_first) - 1][~is_first]]
    is_duplicate = (
        later["context"].view(np.uint64) == earliest["context"].view(np.uint64)
    ).all(axis=1)
    is_duplicate &= (later["before"] == earliest["before"]) & (
        later["after"] == earliest["after"]
    )
    location_differs = (later["doc_id"] != earliest["doc_id"]) | (
        later["position"] != earliest["position"]
    )
    keep_mask = np.ones(len(bundles), bool)
    keep_mask[candidate_rows[is_duplicate]] = False
    return (
        bundles[corpus_order[keep_mask[corpus_order]]],
        later[is_duplicate & location_differs],
    )


def multikey_quicksort(
    strings: np.ndarray, groups: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix (Bentley and Sedgewick, 1997), within runs of equal ``groups`` if given.

    Returns the stable sort order and a mask of the sorted positions where a new distinct string begins.
    Each range is partitioned three ways on eight bytes of a pivot, and only the equal partition advances to the next
    eight bytes. All unsorted ranges are processed together in one vectorised step.
    """
    count = len(strings)
    digits = (
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )
    order = np.arange(count)
    depth = np.zeros(count, np.int64)
    is_first = run_start_mask(depth if groups is None else groups)
    positions = np.arange(count)
    rng = np.random.default_rng(0)
    while True:
        range_starts = np.flatnonzero(is_first[positions])
        sizes = np.diff(range_starts, append=len(positions))
        is_unsorted = (sizes > 1) & (depth[positions[range_starts]] < digits.shape[1])
        if not is_unsorted.any():
            return order, is_first
        positions = positions[np.repeat(is_unsorted, sizes)]
        sizes = sizes[is_unsorted]
        rows = order[positions]
        digit = digits[rows, depth[positions]]
        pivot = np.repeat(
            digit[np.cumsum(sizes) - 1 - rng.integers(2**31) % sizes], sizes
        )
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (digit >= pivot)
            + (digit > pivot)
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions], is_first[positions] = rows[permutation], run_start_mask(
            partition_ids[permutation]
        )
        depth[positions] += (digit == pivot)[permutation]
