"""Helpers for processing Arrow batches in size-bounded chunks within Spark tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

# Arrays derived from a batch of text use roughly 20x its size in memory.
_MAX_BATCH_BYTES = 2**21
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches that Spark sends to Python, unless the session already sets a limit.

    With the 64 MB default, each task holds several times that off-heap. The setting is not restored because results
    are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_MAX_BATCH_BYTES))


def split_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into chunks of a few megabytes of ``column``, preserving row order. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in iter_run_bounds(
            (np.cumsum(sizes, dtype=np.int64) - sizes) // _MAX_BATCH_BYTES
        ):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at index 0 and wherever any key differs from its previous value."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def iter_run_bounds(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the start and (exclusive) end index of each run of equal keys."""
    return itertools.pairwise(
        [*np.flatnonzero(run_start_mask(*keys)).tolist(), len(keys[0])]
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the ``len(texts) + 1`` boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on ASCII whitespace and return each word's row index and the dictionary-encoded words, in order."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return (
        pc.list_parent_indices(token_lists).to_numpy()[non_empty],
        tokens.filter(non_empty).dictionary_encode(),
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: Sequence[int]) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
) -> DataFrame:
    """Group by the integer columns ``keys`` and apply ``func`` to each group. The caller must bound the group size.

    Many groups are sent to Python in one Arrow batch, so small groups cost far less than with ``applyInArrow``.
    """

    def iter_group_slices(
        batches: Batches,
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in iter_run_bounds(*key_columns):
                yield [column[start] for column in key_columns], batch.slice(
                    start, end - start
                )

    def apply_to_groups(batches: Batches) -> Batches:
        for _, group in itertools.groupby(
            iter_group_slices(batches), key=lambda keyed_slice: keyed_slice[0]
        ):
            yield from func(
                pa.concat_batches([batch_slice for _, batch_slice in group])
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(apply_to_groups, schema)
    )
