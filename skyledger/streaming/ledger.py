"""Persistent index of the record IDs a stream has seen, used to deduplicate micro-batches without a full scan.

Each micro-batch writes a segment: its IDs, partitioned into ranges of roughly equal size. A lookup reads only the
ranges its IDs fall into, so a late duplicate of an old record scans one range rather than all history since. Segments
are compacted on a binary counter schedule: every second batch merges the previous one, every fourth the previous three,
and so on. After n batches, at most log2(n) + 1 segments are active, and no ID has been written more times than that.
"""

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.parallel import run_concurrently
from skyledger.sources import storage
from skyledger.sources.files import write_table

IDS_PER_RANGE = 1_000_000


@dataclass(frozen=True)
class _Segment:
    """Metadata for up to ``count`` IDs between ``first`` and ``last``, written by micro-batch ``increment``."""

    increment: int
    first: int
    last: int
    count: int

    def range_of_id(self) -> Column:
        """Return the range partition for ``record_id``, or null if it is outside the segment's bounds."""
        num_ranges = self.count // IDS_PER_RANGE + 1
        shift = min(63, ((self.last - self.first) // num_ranges).bit_length())
        return F.when(
            F.col("record_id").between(self.first, self.last),
            F.shiftright("record_id", shift),
        )


@dataclass(frozen=True)
class IdLedger:
    """Record ID index stored in ``folder``. It must receive every micro-batch of a single stream, in order."""

    spark: SparkSession
    folder: str

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record a micro-batch's IDs and return those already seen in earlier batches. Idempotent."""
        segment_dir = f"{self.folder}/{batch_id}"
        if not storage.exists(self.spark, f"{segment_dir}/segment.json"):
            storage.register_owned_dir(self.spark, segment_dir)
            self._add_segment(
                batch_df.select("record_id").dropna(), batch_id, segment_dir
            )
        return self._ids(f"{segment_dir}/repeats")

    def candidates(self, ids_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the IDs recorded before ``batch_id`` that share a range partition with any of the given IDs."""
        segments = self._segments(batch_id)
        matched_ranges = (
            ids_df.agg(
                *(F.collect_set(segment.range_of_id()) for segment in segments)
            ).first()
            if segments
            else ()
        )
        partition_dirs = [
            f"{self.folder}/{segment.increment}/ids/range={range_id}"
            for segment, range_ids in zip(segments, matched_ranges)
            for range_id in range_ids
        ]
        return self._ids(
            *(path for path in partition_dirs if storage.exists(self.spark, path))
        )

    def _add_segment(self, ids_df: DataFrame, batch_id: int, segment_dir: str) -> None:
        to_compact = [
            older
            for older in self._segments(batch_id)
            if older.increment >= batch_id & (batch_id + 1)
        ]
        batch_segment = _Segment(
            batch_id,
            *ids_df.agg(F.min("record_id"), F.max("record_id"), F.count("*")).first(),
        )
        non_empty = [seg for seg in (batch_segment, *to_compact) if seg.count]
        bounds = [bound for seg in non_empty for bound in (seg.first, seg.last)] or [0]
        segment = _Segment(
            batch_id, min(bounds), max(bounds), sum(seg.count for seg in non_empty)
        )

        duplicates_df = self.candidates(ids_df, batch_id).join(
            ids_df.distinct(), "record_id", "semi"
        )
        merged_df = ids_df.distinct().union(
            self._ids(*(f"{self.folder}/{older.increment}/ids" for older in to_compact))
        )
        writer = (
            merged_df.withColumn("range", segment.range_of_id())
            .hint("rebalance", "range")
            .write.partitionBy("range")
        )
        run_concurrently(
            self.spark,
            [
                lambda: write_table(duplicates_df, f"{segment_dir}/repeats", "parquet"),
                lambda: writer.parquet(f"{segment_dir}/ids", mode="overwrite"),
            ],
        )
        temp_path = f"{segment_dir}/{uuid.uuid4().hex}.draft"
        storage.write_text(self.spark, temp_path, json.dumps(asdict(segment)))
        storage.rename(self.spark, temp_path, f"{segment_dir}/segment.json")
        for older in to_compact:
            storage.remove_dir_if_owned(self.spark, f"{self.folder}/{older.increment}")

    def _segments(self, num_batches: int) -> list[_Segment]:
        """Return the segments covering the first ``num_batches`` micro-batches, one per set bit in that number."""
        end_offsets = [
            num_batches >> bit << bit
            for bit in range(num_batches.bit_length())
            if num_batches >> bit & 1
        ]
        metadata_paths = (
            f"{self.folder}/{end - 1}/segment.json" for end in end_offsets
        )
        return [
            _Segment(**json.loads(storage.read_text(self.spark, path)))
            for path in metadata_paths
        ]

    def _ids(self, *paths: str) -> DataFrame:
        return self.spark.read.schema("record_id bigint").parquet(
            *paths, recursiveFileLookup=True
        )
