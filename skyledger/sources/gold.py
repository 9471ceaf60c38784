"""Gold layer: versioned Parquet tables with one current row per key that remain readable during writes.

Overwriting the directory that an upsert reads from would lose the table if the write failed. Instead, each
write goes to a new directory and becomes current only when a manifest referencing it is committed::

    <table>/data/<version>-<random>/     Parquet files: a full snapshot bucketed by key, or a single delta
    <table>/versions/<version>.json      manifest listing the version's directories, schema and deliveries
    <table>/current/                     plain copy of the current version for external readers, if exposed

An interrupted write leaves an unreferenced directory. Files are immutable and are only ever deleted by the
run that wrote them.
"""

import itertools
import json
import logging
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.text import column, quoted
from skyledger.operators.joins import estimate_size_bytes
from skyledger.operators.merge import (
    OUTCOME_COLUMN,
    Precedence,
    diff_snapshots,
    latest_per_key,
    upsert,
)
from skyledger.parallel import get_shuffle_partitions
from skyledger.sources import storage

# Target bucket size. A table is rebucketed once its buckets grow to twice this size.
BUCKET_BYTES = 128 * 2**20
# Ensures that even small tables are merged in parallel.
MIN_BUCKETS = 4
# Deltas are compacted into one at this count, which limits the directories a reader has to open.
MAX_DELTAS = 32
# Use a shuffle hash join up to this many incoming bytes per bucket, to avoid sorting the existing rows.
_HASHED_BYTES = 4 * 2**20

_DELTA = "__delta"
_EXPIRED = ".expired"
_log = logging.getLogger(__name__)


class ConcurrentPublishError(RuntimeError):
    """Raised when another run published first. Retrying merges into the version that run wrote."""


class ExpiredVersionError(FileNotFoundError):
    """Raised when the requested version was published but has since expired."""


@dataclass(frozen=True)
class Version:
    """Manifest of a published table version.

    Attributes:
        folder: directory of the last full write; empty for plain Parquet files in the table root.
        buckets: bucket count; 0 if the rows were written unmerged and may contain duplicate keys.
        rows: stored row count. With deltas, this includes ``delta_rows`` and the rows they supersede.
        deltas: directories of later increments. Per key, the row ranking highest by ``order`` wins, then the latest.
        loaded: deliveries included in this version, in load order.
        withdrawn: deliveries that were loaded and later rolled back.
        compacts: the version that this one is a compaction of, and replaces for retention purposes.
    """

    number: int
    folder: str
    schema: str
    key: list[str]
    buckets: int
    rows: int
    deltas: list[str] = field(default_factory=list)
    delta_rows: int = 0
    order: list[str] = field(default_factory=list)
    loaded: list[str] = field(default_factory=list)
    withdrawn: list[str] = field(default_factory=list)
    compacts: int | None = None

    @property
    def columns(self) -> StructType:
        """The schema as a ``StructType``."""
        return StructType.fromDDL(self.schema)

    def with_delivery(self, delivery: str | None) -> "Version":
        """Return this version with ``delivery`` recorded as the most recently loaded."""
        if delivery is None:
            return self
        loaded, withdrawn = (
            [name for name in names if name != delivery]
            for names in (self.loaded, self.withdrawn)
        )
        return replace(self, loaded=[*loaded, delivery], withdrawn=withdrawn)


class GoldTable:
    """A versioned table under ``path`` that holds one row per ``key``.

    The bucket count depends on the number of input splits, so input should come from files, not from a shuffle.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.key = list(key)
        self.fixed_path = f"{self.path}/current"

    def versions(self) -> list[Version]:
        """Return all unexpired versions, oldest first."""
        return [
            self._record(number)
            for number in sorted({*self._numbers()} - {*self._numbers(_EXPIRED)})
        ]

    def current(self) -> Version | None:
        """Return the current version, or None if the directory is missing, empty or has only uncommitted writes.

        A directory of plain Parquet files, such as one written by another tool, is treated as version 0.
        """
        if version_numbers := self._numbers():
            return self._record(version_numbers[-1])
        if storage.exists(self.spark, f"{self.path}/*.parquet"):
            df = self.spark.read.parquet(f"{self.path}/*.parquet")
            return Version(
                0,
                folder="",
                schema=df.schema.toDDL(),
                key=self.key,
                buckets=0,
                rows=df.count(),
            )
        return None

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read a snapshot of the current or the given version. Later commits do not affect the result."""
        return self._rows(
            self._published()
            if version_number is None
            else self._version(version_number)
        )

    def read_with_outcome(self) -> DataFrame:
        """Read the current version with the ``outcome`` column saved by ``keep_outcome``. Other readers omit it."""
        version = self._published()
        return self._rows(
            replace(version, schema=f"{version.schema}, {OUTCOME_COLUMN} STRING")
        )

    def replace(self, rows: DataFrame, precedence: Precedence) -> Version:
        """Overwrite the table with the highest-precedence row per key and clear the list of loaded deliveries."""
        deduped_df = latest_per_key(rows, self.key, precedence.columns)
        return self._replace(deduped_df, self._bucket_count(rows))

    def replace_unmerged(self, rows: DataFrame) -> Version:
        """Overwrite the table without deduplicating. Duplicate keys remain until the next upsert."""
        return self._replace(rows, buckets=0)

    def upsert(
        self,
        rows: DataFrame,
        precedence: Precedence,
        keep_outcome: bool = False,
        delivery: str | None = None,
    ) -> Version:
        """Upsert rows and publish the result, creating the table if needed. Existing columns keep their types.

        Only the incoming rows are shuffled: each task merges them into one existing bucket and rewrites that
        bucket. The ``delivery`` name is recorded in the same commit.
        """
        base = self.current()
        buckets = self._bucket_count(rows, base)
        merged_df = self._merge(base, rows, precedence, buckets)
        staged_version = self._rewrite(
            merged_df if keep_outcome else merged_df.drop(OUTCOME_COLUMN), buckets, base
        )
        return self._commit(staged_version.with_delivery(delivery), base)

    def append(self, rows: DataFrame, precedence: Precedence) -> Version:
        """Upsert using merge-on-read: write only the incoming rows, as a delta that readers merge.

        The table is rewritten only when its deltas reach the base row count or its layout changes. Over any
        number of increments, each row is therefore written a few times rather than once per increment.
        """
        base = self.current()
        order = list(precedence.order)
        can_append = (
            base
            and base.buckets
            and 2 * base.delta_rows < base.rows
            and base.order in ([], order)
        )
        if not can_append or not set(rows.columns) <= set(base.columns.names):
            return self.upsert(rows, precedence)
        delta_df = latest_per_key(
            _cast_to_stored_schema(rows, base), self.key, precedence.columns
        )
        retained = base
        if len(base.deltas) >= MAX_DELTAS:
            delta_df = upsert(self._delta_rows(base), delta_df, self.key, order).drop(
                OUTCOME_COLUMN
            )
            retained = replace(
                base, deltas=[], delta_rows=0, rows=base.rows - base.delta_rows
            )
        delta = self._rewrite(delta_df, 0, base)
        updated = replace(
            retained,
            number=delta.number,
            rows=retained.rows + delta.rows,
            delta_rows=retained.delta_rows + delta.rows,
        )
        return self._commit(
            replace(updated, deltas=[*retained.deltas, delta.folder], order=order), base
        )

    def note_delivery(self, delivery: str) -> Version:
        """Record a delivery with no valid records as loaded, in a metadata-only commit."""
        base = self._published()
        return self._commit(
            replace(base, number=base.number + 1).with_delivery(delivery), base
        )

    def roll_back(self, version_number: int) -> Version:
        """Republish an earlier version and withdraw the deliveries loaded since. No data is copied."""
        return self._return_to(self._version(version_number), self._published())

    def withdraw_last_delivery(self) -> Version:
        """Roll back the last loaded delivery, leaving an empty table if that delivery created it."""
        base = self._published()
        if not base.loaded:
            raise ValueError(f"{self.path} holds no delivery that could be withdrawn")
        for version_number in reversed(self._numbers()):
            if self._record(version_number).loaded == base.loaded[:-1]:
                return self._return_to(self._version(version_number), base)
        if base.loaded[:-1]:
            raise ValueError(
                f"no version of {self.path} lacks only {base.loaded[-1]}: roll back and load again"
            )
        return self._return_to(
            replace(
                self._rewrite(self._rows(base).limit(0), base.buckets, base), loaded=[]
            ),
            base,
        )

    def changes_since(self, version_number: int) -> DataFrame:
        """Return the inserts, updates and deletes between an earlier version and the current one.

        Versions with the same bucketing are compared without a shuffle.
        """
        before = self._version(version_number)
        after = self.current()
        if not (before.buckets and after.buckets):
            raise ValueError(
                "a version that was stored unmerged may repeat its keys, so it cannot be compared"
            )
        return diff_snapshots(self._rows(before), self._rows(after), self.key)

    def compact(self) -> Version:
        """Merge deltas and small files into a new version with the same rows. No-op if already compact."""
        base = self._published()
        buckets = max(1, math.ceil(self._bytes(base) / BUCKET_BYTES))
        if not base.deltas and base.buckets <= 2 * buckets:
            return base
        compacted = self._rewrite(
            self._rows(base).repartition(buckets, *self.key), buckets, base
        )
        return self._commit(replace(compacted, compacts=base.number), base)

    def expire(self, keep: int) -> list[str]:
        """Expire all but the last ``keep`` versions and clean up directories that are no longer referenced.

        Directories written by this run are deleted. Those from other runs are returned for manual cleanup.
        In-progress writes are not affected.
        """
        if keep < 1:
            raise ValueError("at least the current version has to be kept")
        versions = self.versions()
        superseded = {version.compacts for version in versions}
        if not (
            retained := [
                version for version in versions if version.number not in superseded
            ][-keep:]
        ):
            return []
        for version in versions:
            if version not in retained:
                storage.write_text(
                    self.spark, self._version_file(version.number, _EXPIRED), ""
                )
        referenced = {
            folder
            for version in retained
            for folder in (version.folder, *version.deltas)
        }
        folders = {
            f"data/{name}"
            for name in storage.names(self.spark, f"{self.path}/data/{'[0-9]' * 8}-*")
        }
        orphaned = sorted(
            folder
            for folder in folders - referenced
            if folder < _get_version_dir_prefix(retained[-1].number + 1)
        )
        orphaned += (
            []
            if "" in referenced
            else storage.names(self.spark, f"{self.path}/*.parquet")
        )
        paths = (f"{self.path}/{folder}" for folder in orphaned)
        return [
            path for path in paths if not storage.remove_dir_if_owned(self.spark, path)
        ]

    def expose(self) -> str:
        """Start maintaining a plain Parquet copy of the current version at a fixed path, and return that path.

        Every later commit, from any run, then costs an additional full-table write.
        """
        storage.create_dir(self.spark, f"{self.path}/versions/exposed")
        self.refresh_fixed_path()
        return self.fixed_path

    def refresh_fixed_path(self) -> None:
        """Refresh an exposed table's copy by writing to a staging directory and swapping it in with two renames.

        The previous copy becomes an unreferenced data directory, which ``expire`` reports.
        """
        version = (
            self.current()
            if storage.exists(self.spark, f"{self.path}/versions/exposed")
            else None
        )
        if not version or storage.exists(
            self.spark, f"{self.fixed_path}/_version_{version.number}"
        ):
            return
        staging_dir, old_copy_dir = (
            f"{self.path}/{_generate_version_dir(version.number + offset)}"
            for offset in (1, 0)
        )
        self._rows(version).write.parquet(staging_dir)
        storage.write_text(self.spark, f"{staging_dir}/_version_{version.number}", "")
        if storage.exists(self.spark, self.fixed_path):
            storage.rename(self.spark, self.fixed_path, old_copy_dir)
        storage.rename(self.spark, staging_dir, self.fixed_path)

    def _replace(self, rows: DataFrame, buckets: int) -> Version:
        base = self.current()
        return self._commit(
            replace(self._rewrite(rows, buckets, base), loaded=[]), base
        )

    def _return_to(self, target: Version, base: Version) -> Version:
        withdrawn = sorted({*base.withdrawn, *base.loaded} - set(target.loaded))
        return self._commit(
            replace(target, number=base.number + 1, withdrawn=withdrawn), base
        )

    def _merge(
        self,
        base: Version | None,
        rows: DataFrame,
        precedence: Precedence,
        buckets: int,
    ) -> DataFrame:
        if base is None:
            return latest_per_key(rows, self.key, precedence.columns).withColumn(
                OUTCOME_COLUMN, F.lit("inserted")
            )
        target_df, source_df = self._rows(base), latest_per_key(
            _cast_to_stored_schema(rows, base), self.key, precedence.columns
        )
        if not base.buckets:
            target_df = latest_per_key(
                target_df,
                self.key,
                [name for name in precedence.columns if name in target_df.columns],
            )
        # Spark skips the shuffle for a side that is already bucketed this way.
        target_df, source_df = (
            df.repartition(buckets, *self.key) for df in (target_df, source_df)
        )
        join_strategy = (
            "shuffle_hash"
            if estimate_size_bytes(rows) <= buckets * _HASHED_BYTES
            else "merge"
        )
        return upsert(
            target_df, source_df.hint(join_strategy), self.key, precedence.order
        )

    def _bytes(self, version: Version) -> int:
        return sum(
            storage.size(self.spark, f"{self.path}/{folder}")
            for folder in (version.folder, *version.deltas)
        )

    def _bucket_count(self, source_df: DataFrame, base: Version | None = None) -> int:
        """Choose a bucket count from the table size and input splits, keeping the current one while it suffices."""
        stored_bytes = self._bytes(base) if base else 0
        target_buckets = max(
            MIN_BUCKETS,
            source_df.rdd.getNumPartitions(),
            math.ceil(stored_bytes / BUCKET_BYTES),
        )
        target_buckets = min(
            target_buckets,
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        if base and target_buckets <= 2 * base.buckets:
            return base.buckets
        # Bucketing and shuffle partitioning use the same hash. If one count divides the other, rows already
        # shuffled by key can be written directly without every task opening a file for every bucket.
        shuffle_partitions = get_shuffle_partitions(self.spark)
        if target_buckets >= shuffle_partitions:
            return target_buckets - target_buckets % shuffle_partitions
        return next(
            count
            for count in itertools.count(target_buckets)
            if shuffle_partitions % count == 0
        )

    def _rows(self, version: Version) -> DataFrame:
        if not version.buckets:
            return self.spark.read.schema(version.schema).parquet(
                f"{self.path}/{version.folder or '*.parquet'}"
            )
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({version.schema}) USING parquet "
                f"CLUSTERED BY ({', '.join(map(quoted, self.key))}) INTO {version.buckets} BUCKETS LOCATION :folder",
                args={"folder": f"{self.path}/{version.folder}"},
            )
            base_df = self.spark.table(table_name)
        if not version.deltas:
            return base_df
        delta_df = self._delta_rows(version).repartition(version.buckets, *self.key)
        return upsert(base_df, delta_df, self.key, version.order).drop(OUTCOME_COLUMN)

    def _delta_rows(self, version: Version) -> DataFrame:
        df = self.spark.read.schema(version.schema).parquet(
            *(f"{self.path}/{folder}" for folder in version.deltas)
        )
        # Directory names start with the version number, so file paths sort in commit order.
        with_path_df = df.withColumn(_DELTA, F.col("_metadata.file_path"))
        return latest_per_key(with_path_df, self.key, [*version.order, _DELTA]).drop(
            _DELTA
        )

    def _rewrite(self, rows: DataFrame, buckets: int, base: Version | None) -> Version:
        """Write rows as the full contents of the version after ``base``, without committing it."""
        version_number = base.number + 1 if base else 1
        observation = Observation()
        folder = _generate_version_dir(version_number)
        storage.register_owned_dir(self.spark, f"{self.path}/{folder}")
        self._write(
            rows.observe(observation, F.count("*").alias("rows")),
            f"{self.path}/{folder}",
            buckets,
        )
        version = Version(
            version_number,
            folder,
            rows.drop(OUTCOME_COLUMN).schema.toDDL(),
            self.key,
            buckets,
            observation.get["rows"],
        )
        return (
            replace(version, loaded=base.loaded, withdrawn=base.withdrawn)
            if base
            else version
        )

    def _write(self, rows: DataFrame, folder: str, buckets: int) -> None:
        if not buckets:
            rows.write.parquet(folder)
            return
        with self._catalog_entry() as table_name:
            rows.write.bucketBy(buckets, *self.key).saveAsTable(
                table_name, "parquet", path=folder
            )

    def _commit(self, version: Version, base: Version | None) -> Version:
        """Make a version current. Pre-existing plain files are first recorded as version 0 to allow rollback."""
        imported_versions = (
            [base] if base and base.number == 0 and not self._numbers() else []
        )
        for pending in (*imported_versions, version):
            temp_path = f"{self.path}/versions/{uuid.uuid4().hex}.draft"
            storage.write_text(self.spark, temp_path, json.dumps(asdict(pending)))
            try:
                storage.rename(
                    self.spark, temp_path, self._version_file(pending.number)
                )
            except FileExistsError as error:
                raise ConcurrentPublishError(
                    f"another run published version {pending.number} of {self.path}"
                ) from error
        _log.info(
            "%s: published version %d with %d rows",
            self.path,
            version.number,
            version.rows,
        )
        self.refresh_fixed_path()
        return version

    def _numbers(self, suffix: str = ".json") -> list[int]:
        return [
            int(name.removesuffix(suffix))
            for name in storage.names(self.spark, f"{self.path}/versions/*{suffix}")
        ]

    def _published(self) -> Version:
        if version := self.current():
            return version
        raise FileNotFoundError(f"nothing has been published in {self.path}")

    def _version(self, version_number: int) -> Version:
        if not storage.exists(self.spark, self._version_file(version_number)):
            raise FileNotFoundError(f"{self.path} has no version {version_number}")
        if storage.exists(self.spark, self._version_file(version_number, _EXPIRED)):
            raise ExpiredVersionError(
                f"version {version_number} of {self.path} has expired"
            )
        return self._record(version_number)

    def _record(self, version_number: int) -> Version:
        version = Version(
            **json.loads(
                storage.read_text(self.spark, self._version_file(version_number))
            )
        )
        if version.key != self.key:
            raise ValueError(
                f"{self.path} is bucketed by {version.key}, so it cannot be used with the key {self.key}"
            )
        return version

    def _version_file(self, version_number: int, suffix: str = ".json") -> str:
        return f"{self.path}/versions/{version_number:08d}{suffix}"

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, since bucketing requires the catalog. Dropping it keeps the files."""
        table_name = f"skyledger_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _get_version_dir_prefix(version_number: int) -> str:
    return f"data/{version_number:08d}-"


def _generate_version_dir(version_number: int) -> str:
    return _get_version_dir_prefix(version_number) + uuid.uuid4().hex


def _cast_to_stored_schema(rows: DataFrame, version: Version) -> DataFrame:
    """Cast columns to their stored types. An invalid cast fails the write, so nothing is published."""
    source_types = {source.name: source.dataType for source in rows.schema}
    mismatched_fields = [
        target
        for target in version.columns
        if source_types.get(target.name, target.dataType) != target.dataType
    ]
    casts = {
        target.name: column(target.name).cast(target.dataType)
        for target in mismatched_fields
    }
    return rows.withColumns(casts) if casts else rows
