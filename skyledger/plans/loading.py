"""Load pipeline shared by all datasets: validate, write silver and quarantine, then upsert into gold.

Gold is published last and atomically, and the next run overwrites all intermediate output. Loads are therefore
idempotent: rerunning an interrupted load recovers it, and rerunning a completed one changes nothing.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from skyledger.datasets import (
    AIRLINE,
    AIRPORT,
    LINEAGE_TYPES,
    PLANE,
    ROUTE_AS_STRINGS,
    Dataset,
)
from skyledger.operators.merge import Precedence
from skyledger.operators.quality import (
    RAW_LINE_COLUMN,
    REJECT_REASON_COLUMN,
    ValidationResult,
    conform_to_schema,
    split,
)
from skyledger.parallel import run_concurrently
from skyledger.sources import storage
from skyledger.sources.deliveries import list_batches, read_batch
from skyledger.sources.files import (
    read_table,
    overwrite_and_read,
    store_counted,
    write_table,
)
from skyledger.sources.gold import Version
from skyledger.sources.lake import Lake

# Menu numbers for selecting a dataset, and the message returned for an invalid choice.
DATASET_CHOICES = {1: AIRPORT, 2: AIRLINE, 3: PLANE, 4: ROUTE_AS_STRINGS}
INVALID_CHOICE_MESSAGE = "enter number between 1 - 4"

_REPLAYED = "_REPLAYED"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The silver and quarantine output of one run, read back from storage, with row counts."""

    good: DataFrame
    rejected: DataFrame
    good_rows: int
    rejected_rows: int


@dataclass(frozen=True)
class LoadReport:
    """Row counts from loading a raw directory, or a message explaining why nothing was loaded."""

    dataset: str | None = None
    good_rows: int | None = None
    rejected_rows: int | None = None
    gold_rows: int | None = None
    message: str | None = None


@dataclass(frozen=True)
class BatchReport:
    """A batch's outcome (``loaded``, ``skipped`` or ``withdrawn``) and its valid and rejected row counts."""

    batch_date: date
    action: str
    good_rows: int = 0
    rejected_rows: int = 0


def build_load_date_precedence(dataset: Dataset, *extra_columns: str) -> Precedence:
    """Build the merge precedence for file records: latest load date, then latest run, then greatest values.

    Line order is lost when files are split across tasks, so column values break ties within a run.
    """
    return Precedence(
        order=("load_date",), tie_break=(*dataset.attributes, *extra_columns)
    )


def write_layers(
    validation: ValidationResult, dataset: Dataset, lake: Lake, subfolder: str = ""
) -> RunResult:
    """Overwrite silver with valid records and quarantine with rejected ones, limited to ``subfolder`` if given."""
    valid, rejected = run_concurrently(
        lake.spark,
        [
            lambda: store_counted(
                validation.good, f"{lake.silver(dataset)}/{subfolder}", "parquet"
            ),
            lambda: store_counted(
                validation.rejected, f"{lake.quarantine(dataset)}/{subfolder}", "csv"
            ),
        ],
    )
    _log.info(
        "%s: %d rows to silver, %d to quarantine",
        dataset.name,
        valid.row_count,
        rejected.row_count,
    )
    return RunResult(valid.rows, rejected.rows, valid.row_count, rejected.row_count)


def triage(
    records: DataFrame,
    dataset: Dataset,
    lake: Lake,
    subfolder: str = "",
    stored: StructType | None = None,
) -> RunResult:
    """Conform column order and types to the schema, validate the records, and write silver and quarantine."""
    return write_layers(
        split(conform_to_schema(records, dataset, stored), dataset),
        dataset,
        lake,
        subfolder,
    )


def load(
    records: DataFrame,
    dataset: Dataset,
    lake: Lake,
    precedence: Precedence,
    delivery: str | None = None,
) -> RunResult:
    """Validate records that have a ``load_date``, write silver and quarantine, and upsert into gold.

    Gold's column types are preserved and incompatible records are rejected. The upsert reads the silver output just
    written, which keeps the layers consistent and avoids rereading the input. A run with no valid records and no new
    columns does not rewrite merged gold. The batch name ``delivery``, if given, is recorded with the rows.
    """
    gold = lake.gold(dataset)
    gold_schema = version.columns if (version := gold.current()) else None
    result = triage(records, dataset, lake, stored=gold_schema)
    if (
        result.good_rows
        or not (version and version.buckets)
        or set(result.good.columns) - set(gold_schema.names)
    ):
        gold.upsert(result.good, precedence, delivery=delivery)
    elif delivery:
        gold.note_delivery(delivery)
    return result


def load_folder(
    folder: str,
    dataset: Dataset,
    lake: Lake,
    load_date: date | None = None,
    merge_first_load: bool = True,
    delivery: str | None = None,
) -> RunResult:
    """Load all CSV files under ``folder`` in one run. ``load_date`` defaults to today.

    The files are parsed once for both layers. If ``merge_first_load`` is false and gold does not exist yet,
    valid rows are published without deduplication.
    """
    records = read_batch(lake.spark, folder, dataset, load_date or date.today())
    gold = lake.gold(dataset)
    extra_columns = [
        name
        for name in records.columns
        if name not in (*dataset.columns, RAW_LINE_COLUMN, "load_date")
    ]
    records.persist()
    try:
        if merge_first_load or gold.current():
            return load(
                records,
                dataset,
                lake,
                build_load_date_precedence(dataset, *extra_columns),
                delivery,
            )
        result = triage(records, dataset, lake)
        gold.replace_unmerged(result.good)
        return result
    finally:
        records.unpersist()


def load_pending_batches(
    folder: str,
    dataset: Dataset,
    lake: Lake,
    since: date = date.min,
    load_date: date | None = None,
    reload: bool = False,
) -> list[BatchReport]:
    """Load the batches from ``since`` onward that are not yet loaded or withdrawn, oldest first and one per run.

    Loaded and withdrawn batches are read only if ``reload`` is set. A directory with no dated subdirectories is a
    single batch, treated as new whenever its files change and dated ``load_date`` (today by default).
    """
    dated_batches = [
        (str(batch_date), batch_date, path)
        for batch_date, path in list_batches(lake.spark, folder).items()
    ]
    batches = dated_batches or [
        (
            f"undated-{storage.fingerprint(lake.spark, folder)}",
            load_date or date.today(),
            folder,
        )
    ]
    gold, reports = lake.gold(dataset), []
    gold.refresh_fixed_path()
    version = None if reload else gold.current()
    for batch_name, batch_date, path in batches:
        if version and batch_name in version.withdrawn:
            reports.append(BatchReport(batch_date, "withdrawn"))
        elif batch_date < since or version and batch_name in version.loaded:
            reports.append(BatchReport(batch_date, "skipped"))
        else:
            result = load_folder(path, dataset, lake, batch_date, delivery=batch_name)
            reports.append(
                BatchReport(
                    batch_date, "loaded", result.good_rows, result.rejected_rows
                )
            )
    return reports


def load_batches(
    folder: str,
    dataset: Dataset,
    lake: Lake,
    since: date = date.min,
    load_date: date | None = None,
    reload: bool = False,
) -> LoadReport:
    """Run ``load_pending_batches`` and aggregate the row counts into one report."""
    reports = load_pending_batches(folder, dataset, lake, since, load_date, reload)
    version = lake.gold(dataset).current()
    return LoadReport(
        dataset=dataset.name,
        good_rows=sum(report.good_rows for report in reports),
        rejected_rows=sum(report.rejected_rows for report in reports),
        gold_rows=version.rows if version else 0,
    )


def load_dataset_by_choice(
    spark: SparkSession, choice: int, raw: str, root: str, since: date = date.min
) -> LoadReport:
    """Load the dataset selected by ``choice`` from ``<raw>/<dataset>`` into the lake under ``root``.

    If ``choice`` is not in ``DATASET_CHOICES``, nothing is loaded and the report contains an error message.
    """
    if choice not in DATASET_CHOICES:
        return LoadReport(message=INVALID_CHOICE_MESSAGE)
    dataset = DATASET_CHOICES[choice]
    return load_batches(f"{raw}/{dataset.name}", dataset, Lake(spark, root), since)


def rebuild(
    records: DataFrame, dataset: Dataset, lake: Lake, precedence: Precedence
) -> None:
    """Rebuild gold and quarantine from any number of batches, with a single shuffle instead of one per batch."""
    valid_df, rejected_df = split(conform_to_schema(records, dataset), dataset)
    gold = lake.gold(dataset)
    run_concurrently(
        lake.spark,
        [
            lambda: write_table(rejected_df, lake.quarantine(dataset)),
            lambda: gold.replace(valid_df, precedence),
        ],
    )


def replay_quarantine(dataset: Dataset, lake: Lake, precedence: Precedence) -> Version:
    """Revalidate quarantined records against the current ``dataset`` rules, keeping their original dates.

    Valid records are upserted as if they had passed originally; the rest stay in quarantine. Because quarantine is
    both input and output, it is first snapshotted to ``replays/``. If a replay is interrupted, the next one includes
    the records from its snapshot, regardless of later changes to quarantine.
    """
    spark = lake.spark
    gold = lake.gold(dataset)
    replay_dir = lake.folder("replays", dataset.name)
    attempts = storage.names(spark, f"{replay_dir}/{'[0-9]' * 8}")
    snapshot_path = f"{replay_dir}/{int(attempts[-1]) + 1 if attempts else 1:08d}"
    records = overwrite_and_read(
        _read_pending_replay(
            dataset, lake, [f"{replay_dir}/{name}" for name in attempts]
        ),
        snapshot_path,
        "parquet",
    )
    # These columns were written from typed values, so cast them back from Spark's own format, including NaN.
    column_types = LINEAGE_TYPES | {
        field.name: "double"
        for field in dataset.schema
        if field.dataType == DoubleType()
    }
    typed_df = records.withColumns(
        {
            name: records[name].cast(column_types[name])
            for name in column_types.keys() & records.columns
        }
    )
    base_version = gold.current()
    valid_df, rejected_df = split(
        conform_to_schema(typed_df, dataset, base_version and base_version.columns),
        dataset,
    )
    new_version = gold.upsert(valid_df, precedence.regardless_of_run())
    write_table(rejected_df, lake.quarantine(dataset))
    storage.write_text(spark, f"{snapshot_path}/{_REPLAYED}", "")
    return new_version


def _read_pending_replay(
    dataset: Dataset, lake: Lake, snapshot_paths: list[str]
) -> DataFrame:
    """Read quarantined records as strings, plus any found only in the snapshot of an interrupted replay."""
    spark = lake.spark
    quarantine_path = lake.quarantine(dataset)
    latest_snapshot = next(
        (
            path
            for path in reversed(snapshot_paths)
            if storage.exists(spark, f"{path}/_SUCCESS")
        ),
        None,
    )
    if latest_snapshot is None or storage.exists(
        spark, f"{latest_snapshot}/{_REPLAYED}"
    ):
        return read_table(spark, quarantine_path).drop(REJECT_REASON_COLUMN)
    snapshot_df = read_table(spark, latest_snapshot, "parquet")
    if not storage.exists(spark, f"{quarantine_path}/[^._]*"):
        return snapshot_df
    quarantine_df = (
        read_table(spark, quarantine_path)
        .drop(REJECT_REASON_COLUMN)
        .unionByName(snapshot_df.limit(0), True)
    )
    return quarantine_df.union(
        quarantine_df.limit(0).unionByName(snapshot_df, True).exceptAll(quarantine_df)
    )
