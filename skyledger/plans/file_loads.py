"""Jobs that load the archived CSV batches.

Each job restores the archived lines as files in a scratch directory and loads it like any other raw directory.
``tables`` is the archive directory. Lake layers are written under ``root``, which defaults to a scratch directory.
"""

from dataclasses import asdict, astuple
from datetime import date
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE, AIRPORT, PLANE, ROUTE_AS_STRINGS, Dataset
from skyledger.operators.quality import RAW_LINE_COLUMN, REJECT_REASON_COLUMN, split
from skyledger.parallel import run_concurrently
from skyledger.plans.loading import (
    DATASET_CHOICES,
    load_dataset_by_choice,
    load_batches,
    load_folder,
    load_pending_batches,
)
from skyledger.sources import storage
from skyledger.sources.archive import Archive
from skyledger.sources.deliveries import (
    get_batch_path,
    list_batches,
    read_batch,
    read_with_inferred_schema,
    write_deliveries,
)
from skyledger.sources.files import overwrite_and_read
from skyledger.sources.lake import Lake
from skyledger.sources.scratch import create_scratch_dir

_REPORT_SCHEMA = "choice int, dataset string, good_rows bigint, rejected_rows bigint, gold_rows bigint, message string"
_CALLS_SCHEMA = (
    "call_no int, dataset string, batch_date date, action string, good_rows bigint, rejected_rows bigint, "
    "gold_rows bigint"
)


def restore_raw_files(
    spark: SparkSession, tables: str, dataset: Dataset, raw_root: str | None = None
) -> str:
    """Restore a dataset's archived lines as raw files under ``raw_root`` or in scratch, and return their directory."""
    raw_dir = f"{raw_root or create_scratch_dir(spark)}/{dataset.name}"
    write_deliveries(Archive(spark, tables).lines(dataset), raw_dir, dataset)
    return raw_dir


def _load_to_gold(
    spark: SparkSession, tables: str, dataset: Dataset, root: str | None
) -> DataFrame:
    lake = Lake.at(spark, root)
    load_batches(restore_raw_files(spark, tables, dataset), dataset, lake)
    return lake.gold(dataset).read()


def load_airlines(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Load the airline batches sequentially and return gold: the latest row per ID, with initials as the alias."""
    return _load_to_gold(spark, tables, AIRLINE, root)


def load_airports(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Load the airport batches sequentially and return gold, with region codes expanded and time zones defaulted."""
    return _load_to_gold(spark, tables, AIRPORT, root)


def load_planes(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Load the aircraft type batches sequentially and return gold: the latest row per name."""
    return _load_to_gold(spark, tables, PLANE, root)


def load_routes(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Load the route batches sequentially and return gold: the latest row per airline and airport pair."""
    return _load_to_gold(spark, tables, ROUTE_AS_STRINGS, root)


def load_chosen_dataset(
    spark: SparkSession,
    tables: str,
    root: str | None = None,
    choices: tuple[int, ...] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """Load the datasets selected by ``choices`` and report each one's row counts, or why nothing was written.

    Datasets use separate directories, so their loads run concurrently.
    """
    lake = Lake.at(spark, root)
    raw_root = create_scratch_dir(spark)

    def run_load(choice: int) -> dict:
        if choice in DATASET_CHOICES:
            restore_raw_files(spark, tables, DATASET_CHOICES[choice], raw_root)
        return {
            "choice": choice,
            **asdict(load_dataset_by_choice(spark, choice, raw_root, lake.root)),
        }

    reports = run_concurrently(
        spark, [partial(run_load, choice) for choice in dict.fromkeys(choices)]
    )
    return spark.createDataFrame(pa.Table.from_pylist(reports), _REPORT_SCHEMA)


def load_pending_deliveries(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Run each dataset's scheduled load three times and report the action taken per run and batch.

    The first two runs see all batches except the latest. Before the third, the last loaded batch is withdrawn from
    gold without deleting its files, and the latest arrives. ``gold_rows`` is the batch's row count in gold after
    the run.
    """
    archive = Archive(spark, tables)
    lake = Lake.at(spark, root)
    raw_root = create_scratch_dir(spark)

    def run_load(run_number: int, dataset: Dataset) -> list[tuple]:
        if not list_batches(spark, f"{raw_root}/{dataset.name}"):
            return []
        reports = load_pending_batches(f"{raw_root}/{dataset.name}", dataset, lake)
        gold_counts = dict(
            lake.gold(dataset).read().groupBy("load_date").count().collect()
        )
        return [
            (
                run_number,
                dataset.name,
                *astuple(report),
                gold_counts.get(report.batch_date, 0),
            )
            for report in reports
        ]

    def simulate_schedule(dataset: Dataset) -> list[tuple]:
        lines_df = archive.lines(dataset)
        batch_dates = sorted(
            batch_date
            for (batch_date,) in lines_df.select("batch_date").distinct().collect()
        )

        def write_raw_batches(dates: list[date]) -> None:
            write_deliveries(
                lines_df.filter(F.col("batch_date").isin(dates)),
                f"{raw_root}/{dataset.name}",
                dataset,
            )
            for batch_date in dates:
                storage.create_dir(
                    spark, get_batch_path(f"{raw_root}/{dataset.name}", batch_date)
                )

        write_raw_batches(batch_dates[:-1])
        report_rows = run_load(1, dataset) + run_load(2, dataset)
        if report_rows:
            lake.gold(dataset).withdraw_last_delivery()
        write_raw_batches(batch_dates[-1:])
        return report_rows + run_load(3, dataset)

    results = run_concurrently(
        spark,
        [partial(simulate_schedule, dataset) for dataset in DATASET_CHOICES.values()],
    )
    return spark.createDataFrame(list(chain.from_iterable(results)), _CALLS_SCHEMA)


def load_first_run(
    spark: SparkSession,
    tables: str,
    root: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Initialize the route gold table from the entire raw directory in one run, writing valid rows without merging.

    A gold directory with no data is treated as a missing table. ``load_date`` defaults to today.
    """
    lake = Lake.at(spark, root)
    gold = lake.gold(ROUTE_AS_STRINGS)
    storage.create_dir(spark, gold.path)
    load_folder(
        restore_raw_files(spark, tables, ROUTE_AS_STRINGS),
        ROUTE_AS_STRINGS,
        lake,
        load_date,
        merge_first_load=False,
    )
    return gold.read()


def _airport_lines(spark: SparkSession, tables: str) -> DataFrame:
    records_df = read_batch(spark, restore_raw_files(spark, tables, AIRPORT), AIRPORT)
    return records_df.withColumnRenamed("load_date", "batch_date")


def scan_airport_csv(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Convert all parseable airport CSV lines to a typed Parquet table without applying business rules."""
    parsed_df = (
        _airport_lines(spark, tables)
        .filter(F.isnull(RAW_LINE_COLUMN))
        .drop(RAW_LINE_COLUMN)
    )
    return overwrite_and_read(
        parsed_df, Lake.at(spark, root).folder("parsed", AIRPORT.name), "parquet"
    )


def scan_route_csv(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Convert the route CSV files to a Parquet table, using header column names and inferred types.

    Intended for exploring files with no declared schema. No line is rejected or truncated: a line whose field
    count differs from its header's is preserved in ``raw_line``.
    """
    routes_df = read_with_inferred_schema(
        spark, restore_raw_files(spark, tables, ROUTE_AS_STRINGS)
    )
    return overwrite_and_read(
        routes_df,
        Lake.at(spark, root).folder("parsed", ROUTE_AS_STRINGS.name),
        "parquet",
    )


def quarantine_airport_lines(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Quarantine airport lines that are malformed or fail validation, and return the details needed to fix them.

    The result contains the raw line for malformed records, and the validated columns for all others.
    """
    rejected_df = split(_airport_lines(spark, tables), AIRPORT).rejected
    quarantined_df = overwrite_and_read(
        rejected_df, Lake.at(spark, root).quarantine(AIRPORT), "csv"
    )
    validated_cols = [
        F.when(F.isnull(RAW_LINE_COLUMN), F.col(name)).alias(name)
        for name in (*AIRPORT.key, *AIRPORT.required)
    ]
    return quarantined_df.select(
        "batch_date", REJECT_REASON_COLUMN, *validated_cols, RAW_LINE_COLUMN
    )
