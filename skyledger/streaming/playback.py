"""Replay the archive in ``tables`` through the streaming jobs, simulating its original arrival.

The archive is delivered to a landing directory in several micro-batches. After each one, the query starts,
processes the available data and stops, like a scheduled job, so every batch after the first resumes from the
checkpoint. Results and checkpoints are written to scratch space.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.datasets import AIRLINE, AIRPORT, ROUTE, Dataset
from skyledger.operators.quality import REJECT_REASON_COLUMN, split
from skyledger.parallel import run_concurrently
from skyledger.plans.loading import build_load_date_precedence
from skyledger.sources import storage
from skyledger.sources.archive import (
    ARRIVAL_PRECEDENCE,
    Archive,
    with_load_date,
    read_feed_stream,
)
from skyledger.sources.deliveries import read_batches_as_stream, write_deliveries
from skyledger.sources.files import read_table
from skyledger.sources.lake import Lake
from skyledger.sources.scratch import create_scratch_dir
from skyledger.streaming import monitors
from skyledger.streaming.loads import load_stream, validate_exactly_once

NUM_MICRO_BATCHES = 3
_LATE_ROW_MODULUS = 8
# Small row groups let Spark split a micro-batch's few files across all cores.
_ROW_GROUP_BYTES = 2 * 2**20


def _replay_as_stream(
    df: DataFrame,
    sequence_col: str,
    write_batch: Callable[[DataFrame, str], None],
    start_query: Callable[[str], StreamingQuery],
) -> None:
    """Split rows into micro-batches by ranges of the arrival sequence column, and run the query on each in turn.

    Some rows are delayed by one batch. They are selected by row index in the archive files, so duplicates of a
    record can land in different batches, as they do when a producer retries.
    """
    spark = df.sparkSession
    min_seq, max_seq = (
        bound or 0 for bound in df.agg(F.min(sequence_col), F.max(sequence_col)).first()
    )
    boundaries = [
        min_seq + (max_seq + 1 - min_seq) * i // NUM_MICRO_BATCHES
        for i in range(1, NUM_MICRO_BATCHES)
    ]
    is_delayed = F.col("_metadata.row_index") % _LATE_ROW_MODULUS == 0
    batch_id_col = sum(
        cond.cast("int")
        for cond in (
            is_delayed,
            *(F.col(sequence_col) >= bound for bound in boundaries),
        )
    )
    batches = [
        df.filter(F.least(batch_id_col, F.lit(NUM_MICRO_BATCHES - 1)) == i)
        for i in range(NUM_MICRO_BATCHES)
    ]
    staging_dir = create_scratch_dir(spark)
    landing_dir = create_scratch_dir(spark)
    run_concurrently(
        spark,
        [
            partial(write_batch, batch_df, f"{staging_dir}/{i}")
            for i, batch_df in enumerate(batches)
        ],
    )
    for batch_id in range(len(batches)):
        storage.rename(spark, f"{staging_dir}/{batch_id}", f"{landing_dir}/{batch_id}")
        start_query(landing_dir).awaitTermination()


def _replay_feed(
    feed_df: DataFrame,
    dataset: Dataset,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    def write_batch(batch_df: DataFrame, path: str) -> None:
        batch_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)

    _replay_as_stream(
        feed_df,
        "record_id",
        write_batch,
        lambda landing_dir: start_query(
            read_feed_stream(feed_df.sparkSession, landing_dir, dataset)
        ),
    )


def _select_monitored_routes(archive: Archive) -> DataFrame:
    """Return all route records with only the columns that the monitors need."""
    return archive.feed(ROUTE).drop(*ROUTE.attributes)


def stream_airline_files(spark: SparkSession, tables: str) -> DataFrame:
    """Stream airline CSV files into silver, quarantine and gold, and return the gold rows."""
    lake = Lake(spark, create_scratch_dir(spark))
    _replay_as_stream(
        Archive(spark, tables).lines(AIRLINE),
        "line_id",
        partial(write_deliveries, dataset=AIRLINE),
        lambda landing_dir: load_stream(
            read_batches_as_stream(spark, landing_dir, AIRLINE),
            AIRLINE,
            lake,
            build_load_date_precedence(AIRLINE),
        ),
    )
    gold = lake.gold(AIRLINE)
    return (
        gold.read()
        if gold.current()
        else spark.createDataFrame([], f"{AIRLINE.schema.toDDL()}, load_date date")
    )


def stream_upsert_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert a route stream with late and duplicate records into gold across restarts, and return the gold rows."""
    lake = Lake(spark, create_scratch_dir(spark))
    feed_df = Archive(spark, tables).feed(ROUTE)
    _replay_feed(
        feed_df,
        ROUTE,
        lambda routes_df: load_stream(
            with_load_date(routes_df), ROUTE, lake, ARRIVAL_PRECEDENCE
        ),
    )
    return lake.gold(ROUTE).read().select(*ROUTE.columns, "record_id", "load_date")


def stream_airports_once(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the airport stream into silver and quarantine, and return the union of both."""
    lake = Lake(spark, create_scratch_dir(spark))
    feed_df = Archive(spark, tables).feed(AIRPORT)
    _replay_feed(
        feed_df,
        AIRPORT,
        lambda airports_df: validate_exactly_once(
            with_load_date(airports_df), AIRPORT, lake
        ),
    )
    validation_result = split(with_load_date(feed_df), AIRPORT)
    silver_df = read_table(
        spark, lake.silver(AIRPORT), "parquet", validation_result.good.schema
    )
    quarantine_df = read_table(
        spark, lake.quarantine(AIRPORT), "csv", validation_result.rejected.schema
    )
    # Quarantine stores the raw values of these two columns, which have a different meaning in silver.
    combined_df = silver_df.unionByName(
        quarantine_df.drop("dst", "tz_database"), allowMissingColumns=True
    )
    return combined_df.select(
        "record_id",
        "airport_id",
        "name",
        "dst",
        "tz_database",
        "load_date",
        REJECT_REASON_COLUMN,
    )


def stream_route_reject_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Monitor the route stream and return the total, rejected and late record counts per arrival hour."""
    archive = Archive(spark, tables)
    lake = Lake(spark, create_scratch_dir(spark))
    _replay_feed(
        _select_monitored_routes(archive),
        ROUTE,
        lambda routes_df: monitors.track_reject_rates(routes_df, lake),
    )
    return monitors.get_reject_rates_table(lake).read()


def stream_unknown_airports(spark: SparkSession, tables: str) -> DataFrame:
    """Check the route stream against the airport gold table and return the unmatched airport codes."""
    archive = Archive(spark, tables)
    lake = Lake(spark, create_scratch_dir(spark))
    lake.gold(AIRPORT).replace(
        split(with_load_date(archive.feed(AIRPORT)), AIRPORT).good, ARRIVAL_PRECEDENCE
    )
    _replay_feed(
        _select_monitored_routes(archive),
        ROUTE,
        lambda routes_df: monitors.track_unknown_airports(routes_df, lake),
    )
    return monitors.get_unknown_airports_table(lake).read()
