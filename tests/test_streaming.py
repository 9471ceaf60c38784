"""Test that streams process input exactly once across micro-batch boundaries, restarts and failures."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.datasets import AIRLINE, AIRPORT, ROUTE
from skyledger.operators.merge import Precedence
from skyledger.plans.loading import build_load_date_precedence
from skyledger.sources.archive import with_load_date, read_feed_stream
from skyledger.sources.deliveries import read_batches_as_stream
from skyledger.sources.files import read_table
from skyledger.streaming import monitors, playback
from skyledger.streaming.ledger import IdLedger
from skyledger.streaming.loads import load_stream, validate_exactly_once
from tests.support import simulate_crash_before_publish, rows, write_lines

BATCH_DATE = date(2024, 3, 10)
# Falls in the session time zone's daylight saving gap, which must not affect the results.
RECEIVED_AT = datetime(2024, 3, 10, 2, 15)
RECEIVED_AT_NEXT_WEEK = datetime(2024, 3, 17, 9, 59, 59)


class RouteFeed:
    """A landing directory of route records used as a streaming file source."""

    SCHEMA = (
        "record_id bigint, airline string, src_airport string, dest_airport string, "
        "batch_date date, received_at timestamp_ntz"
    )

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, str(folder)

    def land(self, *records: tuple[int, str | None, str, datetime]) -> None:
        route_rows = [
            (record_id, "AN", src, dest, BATCH_DATE, received)
            for record_id, src, dest, received in records
        ]
        self.spark.createDataFrame(route_rows, self.SCHEMA).coalesce(1).write.parquet(
            self.folder, mode="append"
        )

    def stream(self):
        return read_feed_stream(self.spark, self.folder, ROUTE)


@pytest.fixture
def feed(spark, tmp_path):
    return RouteFeed(spark, tmp_path / "landing")


def delete_last_checkpoint_commit(lake) -> None:
    """Delete the last commit to simulate a crash just after a micro-batch is processed, forcing its replay."""
    last_commit = max(Path(lake.root).glob("checkpoints/*/commits/[0-9]"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize("max_files", [1, None])
def test_load_is_independent_of_file_order_and_batching(
    spark, lake, tmp_path, max_files
):
    raw_dir = tmp_path / "raw"
    write_lines(
        raw_dir / "batch_date=2024-06-24" / "a.csv", "1,Zed Air,,ZA,,,Norland,Y"
    )
    write_lines(
        raw_dir / "batch_date=2024-06-24" / "b.csv", "1,Able Air,,AA,,,Norland,Y"
    )
    write_lines(
        raw_dir / "batch_date=2024-06-17" / "a.csv",
        "1,Zulu Air,,ZU,,,Norland,Y",
        "2,Old Air,,OA,,,Sudia,Y",
    )
    records = read_batches_as_stream(spark, str(raw_dir), AIRLINE, max_files)
    load_stream(
        records, AIRLINE, lake, build_load_date_precedence(AIRLINE)
    ).awaitTermination()
    assert rows(lake.gold(AIRLINE).read().select("airline_id", "name")) == [
        (1, "Zed Air"),
        (2, "Old Air"),
    ]


def test_failed_micro_batch_is_loaded_exactly_once_after_restart(spark, lake, tmp_path):
    def run_stream() -> None:
        records = read_batches_as_stream(spark, str(tmp_path / "raw"), AIRLINE)
        load_stream(
            records, AIRLINE, lake, build_load_date_precedence(AIRLINE)
        ).awaitTermination()

    write_lines(
        tmp_path / "raw" / "a.csv",
        "1,Air Nord,,AN,,,Norland,Y",
        "-1,Bad,,BA,,,Norland,Y",
    )
    run_stream()
    write_lines(
        tmp_path / "raw" / "b.csv", "2,Air Sud,,AS,,,Sudia,Y", "-2,Bad,,BA,,,Sudia,Y"
    )
    with simulate_crash_before_publish(), pytest.raises(StreamingQueryException):
        run_stream()
    assert rows(lake.gold(AIRLINE).read().select("airline_id")) == [(1,)]
    run_stream()
    assert rows(lake.gold(AIRLINE).read().select("airline_id")) == [(1,), (2,)]
    assert rows(
        read_table(spark, lake.silver(AIRLINE), "parquet").select("airline_id")
    ) == [(1,), (2,)]
    assert rows(read_table(spark, lake.quarantine(AIRLINE)).select("airline_id")) == [
        ("-1",),
        ("-2",),
    ]


def test_duplicates_are_dropped_within_and_across_micro_batches(spark, lake, feed):
    def run_stream() -> None:
        validate_exactly_once(
            with_load_date(feed.stream()), ROUTE, lake
        ).awaitTermination()

    valid = (5, "A", "B", RECEIVED_AT)
    invalid = (6, None, "B", RECEIVED_AT)
    same_values = (1, "A", "B", RECEIVED_AT)
    feed.land(valid, valid, invalid, invalid)
    run_stream()
    feed.land(valid, invalid, same_values)
    run_stream()
    delete_last_checkpoint_commit(lake)
    run_stream()
    assert rows(
        read_table(spark, lake.silver(ROUTE), "parquet").select("record_id")
    ) == [(1,), (5,)]
    assert rows(read_table(spark, lake.quarantine(ROUTE)).select("record_id")) == [
        ("6",)
    ]


def test_ledger_compacts_and_reads_only_id_ranges_overlapping_micro_batch(
    spark, tmp_path, monkeypatch
):
    def make_ids_df(values):
        return spark.createDataFrame(
            [(10**9 * value,) for value in values], "record_id bigint"
        )

    monkeypatch.setattr("skyledger.streaming.ledger.IDS_PER_RANGE", 50)
    ledger = IdLedger(spark, str(tmp_path))
    for batch_id, new_ids in enumerate(
        [range(-200, 200), range(200, 600), [], range(600, 1000), range(1000, 1400)]
    ):
        assert ledger.record(make_ids_df(new_ids), batch_id).isEmpty()
    assert sorted(path.name for path in tmp_path.iterdir()) == ["3", "4"]
    late_ids = make_ids_df([-200, 1399, 1400])
    assert ledger.candidates(late_ids, 5).count() <= 200
    for _ in range(2):
        assert rows(ledger.record(late_ids, 5)) == rows(make_ids_df([-200, 1399]))


def test_playback_splits_duplicates_across_micro_batches(
    spark, sample_tables, monkeypatch
):
    monkeypatch.setattr(
        IdLedger, "record", lambda *_: spark.createDataFrame([], "record_id bigint")
    )
    streamed_ids = playback.stream_airports_once(spark, sample_tables).select(
        "record_id"
    )
    assert streamed_ids.count() > streamed_ids.distinct().count()


def test_hourly_counts_update_while_streaming_and_include_out_of_order_records(
    lake, feed
):
    table = monitors.get_reject_rates_table(lake)
    next_week_row = (datetime(2024, 3, 17, 9), 1, 0, 1, 0.0)
    feed.land((1, "A", "B", RECEIVED_AT), (9, "A", "B", RECEIVED_AT_NEXT_WEEK))
    query = monitors.track_reject_rates(
        feed.stream(), lake, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows(table.read()) == [
            (datetime(2024, 3, 10, 2), 1, 0, 0, 0.0),
            next_week_row,
        ]
        feed.land((2, None, "B", RECEIVED_AT))
        query.processAllAvailable()
    finally:
        query.stop()
    delete_last_checkpoint_commit(lake)
    monitors.track_reject_rates(feed.stream(), lake).awaitTermination()
    assert rows(table.read()) == [
        (datetime(2024, 3, 10, 2), 2, 1, 0, 0.5),
        next_week_row,
    ]


def test_unknown_airports_are_counted_once_and_removed_when_added_to_gold(
    spark, lake, feed
):
    def run_monitor() -> list[tuple]:
        monitors.track_unknown_airports(feed.stream(), lake).awaitTermination()
        return rows(monitors.get_unknown_airports_table(lake).read())

    def upsert_airports(*airports: tuple[int, str]) -> None:
        updates = spark.createDataFrame(airports, "airport_id bigint, iata string")
        lake.gold(AIRPORT).upsert(updates, Precedence(order=("iata",)))

    upsert_airports((1, "A"), (2, "\\N"))
    feed.land((1, "A", "X", RECEIVED_AT_NEXT_WEEK), (2, "\\N", "A", RECEIVED_AT))
    run_monitor()
    feed.land((3, "X", "X", RECEIVED_AT), (4, None, "X", RECEIVED_AT))
    expected = [
        ("X", 1, 2, RECEIVED_AT, RECEIVED_AT_NEXT_WEEK),
        ("\\N", 1, 0, RECEIVED_AT, RECEIVED_AT),
    ]
    assert run_monitor() == expected
    delete_last_checkpoint_commit(lake)
    assert run_monitor() == expected
    upsert_airports((3, "X"))
    feed.land((5, "A", "X", RECEIVED_AT_NEXT_WEEK))
    assert run_monitor() == expected[1:]


def test_monitor_fails_when_totals_are_out_of_sync_with_checkpoint(spark, lake, feed):
    for _ in range(2):
        monitors.get_reject_rates_table(lake).replace_unmerged(spark.range(1))
    feed.land((1, "A", "B", RECEIVED_AT))
    with pytest.raises(StreamingQueryException, match="out of step"):
        monitors.track_reject_rates(feed.stream(), lake).awaitTermination()
