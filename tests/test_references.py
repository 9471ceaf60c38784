"""Test cross-dataset references on a synthetic archive small enough to verify by hand."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.datasets import AIRLINE, AIRPORT, ROUTE
from skyledger.operators.numbering import with_row_numbers
from skyledger.plans import history, integrity, linked_loads
from skyledger.sources.archive import Archive, build_feed_schema, with_load_date
from tests.support import rows

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))
FEEDS = [
    (
        AIRLINE,
        "received_at airline_id name iata country active",
        [
            (JANUARY, 7, "Nord Air", "NA", "Norland", "Y"),
            (MARCH, 7, "Nord Wings", "NA", "Norland", "N"),
        ]
        + [(MARCH, 2, "Sud Air", "SA", "Sudia", "Y")],
    ),
    (
        AIRPORT,
        "received_at airport_id iata name city country",
        [
            (JANUARY, 10, "AAA", "A Field", "A", "Norland"),
            (MARCH, 20, "BBB", "B Field", "B", "Sudia"),
        ],
    ),
    (
        ROUTE,
        "received_at airline airline_id src_airport src_airport_id dest_airport dest_airport_id",
        [
            (FEBRUARY, "NA", 7, "AAA", 10, "BBB", 20),
            (MARCH, "SA", 2, "bbb ", 20, "CCC", 10),
        ]
        + [(FEBRUARY, "XX", 9, "AAA", 10, "DDD", -1)],
    ),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("references")
    for dataset, column_names, feed_rows in FEEDS:
        records = [
            dict(
                zip(column_names.split(), record),
                record_id=record_id,
                batch_date=record[0].date(),
            )
            for record_id, record in enumerate(feed_rows)
        ]
        feed_table = pa.Table.from_pylist(
            records, to_arrow_schema(build_feed_schema(dataset))
        )
        pq.write_table(feed_table, archive_dir / f"{dataset.name}_feed.parquet")
    return str(archive_dir)


def test_route_joins_carrier_as_of_load_time(spark, tables):
    carriers_df = history.route_carriers_at_load(spark, tables)
    assert rows(
        carriers_df["airline", "airline_name", "airline_active", "renamed_since"]
    ) == [
        ("NA", "Nord Air", "Y", True),
        ("SA", "Sud Air", "Y", False),
        ("XX", None, None, None),
    ]


def test_reports_mismatch_only_when_id_resolves_to_different_code(spark, tables):
    assert rows(integrity.route_code_mismatches(spark, tables)) == [
        ("SA", "bbb ", "CCC", "dest_airport", 10, "CCC", "AAA", False),
        ("SA", "bbb ", "CCC", "src_airport", 20, "bbb ", "BBB", True),
    ]


def test_reports_early_references_to_late_arriving_or_missing_dimensions(spark, tables):
    assert rows(integrity.early_route_references(spark, tables)) == [
        ("airline", 9, FEBRUARY, None, None),
        ("airport", 20, FEBRUARY, MARCH, 29),
    ]


def test_route_stays_pending_until_foreign_keys_resolve_and_rerun_is_idempotent(
    spark, tables, lake
):
    result_df = linked_loads.load_linked_datasets(spark, tables, MARCH, lake.root)
    assert rows(result_df["airline", "released", "waiting_records"]) == [
        ("NA", True, 0),
        ("SA", False, 0),
        ("XX", None, 1),
    ]
    route_tables = [lake.gold(ROUTE), linked_loads.get_pending_routes_table(lake)]
    rows_before = [rows(table.read()) for table in route_tables]
    feed_dfs = (
        with_load_date(Archive(spark, tables).feed(dataset)) for dataset, *_ in FEEDS
    )
    linked_loads.load_with_referential_integrity(
        *(df.where("month(load_date) = 3") for df in feed_dfs), lake
    )
    assert [rows(table.read()) for table in route_tables] == rows_before


def test_surrogate_keys_are_stable_across_updates_and_placeholder_resolution(
    spark, tables, lake
):
    facts_df = linked_loads.load_route_star(
        spark, tables, date(2024, 3, 1), lake.root
    ).drop("src_airport", "dest_airport")
    assert rows(facts_df) == [
        ("NA", 1, 1, 2, 0),
        ("SA", 3, 2, 1, 0),
        ("XX", 2, 1, 0, 1),
    ]
    assert rows(
        linked_loads.get_dimension_table(lake, AIRLINE).read()[
            "sk", "airline_id", "name", "placeholder"
        ]
    ) == [
        (0, None, None, False),
        (1, 7, "Nord Wings", False),
        (2, 9, None, True),
        (3, 2, "Sud Air", False),
    ]


def test_row_numbers_are_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_numbers(
        spark.range(0, 3000, 3).repartition(5), "id", "number", first=11
    )
    assert rows(numbered_df) == [(3 * i, 11 + i) for i in range(1000)]
