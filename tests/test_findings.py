"""Tests that heuristic data quality checks detect injected anomalies without false positives."""

from datetime import date, timedelta

import pytest

from skyledger.plans.audits import flag_delivery_anomalies
from skyledger.plans.cleansing import find_position_faults, standardise_countries
from tests.support import rows


def test_flags_anomalous_batches_but_not_initial_full_load(spark):
    weekly_counts = [
        (9000, 90),
        (100, 1),
        (110, 1),
        (90, 1),
        (100, 1),
        (30, 0),
        (100, 1),
        (100, 40),
        (500, 5),
        (100, 1),
    ]
    batch_dates = [
        date(2024, 1, 1) + timedelta(weeks=week) for week in range(len(weekly_counts))
    ]
    totals = spark.createDataFrame(
        [("route", day, *counts) for day, counts in zip(batch_dates, weekly_counts)],
        "dataset string, batch_date date, rows_read bigint, rejected_rows bigint",
    )
    alerts = (
        flag_delivery_anomalies(totals)
        .filter("alert IS NOT NULL")
        .select("batch_date", "alert")
    )
    assert rows(alerts) == [
        (batch_dates[5], "too_small"),
        (batch_dates[7], "many_rejects"),
        (batch_dates[8], "too_large"),
    ]


@pytest.mark.parametrize("copies", [1, 3, 100])
def test_flags_swapped_coordinates_only_if_transposed_point_matches_country(
    spark, copies
):
    valid_rows = [
        (i, "Norland", 61.0, longitude) for i, longitude in enumerate([11.0, 121.0] * 3)
    ]
    valid_rows += [(20 + i, "Estia", 21.0, 19.0) for i in range(4)] + [
        (24, "Estia", 19.0, 21.0)
    ]
    suspect_rows = [
        (10, " NORLAND", 12.0, 62.0),
        (11, "Norland", 122.0, 62.0),
        (12, "Sudia", 12.0, 62.0),
        (13, "Norland", -30.0, 40.0),
        (14, "Norland", 61.0, 999.0),
        (15, "Norland", float("nan"), 11.0),
        (16, "Norland", None, 11.0),
    ]
    schema = "airport_id bigint, country string, latitude double, longitude double"
    airports = [
        (100 * copy + base_id, *rest)
        for copy in range(copies)
        for base_id, *rest in valid_rows + suspect_rows
    ]
    faults = find_position_faults(spark.createDataFrame(airports, schema)).select(
        "airport_id", "fault"
    )
    expected = {
        10: "swapped",
        11: "swapped",
        14: "out_of_range",
        15: "out_of_range",
        16: "missing",
    }
    assert rows(faults) == [
        (100 * copy + base_id, fault)
        for copy in range(copies)
        for base_id, fault in expected.items()
    ]


def test_standardises_countries_to_most_frequent_spelling(spark):
    spelling_counts = [("New Sudia", 9), ("NEW  SUDIA ", 1), ("Sudia", 2), ("sudia", 2)]
    result_df = standardise_countries(
        spark.createDataFrame(spelling_counts, "country string, holders bigint")
    )
    expected = {
        "New Sudia": "New Sudia",
        "NEW  SUDIA ": "New Sudia",
        "Sudia": "Sudia",
        "sudia": "Sudia",
    }
    assert dict(rows(result_df.select("country", "standard"))) == expected
