"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import product

import pytest

from skyledger.datasets import DATASETS, ROUTE
from skyledger.plans.estimates import (
    approx_arrival_delays,
    approx_gold_growth,
    approx_hot_route_codes,
)
from skyledger.plans.estimates_sql import (
    EXACT_GOLD_GROWTH,
    ROUTE_CODE_COUNTS,
    SORTED_ARRIVAL_DELAYS,
)
from tests.support import query_duckdb


@pytest.fixture(scope="module")
def large_tables(spark, tmp_path_factory):
    """Write feeds with cardinality far above sketch capacity and one carrier in a third of the route rows."""
    tables_dir = tmp_path_factory.mktemp("large")
    for dataset in DATASETS:
        spark.range(300_000 if dataset is ROUTE else 10).selectExpr(
            "id AS record_id",
            "if(id % 3 = 0, 'HOT', string(id)) AS airline",
            "string(floor(exp(rand(1) * 14))) AS src_airport",
            "if(id < 700, 'EARLY', nullif(string(id % 50000), '7')) AS dest_airport",
            "date_add(DATE '2024-01-01', int(id % 5) * 7) AS batch_date",
            "timestamp_ntz '2024-01-20' + make_dt_interval(0, 0, 0, rand(2) * 3e6) AS received_at",
        ).select(
            "record_id",
            *(ROUTE.key if dataset is ROUTE else ()),
            "batch_date",
            "received_at",
        ).write.parquet(
            f"{tables_dir}/{dataset.name}_feed.parquet"
        )
    return str(tables_dir)


@pytest.fixture(params=["sample", "awkward", "empty", "large"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


def test_gold_growth_is_within_error_bounds(spark, tables):
    exact = query_duckdb(tables, EXACT_GOLD_GROWTH)
    for approx_row, exact_row in zip(
        sorted(approx_gold_growth(spark, tables).collect()), exact, strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_arrival_delay_percentiles_are_within_error_bounds(spark, tables):
    estimates = sorted(approx_arrival_delays(spark, tables).collect())
    exact = dict(query_duckdb(tables, SORTED_ARRIVAL_DELAYS))
    assert [row[:2] for row in estimates] == list(product(sorted(exact), [50, 90, 99]))
    for dataset, pct, late_rows, estimate in estimates:
        lower_rank = bisect_left(exact[dataset], estimate)
        upper_rank = bisect_right(exact[dataset], estimate)
        assert late_rows == len(exact[dataset])
        assert lower_rank < upper_rank
        assert lower_rank <= late_rows * (pct + 0.5) / 100 + 1
        assert upper_rank >= late_rows * (pct - 0.5) / 100 - 1


def test_hot_route_code_counts_are_within_error_bounds(spark, tables):
    ((total,),) = query_duckdb(tables, "SELECT count(*) FROM route_feed")
    exact = {
        (column, code): count
        for column, code, count in query_duckdb(tables, ROUTE_CODE_COUNTS)
    }
    estimates = {
        (column, code): count
        for column, code, count in approx_hot_route_codes(spark, tables).collect()
    }
    assert {
        code for code, count in exact.items() if count >= 0.002 * total
    } <= estimates.keys()
    for code, estimate in estimates.items():
        assert exact[code] >= 0.001 * total
        assert abs(estimate - exact[code]) <= max(1, 0.0005 * total)
