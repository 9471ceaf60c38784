"""Each report on the gold tables matches the archive job of the same name."""

import pytest

from skyledger.datasets import AIRLINE, AIRPORT, PLANE, ROUTE, ROUTE_AS_STRINGS
from skyledger.jobs import JOBS
from skyledger.plans.loading import rebuild
from skyledger.reports import REPORTS
from skyledger.sources.archive import ARRIVAL_PRECEDENCE, Archive, with_load_date
from skyledger.sources.lake import Lake
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def loaded_lake(spark, awkward_tables, tmp_path_factory):
    """Build gold tables for all four feeds, storing numeric route columns as strings to match a file load."""
    archive = Archive(spark, awkward_tables)
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    for dataset in (AIRLINE, AIRPORT, PLANE):
        rebuild(
            with_load_date(archive.feed(dataset)), dataset, lake, ARRIVAL_PRECEDENCE
        )
    rebuild(
        with_load_date(archive.feed(ROUTE)), ROUTE_AS_STRINGS, lake, ARRIVAL_PRECEDENCE
    )
    return lake


@pytest.mark.parametrize("name", REPORTS)
def test_gold_report_matches_archive_job(spark, awkward_tables, loaded_lake, name):
    report_df = REPORTS[name].run(loaded_lake)
    job_df = JOBS[name](spark, awkward_tables)
    assert report_df.dtypes == job_df.dtypes
    assert_same_rows(report_df, rows(job_df))
