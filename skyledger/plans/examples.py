"""Example runs of the date-parameterized jobs, for an archive covering the first half of 2024."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import file_loads, housekeeping, linked_loads, upserts

SECOND_QUARTER_START = datetime(2024, 4, 1)


def first_route_load(spark: SparkSession, tables: str) -> DataFrame:
    """Return the gold route table after an initial load on 8 July."""
    return file_loads.load_first_run(spark, tables, load_date=date(2024, 7, 8))


def same_day_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Return the gold airline table after a load and same-day corrections on 17 June."""
    return upserts.load_same_day_rerun(spark, tables, load_date=date(2024, 6, 17))


def airports_after_first_quarter(spark: SparkSession, tables: str) -> DataFrame:
    """Return the gold airport table restored to its state at the end of March."""
    return upserts.restore_airports_as_of(spark, tables, SECOND_QUARTER_START)


def quarterly_linked_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Return accepted and pending routes after one linked load at the end of March and one for the remaining data."""
    return linked_loads.load_linked_datasets(spark, tables, SECOND_QUARTER_START)


def quarterly_star_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Return the star schema's routes after one load for the first quarter and one for the remaining data."""
    return linked_loads.load_route_star(spark, tables, SECOND_QUARTER_START.date())


def quarterly_fixed_path(spark: SparkSession, tables: str) -> DataFrame:
    """Return the gold airline table at its fixed path after the Q1 load, the remaining load, and that load's rollback."""
    return housekeeping.publish_gold_at_fixed_path(
        spark, tables, SECOND_QUARTER_START.date()
    )
