"""Reconstruct the change history that gold overwrites, using the archive in ``tables``.

Windows and collected arrays operate on a key's versions or on batches, never on raw records, so their size
is bounded by the number of batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE, AIRPORT, ROUTE, Dataset
from skyledger.operators.joins import join_dimension
from skyledger.sources.archive import Archive


def _build_version_window(dataset: Dataset) -> WindowSpec:
    return Window.partitionBy(*dataset.key).orderBy("load_date")


def _with_previous_state(
    versions_df: DataFrame, dataset: Dataset, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each version's tracked columns as ``state`` and the prior version's as ``previous`` (null if none)."""
    return versions_df.select(
        *dataset.key, "load_date", F.struct(*tracked_cols).alias("state")
    ).withColumns(
        {
            "previous": F.lag("state").over(_build_version_window(dataset)),
            "previous_load_date": F.lag("load_date").over(
                _build_version_window(dataset)
            ),
        }
    )


def count_changes_per_load(archive: Archive, dataset: Dataset) -> DataFrame:
    """Count the gold rows each batch inserted, changed, refreshed and carried over, without replaying the load."""
    changes_df = _with_previous_state(
        archive.versions(dataset), dataset, dataset.attributes
    ).select(
        F.col("load_date").alias("batch_date"),
        F.isnull("previous").alias("inserted"),
        (F.col("previous") != F.col("state")).alias("changed"),
        (F.col("previous") == F.col("state")).alias("refreshed"),
    )
    # Include batches with no valid records, since they still carry over all gold rows.
    batch_dates_df = archive.feed(dataset).select("batch_date")
    change_types = ("inserted", "changed", "refreshed")
    return (
        changes_df.unionByName(batch_dates_df, allowMissingColumns=True)
        .groupBy("batch_date")
        .agg(
            *[
                F.count_if(change_type).alias(change_type)
                for change_type in change_types
            ]
        )
        .withColumn("gold_rows", F.sum("inserted").over(Window.orderBy("batch_date")))
        .select(
            "batch_date",
            *change_types,
            (F.col("gold_rows") - sum(map(F.col, change_types))).alias("carried"),
            "gold_rows",
        )
    )


def get_column_changes(
    archive: Archive, dataset: Dataset, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per tracked column change between consecutive versions, with old and new values as strings."""
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("previous")[name].cast("string").alias("old_value"),
            F.col("state")[name].cast("string").alias("new_value"),
        )
        for name in tracked_cols
    ]
    return (
        _with_previous_state(archive.versions(dataset), dataset, tracked_cols)
        .filter(F.col("previous") != F.col("state"))
        .select(
            *dataset.key,
            "load_date",
            F.inline(F.array(*comparisons)),
            "previous_load_date",
        )
        .filter(~F.equal_null("old_value", "new_value"))
    )


def build_validity_periods(
    archive: Archive, dataset: Dataset, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse a key's consecutive versions with identical tracked values into SCD Type 2 validity periods.

    Only the first version of each period is kept. Its end date and version count are derived from the start of
    the next period, so the whole job reuses a single partitioning by key.
    """
    window = _build_version_window(dataset)
    remaining_versions = (
        F.count("*").over(Window.partitionBy(*dataset.key))
        - F.row_number().over(window)
        + 1
    )
    return (
        _with_previous_state(archive.versions(dataset), dataset, tracked_cols)
        .withColumn("versions_left", remaining_versions)
        .filter(~F.equal_null("previous", "state"))
        .select(
            *dataset.key,
            F.col("load_date").alias("valid_from"),
            F.lead("load_date").over(window).alias("valid_to"),
            "state.*",
            (
                F.col("versions_left") - F.lead("versions_left", default=0).over(window)
            ).alias("deliveries"),
        )
    )


def route_changes_per_load(spark: SparkSession, tables: str) -> DataFrame:
    """Count the gold rows that each route batch inserted, changed, refreshed and carried over."""
    return count_changes_per_load(Archive(spark, tables), ROUTE)


def airport_overwritten_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return every change to an airport's name, city, country or codes, with the load date of the change."""
    return get_column_changes(
        Archive(spark, tables), AIRPORT, ("name", "city", "country", "iata", "icao")
    )


def airline_validity_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Return the SCD Type 2 history of each airline; ``valid_to`` is null for the current period."""
    return build_validity_periods(
        Archive(spark, tables), AIRLINE, ("name", "iata", "country", "active")
    )


def route_carriers_at_load(spark: SparkSession, tables: str) -> DataFrame:
    """Join each current route to its airline as of the route's load date, even if gold has overwritten that version.

    The airline columns are null if no version existed by then. Versions are collected into one row per airline
    before the join to avoid fan-out.
    """
    archive = Archive(spark, tables)
    versions_desc = F.sort_array(
        F.collect_list(F.struct("load_date", "name", "active")), asc=False
    )
    airlines_df = (
        archive.versions(AIRLINE)
        .groupBy("airline_id")
        .agg(versions_desc.alias("versions"))
    )
    as_of_version = F.get(
        F.filter(
            "versions", lambda version: version["load_date"] <= F.col("load_date")
        ),
        0,
    )
    return (
        join_dimension(archive.current(ROUTE), airlines_df, "airline_id")
        .withColumn("carrier", as_of_version)
        .select(
            *ROUTE.key,
            "load_date",
            F.col("carrier.name").alias("airline_name"),
            F.col("carrier.active").alias("airline_active"),
            (F.col("carrier.name") != F.get("versions", 0)["name"]).alias(
                "renamed_since"
            ),
        )
    )


def stale_routes(spark: SparkSession, tables: str, max_days: int = 84) -> DataFrame:
    """Return routes that are missing from recent batches but remain in gold, which never deletes rows.

    A route is stale if its last valid record was loaded more than ``max_days`` before the latest batch.
    """
    archive = Archive(spark, tables)
    latest_batch_date = archive.feed(ROUTE).agg(F.max("batch_date")).scalar()
    return (
        archive.valid(ROUTE)
        .groupBy(*ROUTE.key)
        .agg(
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("load_date"),
            F.count_distinct("load_date").alias("deliveries"),
        )
        .withColumn("days_stale", F.datediff(latest_batch_date, "load_date"))
        .filter(F.col("days_stale") > max_days)
        .select(*ROUTE.key, "first_load_date", "load_date", "days_stale", "deliveries")
    )
