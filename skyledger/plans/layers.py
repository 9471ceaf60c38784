"""Build the silver or quarantine layer from a full feed without modifying gold.

``tables`` is the archive directory. Layers are written under ``root``, or to scratch space if it is omitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE, AIRPORT, ROUTE, Dataset
from skyledger.functions.text import matching_column_names
from skyledger.operators.quality import split
from skyledger.plans.loading import triage
from skyledger.sources.archive import Archive, with_load_date
from skyledger.sources.files import overwrite_and_read
from skyledger.sources.lake import Lake


def _write_silver(
    spark: SparkSession, tables: str, dataset: Dataset, root: str | None
) -> DataFrame:
    valid_df = split(with_load_date(Archive(spark, tables).feed(dataset)), dataset).good
    return overwrite_and_read(
        valid_df.drop("received_at"), Lake.at(spark, root).silver(dataset), "parquet"
    )


def silver_airlines(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Write valid airline records to silver, setting each alias to the initials of the name."""
    return _write_silver(spark, tables, AIRLINE, root)


def silver_airports(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Write valid airport records to silver, expanding region codes and defaulting missing time zones."""
    return _write_silver(spark, tables, AIRPORT, root)


def quarantine_airlines(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Write rejected airline records to quarantine with their original values and first failed validation rule."""
    rejected_df = split(Archive(spark, tables).feed(AIRLINE), AIRLINE).rejected
    return overwrite_and_read(
        rejected_df, Lake.at(spark, root).quarantine(AIRLINE), "csv"
    ).drop("alias", "received_at")


def split_routes_by_required(
    spark: SparkSession,
    tables: str,
    root: str | None = None,
    required: Sequence[str] = ROUTE.required,
) -> DataFrame:
    """Split route records into silver and quarantine by required columns, and return each record's outcome.

    ``missing`` lists the required columns that are null in a rejected record.
    """
    result = triage(
        with_load_date(Archive(spark, tables).feed(ROUTE)),
        ROUTE.requiring(*required),
        Lake.at(spark, root),
    )
    valid_df = result.good.select("record_id", *required, F.lit("good").alias("side"))
    rejected_df = result.rejected.select(
        "record_id", *required, F.lit("bad").alias("side")
    )
    return valid_df.unionByName(rejected_df).withColumn(
        "missing", matching_column_names(required, F.isnull)
    )
