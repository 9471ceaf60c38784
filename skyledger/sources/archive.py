"""Readers for the archive of all supplier data, a directory with two Parquet tables per dataset.

``<dataset>_feed.parquet`` holds parsed but unvalidated records. In addition to the source columns, each has a
``record_id`` (increasing in arrival order; rows with the same ID are duplicates), a ``batch_date`` and a
``received_at`` timestamp, which can be weeks after the batch date.

``<dataset>_csv.parquet`` holds the raw source files, one row per line.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from skyledger.datasets import Dataset
from skyledger.operators.merge import Precedence, latest_per_key
from skyledger.operators.quality import is_valid

LINE_SCHEMA = "line_id bigint, file_name string, batch_date date, line_no bigint, line_text string"

# The latest batch takes precedence, even if an older one arrives after it. Within a batch, keep the last record.
ARRIVAL_PRECEDENCE = Precedence(order=("load_date", "record_id"))


def build_feed_schema(dataset: Dataset) -> StructType:
    """Return the schema of a dataset's feed table."""
    return StructType(
        [
            StructField("record_id", LongType()),
            *dataset.schema,
            StructField("batch_date", DateType()),
            StructField("received_at", TimestampNTZType()),
        ]
    )


def read_feed_stream(
    spark: SparkSession, folder: str, dataset: Dataset, max_files: int | None = None
) -> DataFrame:
    """Stream feed records from Parquet files under ``folder``, optionally limited to ``max_files`` per trigger."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
    return reader.schema(build_feed_schema(dataset)).parquet(
        folder, recursiveFileLookup=True
    )


def with_load_date(feed_df: DataFrame) -> DataFrame:
    """Rename ``batch_date`` to ``load_date`` to prepare feed records for loading."""
    return feed_df.withColumnRenamed("batch_date", "load_date")


@dataclass(frozen=True)
class Archive:
    """Reader for the archive tables in ``folder`` and the derived views shared across jobs."""

    spark: SparkSession
    folder: str

    def lines(self, dataset: Dataset) -> DataFrame:
        """Read the raw lines of all source files."""
        return self.spark.read.schema(LINE_SCHEMA).parquet(
            f"{self.folder}/{dataset.name}_csv.parquet"
        )

    def feed(self, dataset: Dataset) -> DataFrame:
        """Read all feed records as received."""
        return self.spark.read.schema(build_feed_schema(dataset)).parquet(
            f"{self.folder}/{dataset.name}_feed.parquet"
        )

    def valid(self, dataset: Dataset) -> DataFrame:
        """Return the records that pass validation, with ``load_date`` set and no cleansing applied."""
        records_df = with_load_date(self.feed(dataset))
        return records_df.filter(is_valid(records_df, dataset))

    def current(self, dataset: Dataset) -> DataFrame:
        """Return the latest valid record for each key, as selected for gold but with no cleansing applied."""
        return latest_per_key(
            self.valid(dataset), dataset.key, ARRIVAL_PRECEDENCE.columns
        )

    def versions(self, dataset: Dataset) -> DataFrame:
        """Return the latest valid record for each key in each batch.

        A key has at most one version per batch, regardless of how many times it was sent.
        """
        return latest_per_key(
            self.valid(dataset), (*dataset.key, "load_date"), ("record_id",)
        )
