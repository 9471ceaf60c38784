"""Pre-load validation of raw CSV files. ``tables`` is the archive directory."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.datasets import DATASETS, Dataset
from skyledger.functions.csv_text import bare_fields, type_name_for_rank, type_rank
from skyledger.functions.text import is_blank
from skyledger.operators.unions import union_dataset_reports
from skyledger.sources.archive import Archive


def _is_header(dataset: Dataset) -> Column:
    return F.col("line_no") == 1 if dataset.header else F.lit(False)


def check_files(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count each file's records, blank lines and records with the wrong field count, and validate its header."""
    is_header = _is_header(dataset)
    line_text = F.col("line_text")
    field_count = F.col("fields")
    header_ok = (
        F.bool_or(is_header & (line_text == dataset.header))
        if dataset.header
        else F.lit(None).cast("boolean")
    )
    return (
        lines_df.withColumn(
            "fields",
            F.when(
                ~is_header & ~is_blank(line_text), F.array_size(bare_fields(line_text))
            ),
        )
        .groupBy("file_name")
        .agg(
            F.count(field_count).alias("records"),
            F.count_if(~is_header & field_count.isNull()).alias("blank_lines"),
            F.count_if(field_count < len(dataset.columns)).alias("short_records"),
            F.count_if(field_count > len(dataset.columns)).alias("long_records"),
            header_ok.alias("header_ok"),
        )
    )


def _parse_records(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return ``batch_date`` and ``fields`` for each non-header line; ``fields`` is null if the field count is wrong."""
    records_df = lines_df.filter(~_is_header(dataset)).select(
        "batch_date", bare_fields(F.col("line_text")).alias("fields")
    )
    # Avoid a filter here: predicate pushdown would cause every line to be split twice.
    return records_df.withColumn(
        "fields",
        F.when(F.array_size("fields") == len(dataset.columns), F.col("fields")),
    )


def check_csv_files(spark: SparkSession, tables: str) -> DataFrame:
    """Count each file's records, blank lines and records with the wrong field count, and validate its header.

    ``header_ok`` is null for datasets whose files have no header.
    """
    archive = Archive(spark, tables)
    return union_dataset_reports(
        DATASETS, lambda dataset: check_files(archive.lines(dataset), dataset)
    )


def infer_csv_types(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each field's type per batch and flag schema drift from the previous batch.

    The inferred type is the widest required by any of the field's values, so one aggregation covers all batches.
    Lines with the wrong field count are ignored.
    """
    archive = Archive(spark, tables)
    types_df = (
        union_dataset_reports(
            DATASETS, lambda dataset: _parse_records(archive.lines(dataset), dataset)
        )
        .select(
            "dataset",
            "batch_date",
            F.posexplode_outer("fields").alias("position", "field"),
        )
        .filter(F.isnotnull("position"))
        .withColumn("value", F.nullif("field", F.lit("")))
        .groupBy("dataset", "batch_date", (F.col("position") + 1).alias("field_no"))
        .agg(
            F.count("value").alias("filled"),
            type_name_for_rank(F.max(type_rank(F.col("value")))).alias("inferred_type"),
        )
    )
    previous_type = F.lag("inferred_type").over(
        Window.partitionBy("dataset", "field_no").orderBy("batch_date")
    )
    return types_df.withColumn(
        "drifted", F.coalesce(previous_type != F.col("inferred_type"), F.lit(False))
    )
