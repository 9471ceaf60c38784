"""File exports for downstream systems.

``tables`` is the archive directory. Files are written under ``root``, which defaults to a scratch directory.
"""

from contextlib import suppress
from datetime import date
from functools import partial
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE
from skyledger.operators.unions import union_all
from skyledger.parallel import run_concurrently
from skyledger.sources import storage
from skyledger.sources.archive import Archive
from skyledger.sources.files import (
    SAVE_MODES,
    UnsupportedFormatError,
    read_table,
    write_table,
)
from skyledger.sources.lake import Lake
from skyledger.sources.scratch import create_scratch_dir


def export_gold_csv(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Export the current airlines as CSV files with a header, and return the data read back from them.

    All values round-trip except empty strings, which a standard CSV reader cannot distinguish from null.
    """
    current_df = Archive(spark, tables).current(AIRLINE)
    airlines_df = current_df.withColumns(AIRLINE.derived()).select(
        *AIRLINE.columns, "load_date"
    )
    output_dir = Lake.at(spark, root).folder("exports", AIRLINE.name)
    write_table(airlines_df, output_dir)
    return read_table(
        spark, output_dir, schema=airlines_df.schema, keep_empty_text=False
    )


def write_modes_and_formats(
    spark: SparkSession,
    tables: str,
    formats: tuple[str, ...] = ("csv", "parquet", "other"),
    new_from: date = date(2024, 4, 1),
) -> DataFrame:
    """Summarize the rows stored after a second write, for each file format and save mode.

    For each combination, airline records from before ``new_from`` are written to a new scratch directory, then the
    rest are written with that mode. Counts come from the stored data, so they also verify the save modes on a new
    storage backend.
    """
    feed_df = Archive(spark, tables).feed(AIRLINE)
    scratch_dir = create_scratch_dir(spark)
    is_new = F.col("batch_date") >= new_from

    def write_and_summarize(file_format: str, mode: str) -> DataFrame:
        path = f"{scratch_dir}/{file_format}-{mode}"
        with suppress(UnsupportedFormatError):
            write_table(feed_df.filter(~is_new), path, file_format)
            _write_ignoring_exists_error(
                feed_df.filter(is_new), path, file_format, mode
            )
        stored_df = (
            read_table(spark, path, file_format, feed_df.schema)
            if storage.exists(spark, path)
            else feed_df.limit(0)
        )
        return stored_df.select(
            F.lit(file_format).alias("file_format"),
            F.lit(mode).alias("save_mode"),
            F.count("*").alias("stored_rows"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )

    return union_all(
        run_concurrently(
            spark,
            [
                partial(write_and_summarize, *pair)
                for pair in product(formats, SAVE_MODES)
            ],
        )
    )


def _write_ignoring_exists_error(
    df: DataFrame, path: str, file_format: str, mode: str
) -> None:
    try:
        write_table(df, path, file_format, mode)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
