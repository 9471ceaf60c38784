"""Read and write tables as CSV or Parquet directories."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's defaults would trim values, truncate timestamps to milliseconds and rewrite embedded line breaks.
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    "parquet": {},
}
FILE_FORMATS = tuple(_FORMAT_OPTIONS)
SAVE_MODES = ("overwrite", "append", "ignore", "error")


class UnsupportedFormatError(ValueError):
    """Raised when the file format is neither CSV nor Parquet."""


class WriteResult(NamedTuple):
    """The written data, read back from the output path, and its row count."""

    rows: DataFrame
    row_count: int


def _get_format_options(file_format: str) -> dict[str, str | bool]:
    if file_format not in _FORMAT_OPTIONS:
        raise UnsupportedFormatError(
            f"unsupported file format {file_format!r}: use {' or '.join(_FORMAT_OPTIONS)}"
        )
    return _FORMAT_OPTIONS[file_format]


def write_table(
    rows: DataFrame, path: str, file_format: str = "csv", mode: str = "overwrite"
) -> None:
    """Write ``rows`` to ``path`` using a Spark save mode: overwrite, append, ignore or error.

    Every CSV file has a header. Nulls are written as empty fields and empty strings as ``""``, so both round-trip.
    """
    rows.write.save(path, file_format, mode, **_get_format_options(file_format))


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    schema: StructType | None = None,
    keep_empty_text: bool = True,
) -> DataFrame:
    """Recursively read ``write_table`` output under ``path``. Without a schema, CSV columns are read as strings.

    If ``keep_empty_text`` is false, empty CSV strings are read as null, as in most other tools.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, **_get_format_options(file_format)
    )
    if file_format == "csv" and keep_empty_text:
        # Spark reads an unquoted empty field as null regardless of nullValue, so setting it to a sentinel
        # that matches no real value preserves quoted empty strings.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.load(path, file_format, schema)


def overwrite_and_read(rows: DataFrame, path: str, file_format: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and read the result back."""
    write_table(rows, path, file_format)
    return read_table(rows.sparkSession, path, file_format, rows.schema)


def store_counted(rows: DataFrame, path: str, file_format: str) -> WriteResult:
    """Call ``overwrite_and_read``, counting rows during the write to avoid a second pass."""
    observation = Observation()
    written_df = overwrite_and_read(
        rows.observe(observation, F.count("*").alias("rows")), path, file_format
    )
    return WriteResult(written_df, observation.get["rows"])
