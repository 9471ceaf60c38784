"""Read and write the bronze layer, which holds the supplier's CSV files.

A dataset's raw directory contains either the files of a single batch, or one ``batch_date=YYYY-MM-DD`` partition
per batch. Each line is one comma-delimited record, with double quotes for quoting and a backslash for escaping.
Empty fields are null whether quoted or not, values are not trimmed, and lines containing only spaces are skipped.

Files are read as whole lines, so malformed records never fail a read or get truncated. They are kept in ``raw_line``.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from skyledger.datasets import LINEAGE_TYPES, Dataset
from skyledger.functions.csv_text import parse_fields, infer_type, try_cast_strict
from skyledger.functions.text import column, quoted
from skyledger.operators.merge import OUTCOME_COLUMN
from skyledger.operators.quality import RAW_LINE_COLUMN, REJECT_REASON_COLUMN
from skyledger.sources import storage

_PARTITION_PREFIX = "batch_date="
# Matches lines containing only control characters (such as tabs), optionally mixed with spaces.
_CONTROL_CHARS_ONLY_PATTERN = r"\A *+[\x00-\x1f][\x00-\x20]*+\z"
# A line never contains "\r", so using it for every special character disables CSV quoting, escaping and splitting.
_RAW_LINE_OPTIONS = dict.fromkeys(("sep", "quote", "escape", "comment"), "\r")


def get_batch_path(folder: str, batch_date: date) -> str:
    """Return the partition path for a batch date within a raw directory."""
    return f"{folder}/{_PARTITION_PREFIX}{batch_date}"


def list_batches(spark: SparkSession, folder: str) -> dict[date, str]:
    """Map batch dates to partition paths, oldest first. Raise if partitions are mixed with unpartitioned data."""
    partitions = storage.names(spark, f"{folder}/{_PARTITION_PREFIX}*")
    unpartitioned = (
        [
            name
            for name in storage.names(spark, f"{folder}/[^._]*")
            if name not in partitions
        ]
        if partitions
        else []
    )
    if unpartitioned:
        raise ValueError(
            f"{folder} holds dated deliveries, but {unpartitioned[0]} belongs to none of them"
        )
    return {
        date.fromisoformat(name.removeprefix(_PARTITION_PREFIX)): f"{folder}/{name}"
        for name in partitions
    }


def read_batch(
    spark: SparkSession, folder: str, dataset: Dataset, load_date: date | None = None
) -> DataFrame:
    """Read all files under ``folder``, applying the dataset's schema by position.

    For a line with the wrong field count or an unparsable number, all fields are null and ``raw_line`` holds its text.
    ``load_date`` defaults to the file's partition date, or to today if the file is unpartitioned.

    If the dataset sets ``by_header``, columns are matched by each file's header, ignoring case and surrounding
    spaces. In that mode all fields are strings, missing columns are null, and extra columns pass through.
    """
    load_date_col = (
        F.lit(load_date)
        if load_date
        else F.coalesce(_extract_partition_date(), F.lit(date.today()))
    )
    if not dataset.by_header:
        return _parse_lines(
            _read_lines(spark.read, folder, dataset.header is not None, load_date_col),
            dataset.schema,
        )
    header_to_column = (
        dict(zip(dataset.header.lower().split(","), dataset.columns))
        if dataset.header
        else {}
    )

    def resolve_column_name(header_name: str) -> str:
        return header_to_column.get(name := header_name.strip(" ").lower(), name)

    records_df = _read_with_headers(spark, folder, resolve_column_name, load_date_col)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in dataset.columns
        if name not in records_df.columns
    }
    extra_columns = sorted(
        set(records_df.columns) - {*dataset.columns, RAW_LINE_COLUMN, "load_date"}
    )
    return records_df.withColumns(missing_columns).select(
        *dataset.columns, *map(column, extra_columns), RAW_LINE_COLUMN, "load_date"
    )


def read_batches_as_stream(
    spark: SparkSession, folder: str, dataset: Dataset, max_files: int | None = None
) -> DataFrame:
    """Stream files from ``folder``, parsed as in ``read_batch`` and optionally limited to ``max_files`` per trigger."""
    if dataset.by_header:
        raise ValueError(
            "a stream needs its columns beforehand, so it cannot take them from the files' headers"
        )
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
    load_date_col = F.coalesce(_extract_partition_date(), F.current_date())
    return _parse_lines(
        _read_lines(reader, folder, dataset.header is not None, load_date_col),
        dataset.schema,
    )


def read_with_inferred_schema(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files that have no ``Dataset`` definition, inferring the schema with an extra pass over the data.

    Column names come from each file's trimmed header, or from ``names`` by position; ``renames`` maps old names
    to new ones. Lines with the wrong field count are kept in ``raw_line`` and excluded from type inference.
    """
    if names:
        parsed_df = _parse_lines(
            _read_lines(spark.read, folder, False, F.lit(None)),
            _build_string_schema(names),
        )
    else:
        parsed_df = _read_with_headers(
            spark, folder, lambda header_name: header_name.strip(" "), F.lit(None)
        )
    columns = [
        name for name in parsed_df.columns if name not in (RAW_LINE_COLUMN, "load_date")
    ]
    inferred_types = (
        parsed_df.select(*(infer_type(column(name)) for name in columns)).first() or ()
    )
    typed_df = parsed_df.select(
        *(column(name).cast(dtype) for name, dtype in zip(columns, inferred_types)),
        RAW_LINE_COLUMN,
    )
    return typed_df.withColumnsRenamed(dict(renames or {}))


def write_deliveries(lines: DataFrame, folder: str, dataset: Dataset) -> None:
    """Append archived lines unchanged to a raw directory, partitioned by ``batch_date``.

    Each task writes its own lines, which avoids a shuffle regardless of source file size. The original file
    boundaries are therefore not preserved, and each output file gets the dataset's header instead of an archived one.
    """
    if dataset.header:
        lines = lines.filter(F.col("line_no") != 1)
    lines.select(
        F.col("line_text").alias(dataset.header or "line"), "batch_date"
    ).write.options(
        header=dataset.header is not None,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        **_RAW_LINE_OPTIONS,
    ).partitionBy(
        "batch_date"
    ).csv(
        folder, mode="append"
    )


def _extract_partition_date() -> Column:
    return F.regexp_extract(
        "_metadata.file_path", f"/{_PARTITION_PREFIX}([^/]+)/", 1
    ).try_cast("date")


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _read_lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    has_header: bool,
    load_date_col: Column,
) -> DataFrame:
    """Read files into ``line`` and ``load_date`` columns, skipping headers and blank lines."""
    reader = reader.option("recursiveFileLookup", True).schema("line string")
    lines = reader.text(paths).select("line", load_date_col.alias("load_date"))
    if not has_header:
        return lines.filter(F.trim("line") != "")
    # Only the CSV reader can skip a header. It also drops control-character-only lines, so add them back for quarantine.
    records_df = (
        reader.options(header=True, **_RAW_LINE_OPTIONS)
        .csv(paths)
        .select("line", load_date_col.alias("load_date"))
    )
    return records_df.union(
        lines.filter(F.col("line").rlike(_CONTROL_CHARS_ONLY_PATTERN))
    )


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into the schema's columns. Each step uses a Spark generator so later filters don't re-evaluate it."""
    fields_df = lines.select(
        "*", F.explode(F.array(parse_fields(F.col("line")))).alias("fields")
    )
    string_exprs = [f"nullif(get(fields, {index}), '')" for index in range(len(schema))]
    cast_types = {
        index: field.dataType
        for index, field in enumerate(schema)
        if field.dataType != StringType()
    }
    if cast_types:
        cast_columns = (
            try_cast_strict(F.expr(string_exprs[index]), dtype).alias(f"typed_{index}")
            for index, dtype in cast_types.items()
        )
        fields_df = fields_df.select("*", F.inline(F.array(F.struct(*cast_columns))))
    cast_checks = (
        f"(typed_{index} IS NOT NULL OR get(fields, {index}) = '')"
        for index in cast_types
    )
    flagged_df = fields_df.selectExpr(
        "*", " AND ".join([f"size(fields) = {len(schema)}", *cast_checks]) + " AS fits"
    )
    value_exprs = (
        f"typed_{index}" if index in cast_types else expr
        for index, expr in enumerate(string_exprs)
    )
    output_exprs = (
        f"if(fits, {expr}, NULL) AS {quoted(name)}"
        for expr, name in zip(value_exprs, schema.names)
    )
    return flagged_df.selectExpr(
        *output_exprs, f"if(fits, NULL, line) AS {RAW_LINE_COLUMN}", "load_date"
    )


def _read_with_headers(
    spark: SparkSession,
    folder: str,
    resolve_name: Callable[[str], str],
    load_date_col: Column,
) -> DataFrame:
    """Read records as string columns named by each file's header. Files with the same header are read together."""
    dfs = []
    for header_names, files in _group_files_by_header(spark, folder):
        names = []
        used_names = {
            "",
            RAW_LINE_COLUMN,
            REJECT_REASON_COLUMN,
            OUTCOME_COLUMN,
            *LINEAGE_TYPES,
        }
        for position, header_name in enumerate(header_names, start=1):
            name = resolve_name(header_name)
            while name.lower() in used_names:
                name = f"{name}_{position}"
            names.append(name)
            used_names.add(name.lower())
        lines = _read_lines(
            spark.read, list(map(storage.literal_path, files)), True, load_date_col
        )
        dfs.append(_parse_lines(lines, _build_string_schema(names)))
    dfs = dfs or [
        _parse_lines(_read_lines(spark.read, folder, True, load_date_col), StructType())
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _group_files_by_header(
    spark: SparkSession, folder: str
) -> list[tuple[list[str], list[str]]]:
    """Return the column names and file paths for each distinct header. Only each file's first split is read."""
    lines = spark.read.text(folder, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    sort_key = F.struct(
        ~F.col("value").rlike(r"[^\x00-\x20]"), F.monotonically_increasing_id()
    )
    candidates_df = lines.select(
        "_metadata.file_path", "value", sort_key.alias("place")
    )
    headers_df = candidates_df.groupBy("file_path").agg(
        F.min_by("value", "place").alias("header")
    )
    files_by_header_df = headers_df.groupBy("header").agg(
        F.collect_list("file_path").alias("files")
    )
    header_groups = files_by_header_df.select(
        "header", parse_fields(F.col("header")), "files"
    ).collect()
    return [(header_names, files) for _, header_names, files in sorted(header_groups)]
