"""Data quality validation: each record is either valid or rejected with a single reason."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from skyledger.datasets import Dataset
from skyledger.functions.csv_text import try_cast_strict
from skyledger.functions.text import NULL_MARKER, column

REJECT_REASON_COLUMN = "reject_reason"
# Holds the original record if it could not be parsed, and null otherwise.
RAW_LINE_COLUMN = "raw_line"


class ValidationResult(NamedTuple):
    """Valid and rejected records. Each input record appears in exactly one of the two."""

    good: DataFrame
    rejected: DataFrame


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, map(F.isnotnull, columns), F.lit(True))


def _build_validation_rules(df: DataFrame, dataset: Dataset) -> dict[str, Column]:
    """Map each reject reason to the predicate a valid record must satisfy, in order of precedence."""
    rules = {}
    if RAW_LINE_COLUMN in df.columns:
        rules["malformed"] = F.isnull(RAW_LINE_COLUMN)
    if dataset.id_column:
        rules["null_key"] = F.isnotnull(dataset.id_column)
        rules["negative_key"] = F.col(dataset.id_column) >= 0
    rules["null_required"] = _all_not_null(dataset.required)
    return rules


def is_valid(df: DataFrame, dataset: Dataset) -> Column:
    """Return a predicate for records that pass all rules. It is never null and, as a conjunction, allows pushdown."""
    return reduce(and_, _build_validation_rules(df, dataset).values())


def reject_reason(df: DataFrame, dataset: Dataset) -> Column:
    """Return the first failed rule (``malformed``, ``null_key``, ``negative_key``, ``null_required``), or null."""
    return F.coalesce(
        *[
            F.when(~rule, reason)
            for reason, rule in _build_validation_rules(df, dataset).items()
        ]
    )


def split(df: DataFrame, dataset: Dataset) -> ValidationResult:
    """Split records into valid and rejected DataFrames.

    Valid records get the dataset's derived columns. Rejected records get a ``reject_reason`` and keep their
    original values so they can be corrected or reprocessed.
    """
    passes_rules = is_valid(df, dataset)
    return ValidationResult(
        good=df.filter(passes_rules)
        .drop(RAW_LINE_COLUMN)
        .withColumns(dataset.derived()),
        rejected=df.filter(~passes_rules).withColumn(
            REJECT_REASON_COLUMN, reject_reason(df, dataset)
        ),
    )


def split_by_required(
    df: DataFrame, required_columns: Sequence[str]
) -> ValidationResult:
    """Split any DataFrame by whether all required columns are non-null, leaving the rows unchanged."""
    is_complete = _all_not_null(required_columns)
    return ValidationResult(
        good=df.filter(is_complete), rejected=df.filter(~is_complete)
    )


def conform_to_schema(
    df: DataFrame, dataset: Dataset, stored_schema: StructType | None = None
) -> DataFrame:
    """Cast columns by name to their types in ``stored_schema``, falling back to the dataset's declared types.

    Columns may be missing, extra or in any order. If a cast fails, the full record is saved as JSON in
    ``raw_line`` so that validation rejects it as malformed instead of loading a null.
    In a column declared as text but stored as a number, the null marker becomes null and is not a cast failure.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    target_types = {
        field.name: field.dataType
        for field in (*dataset.schema, *(stored_schema or ()))
    }
    casts, cast_failures = {}, []
    for name, dtype in target_types.items():
        if source_types.get(name, dtype) != dtype:
            allows_null_marker = (
                name in dataset.text_columns
                and source_types[name] == StringType()
                and isinstance(dtype, NumericType)
            )
            value = (
                F.nullif(column(name), F.lit(NULL_MARKER))
                if allows_null_marker
                else column(name)
            )
            casts[name] = (
                try_cast_strict(value, dtype)
                if source_types[name] == StringType()
                else value.try_cast(dtype)
            )
            cast_failures.append(value.isNotNull() & casts[name].isNull())
    if not casts:
        return df
    is_malformed = reduce(or_, cast_failures)
    raw_line = F.when(is_malformed, F.to_json(F.struct("*")))
    if RAW_LINE_COLUMN in source_types:
        raw_line = F.coalesce(RAW_LINE_COLUMN, raw_line)
    return df.withColumns({**casts, RAW_LINE_COLUMN: raw_line})
