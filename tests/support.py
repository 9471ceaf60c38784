"""Test helpers for comparing results, inspecting query plans and simulating crashes."""

import math
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame

from skyledger.sources import storage

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class SimulatedCrash(Exception):
    """Raised to abort a run at a chosen point."""


def simulate_crash_before_publish():
    """Return a context manager that aborts a run after new gold files are written but before they are published."""
    return patch.object(storage, "rename", side_effect=SimulatedCrash)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table_path in Path(tables_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(tables_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the archive and return its rows."""
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(sql).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(records) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since rounding can differ between engines."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [repr(value) for value in row if isinstance(value, float)]

    return sorted(records, key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual, expected = rows(df), sort_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(_values_match, left, right))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match a DuckDB query over the archive."""
    with connect_duckdb(tables_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types))
        assert_same_rows(df, result.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def write_lines(path: Path, *lines: str) -> str:
    """Write lines to a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8", newline=""
    )
    return str(path.parent)
