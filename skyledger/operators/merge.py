"""Type 1 slowly changing dimension (SCD) operators that maintain one current row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.datasets import LINEAGE_TYPES
from skyledger.functions.text import quoted

OUTCOME_COLUMN = "outcome"
# Upsert outcomes in which the incoming row is applied.
APPLIED_OUTCOMES = ("inserted", "changed", "refreshed")
CHANGE_TYPE_COLUMN = "change"

_ROW_NUMBER_COLUMN = "__place"


@dataclass(frozen=True)
class Precedence:
    """Ordering that selects one row per key. Columns are compared in turn, descending with nulls last.

    Attributes:
        order: Columns used to rank any two rows. An incoming row wins a tie with a stored row.
        tie_break: Columns used to rank incoming rows that tie on ``order``.
    """

    order: tuple[str, ...]
    tie_break: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns used to rank incoming rows."""
        return self.order + self.tie_break

    def regardless_of_run(self) -> "Precedence":
        """Return a precedence that also applies the tie-breakers to stored rows, so run boundaries do not matter."""
        return Precedence(order=self.columns)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that ranks highest by ``order``.

    Spark applies the one-row limit both before and after the shuffle, so each input partition shuffles
    at most one row per key, even for skewed keys.
    """
    window = Window.partitionBy(*key).orderBy(
        *(F.desc_nulls_last(quoted(name)) for name in order)
    )
    return (
        df.withColumn(_ROW_NUMBER_COLUMN, F.row_number().over(window))
        .filter(F.col(_ROW_NUMBER_COLUMN) == 1)
        .drop(_ROW_NUMBER_COLUMN)
    )


def upsert(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert incoming rows into stored rows. Both inputs must have unique, non-null keys. Keys are never deleted.

    The winning row is used in full, including nulls. Columns are matched by name and cast to the incoming type;
    a column missing from one side is null in that side's rows. ``outcome`` records the result for each key:

    * ``inserted``: the key is new.
    * ``changed`` or ``refreshed``: the incoming row was applied, with different or identical values respectively.
    * ``ignored``: the stored row ranks higher by ``order`` and is retained.
    * ``carried``: there is no incoming row for the key.

    Implemented as a join, so an input that is already partitioned by the key is not shuffled.
    """
    joined_df, columns = _full_outer_join(stored_df, incoming_df, key)
    value_columns = [name for name in columns if name not in (*key, *LINEAGE_TYPES)]
    outcome_expr = f"""CASE
        WHEN old.{quoted(key[0])} IS NULL THEN 'inserted'
        WHEN new.{quoted(key[0])} IS NULL THEN 'carried'
        WHEN {_struct_expr("old", order)} > {_struct_expr("new", order)} THEN 'ignored'
        WHEN {_struct_expr("old", value_columns)} = {_struct_expr("new", value_columns)} THEN 'refreshed'
        ELSE 'changed' END"""
    select_exprs = _merge_column_exprs(
        columns, key, take_new=f"{OUTCOME_COLUMN} IN {APPLIED_OUTCOMES}"
    )
    return joined_df.withColumn(OUTCOME_COLUMN, F.expr(outcome_expr)).selectExpr(
        *select_exprs, OUTCOME_COLUMN
    )


def diff_snapshots(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the row-level changes between two snapshots. Both must have unique, non-null keys.

    ``change`` is ``insert`` or ``update`` with the new row values, or ``delete`` with the old row values.
    Rows that are identical in every column are omitted.
    """
    joined_df, columns = _full_outer_join(before_df, after_df, key)
    change_expr = f"""CASE
        WHEN old.{quoted(key[0])} IS NULL THEN 'insert'
        WHEN new.{quoted(key[0])} IS NULL THEN 'delete'
        WHEN {_struct_expr("old", columns)} != {_struct_expr("new", columns)} THEN 'update' END"""
    select_exprs = _merge_column_exprs(
        columns, key, take_new=f"{CHANGE_TYPE_COLUMN} != 'delete'"
    )
    return (
        joined_df.withColumn(CHANGE_TYPE_COLUMN, F.expr(change_expr))
        .selectExpr(*select_exprs, CHANGE_TYPE_COLUMN)
        .filter(F.isnotnull(CHANGE_TYPE_COLUMN))
    )


def _full_outer_join(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Align both schemas and return the full outer join (aliased ``old`` and ``new``) and the aligned column names."""
    column_types = {
        name: dtype
        for name, dtype in old_df.dtypes + new_df.dtypes
        if name != OUTCOME_COLUMN
    }

    def align_schema(df: DataFrame) -> DataFrame:
        exprs = dict.fromkeys(column_types, "NULL") | {
            name: quoted(name) for name in df.columns
        }
        return df.selectExpr(
            *[
                f"CAST({exprs[name]} AS {dtype}) AS {quoted(name)}"
                for name, dtype in column_types.items()
            ]
        )

    return align_schema(old_df).alias("old").join(
        align_schema(new_df).alias("new"), list(key), "full"
    ), list(column_types)


def _struct_expr(table_alias: str, columns: Sequence[str]) -> str:
    """Build a SQL struct of one table's columns for null-safe comparison, with nulls sorting first."""
    return (
        "struct(" + ", ".join(f"{table_alias}.{quoted(name)}" for name in columns) + ")"
    )


def _merge_column_exprs(
    columns: Sequence[str], key: Sequence[str], take_new: str
) -> list[str]:
    """Build SQL expressions that select each column from ``new`` when ``take_new`` is true, otherwise from ``old``."""
    quoted_keys = set(map(quoted, key))
    quoted_columns = map(quoted, columns)
    return [
        (
            name
            if name in quoted_keys
            else f"if({take_new}, new.{name}, old.{name}) AS {name}"
        )
        for name in quoted_columns
    ]
