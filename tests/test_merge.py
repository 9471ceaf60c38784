"""Tests for deduplication, upserts and snapshot diffs on in-memory DataFrames."""

import random

import pytest

from skyledger.operators.merge import diff_snapshots, latest_per_key, upsert
from tests.support import sort_rows, rows

SCHEMA = "id int, name string, record_id int"


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_per_key_returns_max_row_with_nulls_ranked_lowest(spark, partitions):
    random_choice = random.Random(partitions).choice
    keys = ["hot", "hot", "Hot", "hot ", "", None]
    rank_values = [None, "", "a", "～", "𝒱"]
    records = [
        (
            random_choice(keys),
            random_choice(range(9)),
            random_choice([None, 1, 2]),
            random_choice(rank_values),
        )
        for _ in range(200)
    ]
    expected = {record[:2]: record for record in sort_rows(records)}
    df = spark.createDataFrame(
        records, "code string, number int, day int, rank string"
    ).repartition(partitions)
    assert rows(latest_per_key(df, ["code", "number"], ["day", "rank"])) == sort_rows(
        expected.values()
    )


def test_upsert_reports_outcome_per_key(spark):
    existing_rows = [
        (1, "kept", 5),
        (2, "old", 5),
        (3, None, 5),
        (4, "newer", 9),
        (5, "tied", 5),
    ]
    incoming_rows = [
        (2, None, 6),
        (3, None, 6),
        (4, "late", 6),
        (5, "second", 5),
        (6, "new", 6),
    ]
    merged_df = upsert(
        spark.createDataFrame(existing_rows, SCHEMA),
        spark.createDataFrame(incoming_rows, SCHEMA),
        ["id"],
        ["record_id"],
    )
    assert rows(merged_df) == [
        (1, "kept", 5, "carried"),
        (2, None, 6, "changed"),
        (3, None, 6, "refreshed"),
        (4, "newer", 9, "ignored"),
        (5, "second", 5, "changed"),
        (6, "new", 6, "inserted"),
    ]


def test_upsert_matches_columns_by_name(spark):
    existing_df = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA)
    incoming_df = spark.createDataFrame(
        [("x", 2, 2), ("y", 2, 2**40)], "`IATA Code` string, record_id int, id bigint"
    )
    merged_df = upsert(existing_df, incoming_df, ["id"], ["record_id"]).drop("outcome")
    assert merged_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("record_id", "int"),
        ("IATA Code", "string"),
    ]
    assert rows(merged_df) == [
        (1, "a", 1, None),
        (2, None, 2, "x"),
        (2**40, None, 2, "y"),
    ]


def test_diff_snapshots_excludes_unchanged_rows(spark):
    before_df = spark.createDataFrame(
        [(1, None, 1), (2, "b", 1), (3, "gone", 1)], SCHEMA
    )
    after_df = spark.createDataFrame(
        [(1, None, 1), (2, None, 1), (4, "new", 2)], SCHEMA
    )
    expected = [
        (2, None, 1, "update"),
        (3, "gone", 1, "delete"),
        (4, "new", 2, "insert"),
    ]
    assert rows(diff_snapshots(before_df, after_df, ["id"])) == expected
