"""Validation preserves every record and assigns one reason to each rejected record."""

from dataclasses import replace

import pytest

from skyledger.datasets import AIRLINE, ROUTE
from skyledger.operators.quality import conform_to_schema, split, split_by_required
from tests.support import rows

CARRIERS = [
    (0, "Zero Air", "old", "ZA", None, None, "Norland", None),
    (1, "", "old", "\\N", None, None, " ", None),
    (2, "No Code", "old", None, None, None, "Norland", None),
    (2, "No Code", "old", None, None, None, "Norland", None),
    (-1, None, "old", "NG", None, None, "Norland", None),
    (None, None, "old", None, None, None, None, None),
]


@pytest.fixture
def carriers(spark):
    return spark.createDataFrame(CARRIERS, AIRLINE.schema)


def test_null_markers_and_blanks_are_valid_and_derived_columns_are_computed(carriers):
    assert rows(split(carriers, AIRLINE).good.select("airline_id", "alias")) == [
        (0, "ZA"),
        (1, ""),
    ]


def test_rejected_rows_keep_values_and_duplicates_and_report_first_failed_rule(
    carriers,
):
    assert rows(
        split(carriers, AIRLINE).rejected.select("airline_id", "alias", "reject_reason")
    ) == [
        (None, "old", "null_key"),
        (-1, "old", "negative_key"),
        (2, "old", "null_required"),
        (2, "old", "null_required"),
    ]


def test_id_validation_applies_without_required_columns(carriers):
    assert rows(split(carriers, AIRLINE.requiring()).rejected.select("airline_id")) == [
        (None,),
        (-1,),
    ]


@pytest.mark.parametrize(
    ("required", "good_rows"), [([], 6), (["iata"], 3), (["iata", "name"], 2)]
)
def test_splits_by_required_columns_without_losing_rows(carriers, required, good_rows):
    valid_df, rejected_df = split_by_required(carriers, required)
    assert valid_df.count() == good_rows
    assert rows(valid_df.unionByName(rejected_df)) == rows(carriers)


def test_rules_must_reference_existing_columns():
    with pytest.raises(ValueError, match="no column iata_code"):
        AIRLINE.requiring("iata_code")
    with pytest.raises(ValueError, match="no column id"):
        replace(AIRLINE, key=("id",))


def test_gold_rejects_nullable_key(lake):
    with pytest.raises(ValueError, match="require dest_airport"):
        lake.gold(ROUTE.requiring("airline", "src_airport"))


def test_cast_failure_rejects_row_and_preserves_raw_value(spark):
    raw_rows = [("1", "B", "A", "X"), (None, "C", "A", "X"), ("many", "D", "A", "X")]
    routes_df = spark.createDataFrame(
        raw_rows,
        "stops string, dest_airport string, src_airport string, airline string",
    )
    valid_df, rejected_df = split(conform_to_schema(routes_df, ROUTE), ROUTE)
    assert rows(valid_df.select("dest_airport", "stops")) == [("B", 1), ("C", None)]
    ((reason, raw_line),) = rows(rejected_df.select("reject_reason", "raw_line"))
    assert reason == "malformed"
    assert '"stops":"many"' in raw_line
