"""Evaluate the imputation models on held-out airports."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from skyledger.plans.imputation import impute, learn_dst_region, learn_time_zone
from skyledger.plans.imputation_sql import DST_BASELINE_SQL, TIME_ZONE_BASELINE_SQL
from tests.support import query_duckdb, rows

SCHEMA = (
    "airport_id bigint, country string, latitude double, longitude double, zone string"
)
BASELINE_SQL_BY_JOB = {
    learn_dst_region: DST_BASELINE_SQL,
    learn_time_zone: TIME_ZONE_BASELINE_SQL,
}


def predict_zones(spark, airports: list[tuple]) -> list[tuple]:
    return rows(
        impute(spark.createDataFrame(airports, SCHEMA), F.col("zone"), "zone").drop(
            "known_zone"
        )
    )


@pytest.mark.parametrize("job", BASELINE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_predicts_training_label_for_every_unlabelled_or_held_out_airport(
    spark, any_tables, job
):
    expected = sorted(query_duckdb(any_tables, BASELINE_SQL_BY_JOB[job]))
    for row, (airport_id, label, _, training_labels) in zip(
        rows(job(spark, any_tables)), expected, strict=True
    ):
        assert row[:2] == (airport_id, label)
        assert row[2] in training_labels


@pytest.mark.parametrize(
    ("job", "allowance"), [(learn_dst_region, 0.03), (learn_time_zone, 0)]
)
def test_accuracy_meets_country_baseline_within_tolerance(
    spark, sample_tables, job, allowance
):
    baseline_rows = query_duckdb(sample_tables, BASELINE_SQL_BY_JOB[job])
    baseline_accuracy = mean(
        label == prediction
        for _, label, prediction, _ in baseline_rows
        if label is not None
    )
    is_correct = [
        label == predicted
        for _, label, predicted in job(spark, sample_tables).collect()
        if label is not None
    ]
    assert len(is_correct) >= 100
    assert mean(is_correct) >= baseline_accuracy - allowance


def test_predicts_zone_by_longitude_within_country_and_by_coordinates_for_unseen_country(
    spark,
):
    west = [(10 * i + 1, "Norland", 50.0, 10 + i / 10, "West") for i in range(8)]
    east = [(10 * i + 2, "Norland", 50.0, 60 + i / 10, "East") for i in range(4)]
    unlabelled = [
        (1003, " NORLAND", 50.0, 60.2, None),
        (1004, "Norland", 50.0, 10.2, None),
        (1006, "Unseen", 50.0, 60.2, None),
        (1007, "Unseen", -50.0, -100.0, None),
        (1008, "Norland", 95.0, 10.2, None),
    ]
    assert predict_zones(spark, west + east + unlabelled) == [
        (1003, "East"),
        (1004, "West"),
        (1006, "East"),
        (1007, "West"),
    ]


def test_held_out_labels_do_not_leak_into_training(spark):
    held_out = [(5 * i, "Norland", 50.0, 10.0, "Leaked") for i in range(3)]
    assert predict_zones(spark, held_out) == [(0, None), (5, None), (10, None)]
    assert predict_zones(spark, [*held_out, (1, "Sudia", 0.0, 0.0, "Far")]) == [
        (0, "Far"),
        (5, "Far"),
        (10, "Far"),
    ]
