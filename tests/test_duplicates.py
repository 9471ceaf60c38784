"""Tests for duplicate detection in gold tables. The carriers are synthetic."""

import math
import random
from datetime import date
from itertools import combinations

import pytest

from skyledger.operators.matching import find_match_groups
from skyledger.operators.proximity import find_pairs_within_distance
from skyledger.plans.duplicates import duplicate_airlines, find_duplicate_airlines
from skyledger.plans.duplicates_sql import SAME_NAME_AIRLINES
from tests.support import query_duckdb, rows

CARRIER_SCHEMA = (
    "airline_id bigint, name string, iata string, icao string, callsign string, country string, active string, "
    "load_date date"
)


def compute_great_circle_km(point_a: tuple, point_b: tuple) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(
            min(1, math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
        )
    )


@pytest.mark.parametrize("slice_rows", [7, 256])
def test_pairs_within_distance_match_brute_force(spark, slice_rows):
    uniform = random.Random(0).uniform
    positions = [(0.0, 0.0)] * 90
    for _ in range(60):
        positions.append((uniform(-0.03, 0.03), uniform(-0.03, 0.03)))
        positions.append((uniform(89.98, 90), uniform(-180, 180)))
        positions.append(
            (uniform(-40.02, -40), math.copysign(uniform(179.98, 180), uniform(-1, 1)))
        )
    points = spark.createDataFrame(
        [(i, *position) for i, position in enumerate(positions)],
        "id int, latitude double, longitude double",
    )
    expected = [
        (a, b)
        for a, b in combinations(range(len(positions)), 2)
        if compute_great_circle_km(positions[a], positions[b]) <= 1
    ]
    assert (
        rows(
            find_pairs_within_distance(points, "id", 1.0, slice_rows).select(
                "one.id", "other.id"
            )
        )
        == expected
    )


def test_matches_are_transitive_and_nulls_never_match(spark):
    choice = random.Random(0).choice
    values = [None, *map(str, range(14))]
    records = [
        (record_id, choice(values), choice(values), choice(values))
        for record_id in range(120)
    ]
    records += [(record_id, "hot", "hot", None) for record_id in range(120, 180)]
    groups = {record[0]: {record[0]} for record in records}
    for left, right in combinations(records, 2):
        if any(
            left[rule] == right[rule] and None not in left[rule]
            for rule in (slice(1, 3), slice(2, 4))
        ):
            merged = groups[left[0]] | groups[right[0]]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (record_id, min(members), len(members))
        for record_id, members in groups.items()
        if len(members) > 1
    ]
    df = spark.createDataFrame(records, "id bigint, a string, b string, c string")
    assert rows(find_match_groups(df, "id", [("a", "b"), ("b", "c")])) == expected


def test_duplicate_airlines_require_two_matching_attributes(spark):
    old_date = date(2024, 1, 1)
    new_date = date(2024, 6, 3)
    carriers = [
        (1, "Ünal Airways", "UA", "UNL", "UNAL", "Norland", "N", new_date),
        (2, "UNAL  AIRWAYS Ltd.", "\\N", "N/A", None, " norland", "Y", new_date),
        (3, "Unal Cargo", "ua ", "UNC", "UNAL", "Norland", "Y", old_date),
        (4, "Unal Airways", "XX", "XXX", "UNAL", "Sudia", "Y", new_date),
        (5, "Stranger Air", "UA", "STR", "STRANGER", "Norland", "Y", new_date),
        (6, "\\N", "-", "N/A", None, "Norland", "Y", new_date),
        (7, "\\N", "-", "N/A", None, "Norland", "Y", new_date),
        (8, "Vela Jet", "VJ", "VLJ", None, "Estia", "Y", old_date),
        (9, "Vlea Jet", "VJ", "VLJ", None, "Estia", "Y", new_date),
        (10, "Velanor Jet", "V2", None, None, "Estia", "Y", new_date),
        (11, "Vleanor Jet", "V2", None, None, "Estia", "Y", old_date),
        (12, "Velanor Jets", "V3", None, None, "Estia", "Y", new_date),
    ]
    duplicates = find_duplicate_airlines(
        spark.createDataFrame(carriers, CARRIER_SCHEMA)
    )
    assert rows(
        duplicates.select("airline_id", "survivor_id", "is_survivor", "group_size")
    ) == [
        (1, 3, False, 3),
        (2, 3, False, 3),
        (3, 3, True, 3),
        (8, 9, False, 2),
        (9, 9, True, 2),
        (10, 10, True, 2),
        (11, 10, False, 2),
    ]


def test_groups_have_one_survivor_and_include_same_name_duplicates(spark, any_tables):
    duplicates = duplicate_airlines(spark, any_tables).collect()
    survivor_by_id = {row.airline_id: row.survivor_id for row in duplicates}
    assert len(survivor_by_id) == len(duplicates)
    assert sorted(row.airline_id for row in duplicates if row.is_survivor) == sorted(
        set(survivor_by_id.values())
    )
    for (ids,) in query_duckdb(any_tables, SAME_NAME_AIRLINES):
        assert len({survivor_by_id[airline_id] for airline_id in ids}) == 1
