"""Edge case tests for column expressions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from skyledger.datasets import DEFAULT_TIME_ZONE, DST_REGIONS, UNKNOWN_DST_REGION
from skyledger.functions import arrival, csv_text, geo, names, text


@pytest.fixture
def apply(spark):
    """Return a function that evaluates a column expression on strings and maps each input to its result."""

    def evaluate(expression, values) -> dict:
        df = spark.createDataFrame([(value,) for value in values], "value string")
        return dict(df.select("value", expression(F.col("value"))).collect())

    return evaluate


def test_initials_split_only_on_spaces_and_preserve_code_points(apply):
    expected = {
        "Air Nord": "AN",
        "easyHop": "e",
        " fly  Über Air ": "fÜA",
        "tab\tand no-break": "t",
        "𝒱ia 𝒱era": "𝒱𝒱",
        "éa b": "eb",
        "$1 \\x \nnext": "$\\\n",
        "": "",
        "   ": "",
        None: None,
    }
    assert apply(text.initials, expected) == expected


def test_daylight_saving_codes_are_matched_exactly(apply):
    expected = {
        "E": "Europe",
        "A": "US/Canada",
        "S": "South America",
        "O": "Australia",
        "Z": "New Zealand",
    }
    expected |= dict.fromkeys(["e", "E ", "N", "U", "\\N", "", None], "Unknown")
    assert (
        apply(lambda code: text.decode(code, DST_REGIONS, UNKNOWN_DST_REGION), expected)
        == expected
    )


def test_default_time_zone_replaces_only_null_and_null_marker(apply):
    expected = {
        None: "IST",
        "\\N": "IST",
        "\\n": "\\n",
        "": "",
        " ": " ",
        "North/One": "North/One",
    }
    assert (
        apply(lambda zone: text.default_if_missing(zone, DEFAULT_TIME_ZONE), expected)
        == expected
    )


def test_detects_blank_strings_and_null_marker(apply):
    expected = {
        "\\N": True,
        "": True,
        "  ": True,
        "\t": False,
        " ": False,
        " \\N": False,
        None: None,
    }
    assert apply(text.is_hollow, expected) == expected


def test_only_unquoted_commas_separate_fields(apply):
    expected = {
        "a": ["a"],
        "a,b,": ["a", "b", ""],
        '"",," 1","2"': ["", "", " 1", "2"],
        '"1,2",c': ['"', "c"],
        '"say \\"a,b\\"",c': ['"', "c"],
        '"ends in \\\\","a,b"': ['"', '"'],
        '5" nail,6" nail': ['5" nail', '6" nail'],
        '"a ",￿': ["a ", "￿"],
        '"' + "long, " * 50_000 + '",b': ['"', "b"],
    }
    assert apply(csv_text.bare_fields, expected) == expected


def test_infers_narrowest_type_for_each_value(apply):
    expected = (
        dict.fromkeys(["0", "+7", "007", "2147483647", "-2147483648"], "int")
        | dict.fromkeys(["2147483648", "-2147483649", "-9223372036854775808"], "bigint")
        | dict.fromkeys(["9223372036854775808", "35.5", "-.5", "1.", "1e-3"], "double")
        | dict.fromkeys(
            ["\\N", " 1", "1 ", "1\n", "120 ft", "1d", "NaN", "-", ".", "٣", None],
            "string",
        )
    )
    assert (
        apply(
            lambda value: csv_text.type_name_for_rank(csv_text.type_rank(value)),
            expected,
        )
        == expected
    )


def test_normalises_company_name_variants(apply):
    expected = dict.fromkeys(
        ["Ünal Air", "ÜNAL  AIR", "unal-air Ltd.", " Unal\tAir (old)"], "unal air"
    )
    expected |= dict.fromkeys(["\\N", "", "...", "Ltd", None])
    assert apply(names.company_name, expected) == expected


def test_placeholder_codes_become_null(apply):
    expected = {
        " ab ": "AB",
        "-": None,
        "n/a": None,
        "\\N": None,
        " ": None,
        None: None,
    }
    assert apply(names.clean_code, expected) == expected


@pytest.mark.parametrize(
    ("one", "other", "degrees"),
    [
        ((12.5, 40.0), (12.5, 40.0), 0),
        ((0.0, 179.5), (0.0, -179.5), 1),
        ((89.0, 0.0), (89.0, 180.0), 2),
        ((33.3, 20.0), (-33.3, -160.0), 180),
    ],
)
def test_great_circle_distance(spark, one, other, degrees):
    point_type = "struct<latitude: double, longitude: double>"
    pair_df = spark.createDataFrame(
        [(one, other)], f"one {point_type}, other {point_type}"
    )
    (distance,) = pair_df.select(
        geo.great_circle_km(F.col("one"), F.col("other"))
    ).first()
    assert distance == pytest.approx(6371 * math.radians(degrees))


def test_late_arrival_check_ignores_session_time_zone(spark):
    # The session time zone has a DST transition on 10 March.
    arrival_times = [
        datetime(2024, 3, 9, 23, 59, 59, 999999),
        datetime(2024, 3, 10),
        datetime(2024, 3, 11),
    ]
    records = spark.createDataFrame(
        [(date(2024, 3, 9), received_at) for received_at in arrival_times],
        "batch_date date, received_at timestamp_ntz",
    )
    actual = records.select(arrival.is_late(), arrival.delay_seconds()).collect()
    assert actual == [(False, 86399), (True, 86400), (True, 2 * 86400)]
