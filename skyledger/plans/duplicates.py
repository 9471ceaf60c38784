"""Entity resolution for gold records duplicated under different ids. ``tables`` is the archive directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE, AIRPORT
from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.names import (
    extract_brand,
    clean_code,
    company_name,
    normalize_text,
    typo_blocking_keys,
)
from skyledger.operators.joins import join_dimension
from skyledger.operators.matching import find_match_groups
from skyledger.operators.proximity import find_pairs_within_distance
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import materialize

# Airports within this distance of each other are likely duplicates.
DUPLICATE_AIRPORT_MAX_KM = 1.0
# Two airlines match if they agree on both features of any pair. One feature is not enough, since unrelated airlines
# share codes and names. Brand plus call sign is not enough either, since a call sign usually repeats the brand.
COMPANY_MATCH_RULES = (
    ("company", "home"),
    ("brand", "iata_code"),
    ("brand", "icao_code"),
    ("brand_but_for_a_typo", "either_code"),
    ("iata_code", "icao_code"),
    ("iata_code", "radio_name"),
    ("icao_code", "radio_name"),
)


def find_duplicate_airports(
    airports: DataFrame, max_km: float = DUPLICATE_AIRPORT_MAX_KM
) -> DataFrame:
    """Return pairs of airports with valid coordinates at most ``max_km`` apart, with the lower id first."""
    valid_df = airports.filter(
        is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    )
    points_df = materialize(
        valid_df.select("airport_id", "latitude", "longitude", "city")
    )
    return find_pairs_within_distance(points_df, "airport_id", max_km).select(
        "one.airport_id",
        F.col("other.airport_id").alias("other_airport_id"),
        "distance_km",
        (F.col("one.city") == F.col("other.city")).alias("same_city"),
    )


def find_duplicate_airlines(airlines: DataFrame) -> DataFrame:
    """Return duplicate airlines, each with the ``survivor_id`` of its match group's canonical record.

    Survivorship rules prefer an active airline, then the most complete record, then the latest load date,
    and finally the lowest id.
    """
    output_columns = ("name", "iata", "icao", "country", "active")
    features = {
        "company": company_name(F.col("name")),
        "home": normalize_text(F.col("country")),
        "iata_code": clean_code(F.col("iata")),
        "icao_code": clean_code(F.col("icao")),
        "radio_name": clean_code(F.col("callsign")),
    }
    features_df = materialize(
        airlines.withColumns(features).select(
            "airline_id", *output_columns, "load_date", *features
        )
    )
    with_brand_df = features_df.withColumn("brand", extract_brand(F.col("company")))
    codes_df = with_brand_df.select(
        "airline_id",
        "brand",
        F.explode(F.array("iata_code", "icao_code")).alias("either_code"),
    )
    typo_keys_df = codes_df.withColumn(
        "brand_but_for_a_typo", F.explode(typo_blocking_keys(F.col("brand")))
    ).drop("brand")
    groups_df = find_match_groups(
        with_brand_df.unionByName(typo_keys_df, allowMissingColumns=True),
        "airline_id",
        COMPANY_MATCH_RULES,
    )
    members_df = features_df.join(groups_df, "airline_id")
    survivor_priority = F.struct(
        clean_code(F.col("active")).eqNullSafe("Y"),
        sum(F.isnotnull(name).cast("int") for name in features),
        "load_date",
        -F.col("airline_id"),
    )
    survivors_df = members_df.groupBy("group_id").agg(
        F.max_by("airline_id", survivor_priority).alias("survivor_id")
    )
    return join_dimension(members_df, survivors_df, "group_id").select(
        "airline_id",
        "survivor_id",
        (F.col("airline_id") == F.col("survivor_id")).alias("is_survivor"),
        "group_size",
        *output_columns,
    )


def duplicate_airports(
    spark: SparkSession, tables: str, max_km: float = DUPLICATE_AIRPORT_MAX_KM
) -> DataFrame:
    """Find likely duplicates among current airports based on proximity."""
    return find_duplicate_airports(Archive(spark, tables).current(AIRPORT), max_km)


def duplicate_airlines(spark: SparkSession, tables: str) -> DataFrame:
    """Group current airlines that are the same company under different ids and spellings, and select a survivor."""
    return find_duplicate_airlines(Archive(spark, tables).current(AIRLINE))
