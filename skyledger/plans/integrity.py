"""Referential integrity checks for the codes and ids in routes. ``tables`` is the archive directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE, AIRPORT, ROUTE, Dataset
from skyledger.functions.text import NULL_MARKER, normalize_case_and_spaces
from skyledger.operators.joins import join_dimension
from skyledger.operators.unions import union_dataset_reports
from skyledger.sources.archive import Archive


def filter_has_iata_code(df: DataFrame) -> DataFrame:
    """Return the airlines or airports whose ``iata`` code is neither null nor the null marker."""
    return df.filter(F.col("iata") != NULL_MARKER)


def _with_code_matches(
    routes: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add a ``<column>_holders`` struct (count, least_id) for each code in the route key, or null if unmatched.

    Dimensions are aggregated by code before the join, so duplicate codes do not cause join fan-out.
    """

    def aggregate_by_code(dimension_df: DataFrame, id_column: str) -> DataFrame:
        summary = F.struct(
            F.count("*").alias("count"), F.min(id_column).alias("least_id")
        )
        return filter_has_iata_code(dimension_df).groupBy("iata").agg(summary)

    airport_lookup = aggregate_by_code(airports, "airport_id")
    for code, lookup in zip(
        ROUTE.key,
        (aggregate_by_code(airlines, "airline_id"), airport_lookup, airport_lookup),
    ):
        routes = join_dimension(routes, lookup.toDF(code, f"{code}_holders"), code)
    return routes


def find_orphans(
    routes: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return routes with a code that matches no airline or airport, flagging each unmatched code."""
    return (
        _with_code_matches(routes, airlines, airports)
        .select(
            *ROUTE.key,
            F.isnull("airline_holders").alias("unknown_airline"),
            F.isnull("src_airport_holders").alias("unknown_src"),
            F.isnull("dest_airport_holders").alias("unknown_dest"),
            "load_date",
        )
        .filter(F.col("unknown_airline") | F.col("unknown_src") | F.col("unknown_dest"))
    )


def fill_ids(routes: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Return routes with null or negative ids, backfilling each from a unique code match or setting it to null."""
    is_missing = {
        code: F.coalesce(F.col(f"{code}_id") < 0, F.lit(True)) for code in ROUTE.key
    }
    matched_ids = {
        code: F.when(
            is_missing[code] & (F.col(f"{code}_holders.count") == 1),
            F.col(f"{code}_holders.least_id"),
        )
        for code in ROUTE.key
    }
    incomplete_df = routes.filter(
        is_missing["airline"] | is_missing["src_airport"] | is_missing["dest_airport"]
    )
    return _with_code_matches(incomplete_df, airlines, airports).select(
        *ROUTE.key,
        *[
            F.when(is_missing[code], matched_ids[code])
            .otherwise(F.col(f"{code}_id"))
            .alias(f"{code}_id")
            for code in ROUTE.key
        ],
        sum(value.isNotNull().cast("int") for value in matched_ids.values()).alias(
            "filled_ids"
        ),
    )


def find_code_mismatches(
    routes: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return one row per foreign key whose airline or airport has a different code from the one in the route.

    ``spelling_only`` is true if the two codes differ only in case and spaces.
    """
    airline_lookup = filter_has_iata_code(airlines).select("airline_id", "iata")
    airport_lookup = filter_has_iata_code(airports).select("airport_id", "iata")
    for code, lookup in zip(
        ROUTE.key, (airline_lookup, airport_lookup, airport_lookup)
    ):
        routes = join_dimension(
            routes, lookup.toDF(f"{code}_id", f"{code}_held"), f"{code}_id"
        )
    references = [
        F.struct(
            F.lit(code).alias("column_name"),
            F.col(f"{code}_id").alias("stated_id"),
            F.col(code).alias("stated_code"),
            F.col(f"{code}_held").alias("current_code"),
        )
        for code in ROUTE.key
    ]
    stated_code = F.col("stated_code")
    current_code = F.col("current_code")
    return (
        routes.select(*ROUTE.key, F.inline(F.array(*references)))
        .filter(stated_code != current_code)
        .withColumn(
            "spelling_only",
            normalize_case_and_spaces(stated_code)
            == normalize_case_and_spaces(current_code),
        )
    )


def route_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Find current routes with a code that matches no current airline or airport."""
    archive = Archive(spark, tables)
    return find_orphans(
        archive.current(ROUTE), archive.current(AIRLINE), archive.current(AIRPORT)
    )


def route_code_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Find current routes whose id and code disagree, so the result of a join depends on the join key."""
    archive = Archive(spark, tables)
    return find_code_mismatches(
        archive.current(ROUTE), archive.current(AIRLINE), archive.current(AIRPORT)
    )


def fill_route_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill missing airline and airport ids in current routes where the code is unambiguous."""
    archive = Archive(spark, tables)
    return fill_ids(
        archive.current(ROUTE), archive.current(AIRLINE), archive.current(AIRPORT)
    )


def early_route_references(spark: SparkSession, tables: str) -> DataFrame:
    """Find late-arriving airlines and airports: those referenced by a valid route before they had a valid record.

    A load enforcing foreign keys would have rejected those routes. ``first_received`` and ``days_early``
    are null if no valid record has arrived. Both sides are aggregated to one row per id before the join.
    """
    archive = Archive(spark, tables)
    foreign_keys = {
        AIRLINE.name: ["airline_id"],
        AIRPORT.name: ["src_airport_id", "dest_airport_id"],
    }

    def get_first_seen_times(dataset: Dataset) -> DataFrame:
        references_df = archive.valid(ROUTE).withColumn(
            "id", F.explode(F.array(*foreign_keys[dataset.name]))
        )
        first_references_df = (
            references_df.filter(F.col("id") >= 0)
            .groupBy("id")
            .agg(F.min("received_at").alias("first_named"))
        )
        records_by_id = archive.valid(dataset).groupBy(
            F.col(dataset.id_column).alias("id")
        )
        return first_references_df.join(
            records_by_id.agg(F.min("received_at").alias("first_received")),
            "id",
            "left",
        )

    first_referenced = F.col("first_named")
    first_received = F.col("first_received")
    return (
        union_dataset_reports((AIRLINE, AIRPORT), get_first_seen_times)
        .filter(first_received.isNull() | (first_referenced < first_received))
        .withColumn(
            "days_early",
            F.datediff(first_received.cast("date"), first_referenced.cast("date")),
        )
    )


def shared_iata_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate IATA codes among current airlines or among current airports, which make routes ambiguous."""
    archive = Archive(spark, tables)

    def select_codes(dataset: Dataset) -> DataFrame:
        return filter_has_iata_code(archive.current(dataset)).select(
            "iata", "country", F.col(dataset.id_column).alias("id")
        )

    return (
        union_dataset_reports((AIRLINE, AIRPORT), select_codes)
        .groupBy("dataset", "iata")
        .agg(
            F.count("*").alias("holders"),
            F.count_distinct("country").alias("countries"),
            F.min("id").alias("least_id"),
            F.max("id").alias("greatest_id"),
        )
        .filter(F.col("holders") > 1)
    )
