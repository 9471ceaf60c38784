"""Data marts built from the current routes, airlines, airports and aircraft types.

Each mart has a transformation over tables with one row per key, such as gold, and a job that reads those
inputs from the archive in ``tables``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE, AIRPORT, PLANE, ROUTE
from skyledger.functions.geo import great_circle_km, is_valid_coordinate
from skyledger.functions.text import NULL_MARKER
from skyledger.operators.joins import join_dimension
from skyledger.sources.archive import Archive
from skyledger.sources.files import overwrite_and_read
from skyledger.sources.lake import Lake

# Default number of top airports to return per country.
TOP_N = 3


def _join_route_dimensions(
    routes: DataFrame, airlines: DataFrame, airports: DataFrame, airport_join_type: str
) -> DataFrame:
    """Join routes to their airline and airports by id, adding the structs ``carrier``, ``src`` and ``dest``."""
    # Join the narrowest dimension first, since its columns pass through the shuffles of all later joins.
    routes = join_dimension(
        routes,
        airlines.select("airline_id", F.struct("name", "country").alias("carrier")),
        "airline_id",
    )
    for endpoint in ("src", "dest"):
        airport_struct = F.struct("name", "country", "latitude", "longitude").alias(
            endpoint
        )
        join_key = f"{endpoint}_airport_id"
        routes = join_dimension(
            routes,
            airports.select(F.col("airport_id").alias(join_key), airport_struct),
            join_key,
            airport_join_type,
        )
    return routes


def enrich_routes(
    routes: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Enrich each route with its airline name, airport names and countries, and distance if coordinates are valid."""
    src, dest = F.col("src"), F.col("dest")
    has_valid_coords = is_valid_coordinate(
        src["latitude"], src["longitude"]
    ) & is_valid_coordinate(dest["latitude"], dest["longitude"])
    return _join_route_dimensions(routes, airlines, airports, "left").select(
        *ROUTE.key,
        "stops",
        F.col("carrier.name").alias("airline_name"),
        src["name"].alias("src_name"),
        src["country"].alias("src_country"),
        dest["name"].alias("dest_name"),
        dest["country"].alias("dest_country"),
        F.when(has_valid_coords, great_circle_km(src, dest)).alias("distance_km"),
    )


def count_country_pairs(
    routes: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count routes and airlines per ordered country pair, excluding routes with an unmatched airport."""
    airline_country = F.col("carrier.country")
    src_country = F.col("src.country")
    dest_country = F.col("dest.country")
    return (
        _join_route_dimensions(routes, airlines, airports, "inner")
        .groupBy(src_country.alias("src_country"), dest_country.alias("dest_country"))
        .agg(
            F.count("*").alias("routes"),
            F.count_distinct("airline").alias("airlines"),
            F.count_if(F.col("stops") == 0).alias("nonstop_routes"),
            F.count_if(
                (airline_country != src_country) & (airline_country != dest_country)
            ).alias("third_country_routes"),
        )
    )


def summarise_networks(routes: DataFrame) -> DataFrame:
    """Count each airline's routes, airports, codeshares and one-way routes, and find its top departure airport.

    Aggregates by airport pair, then airport, then airline. The first stage groups each route with its return
    route, avoiding a self-join. The largest airline stays spread across tasks until the last stage, limiting skew.
    """
    src = F.col("src_airport")
    dest = F.col("dest_airport")
    pairs_df = routes.groupBy(
        "airline", F.least(src, dest).alias("low"), F.greatest(src, dest).alias("high")
    ).agg(
        F.count_if(src <= dest).alias("from_low"),
        F.count_if(src > dest).alias("from_high"),
        F.count_if(F.col("codeshare") == "Y").alias("codeshares"),
        (F.count_if(src != dest) == 1).cast("bigint").alias("one_way"),
    )

    def build_endpoint(side: str, codeshares: Column, one_way: Column) -> Column:
        return F.struct(
            F.col(side).alias("airport"),
            F.col(f"from_{side}").alias("departures"),
            codeshares.alias("codeshares"),
            one_way.alias("one_way"),
        )

    # Assign pair-level counts to the low endpoint only, to avoid double counting.
    endpoints = F.array(
        build_endpoint("low", F.col("codeshares"), F.col("one_way")),
        build_endpoint("high", F.lit(0), F.lit(0)),
    )
    return (
        pairs_df.select("airline", F.inline(endpoints))
        .groupBy("airline", "airport")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("departures", "codeshares", "one_way")
            ]
        )
        .groupBy("airline")
        .agg(
            F.sum("departures").alias("routes"),
            F.count("*").alias("airports"),
            F.sum("codeshares").alias("codeshare_routes"),
            F.sum("one_way").alias("one_way_routes"),
            F.min(F.struct(-F.col("departures"), "airport"))["airport"].alias(
                "main_base"
            ),
        )
    )


def rank_airports(
    routes: DataFrame, airports: DataFrame, places: int = TOP_N
) -> DataFrame:
    """Return the top ``places`` airports per country by departing routes, breaking ties by lowest id.

    Routes are aggregated per airport before the join, so even a hub contributes only one row.
    """
    departures_df = routes.groupBy(F.col("src_airport_id").alias("airport_id")).agg(
        F.count("*").alias("routes"),
        F.count_distinct("airline").alias("airlines"),
        F.count_distinct("dest_airport").alias("destinations"),
    )
    rank_window = Window.partitionBy("country").orderBy(F.desc("routes"), "airport_id")
    return (
        departures_df.join(airports, "airport_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "country",
            "place",
            "airport_id",
            "name",
            "routes",
            "airlines",
            "destinations",
        )
    )


def count_plane_usage(routes: DataFrame, planes: DataFrame) -> DataFrame:
    """Count the routes and airlines using each aircraft type, and the routes using only that type."""
    equipment_codes = F.array_except(
        F.split("equipment", " "), F.lit(["", NULL_MARKER])
    )
    usage_df = (
        routes.select("airline", equipment_codes.alias("codes"))
        .withColumn("is_sole", F.size("codes") == 1)
        # A plain explode would add a filter that evaluates the split a second time.
        .select("airline", "is_sole", F.explode_outer("codes").alias("iata_code"))
        .groupBy("iata_code")
        .agg(
            F.count("*").alias("routes"),
            F.count_distinct("airline").alias("airlines"),
            F.count_if("is_sole").alias("sole_routes"),
        )
    )
    count_columns = ["routes", "airlines", "sole_routes"]
    return (
        join_dimension(planes, usage_df, "iata_code")
        .fillna(0, count_columns)
        .select("name", "iata_code", *count_columns)
    )


def routes_enriched(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Write routes enriched with names, countries and distance under ``root``, or to scratch space if omitted."""
    archive = Archive(spark, tables)
    enriched_df = enrich_routes(
        archive.current(ROUTE), archive.current(AIRLINE), archive.current(AIRPORT)
    )
    return overwrite_and_read(
        enriched_df, Lake.at(spark, root).folder("marts", "routes_enriched"), "parquet"
    )


def country_pair_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Count routes, airlines and routes operated by third-country airlines for each country pair."""
    archive = Archive(spark, tables)
    return count_country_pairs(
        archive.current(ROUTE), archive.current(AIRLINE), archive.current(AIRPORT)
    )


def airline_network_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each airline's current network: its size, codeshares, one-way routes and main base."""
    return summarise_networks(Archive(spark, tables).current(ROUTE))


def top_airports_per_country(
    spark: SparkSession, tables: str, places: int = TOP_N
) -> DataFrame:
    """Return each country's top airports by number of departing routes."""
    archive = Archive(spark, tables)
    return rank_airports(archive.current(ROUTE), archive.current(AIRPORT), places)


def plane_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Count the current routes and airlines that use each aircraft type, from the routes' equipment lists."""
    archive = Archive(spark, tables)
    return count_plane_usage(archive.current(ROUTE), archive.current(PLANE))
