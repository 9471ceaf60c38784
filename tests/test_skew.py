"""Test query plans when one key holds a third of the rows and no table is small enough to broadcast."""

import pytest
from pyspark.sql import functions as F

from skyledger.datasets import ROUTE
from skyledger.operators.graph.links import with_endpoint_attribute, compute_degrees
from skyledger.operators.graph.triangles import two_hop_alternatives
from skyledger.operators.joins import join_dimension
from skyledger.operators.merge import latest_per_key
from skyledger.plans import integrity, marts
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import materialize
from tests.support import get_final_plan, rows


@pytest.fixture(autouse=True)
def small_cluster(settings):
    """Disable auto-broadcast and scale adaptive query execution (AQE) thresholds down to the test data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


@pytest.fixture
def routes(spark):
    """Return skewed routes: a third share one airline, a third depart from one hub and a third arrive at it."""
    columns = {}
    for index, key_column in enumerate(ROUTE.key):
        key_id = F.when(F.col("id") % 3 == index, 0).otherwise(
            F.pmod(F.xxhash64("id", F.lit(index)), 3000)
        )
        columns |= {f"{key_column}_id": key_id, key_column: key_id.cast("string")}
    columns |= {"stops": F.hash("id"), "load_date": F.xxhash64("id")}
    return spark.range(0, 60_000, 1, 8).withColumns(columns)


@pytest.fixture
def places(spark):
    """Return an airport dimension whose plan ends in deduplication by key, as it does for current records."""
    return latest_per_key(
        spark.range(5000).selectExpr(
            "id % 2500 AS airport_id",
            "string(id % 2500) AS iata",
            "md5(string(id)) AS name",
            "md5(string(id % 100)) AS country",
            "id / 100 AS latitude",
            "id / 50 AS longitude",
        ),
        ["airport_id"],
        ["name"],
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_dimension_uses_skew_join_and_matches_plain_join(routes, places, how):
    facts = routes.select(F.col("src_airport_id").alias("airport_id"), "load_date")
    joined = join_dimension(
        facts, places.select("airport_id", "name"), "airport_id", how
    )
    assert "skew=true" in get_final_plan(joined)
    assert rows(joined) == rows(
        facts.join(places.select("airport_id", "name"), "airport_id", how)
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(routes, places, settings, how):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    )
    nullable_id = F.when(F.col("airline_id") > 0, F.col("src_airport_id"))
    facts = routes.select(nullable_id.alias("airport_id"), "load_date")
    dimension = places.select("airport_id", "name")
    assert rows(join_dimension(facts, dimension, "airport_id", how)) == rows(
        facts.join(dimension, "airport_id", how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize(
    "blinding",
    [{"spark.sql.adaptive.enabled": "false"}, {"spark.sql.shuffle.partitions": "2001"}],
    ids=["off", "wide"],
)
def test_hot_key_is_salted_when_aqe_cannot_detect_skew(
    spark, places, settings, blinding, hot_key
):
    settings(blinding)
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 3000)
    facts = spark.range(0, 60_000, 1, 16).select(join_key.alias("airport_id"))
    joined = join_dimension(facts, places, "airport_id")
    rows_per_partition = dict(
        joined.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert sum(rows_per_partition) == 60_000
    assert max(rows_per_partition) < 60_000 / 6


def test_small_dimension_is_broadcast_instead_of_salted(routes, places, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "10m",
        }
    )
    plan = get_final_plan(
        join_dimension(
            routes.select(F.col("src_airport_id").alias("airport_id")),
            places,
            "airport_id",
        )
    )
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1


def test_join_dimension_rejects_mismatched_key_types(routes, places):
    with pytest.raises(TypeError, match="string column airport_id in a bigint"):
        join_dimension(
            routes.select(F.col("src_airport").alias("airport_id")),
            places,
            "airport_id",
        )


@pytest.mark.parametrize(
    "report", [marts.enrich_routes, marts.count_country_pairs, integrity.find_orphans]
)
def test_route_reports_use_skew_joins_for_all_three_dimensions(routes, places, report):
    airlines = places.withColumnRenamed("airport_id", "airline_id")
    assert get_final_plan(report(routes, airlines, places)).count("skew=true") == 3


def test_with_endpoint_attribute_uses_skew_joins_for_both_endpoints(routes):
    edges = routes.selectExpr("src_airport AS src", "dest_airport AS dest", "load_date")
    assert (
        get_final_plan(
            with_endpoint_attribute(edges, compute_degrees(edges), "degree")
        ).count("skew=true")
        == 2
    )


def test_two_hop_alternatives_uses_skew_joins_for_hub(routes):
    edges = materialize(
        routes.selectExpr(
            "if(id % 3 = 0, -1, id) AS src", "if(id % 3 = 1, -1, id + 1) AS dest"
        )
    )
    assert get_final_plan(two_hop_alternatives(edges)).count("skew=true") == 2


def test_current_records_are_filtered_pruned_and_partially_deduplicated_before_shuffle(
    spark, sample_tables, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    current_routes = (
        Archive(spark, sample_tables).current(ROUTE).select(*ROUTE.key, "stops")
    )
    _, before_shuffle = get_final_plan(current_routes).split("Exchange")
    assert "row_number(), 1, Partial" in before_shuffle
    assert (
        "PushedFilters: [IsNotNull(airline), IsNotNull(src_airport), IsNotNull(dest_airport)]"
        in before_shuffle
    )
    assert "equipment" not in before_shuffle
