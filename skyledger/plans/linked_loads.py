"""Load airlines, airports and routes together, either enforcing referential integrity or as a star schema.

``tables`` is the archive directory. Layers are written under ``root``, or to scratch space if it is omitted.
"""

from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE, AIRPORT, ROUTE, Dataset
from skyledger.functions.arrival import received_before
from skyledger.operators.joins import join_dimension
from skyledger.operators.merge import latest_per_key
from skyledger.operators.numbering import with_row_numbers
from skyledger.parallel import run_concurrently
from skyledger.plans.loading import load, triage
from skyledger.sources.archive import ARRIVAL_PRECEDENCE, Archive, with_load_date
from skyledger.sources.gold import GoldTable
from skyledger.sources.lake import Lake
from skyledger.sources.scratch import materialize

# Surrogate key of the unknown member, used for null or negative ids.
UNKNOWN_MEMBER_SK = 0


class ForeignKey(NamedTuple):
    """A reference from a route's ``id_column`` to ``target``, replaced by ``surrogate`` in the fact table."""

    id_column: str
    target: Dataset
    surrogate: str


FOREIGN_KEYS = (
    ForeignKey("airline_id", AIRLINE, "airline_sk"),
    ForeignKey("src_airport_id", AIRPORT, "src_sk"),
    ForeignKey("dest_airport_id", AIRPORT, "dest_sk"),
)


def get_pending_routes_table(lake: Lake) -> GoldTable:
    """Return the table of valid route records whose airline or airports are not yet in gold."""
    return GoldTable(lake.spark, lake.folder("waiting", ROUTE.name), ["record_id"])


def get_dimension_table(lake: Lake, dataset: Dataset) -> GoldTable:
    """Return the dimension table keyed by ``sk``. Each member has current values or is flagged as a ``placeholder``."""
    return GoldTable(lake.spark, lake.folder("star", f"dim_{dataset.name}"), ["sk"])


def get_route_fact_table(lake: Lake) -> GoldTable:
    """Return the fact table of current routes, with surrogate keys in place of airline and airport ids."""
    return GoldTable(lake.spark, lake.folder("star", "fact_route"), ROUTE.key)


def load_with_referential_integrity(
    airlines: DataFrame, airports: DataFrame, routes: DataFrame, lake: Lake
) -> None:
    """Load feed records that have a ``load_date``, ensuring that gold routes only reference ids present in gold.

    Valid routes with unresolved ids stay pending and are rechecked on every run; ``released`` flags them in gold.
    They leave the pending table only after the gold upsert, so an interrupted run can be recovered by rerunning it.
    """
    *_, route_result = run_concurrently(
        lake.spark,
        [
            partial(load, airlines, AIRLINE, lake, ARRIVAL_PRECEDENCE),
            partial(load, airports, AIRPORT, lake, ARRIVAL_PRECEDENCE),
            partial(triage, routes, ROUTE, lake),
        ],
    )
    pending_table = get_pending_routes_table(lake)
    candidates_df = route_result.good.withColumn("released", F.lit(False))
    if pending_table.current():
        candidates_df = candidates_df.unionByName(
            pending_table.read().withColumn("released", F.lit(True)), True
        )
    checked_df = candidates_df.withColumn("linked", F.lit(True))
    for id_column, target, _ in FOREIGN_KEYS:
        target_ids_df = lake.current(target).select(
            F.col(target.id_column).alias(id_column), F.lit(True).alias("known")
        )
        checked_df = join_dimension(checked_df, target_ids_df, id_column)
        checked_df = checked_df.withColumn(
            "linked", F.col("linked") & F.isnotnull("known")
        ).drop("known")
    checked_df = materialize(checked_df.select(*candidates_df.columns, "linked"))
    lake.gold(ROUTE).upsert(
        checked_df.filter("linked").drop("linked"), ARRIVAL_PRECEDENCE
    )
    unmatched_df = checked_df.filter("NOT linked").drop("linked", "released")
    pending_table.replace_unmerged(
        latest_per_key(unmatched_df, pending_table.key, ARRIVAL_PRECEDENCE.columns)
    )


def refresh_star_schema(lake: Lake) -> None:
    """Refresh the dimensions and then the fact table from gold, preserving all existing surrogate keys."""
    routes = lake.current(ROUTE)
    run_concurrently(
        lake.spark,
        [
            partial(_refresh_dimension, lake, dataset, routes)
            for dataset in (AIRLINE, AIRPORT)
        ],
    )
    for id_column, target, sk_column in FOREIGN_KEYS:
        sk_lookup = (
            get_dimension_table(lake, target)
            .read()
            .select(target.id_column, "sk")
            .toDF(id_column, sk_column)
        )
        routes = (
            join_dimension(routes, sk_lookup, id_column)
            .drop(id_column)
            .fillna({sk_column: UNKNOWN_MEMBER_SK})
        )
    get_route_fact_table(lake).replace_unmerged(routes)


def _refresh_dimension(lake: Lake, dataset: Dataset, routes: DataFrame) -> None:
    table = get_dimension_table(lake, dataset)
    current_df = lake.current(dataset)
    key = dataset.id_column
    unknown_member_df = lake.spark.range(1).select(
        F.lit(None).cast("bigint"), F.lit(UNKNOWN_MEMBER_SK).cast("bigint")
    )
    members_df = (
        table.read().select(key, "sk")
        if table.current()
        else unknown_member_df.toDF(key, "sk")
    )
    referenced_ids = F.array(
        *(fk.id_column for fk in FOREIGN_KEYS if fk.target is dataset)
    )
    ids_df = (
        current_df.select(key)
        .union(routes.select(F.explode(referenced_ids)))
        .filter(F.col(key) >= 0)
        .distinct()
    )
    new_members_df = with_row_numbers(
        ids_df.join(members_df, key, "anti"),
        key,
        "sk",
        members_df.agg(F.max("sk")).first()[0] + 1,
    )
    dimension_df = members_df.unionByName(new_members_df).join(current_df, key, "left")
    is_placeholder = (F.col("sk") != UNKNOWN_MEMBER_SK) & F.isnull("load_date")
    table.replace_unmerged(
        dimension_df.select(
            "sk", *current_df.columns, is_placeholder.alias("placeholder")
        )
    )


def _split_into_two_runs(
    archive: Archive, in_first_run: Column
) -> list[list[DataFrame]]:
    feeds = [archive.feed(dataset) for dataset in (AIRLINE, AIRPORT, ROUTE)]
    return [
        [with_load_date(feed.filter(in_run)) for feed in feeds]
        for in_run in (in_first_run, ~in_first_run)
    ]


def load_linked_datasets(
    spark: SparkSession, tables: str, moment: datetime, root: str | None = None
) -> DataFrame:
    """Load records received before ``moment`` and then the rest, deferring routes until their foreign keys resolve.

    Returns each route key with its gold row, if any, and its pending record count.
    """
    lake = Lake.at(spark, root)
    for feeds in _split_into_two_runs(Archive(spark, tables), received_before(moment)):
        load_with_referential_integrity(*feeds, lake)
    pending_counts_df = (
        get_pending_routes_table(lake)
        .read()
        .groupBy(*ROUTE.key)
        .agg(F.count("*").alias("waiting_records"))
    )
    loaded_df = (
        lake.gold(ROUTE).read().select(*ROUTE.key, "record_id", "load_date", "released")
    )
    return loaded_df.join(pending_counts_df, list(ROUTE.key), "full").fillna(
        {"waiting_records": 0}
    )


def load_route_star(
    spark: SparkSession, tables: str, second_run: date, root: str | None = None
) -> DataFrame:
    """Build a star schema from the batches before ``second_run``, then update it with the remaining batches.

    Returns each current route with its three surrogate keys and how many of them reference a placeholder.
    """
    lake = Lake.at(spark, root)
    for feeds in _split_into_two_runs(
        Archive(spark, tables), F.col("batch_date") < second_run
    ):
        loads = zip(feeds, (AIRLINE, AIRPORT, ROUTE))
        run_concurrently(
            spark,
            [
                partial(load, records, dataset, lake, ARRIVAL_PRECEDENCE)
                for records, dataset in loads
            ],
        )
        refresh_star_schema(lake)
    fact_df = get_route_fact_table(lake).read().withColumn("placeholders", F.lit(0))
    for _, target, sk_column in FOREIGN_KEYS:
        members_df = (
            get_dimension_table(lake, target)
            .read()
            .select(F.col("sk").alias(sk_column), "placeholder")
        )
        placeholder_count = F.col("placeholders") + F.col("placeholder").cast("int")
        fact_df = (
            join_dimension(fact_df, members_df, sk_column)
            .withColumn("placeholders", placeholder_count)
            .drop("placeholder")
        )
    return fact_df.select(
        *ROUTE.key, *(fk.surrogate for fk in FOREIGN_KEYS), "placeholders"
    )
