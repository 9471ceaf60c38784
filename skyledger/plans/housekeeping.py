"""Gold table maintenance: publishing at a stable path for consumers, and limiting storage growth.

``tables`` is the archive directory. Lake layers are written under ``root``, which defaults to a scratch directory.
"""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE, ROUTE
from skyledger.operators.unions import union_all
from skyledger.plans.loading import load
from skyledger.sources.archive import ARRIVAL_PRECEDENCE, Archive, with_load_date
from skyledger.sources.gold import ExpiredVersionError
from skyledger.sources.lake import Lake
from skyledger.sources.scratch import materialize


def publish_gold_at_fixed_path(
    spark: SparkSession, tables: str, second_run: date, root: str | None = None
) -> DataFrame:
    """Snapshot airline gold, read as plain Parquet from its fixed path, after each of two loads and a rollback.

    Stage ``first`` loads the batches before ``second_run``, ``second`` loads the rest, and ``undone`` rolls that back.
    """
    lake = Lake.at(spark, root)
    gold = lake.gold(AIRLINE)
    path = gold.expose()
    records_df = with_load_date(Archive(spark, tables).feed(AIRLINE)).select(
        *AIRLINE.columns, "record_id", "load_date"
    )

    def take_snapshot(stage: str) -> DataFrame:
        return materialize(
            spark.read.parquet(path).select(F.lit(stage).alias("stage"), "*")
        )

    load(
        records_df.filter(F.col("load_date") < second_run),
        AIRLINE,
        lake,
        ARRIVAL_PRECEDENCE,
    )
    first_df = take_snapshot("first")
    first_version = gold.current()
    load(
        records_df.filter(F.col("load_date") >= second_run),
        AIRLINE,
        lake,
        ARRIVAL_PRECEDENCE,
    )
    second_df = take_snapshot("second")
    gold.roll_back(first_version.number)
    return union_all([first_df, second_df, take_snapshot("undone")])


def compact_and_expire_gold(
    spark: SparkSession, tables: str, root: str | None = None, keep: int = 2
) -> DataFrame:
    """Load routes by arrival month, compact gold and expire all but the latest ``keep`` monthly versions.

    Returns the rows of each retained version, with ``load_month`` set to the first day of its month.
    """
    gold = Lake.at(spark, root).gold(ROUTE)
    routes_df = Archive(spark, tables).valid(ROUTE)
    arrival_month = F.trunc(F.col("received_at").cast("date"), "month")
    months = sorted(
        month for (month,) in routes_df.select(arrival_month).distinct().collect()
    )
    versions = {
        month: gold.append(routes_df.filter(arrival_month == month), ARRIVAL_PRECEDENCE)
        for month in months
    }
    if months:
        versions[months[-1]] = gold.compact()
        gold.expire(keep)

    retained_dfs = [routes_df.limit(0).withColumn("load_month", arrival_month)]
    for month, version in versions.items():
        with suppress(ExpiredVersionError):
            retained_dfs.append(
                gold.read(version.number).withColumn("load_month", F.lit(month))
            )
    output_cols = (
        "load_month",
        *ROUTE.key,
        "record_id",
        "stops",
        "equipment",
        "load_date",
    )
    return union_all(df.select(*output_cols) for df in retained_dfs)
