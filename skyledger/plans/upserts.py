"""Gold table maintenance jobs: backfills, late-arriving and repeated batches, restores and replays.

``tables`` is the archive directory. Lake layers are written under ``root``, or to scratch space if it is omitted.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE, AIRPORT, ROUTE
from skyledger.functions.arrival import is_late, received_before
from skyledger.functions.text import decode
from skyledger.operators.merge import CHANGE_TYPE_COLUMN, OUTCOME_COLUMN, Precedence
from skyledger.operators.quality import split
from skyledger.plans.loading import load, rebuild, replay_quarantine
from skyledger.sources.archive import ARRIVAL_PRECEDENCE, Archive, with_load_date
from skyledger.sources.lake import Lake

# Used for corrections: a run overwrites rows from an earlier run on the same day, even if its batch is older.
RUN_PRECEDENCE = Precedence(order=("load_date",), tie_break=("batch_date", "record_id"))


def split_latest_batch(feed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feed into all earlier batches and the latest batch, both with ``load_date`` set."""
    latest_date = feed_df.agg(F.max("batch_date")).first()[0]
    return with_load_date(
        feed_df.filter(F.col("batch_date") < latest_date)
    ), with_load_date(feed_df.filter(F.col("batch_date") == latest_date))


def backfill_routes(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Rebuild the gold route table from the full archive at once, equivalent to loading each batch in order."""
    lake = Lake.at(spark, root)
    rebuild(
        with_load_date(Archive(spark, tables).feed(ROUTE)),
        ROUTE,
        lake,
        ARRIVAL_PRECEDENCE,
    )
    return lake.gold(ROUTE).read().select(*ROUTE.columns, "load_date")


def upsert_newest_routes(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Upsert the latest route batch into a gold table built from earlier batches, and report each key's outcome."""
    lake = Lake.at(spark, root)
    earlier_df, latest_df = split_latest_batch(Archive(spark, tables).feed(ROUTE))
    gold = lake.gold(ROUTE)
    gold.replace(split(earlier_df, ROUTE).good, ARRIVAL_PRECEDENCE)
    gold.upsert(split(latest_df, ROUTE).good, ARRIVAL_PRECEDENCE, keep_outcome=True)
    return gold.read_with_outcome().select(*ROUTE.columns, "load_date", OUTCOME_COLUMN)


def merge_late_airports(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Merge late-arriving airport records into a gold table of on-time records, without overwriting newer batches.

    ``late_effect`` shows whether late records ``inserted`` or ``replaced`` an airport or were ``ignored``.
    It is ``none`` if the airport had no late records.
    """
    feed_df = Archive(spark, tables).feed(AIRPORT)
    gold = Lake.at(spark, root).gold(AIRPORT)
    gold.replace(
        split(with_load_date(feed_df.filter(~is_late())), AIRPORT).good,
        ARRIVAL_PRECEDENCE,
    )
    gold.upsert(
        split(with_load_date(feed_df.filter(is_late())), AIRPORT).good,
        ARRIVAL_PRECEDENCE,
        keep_outcome=True,
    )
    late_effect = decode(
        F.col(OUTCOME_COLUMN),
        {"carried": "none", "inserted": "inserted", "ignored": "ignored"},
        "replaced",
    )
    output_columns = ("airport_id", "record_id", *AIRPORT.required, "load_date")
    return gold.read_with_outcome().select(
        *output_columns, late_effect.alias("late_effect")
    )


def restore_airports_as_of(
    spark: SparkSession, tables: str, moment: datetime, root: str | None = None
) -> DataFrame:
    """Restore the gold airport table to a point in time, to revert bad loads or support an audit.

    Only records received before ``moment`` are included. ``moment`` is a naive datetime in the archive's local time.
    """
    as_of_filter = received_before(moment)
    gold = Lake.at(spark, root).gold(AIRPORT)
    gold.replace(
        split(
            with_load_date(Archive(spark, tables).feed(AIRPORT).filter(as_of_filter)),
            AIRPORT,
        ).good,
        ARRIVAL_PRECEDENCE,
    )
    return gold.read().select(*AIRPORT.columns, "load_date")


def replay_airline_quarantine(
    spark: SparkSession,
    tables: str,
    root: str | None = None,
    required: tuple[str, ...] = ("name", "country"),
) -> DataFrame:
    """Build the gold airline table, then replay quarantined records that are valid with fewer required columns.

    ``replayed`` flags airlines whose current row came from quarantine.
    """
    lake = Lake.at(spark, root)
    rebuild(
        with_load_date(Archive(spark, tables).feed(AIRLINE)),
        AIRLINE,
        lake,
        ARRIVAL_PRECEDENCE,
    )
    gold = lake.gold(AIRLINE)
    version = replay_quarantine(AIRLINE.requiring(*required), lake, ARRIVAL_PRECEDENCE)
    previous_df = gold.read(version.number - 1).selectExpr(
        "airline_id", "record_id AS former_record"
    )
    is_replayed = ~F.equal_null("record_id", "former_record")
    flagged_df = (
        gold.read()
        .join(previous_df, "airline_id", "left")
        .withColumn("replayed", is_replayed)
    )
    return flagged_df.select(
        "airline_id",
        "record_id",
        "name",
        "alias",
        "iata",
        "country",
        "load_date",
        "replayed",
    )


def load_same_day_rerun(
    spark: SparkSession,
    tables: str,
    root: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load the on-time airline records, then load the late records twice as same-day corrections.

    The corrections take precedence even though all runs share a load date, and applying them is idempotent.
    ``load_date`` defaults to today.
    """
    lake = Lake.at(spark, root)
    records_df = (
        Archive(spark, tables)
        .feed(AIRLINE)
        .withColumn("load_date", F.lit(load_date or date.today()))
    )
    on_time_df = records_df.filter(~is_late())
    corrections_df = records_df.filter(is_late())
    for batch_df in (on_time_df, corrections_df, corrections_df):
        load(batch_df, AIRLINE, lake, RUN_PRECEDENCE)
    return lake.gold(AIRLINE).read().select(*AIRLINE.columns, "record_id", "load_date")


def roll_back_airport_load(
    spark: SparkSession, tables: str, root: str | None = None
) -> DataFrame:
    """Load the latest airport batch, roll it back, and return the changes that replicas of gold must apply.

    ``change`` is ``delete`` for an airport that exists only in this batch, and ``update`` for one that
    reverts to its previous row. The rollback does not rewrite any data.
    """
    earlier_df, latest_df = split_latest_batch(Archive(spark, tables).feed(AIRPORT))
    gold = Lake.at(spark, root).gold(AIRPORT)
    base_version = gold.replace(split(earlier_df, AIRPORT).good, ARRIVAL_PRECEDENCE)
    upsert_version = gold.upsert(split(latest_df, AIRPORT).good, ARRIVAL_PRECEDENCE)
    gold.roll_back(base_version.number)
    return gold.changes_since(upsert_version.number).select(
        *AIRPORT.columns, "load_date", CHANGE_TYPE_COLUMN
    )
