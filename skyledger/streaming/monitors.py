"""Running totals over the route stream, stored in tables that can be read at any time.

The output table is the only state, so there is no watermark and late records are always counted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.datasets import AIRPORT, ROUTE
from skyledger.functions.arrival import arrival_hour, is_late
from skyledger.operators.quality import is_valid
from skyledger.plans.integrity import filter_has_iata_code
from skyledger.sources.gold import GoldTable
from skyledger.sources.lake import Lake
from skyledger.streaming.runner import start


def get_reject_rates_table(lake: Lake) -> GoldTable:
    """Return the output table of ``track_reject_rates``."""
    return GoldTable(
        lake.spark, lake.folder("monitors", "route_reject_rates"), ["hour_start"]
    )


def get_unknown_airports_table(lake: Lake) -> GoldTable:
    """Return the output table of ``track_unknown_airports``."""
    return GoldTable(
        lake.spark, lake.folder("monitors", "unknown_airports"), ["airport"]
    )


def track_reject_rates(
    routes_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Count total, rejected and late records per arrival hour."""
    conditions = {
        "rows_read": F.lit(True),
        "rejected_rows": ~is_valid(routes_df, ROUTE),
        "late_rows": is_late(),
    }
    metrics_df = routes_df.select(
        arrival_hour().alias("hour_start"),
        *[cond.cast("bigint").alias(name) for name, cond in conditions.items()],
    )

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        hourly_df = df.groupBy("hour_start").agg(
            *[F.sum(name).alias(name) for name in conditions]
        )
        return hourly_df.withColumn(
            "reject_rate", F.col("rejected_rows") / F.col("rows_read")
        )

    checkpoint_dir = lake.folder("checkpoints", "route_reject_rates")
    return _maintain_running_totals(
        metrics_df,
        aggregate_by_hour,
        get_reject_rates_table(lake),
        checkpoint_dir,
        interval,
    )


def track_unknown_airports(
    routes_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Track codes in valid routes that are missing from the airport gold table, with counts and first/last seen times.

    Codes are aggregated before the lookup, so hub airports do not skew the join. The gold table is reread for
    each micro-batch, so a code is removed once a matching airport exists.
    """
    endpoints_df = routes_df.filter(is_valid(routes_df, ROUTE)).selectExpr(
        "stack(2, src_airport, 1, 0, dest_airport, 0, 1) AS (airport, as_src, as_dest)",
        "received_at AS first_seen",
        "received_at AS last_seen",
    )

    def aggregate_unknown_codes(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("airport").agg(
            F.sum("as_src"), F.sum("as_dest"), F.min("first_seen"), F.max("last_seen")
        )
        known_codes_df = (
            filter_has_iata_code(lake.gold(AIRPORT).read())
            .select(F.col("iata").alias("airport"))
            .distinct()
        )
        return totals_df.toDF(*endpoints_df.columns).join(
            known_codes_df, "airport", "anti"
        )

    checkpoint_dir = lake.folder("checkpoints", "unknown_airports")
    return _maintain_running_totals(
        endpoints_df,
        aggregate_unknown_codes,
        get_unknown_airports_table(lake),
        checkpoint_dir,
        interval,
    )


def _maintain_running_totals(
    metrics_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: GoldTable,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Apply ``aggregate`` to the union of the stored totals and each micro-batch, and publish the result.

    Each micro-batch publishes one version, so the version number shows whether a retried batch was already applied.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = table.current()
        num_committed_batches = version.number if version else 0
        if num_committed_batches == batch_id:
            totals_df = (
                table.read().select(batch_df.columns) if version else batch_df.limit(0)
            )
            table.replace_unmerged(aggregate(totals_df.unionByName(batch_df)))
        elif num_committed_batches != batch_id + 1:
            raise RuntimeError(
                f"{table.path} and {checkpoint_dir} are out of step: reset both or neither"
            )

    return start(metrics_df, process_batch, checkpoint_dir, interval)
