"""Arrival time expressions for archived records, relative to the batch date. Independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_late() -> Column:
    """True if the record was received after its batch date."""
    return F.col("received_at").cast("date") > F.col("batch_date")


def received_before(cutoff: datetime) -> Column:
    """True if the record was received before ``cutoff``, a naive datetime in the archive's local time."""
    return F.col("received_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def delay_seconds() -> Column:
    """Return the arrival delay in whole seconds, measured from the start of the batch date."""
    return (F.col("received_at") - F.col("batch_date").cast("timestamp_ntz")).cast(
        "bigint"
    )


def arrival_hour() -> Column:
    """Truncate ``received_at`` to the hour."""
    received_at = F.col("received_at")
    # date_trunc would convert through the session time zone, where this hour may fall in a DST gap.
    return received_at.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(received_at)
    )
