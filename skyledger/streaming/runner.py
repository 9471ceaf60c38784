"""Helper for starting a streaming query with a foreachBatch sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(df, batch_id)`` per micro-batch, resuming from ``checkpoint_path``.

    ``interval`` sets a processing-time trigger, such as ``"10 minutes"``. If omitted, the query processes all
    available data and stops. After a failure the last micro-batch is replayed with the same batch ID, so
    ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint_path)
