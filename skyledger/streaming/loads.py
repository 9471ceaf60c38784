"""Streaming loads for records with a ``load_date`` column.

Each micro-batch overwrites its own partition in silver and quarantine, and the upsert is idempotent.
No records are lost or duplicated when Spark retries a micro-batch after a failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.datasets import Dataset
from skyledger.operators.merge import Precedence, latest_per_key
from skyledger.operators.quality import ValidationResult, conform_to_schema, split
from skyledger.plans.loading import triage, write_layers
from skyledger.sources.lake import Lake
from skyledger.streaming.ledger import IdLedger
from skyledger.streaming.runner import start


def load_stream(
    stream_df: DataFrame,
    dataset: Dataset,
    lake: Lake,
    precedence: Precedence,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Write each micro-batch to silver and quarantine, and incrementally upsert its valid records into gold.

    Micro-batch boundaries are arbitrary, so batch order does not affect precedence. Gold is the only state, so
    late records are never dropped. If ``keep_versions`` is set, older versions are expired after each batch.
    """
    gold = lake.gold(dataset)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = gold.current()
        result = triage(
            batch_df, dataset, lake, f"increment={batch_id}", base and base.columns
        )
        if result.good_rows or not base:
            gold.append(result.good, precedence.regardless_of_run())
        if keep_versions is not None:
            gold.expire(keep_versions)

    return start(
        stream_df,
        process_batch,
        lake.folder("checkpoints", f"load_{dataset.name}"),
        interval,
    )


def validate_exactly_once(
    stream_df: DataFrame, dataset: Dataset, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Write each ``record_id`` to silver or quarantine exactly once, no matter how late its duplicates arrive.

    A watermark cannot guarantee this, and a state store without eviction would grow unbounded on the executors,
    so IDs are tracked in an ``IdLedger``. Duplicates within a micro-batch are reduced map-side before the shuffle.
    """
    ledger = IdLedger(lake.spark, lake.folder("seen_ids", dataset.name))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_ids_df = ledger.record(batch_df, batch_id)
        split_dfs = split(conform_to_schema(batch_df, dataset), dataset)
        deduped_dfs = (
            latest_per_key(df, ["record_id"], ["load_date"]).join(
                seen_ids_df, "record_id", "anti"
            )
            for df in split_dfs
        )
        write_layers(
            ValidationResult(*deduped_dfs), dataset, lake, f"increment={batch_id}"
        )

    return start(
        stream_df,
        process_batch,
        lake.folder("checkpoints", f"triage_{dataset.name}"),
        interval,
    )
