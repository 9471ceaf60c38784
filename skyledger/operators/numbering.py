"""Ordered, gapless row numbering without moving all rows to a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import join_dimension
from skyledger.sources.scratch import materialize

_PLACE = "__place"
_RANGE = "__range"
_SHIFT = "__shift"


def with_row_numbers(
    df: DataFrame, order_column: str, output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, in ascending order of ``order_column``.

    Rows are numbered within each range partition, then offset by the sizes of the preceding partitions, so the
    global window processes only one row per partition. The sorted data is materialized first because a retried
    sort may produce different partition boundaries.
    """
    indexed_df = df.orderBy(order_column).withColumns(
        {_RANGE: F.spark_partition_id(), _PLACE: F.monotonically_increasing_id()}
    )
    indexed_df = materialize(indexed_df)
    partition_stats_df = indexed_df.groupBy(_RANGE).agg(
        F.count("*").alias("size"), F.min(_PLACE).alias("start")
    )
    preceding_rows = F.sum("size").over(Window.orderBy(_RANGE)) - F.col("size")
    with_offsets_df = join_dimension(
        indexed_df,
        partition_stats_df.select(
            _RANGE, (first + preceding_rows - F.col("start")).alias(_SHIFT)
        ),
        _RANGE,
        "inner",
    )
    return with_offsets_df.withColumn(
        output_column, F.col(_PLACE) + F.col(_SHIFT)
    ).drop(_PLACE, _RANGE, _SHIFT)
