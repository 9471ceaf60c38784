"""Approximate statistics for load planning. Each job scans once and shuffles sketches instead of rows.

``tables`` is the archive directory.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.datasets import DATASETS, ROUTE
from skyledger.functions.arrival import delay_seconds, is_late
from skyledger.operators.unions import union_dataset_reports
from skyledger.parallel import get_shuffle_partitions
from skyledger.sources.archive import Archive

# 2**15 HyperLogLog registers give a standard error of 0.6%.
_HLL_BITS = 15

PERCENTILES = (50, 90, 99)
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# Minimum fraction of rows for a code to be reported. The count error is well below 0.05% of rows, so every code
# with at least 0.2% is reported and none with less than 0.1%.
HEAVY_HITTER_THRESHOLD = 0.0015
# A frequent-items sketch with this many counters overcounts by at most 0.022% of the rows.
_SKETCH_COUNTERS = 12000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def _coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce partitions to match the cluster's parallelism, without a shuffle.

    Each task emits a sketch, and a single task merges all sketches for a group, so the number of sketches
    should scale with cluster size rather than input size.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def approx_gold_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each route delivery's distinct keys and the resulting gold row count, without running an upsert.

    Each delivery is aggregated into one HyperLogLog sketch, and their cumulative union gives the gold row count.
    """
    sketches_df = (
        _coalesce_for_sketches(Archive(spark, tables).valid(ROUTE))
        .groupBy(F.col("load_date").alias("batch_date"))
        .agg(
            F.count("*").alias("good_rows"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE.key), _HLL_BITS).alias("keys"),
        )
    )
    return sketches_df.select(
        "batch_date",
        "good_rows",
        F.hll_sketch_estimate("keys").alias("batch_keys"),
        F.hll_sketch_estimate(
            F.hll_union_agg("keys").over(Window.orderBy("batch_date"))
        ).alias("gold_keys"),
    )


def approx_arrival_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate delay percentiles of each dataset's late-arriving records, to decide how long a load should wait."""
    archive = Archive(spark, tables)
    delay = delay_seconds().alias("delay")
    delays_df = union_dataset_reports(
        DATASETS, lambda dataset: archive.feed(dataset).filter(is_late()).select(delay)
    )
    delay_percentiles = F.percentile_approx(
        "delay", [pct / 100 for pct in PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        _coalesce_for_sketches(delays_df)
        .groupBy("dataset")
        .agg(
            F.count("*").alias("late_rows"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), delay_percentiles).alias(
                "by_pct"
            ),
        )
        .select(
            "dataset", "late_rows", F.explode("by_pct").alias("pct", "delay_seconds")
        )
        .select("dataset", "pct", "late_rows", "delay_seconds")
    )


def approx_hot_route_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Find heavy-hitter airline and airport codes in the route feed, with their estimated row counts."""
    max_items_tracked = F.lit(_SKETCH_COUNTERS)
    top_k = F.lit(int(2 / HEAVY_HITTER_THRESHOLD))
    sketches_df = (
        Archive(spark, tables)
        .feed(ROUTE)
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.count("*").alias("rows"),
            *[
                F.call_function(
                    "approx_top_k_accumulate", F.col(name), max_items_tracked
                ).alias(name)
                for name in ROUTE.key
            ],
        )
        .unpivot("rows", ROUTE.key, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    frequent_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        sketches_df.select("column_name", "rows", F.inline(frequent_items))
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= HEAVY_HITTER_THRESHOLD * F.col("rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("code"),
            F.col("count").alias("estimated_rows"),
        )
    )
