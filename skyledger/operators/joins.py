"""Skew-tolerant fact-to-dimension joins, for when one key, such as a hub or null, has a large share of the rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.parallel import get_shuffle_partitions
from skyledger.sources.scratch import materialize

# Above this many shuffle partitions, Spark tracks little more than the average block size. That hides hot keys
# from adaptive query execution (AQE), unless the application was started with the setting below.
_MAX_EXACT_STATS_PARTITIONS = 2000
SKEWED_BLOCKS_CONF_KEY = "spark.shuffle.accurateBlockSkewedFactor"

_HOT_KEY = "__hot_key"
_SLICES = "__slices"
_SLICE = "__slice"


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has one row per ``key``; ``how`` is left, inner, semi or anti.

    The dimension is broadcast only if it fits within the session's broadcast threshold. Otherwise, the rows
    of a hot key are split across tasks: by AQE if the session can detect the skew, or else by salting,
    which costs an extra pass over the facts.
    """
    fact_type, dimension_type = (dict(df.dtypes)[key] for df in (facts, dimension))
    if fact_type != dimension_type:
        raise TypeError(
            f"cannot look up the {fact_type} column {key} in a {dimension_type} one: their hashes differ"
        )
    if _has_accurate_skew_stats(facts.sparkSession):
        facts, dimension = _add_hash_join_key(facts, dimension, key)
    elif _can_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    else:
        facts, dimension = _salt_skewed_keys(facts, dimension, key)
    return facts.join(dimension, [_SLICE, key], how).drop(_SLICE)


def _has_accurate_skew_stats(spark: SparkSession) -> bool:
    aqe_conf_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    if any(spark.conf.get(conf_key).lower() != "true" for conf_key in aqe_conf_keys):
        return False
    if get_shuffle_partitions(spark) <= _MAX_EXACT_STATS_PARTITIONS:
        return True
    return float(spark.sparkContext.getConf().get(SKEWED_BLOCKS_CONF_KEY, "0")) > 0


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, but a large overestimate after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _can_broadcast(df: DataFrame) -> bool:
    """Whether the planner puts the rows' size under ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _add_hash_join_key(
    facts: DataFrame, dimension: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add the key's hash to both sides as a second join key, which does not change the join result.

    AQE only splits skewed partitions of a join that has its own shuffles. Joining on the key alone would reuse the
    partitioning of a dimension that was just grouped by that key, which disables skew handling.
    """
    key_hash = F.xxhash64(key)
    return facts.withColumn(_SLICE, key_hash), dimension.withColumn(_SLICE, key_hash)


def _salt_skewed_keys(
    facts: DataFrame, dimension: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in the facts into buckets of average partition size, and replicate dimension rows per bucket.

    There are always fewer hot keys than partitions, which bounds the broadcast. The salt is derived from the source
    partition id, so exact duplicates are spread out too, and a retried task assigns the same salts.
    """
    key_counts = facts.groupBy(F.col(key).alias(_HOT_KEY)).count()
    rows_per_partition = key_counts.agg(
        F.sum("count") / get_shuffle_partitions(facts.sparkSession)
    ).scalar()
    salt_counts = key_counts.select(
        _HOT_KEY, F.ceil(F.col("count") / rows_per_partition).alias(_SLICES)
    )
    hot_keys = F.broadcast(materialize(salt_counts.filter(F.col(_SLICES) > 1)))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, F.equal_null(key, _HOT_KEY), "left")
        return joined.withColumn(_SLICE, salt).drop(_HOT_KEY, _SLICES)

    num_salts = F.coalesce(_SLICES, F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return add_salt(facts, F.spark_partition_id() % num_salts), add_salt(
        dimension, all_salts
    )
