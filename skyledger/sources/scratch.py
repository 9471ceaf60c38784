"""Scratch space on shared storage that all executors can access and that survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import storage
from skyledger.sources.files import WriteResult, overwrite_and_read, store_counted

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty subdirectory of the shared directory that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/skyledger-{uuid.uuid4().hex}"
    storage.create_temp_dir(spark, scratch_dir)
    return scratch_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in scratch space and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss, and gives the planner size statistics.
    """
    return overwrite_and_read(
        df, f"{create_scratch_dir(df.sparkSession)}/rows", "parquet"
    )


def materialize_with_count(df: DataFrame) -> WriteResult:
    """Like ``materialize``, but also count the rows during the write."""
    return store_counted(df, f"{create_scratch_dir(df.sparkSession)}/rows", "parquet")
