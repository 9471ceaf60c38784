"""DataFrame union helpers. Columns are always matched by name, never by position."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.datasets import Dataset


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_dataset_reports(
    datasets: Iterable[Dataset], build_report: Callable[[Dataset], DataFrame]
) -> DataFrame:
    """Build a report for each dataset and union the results, with a leading ``dataset`` name column."""
    return union_all(
        build_report(dataset).select(F.lit(dataset.name).alias("dataset"), "*")
        for dataset in datasets
    )
