"""Data lake layout for load outputs: one directory per layer and dataset under a common root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.datasets import Dataset
from skyledger.sources.gold import GoldTable
from skyledger.sources.scratch import create_scratch_dir


@dataclass(frozen=True)
class Lake:
    """The data lake layers under ``root``. Resolving a path does not create the directory."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at ``root``, or a new lake in a scratch directory if no root is given."""
        return cls(spark, root or create_scratch_dir(spark))

    def folder(self, layer: str, table_name: str) -> str:
        """Return the directory of a table in the given layer."""
        return f"{self.root}/{layer}/{table_name}"

    def silver(self, dataset: Dataset) -> str:
        """Return the Parquet directory for a dataset's valid records."""
        return self.folder("silver", dataset.name)

    def quarantine(self, dataset: Dataset) -> str:
        """Return the CSV directory for a dataset's rejected records."""
        return self.folder("quarantine", dataset.name)

    def gold(self, dataset: Dataset) -> GoldTable:
        """Return the gold table that holds a dataset's current rows."""
        nullable_keys = set(dataset.key) - {dataset.id_column, *dataset.required}
        if nullable_keys:
            raise ValueError(
                f"gold cannot merge on a key that may be null: require {', '.join(sorted(nullable_keys))}"
            )
        return GoldTable(self.spark, self.folder("gold", dataset.name), dataset.key)

    def current(self, dataset: Dataset) -> DataFrame:
        """Read the gold table cast to the dataset's declared types. Unparseable numeric strings become null."""
        df = self.gold(dataset).read()
        declared_types = {
            field.name: field.dataType
            for field in dataset.schema
            if field.name in df.columns
        }
        return df.withColumns(
            {
                name: df[name].try_cast(data_type)
                for name, data_type in declared_types.items()
            }
        )
