"""A grid-based classifier for geographic labels, such as time zones.

Every position falls in several areas at different resolutions. Training counts the labels in each area; a
prediction is the most frequent label of the area with the highest confidence. Both are plain aggregations, so
the model trains on all rows, scales to any number of labels and countries, and is itself a table.
Rows must have a ``country`` and a valid ``latitude`` and ``longitude``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_dimension
from skyledger.operators.merge import latest_per_key


class Grid(NamedTuple):
    """A spatial grid: whether its areas are split by country, and their width and height in degrees."""

    by_country: bool
    width: float | None = None
    height: float | None = None


# Ordered from coarse to fine. Time zones run in north-south strips; daylight saving also varies with latitude.
# The grids that ignore borders are only a fallback for countries absent from the training data.
GRIDS = (
    Grid(by_country=False),
    Grid(by_country=False, width=32, height=32),
    Grid(by_country=False, width=4, height=4),
    Grid(by_country=True),
    Grid(by_country=True, width=8),
    Grid(by_country=True, width=4, height=4),
    Grid(by_country=True, width=2),
    Grid(by_country=True, width=0.5),
)
# Smoothing term added to each area's row count, so that areas with few examples get a lower confidence.
UNCERTAINTY_PENALTY = 0.5


def _assign_grid_areas(df: DataFrame) -> DataFrame:
    """Explode each row into one row per grid, with the ``area`` that contains it in that grid."""

    def bucket_expr(coordinate: str, degrees: float | None) -> str:
        return f"floor({coordinate} / {degrees})" if degrees else "0"

    areas = ", ".join(
        f"struct({grid_index} AS grid, {'lower(trim(country))' if grid.by_country else 'NULL'} AS country, "
        f"{bucket_expr('longitude', grid.width)} AS x, {bucket_expr('latitude', grid.height)} AS y)"
        for grid_index, grid in enumerate(GRIDS)
    )
    return df.selectExpr("*", f"explode(array({areas})) AS area")


def train(examples: DataFrame, label_column: str) -> DataFrame:
    """Return the most frequent label and its ``certainty`` for each area with examples. Ties go to the smallest label."""
    return (
        _assign_grid_areas(examples)
        .groupBy("area", F.col(label_column).alias("label"))
        .count()
        .groupBy("area")
        .agg(
            F.min(F.struct(-F.col("count"), "label"))["label"].alias("prediction"),
            (F.max("count") / (F.sum("count") + UNCERTAINTY_PENALTY)).alias(
                "certainty"
            ),
        )
    )


def predict(model: DataFrame, df: DataFrame, id_column: str) -> DataFrame:
    """Add a ``prediction`` column, which is null only if the model is empty. Rows must have unique ids."""
    candidates = join_dimension(_assign_grid_areas(df), model, "area").withColumns(
        {
            "in_country": F.isnotnull("area.country") & F.isnotnull("prediction"),
            "grid": F.col("area.grid"),
        }
    )
    return latest_per_key(
        candidates, [id_column], ["in_country", "certainty", "grid"]
    ).select(*df.columns, "prediction")
