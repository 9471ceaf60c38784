"""Grid-based spatial self-join that finds nearby points without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import to_cartesian_km, great_circle_km
from skyledger.operators.joins import join_dimension
from skyledger.parallel import get_shuffle_partitions

# Cell edge length as a multiple of the search radius. At 4, a point probes 3.4 cells on average and at most 8.
_CELL_RADII = 4


def find_pairs_within_distance(
    points_df: DataFrame, id_column: str, max_km: float, rows_per_bucket: int = 256
) -> DataFrame:
    """Return each pair of points within ``max_km`` once, as structs ``one`` and ``other`` with ``distance_km``.

    Points must have a unique id and a valid ``latitude`` and ``longitude``; ``one`` has the lower id.

    A 3D grid avoids special handling of the poles and the date line. Each point is indexed in one cell and
    probes the cells within its search radius. A chord is never longer than its arc, so no pair is missed.
    Dense cells are salted into buckets of about ``rows_per_bucket`` points, which spreads skewed cells
    across tasks without truncating the results.
    """
    cell_size_km = _CELL_RADII * max_km
    axes = to_cartesian_km(F.col("latitude"), F.col("longitude"))
    coordinates_df = points_df.select(
        F.struct("*").alias("point"),
        *[value.alias(axis) for axis, value in axes.items()]
    )

    grid_cell = F.struct(
        *[F.floor(F.col(axis) / cell_size_km).alias(axis) for axis in axes]
    )
    indexed_df = coordinates_df.select(
        grid_cell.alias("cell"), F.col("point").alias("one")
    )
    probe_df = coordinates_df
    for axis in axes:
        cell_range = F.sequence(
            F.floor((F.col(axis) - max_km) / cell_size_km),
            F.floor((F.col(axis) + max_km) / cell_size_km),
        )
        probe_df = probe_df.withColumn(axis, F.explode(cell_range))
    probe_df = probe_df.select(
        F.struct(*axes).alias("cell"), F.col("point").alias("other")
    )

    skewed_cells_df = (
        indexed_df.groupBy("cell")
        .agg(F.ceil(F.count("*") / rows_per_bucket).alias("slices"))
        .filter("slices > 1")
    )
    num_buckets = F.coalesce("slices", F.lit(1))
    left, right = F.col("one"), F.col("other")
    indexed_df = join_dimension(indexed_df, skewed_cells_df, "cell").withColumn(
        "slice", F.pmod(F.xxhash64(left[id_column]), num_buckets)
    )
    probe_df = join_dimension(probe_df, skewed_cells_df, "cell").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )

    # The join's cost depends on its output size. An explicit partition count stops AQE from coalescing by input size.
    num_partitions = get_shuffle_partitions(points_df.sparkSession)
    join_keys = ["cell", "slice"]
    return (
        indexed_df.repartition(num_partitions, *join_keys)
        .join(probe_df.repartition(num_partitions, *join_keys), join_keys)
        .filter(left[id_column] < right[id_column])
        .select(left, right, great_circle_km(left, right).alias("distance_km"))
        .filter(F.col("distance_km") <= max_km)
    )
