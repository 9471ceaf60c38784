"""Suggested corrections for incorrect values that pass validation. ``tables`` is the archive directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import AIRLINE, AIRPORT
from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.text import is_hollow, normalize_case_and_spaces
from skyledger.operators.joins import join_dimension
from skyledger.operators.unions import union_dataset_reports
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import materialize

# Grid cell size for comparing positions, in degrees of latitude and longitude.
CELL_DEGREES = 5
# Minimum ratio of a country's airports in the mirrored cell to those in the original cell to flag a swap.
SWAP_ODDS = 3


def standardise_countries(spellings_df: DataFrame) -> DataFrame:
    """Add ``standard``, the most frequent spelling of each ``country`` according to the ``holders`` count.

    Spellings are grouped ignoring case and spaces. Ties go to the spelling that sorts first.
    """
    normalized_df = spellings_df.withColumn(
        "squashed", normalize_case_and_spaces(F.col("country"))
    )
    most_frequent = F.min(F.struct(-F.col("holders"), "country"))["country"]
    return join_dimension(
        normalized_df,
        normalized_df.groupBy("squashed").agg(most_frequent.alias("standard")),
        "squashed",
    ).drop("squashed")


def find_position_faults(airports: DataFrame) -> DataFrame:
    """Return airports with bad coordinates and the first matching ``fault``: ``missing``, ``swapped``, ``out_of_range``.

    Coordinates count as swapped if exchanging latitude and longitude gives a cell with far more of the country's
    airports. The check uses a ratio, so it is independent of table size, and it ignores case and spaces in
    country names. Airports are aggregated by grid cell to avoid pairwise comparisons.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_valid_in_either_order = is_valid_coordinate(
        latitude, longitude
    ) | is_valid_coordinate(longitude, latitude)

    def build_cell_key(lat: Column, lon: Column) -> Column:
        cell_indices = [
            F.floor(lat / CELL_DEGREES).alias("north"),
            F.floor(lon / CELL_DEGREES).alias("east"),
        ]
        return F.when(
            is_valid_in_either_order,
            F.struct(
                normalize_case_and_spaces(F.col("country")).alias("country"),
                *cell_indices,
            ),
        )

    positions_df = materialize(
        airports.select("airport_id", "country", "latitude", "longitude")
    )
    with_cells_df = positions_df.withColumns(
        {
            "here": build_cell_key(latitude, longitude),
            "mirrored": build_cell_key(longitude, latitude),
        }
    )
    cell_counts_df = with_cells_df.filter(F.isnotnull("here")).groupBy("here").count()
    for cell_column in ("here", "mirrored"):
        with_cells_df = join_dimension(
            with_cells_df,
            cell_counts_df.toDF(cell_column, f"airports_{cell_column}"),
            cell_column,
        )
    meets_swap_ratio = F.col("airports_mirrored") >= SWAP_ODDS * F.col("airports_here")
    # Near the diagonal where latitude equals longitude, a country can legitimately span both cells.
    is_far_from_diagonal = F.abs(F.col("here.north") - F.col("here.east")) > 1
    fault = (
        F.when(latitude.isNull() | longitude.isNull(), "missing")
        .when(
            is_valid_coordinate(longitude, latitude)
            & meets_swap_ratio
            & is_far_from_diagonal,
            "swapped",
        )
        .when(~is_valid_coordinate(latitude, longitude), "out_of_range")
    )
    return with_cells_df.select(*positions_df.columns, fault.alias("fault")).filter(
        F.isnotnull("fault")
    )


def country_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Map each country spelling in the current airlines and airports to its standard spelling.

    Reports group by the exact text, so without this mapping one country is split across several groups.
    """
    archive = Archive(spark, tables)
    countries_df = union_dataset_reports(
        (AIRLINE, AIRPORT), lambda dataset: archive.current(dataset).select("country")
    )
    populated_df = countries_df.filter(~is_hollow(F.col("country")))
    return standardise_countries(
        materialize(populated_df.groupBy("country").agg(F.count("*").alias("holders")))
    )


def airport_position_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Find current airports whose position is missing, out of range, or has latitude and longitude swapped."""
    return find_position_faults(Archive(spark, tables).current(AIRPORT))
