"""Impute missing airport attributes from geographic location. ``tables`` is the archive directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.datasets import AIRPORT, DST_REGIONS
from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.text import is_missing
from skyledger.operators import area_model
from skyledger.sources.archive import Archive
from skyledger.sources.scratch import materialize

# The supplier's code for an airport that is known to have no daylight saving time.
NO_DST = "N"
# Labelled airports whose ID is a multiple of this form the holdout set for model evaluation.
HOLDOUT_MODULUS = 5


def impute(airports_df: DataFrame, label: Column, suffix: str) -> DataFrame:
    """Return ``known_<suffix>`` and ``predicted_<suffix>`` for airports with a null ``label`` or in the holdout set.

    Comparing the two where both are non-null estimates the accuracy of the remaining predictions. Airports
    without valid coordinates are excluded.
    """
    geolocated_df = airports_df.filter(
        is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    )
    features_df = materialize(
        geolocated_df.select(
            "airport_id", "country", "latitude", "longitude", label.alias("known")
        )
    )
    is_training_row = F.isnotnull("known") & (
        F.col("airport_id") % HOLDOUT_MODULUS != 0
    )
    model = area_model.train(features_df.filter(is_training_row), "known")
    return area_model.predict(
        model, features_df.filter(~is_training_row), "airport_id"
    ).select(
        "airport_id",
        F.col("known").alias(f"known_{suffix}"),
        F.col("prediction").alias(f"predicted_{suffix}"),
    )


def learn_dst_region(spark: SparkSession, tables: str) -> DataFrame:
    """Predict missing daylight saving codes for current airports instead of leaving them unknown."""
    code = F.col("dst")
    return impute(
        Archive(spark, tables).current(AIRPORT),
        F.when(code.isin(*DST_REGIONS, NO_DST), code),
        "dst",
    )


def learn_time_zone(spark: SparkSession, tables: str) -> DataFrame:
    """Predict missing time zone names for current airports instead of using the global default."""
    time_zone = F.col("tz_database")
    return impute(
        Archive(spark, tables).current(AIRPORT),
        F.when(~is_missing(time_zone), time_zone),
        "zone",
    )
