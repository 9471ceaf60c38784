"""Coordinate and distance expressions for a spherical Earth model. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """True if both latitude and longitude are in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two structs with ``latitude`` and ``longitude`` fields."""
    sin_half_dlat = F.sin(F.radians(point_b["latitude"] - point_a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(point_b["longitude"] - point_a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(point_a["latitude"])) * F.cos(
        F.radians(point_b["latitude"])
    )
    half_chord = F.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
    # Clamp to 1: floating-point error can push the half chord slightly above it for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def to_cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to geocentric ``x``, ``y`` and ``z``, which need no special handling at the poles or antimeridian."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return {
        "x": axis_distance * F.cos(F.radians(longitude)),
        "y": axis_distance * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(latitude)),
    }
