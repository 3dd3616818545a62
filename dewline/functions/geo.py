"""Geospatial expressions. Those without column arguments read ``latitude`` and ``longitude``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def within_latitude(limit: float) -> Column:
    """Check that longitude is valid and latitude is within ``limit`` degrees of the equator."""
    return F.col("latitude").between(-limit, limit) & F.col("longitude").between(
        -180, 180
    )


def has_gps_fix() -> Column:
    """Check that the position is not (0, 0), which devices report before they get a GPS fix."""
    return (F.col("latitude") != 0) | (F.col("longitude") != 0)


def has_valid_location() -> Column:
    """Check that the coordinates are valid for distance calculations."""
    return within_latitude(90) & has_gps_fix()


def position_struct() -> Column:
    """Build a struct of the coordinates in degrees and Earth-centred ``x``, ``y``, ``z`` in metres.

    A Cartesian grid avoids the discontinuity at the antimeridian and distortion at the poles.
    """
    lat_rad = F.radians("latitude")
    lon_rad = F.radians("longitude")
    return F.struct(
        "latitude",
        "longitude",
        (F.cos(lat_rad) * F.cos(lon_rad) * EARTH_RADIUS_M).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad) * EARTH_RADIUS_M).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def haversine_distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return F.asin(F.least(half_chord, F.lit(1.0))) * (2 * EARTH_RADIUS_M)


def map_tile(zoom: int) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile containing the position."""
    n = 2**zoom
    x = (F.col("longitude") + 180) * n / 360
    y = (1 - F.asinh(F.tan(F.radians("latitude"))) / F.pi()) * n / 2
    max_index = F.lit(n - 1)
    return F.least(F.floor(x), max_index).cast("int"), F.least(
        F.floor(y), max_index
    ).cast("int")
