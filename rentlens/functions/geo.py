"""Geometry on a spherical Earth; coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Return the haversine distance in kilometres. The result is exactly symmetric in the two points."""
    sin_half_dlat = F.sin(F.radians(F.abs(lat_a - lat_b)) / 2)
    sin_half_dlon = F.sin(F.radians(F.abs(lon_a - lon_b)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def cartesian_km(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z coordinates, which avoid edge cases at the poles and the date line."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return {
        "x": xy_radius * F.cos(lon),
        "y": xy_radius * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
