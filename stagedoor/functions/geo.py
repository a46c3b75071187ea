"""Geospatial column expressions. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(location: Column) -> Column:
    """Return whether a struct's latitude and longitude are in range and not the (0, 0) placeholder."""
    latitude = location["latitude"]
    longitude = location["longitude"]
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs with latitude and longitude fields."""
    sin_half_dlat, sin_half_dlon = (
        sin(radians(end[axis] - start[axis]) / 2) for axis in ("latitude", "longitude")
    )
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(start["latitude"]))
        * cos(radians(end["latitude"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))
