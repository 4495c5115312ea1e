"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spokecast.functions.columns import aliased_exprs

EARTH_RADIUS_M = 6_371_000


def haversine_metres(lon: str, lat: str, other_lon: str, other_lat: str) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2) + cos(radians({lat})) * cos(radians({other_lat}))"
        f" * pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    )
    return expr(
        f"2 * {EARTH_RADIUS_M} * asin(sqrt(least(greatest({haversine}, 0D), 1D)))"
    )


def to_ecef_coordinates(lon: str, lat: str) -> list[Column]:
    """Return Earth-centred (ECEF) ``x``, ``y``, ``z`` in metres, continuous at the antimeridian and poles."""
    return aliased_exprs(
        x=f"{EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lon}))",
        y=f"{EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lon}))",
        z=f"{EARTH_RADIUS_M} * sin(radians({lat}))",
    )
