"""Routes and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwing.functions.numeric import clip

KM_PER_MILE = 1.60934
EARTH_RADIUS_KM = 6371.0


def route_name(
    origin: Column | str = "origin", destination: Column | str = "destination"
) -> Column:
    """Format a route as upper-case ORIGIN-DESTINATION, or null if either airport is null."""
    return F.concat(F.upper(origin), F.lit("-"), F.upper(destination))


def miles_to_km(miles: Column) -> Column:
    """Convert statute miles to kilometres."""
    return miles * KM_PER_MILE


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance in kilometres between two points given in degrees."""
    lon_term = (
        F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * _haversine(lon_b - lon_a)
    )
    # For antipodal points, floating-point error can push the value above 1, where the arcsine is undefined.
    haversine = clip(_haversine(lat_b - lat_a) + lon_term, 0.0, 1.0)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(haversine))


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
