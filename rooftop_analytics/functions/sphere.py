"""Points and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt

from rooftop_analytics.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
METRES_PER_DEGREE = 111_195.0


def is_valid_point(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    return ((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)).eqNullSafe(True)


def distance_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
) -> Column:
    """Compute great-circle distance with the haversine formula, which stays accurate down to millimetres."""
    sin_half_dlat = sin(
        (as_column(to_latitude) - as_column(latitude)) * (math.pi / 360)
    )
    sin_half_dlon = sin(
        (as_column(to_longitude) - as_column(longitude)) * (math.pi / 360)
    )
    cos_lat_product = cos(radians(latitude)) * cos(radians(to_latitude))
    half_chord = sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return asin(half_chord) * (2 * EARTH_RADIUS_KM)


def position_km(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> list[Column]:
    """Convert to Cartesian x, y and z, where Euclidean distance gives the same ordering as great-circle distance."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = cos(lat_rad) * EARTH_RADIUS_KM
    return [
        axis_distance * cos(lon_rad),
        axis_distance * sin(lon_rad),
        sin(lat_rad) * EARTH_RADIUS_KM,
    ]
