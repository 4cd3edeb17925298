"""Great-circle distances and bounding boxes, with latitude and longitude in degrees."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371


@dataclass(frozen=True)
class BoundingBox:
    south: float
    north: float
    west: float
    east: float

    def contains(self, lat: str, lng: str) -> Column:
        return col(lat).between(self.south, self.north) & col(lng).between(
            self.west, self.east
        )


# The marketplace's service area. Geocodes outside it are treated as invalid.
SERVICE_AREA = BoundingBox(south=-34, north=6, west=-74, east=-28)


def great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null.

    The haversine formula stays accurate for nearby points and is exactly 0 for identical ones.
    """

    def haversine(start: str, end: str) -> Column:
        return F.pow(sin(radians(col(end) - col(start)) / 2), 2)

    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    half_chord = sqrt(
        F.abs(haversine(lat1, lat2) + cos_lat_product * haversine(lng1, lng2))
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
