"""Geographic constants and column expressions for GPS fixes written as [lon, lat]."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Centre of the study area (degrees), the validation radius and the flat-earth
# conversion used to turn the radius into a latitude / longitude box.
CENTRE_LAT = 41.14961
CENTRE_LON = -8.61099
RADIUS_KM = 30.0
KM_PER_DEGREE = 111.32

# Mean Earth radius in metres for haversine distances.
EARTH_RADIUS_M = 6371008.8

# City hall of the study area (degrees), the landmark of the proximity query.
CITY_HALL_LON = -8.62911
CITY_HALL_LAT = 41.15794


@dataclass(frozen=True)
class Box:
    """A closed latitude / longitude box."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


def bounding_box(
    centre_lat: float = CENTRE_LAT,
    centre_lon: float = CENTRE_LON,
    radius_km: float = RADIUS_KM,
) -> Box:
    """Box of half-size ``radius_km`` around the centre; a box, not a circle."""
    dlat = radius_km / KM_PER_DEGREE
    dlon = radius_km / (KM_PER_DEGREE * math.cos(math.radians(centre_lat)))
    return Box(centre_lat - dlat, centre_lat + dlat, centre_lon - dlon, centre_lon + dlon)


DEFAULT_BOX = bounding_box()


def metres_per_degree() -> tuple[float, float]:
    """Metres per degree of longitude and latitude on a plane through the study area."""
    return 1000 * KM_PER_DEGREE * math.cos(math.radians(CENTRE_LAT)), 1000 * KM_PER_DEGREE


def flat_metres(places: np.ndarray) -> np.ndarray:
    """Rows of longitude and latitude as metres on that plane."""
    return places * np.array(metres_per_degree())


def fix_in_box(fix: Column, box: Box = DEFAULT_BOX) -> Column:
    """True when a [lon, lat, ...] fix lies in the closed box.

    A null coordinate gives false; NaN sorts above every number in Spark, so it
    fails the upper bound and is outside as well.
    """
    lon = F.get(fix, 0)
    lat = F.get(fix, 1)
    inside = lon.between(F.lit(box.lon_min), F.lit(box.lon_max)) & lat.between(
        F.lit(box.lat_min), F.lit(box.lat_max)
    )
    return F.coalesce(inside, F.lit(False))


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def track_length_m(track: Column) -> Column:
    """Sum of haversine distances between consecutive fixes of one track.

    Fixes pair only within the array, never across tracks; tracks with fewer
    than two fixes have length 0.
    """
    n = F.size(track)
    legs = F.zip_with(
        F.slice(track, 1, n - 1),
        F.slice(track, 2, n - 1),
        lambda a, b: haversine_m(F.get(a, 0), F.get(a, 1), F.get(b, 0), F.get(b, 1)),
    )
    total = F.aggregate(legs, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n >= 2, total).otherwise(F.lit(0.0))


def min_distance_to_m(track: Column, lon: float, lat: float) -> Column:
    """Smallest haversine distance from any fix of a track to a fixed point."""
    dists = F.transform(
        track, lambda f: haversine_m(F.get(f, 0), F.get(f, 1), F.lit(lon), F.lit(lat))
    )
    return F.array_min(dists)


def cell(degrees: Column, digits: int) -> Column:
    """Grid cell of a coordinate: its decimal digits as written, cut ``digits`` after the point, rounded down.

    Null for numbers that no cell number can hold, such as 99999999 degrees.
    """
    return F.floor(degrees.try_cast("decimal(25,15)") * F.lit(10**digits)).try_cast("int")
