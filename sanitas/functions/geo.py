"""Great-circle distance, WKT points and the 3-D grid cells used by radius joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sanitas.functions.text import col_of

EARTH_RADIUS_KM = 6371.0
# Half the circumference: no two points on the sphere are farther apart.
MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Haversine distance in km (atan2 form); +infinity when a coordinate is missing."""
    la1, lo1, la2, lo2 = (col_of(c) for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(la2 - la1)
    dlon = F.radians(lo2 - lo1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(a, F.lit(1.0))
    dist = F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    missing = la1.isNull() | lo1.isNull() | la2.isNull() | lo2.isNull()
    return F.when(missing, F.lit(float("inf"))).otherwise(dist)


def _plain_number(c: Column) -> Column:
    """A coordinate's shortest text without an exponent: -0.0007, not -7.0E-4."""
    text = c.cast("string")
    plain = F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E"), plain).otherwise(text)


def point_wkt(lat: Column | str, lon: Column | str) -> Column:
    """'POINT(lon lat)', longitude first; null when either coordinate is missing."""
    la, lo = col_of(lat), col_of(lon)
    return F.when(la.isNotNull() & lo.isNotNull(), F.concat(F.lit("POINT("), _plain_number(lo), F.lit(" "), _plain_number(la), F.lit(")")))


def point_lon(wkt: Column | str) -> Column:
    """Longitude (X) of a 'POINT(x y)' text."""
    return F.regexp_extract(col_of(wkt), r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$", 1).try_cast("double")


def point_lat(wkt: Column | str) -> Column:
    """Latitude (Y) of a 'POINT(x y)' text."""
    return F.regexp_extract(col_of(wkt), r"^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$", 2).try_cast("double")


def cell_edge_km(km: float) -> float:
    """Grid edge for a search radius: a chord is never longer than its arc, so
    points within ``km`` always fall in the same or a neighbouring cube. A hair of
    slack absorbs floating-point error at the boundary."""
    return max(float(km), 1e-3) * (1 + 1e-9) + 1e-9


def grid_cell(lat: Column | str, lon: Column | str, edge_km: float) -> Column:
    """Integer cube (x, y, z) holding the point, in Earth-centred coordinates."""
    la, lo = F.radians(col_of(lat)), F.radians(col_of(lon))
    x = F.lit(EARTH_RADIUS_KM) * F.cos(la) * F.cos(lo)
    y = F.lit(EARTH_RADIUS_KM) * F.cos(la) * F.sin(lo)
    z = F.lit(EARTH_RADIUS_KM) * F.sin(la)
    e = F.lit(edge_km)
    return F.struct(
        F.floor(x / e).cast("long").alias("cx"),
        F.floor(y / e).cast("long").alias("cy"),
        F.floor(z / e).cast("long").alias("cz"),
    )


# The 27 offsets of a cube and its neighbours.
NEIGHBOUR_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def neighbour_offsets() -> Column:
    """Literal array of the 27 (dx, dy, dz) offsets of a cube and its neighbours."""
    return F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in NEIGHBOUR_OFFSETS]
    )
