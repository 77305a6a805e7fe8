"""Great-circle distance and coordinate range checks as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres used for trip distances.
EARTH_RADIUS_KM = 6371.0

# Degrees to radians, as one constant so the arithmetic is the same everywhere.
DEGREES_TO_RADIANS = math.pi / 180.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(
    lon1: Column | str,
    lat1: Column | str,
    lon2: Column | str,
    lat2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Haversine distance between two (longitude, latitude) points in degrees.

    ``2 R asin(sqrt(a))`` with ``a = sin^2(dphi/2) + cos(phi1) cos(phi2) sin^2(dlambda/2)``.
    Rounding can push ``a`` a hair above 1 for antipodal points, where ``asin``
    would give NaN; the argument is capped at 1 with ``when`` (``least`` would
    turn a NULL into 1). The result is symmetric in the two ends and exactly 0
    for equal points. Pure JVM expression, so it stays inside whole-stage codegen.
    """
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    k = F.lit(DEGREES_TO_RADIANS)
    half_dlat = F.sin((lat2 - lat1) * k / 2.0)
    half_dlon = F.sin((lon2 - lon1) * k / 2.0)
    a = half_dlat * half_dlat + F.cos(lat1 * k) * F.cos(lat2 * k) * (half_dlon * half_dlon)
    capped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(capped))


def in_coord_range(lon: Column | str, lat: Column | str) -> Column:
    """Longitude in [-180, 180] and latitude in [-90, 90]; NULL counts as false."""
    lon, lat = _col(lon), _col(lat)
    return F.coalesce(lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0), F.lit(False))


def grid_cell(exact_degrees: Column | str, cells_per_degree: int) -> Column:
    """Index of the grid cell holding a coordinate: ``floor(cells_per_degree * x)``.

    ``exact_degrees`` should be an exact decimal (see ``parse_exact_decimal``),
    so that a value written as ``-73.99`` lands in cell -7399 and not in -7400,
    as it would after binary rounding. Returned as int.
    """
    return F.floor(_col(exact_degrees) * F.lit(cells_per_degree).cast("decimal(5,0)")).cast("int")
