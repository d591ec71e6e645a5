"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Haversine distance in km between two points given in degrees.

    NULL when any coordinate is NULL. The asin argument is clamped at 1 so that
    rounding on near-antipodal points never yields NaN.
    """
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin(F.radians((lat1 - lat2) / 2)), 2) + F.cos(F.radians(lat2)) * F.cos(
        F.radians(lat1)
    ) * F.pow(F.sin(F.radians((lon1 - lon2) / 2)), 2)
    root = F.sqrt(h)
    clamped = F.when(root > 1, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(clamped)
