"""Stack the start and end roles of a trip into one station shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLE_COLUMNS = {
    "start": ("start_station_id", "start_station_name", "start_lat", "start_lng"),
    "end": ("end_station_id", "end_station_name", "end_lat", "end_lng"),
}


def stack_station_roles(trips: DataFrame, carry: tuple[str, ...] = ("load_ts",), with_role: bool = False) -> DataFrame:
    """One row per trip endpoint with a non-NULL station id.

    Output columns: ``station_id, [role,] station_name, lat, lon`` and the
    ``carry`` columns. Both roles come from a single scan: each trip row
    becomes an array of two structs that ``inline`` expands.
    """
    structs = []
    for role, (sid, name, lat, lng) in ROLE_COLUMNS.items():
        fields = [F.col(sid).alias("station_id")]
        if with_role:
            fields.append(F.lit(role).alias("role"))
        fields += [F.col(name).alias("station_name"), F.col(lat).alias("lat"), F.col(lng).alias("lon")]
        fields += [F.col(c).alias(c) for c in carry]
        structs.append(F.struct(*fields))
    return trips.select(F.inline(F.array(*structs))).where(F.col("station_id").isNotNull())
