"""UTC wall time to local wall time, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_local(ts: Column | str, zone: str) -> Column:
    """Convert a ``timestamp_ntz`` holding UTC wall time to ``zone`` wall time.

    ``convert_timezone`` on NTZ input follows the historical rules of the zone
    (daylight saving included) and never consults the session time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col)


def format_ts(ts: datetime | str) -> str:
    """Render a run time as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text."""
    if isinstance(ts, str):
        return ts
    return ts.isoformat(sep=" ")


def run_ts_literal(ts: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; parsed from text so no zone shift applies."""
    return F.lit(format_ts(ts)).cast("timestamp_ntz")
