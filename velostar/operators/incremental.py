"""High-water marks, rows above a mark, and keyed upserts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLOOR_TS = "1900-01-01 00:00:00"


def high_water_mark(df: DataFrame, col: str, floor: str = FLOOR_TS) -> DataFrame:
    """One-row frame holding the greatest non-NULL ``col`` as ``timestamp_ntz``.

    An empty table, or one with only NULLs, gives ``floor``.
    """
    return df.agg(
        F.coalesce(F.max(F.col(col)).cast("timestamp_ntz"), F.lit(floor).cast("timestamp_ntz")).alias(
            "high_water_mark"
        )
    )


def rows_after(df: DataFrame, col: str, mark: datetime | str | Column) -> DataFrame:
    """Rows whose ``col`` is strictly greater than ``mark``; NULL never qualifies."""
    if isinstance(mark, Column):
        bound = mark
    else:
        text = mark if isinstance(mark, str) else mark.isoformat(sep=" ")
        bound = F.lit(text).cast(df.schema[col].dataType)
    return df.where(F.col(col) > bound)


def upsert_by_key(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the incoming row where the key is incoming, else the existing row.

    The existing rows not replaced are kept unchanged; ``incoming`` should hold
    each key once. A NULL key is a key like any other.
    """
    same = reduce(Column.__and__, [F.col(f"e.{k}").eqNullSafe(F.col(f"i.{k}")) for k in keys])
    kept = existing.alias("e").join(incoming.select(*keys).distinct().alias("i"), same, "left_anti").select(*existing.columns)
    return kept.unionByName(incoming.select(*existing.columns))
