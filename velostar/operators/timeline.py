"""Latest earlier record on a timeline, without sorting the rows that ask for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.operators.lookups import bounded_broadcast
from velostar.sources.store import stored


def _bucket(at: Column, hours: int) -> Column:
    """Number of the span of ``hours`` that a ``timestamp_ntz`` lies in."""
    return F.floor((F.unix_date(at.cast("date")) * 24 + F.hour(at)) / hours)


def with_latest(
    rows: DataFrame, at: str, marks: DataFrame, mark_at: str, hours: int, keys: Sequence[str] = (), out: str = "latest", max_broadcast_rows: int = 100_000
) -> DataFrame:
    """``rows`` with the latest of ``marks`` whose ``mark_at`` is not after ``at``, as a struct ``out``.

    ``marks`` hold each ``mark_at`` once for each value of ``keys``, which both
    tables have. ``out`` is null where no mark is early enough or ``at`` or a key
    is null. Time is cut into spans of ``hours``. Every span that rows ask for
    lists its own marks and carries in the last one before it, however old, so
    rows only meet the short list of their span and are never sorted. Choose
    ``hours`` so that a span has few marks.
    """
    keys = list(keys)
    own = F.sort_array(F.collect_list(F.struct(F.col(mark_at).alias("_at"), F.struct(*(c for c in marks.columns if c not in keys)).alias("_mark"))))
    listed = marks.groupBy(*keys, _bucket(F.col(mark_at), hours).alias("_span")).agg(own.alias("_own"))
    asked = rows.select(*keys, _bucket(F.col(at), hours).alias("_span")).dropna().distinct()
    spans = listed.join(asked, [*keys, "_span"], "full")
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.try_element_at("_own", F.lit(-1)), ignorenulls=True).over(earlier)
    spans = stored(spans.withColumn("_before", last))
    joined = rows.withColumn("_span", _bucket(F.col(at), hours)).join(bounded_broadcast(spans, max_broadcast_rows), [*keys, "_span"], "left")
    in_span = F.try_element_at(F.filter("_own", lambda mark: mark["_at"] <= F.col(at)), F.lit(-1))
    return joined.select(*(joined[c] for c in rows.columns), F.coalesce(in_span, "_before")["_mark"].alias(out))
