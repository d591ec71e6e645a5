"""Latest-record selection per key.

``latest_by`` aggregates: it never sorts or windows the input rows, so a hot
key (a hub station holding a large share of all rows) is absorbed by the
map-side partial aggregation instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: str, attrs: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with ``attrs`` from the row with the greatest ``order``.

    Ties on ``order`` go to the greatest ``attrs`` tuple compared in order,
    NULL lowest; a NULL ``order`` ranks below every value. ``order`` in the
    output is its greatest value per key.

    Two aggregation levels keep the plan on hash aggregation over the large
    input: first one row per distinct (keys, attrs) with its greatest
    ``order``, which shuffles by the full tuple so no single key is hot; then
    the struct maximum per key over those few variants.
    """
    variants = df.groupBy(*keys, *attrs).agg(F.max(order).alias(order))
    best = F.max(F.struct(F.col(order), *[F.col(a) for a in attrs])).alias("_best")
    return variants.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{a}").alias(a) for a in attrs], F.col(f"_best.{order}").alias(order)
    )


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    Meant for already-aggregated inputs with few rows per key; Catalyst plans
    it as a window group limit.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
