"""Dimension lookups and unknown members.

A dimension is broadcast to the fact scan only when its row count, taken from
the materialized table, is within a bound; beyond it the lookup is a shuffle
join, which adaptive execution re-plans at run time (and splits skewed keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bounded_broadcast(dim: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(dim)`` if ``dim`` has at most ``max_rows`` rows, else ``dim``.

    ``dim`` should be a stored or checkpointed table so that counting it reads
    metadata and small files instead of recomputing its lineage.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def lookup_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: Column,
    dim_key: str,
    dim_value: str,
    out: str,
    default: Column,
) -> DataFrame:
    """Left-join ``dim`` on ``fact_key = dim[dim_key]`` and add ``out``.

    ``out`` is ``dim[dim_value]``, or ``default`` where no row matches (NULL
    keys never match). A dimension with several rows per key multiplies the
    fact rows, as an equi-join does.
    """
    side = dim.select(F.col(dim_key).alias("_lk_key"), F.col(dim_value).alias("_lk_value"))
    joined = fact.join(side, fact_key == F.col("_lk_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_lk_value"), default)).drop("_lk_key", "_lk_value")


def with_unknown(spark: SparkSession, dim: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Union one literal row, typed like ``dim``, in front of ``dim``.

    ``values`` maps column names to literals; columns not named are NULL.
    """
    row = spark.range(1).select(
        *[
            (values[f.name] if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in dim.schema.fields
        ]
    )
    return row.unionByName(dim)


def keep_latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest under ``order`` (a struct maximum).

    ``order`` are the ordering columns, most significant first; ties beyond
    them are broken by the remaining columns so the choice is deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
