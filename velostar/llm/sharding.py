"""Sharding by a hierarchical weighted hash tree.

Each document descends from regions over racks to shards. At every level it
draws a number for each branch from its key and the branch's name, divided by
the branch's weight, and the least number wins. Draws of other branches do not
depend on a branch's weight, so a change of weight moves documents only into or
out of the branches whose weight changes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.llm.common import column, fresh, stored


class Shard(NamedTuple):
    """A shard, where it stands, and its share of the documents relative to the others."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def _draw(key: Column, branch: Column) -> Column:
    """A draw from the exponential distribution for each key and branch."""
    return -F.log((F.pmod(F.xxhash64(key, branch), F.lit(1 << 52)) + 0.5) / float(1 << 52))


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """Number of the shard that ``key`` belongs to; it depends on ``key`` and ``shards`` alone.

    A shard in a region of its own that joins takes keys from all others and
    moves no other key. Null keys share one shard. Shards without weight stay empty.
    """
    weights: dict[tuple, dict[tuple, float]] = defaultdict(lambda: defaultdict(float))
    for shard in shards:
        if shard.weight > 0:
            path = (shard.region, shard.rack, shard.number)
            for depth in range(3):
                weights[path[:depth]][path[: depth + 1]] += shard.weight
    if not weights:
        raise ValueError("No shard has a weight above 0")
    name = lambda path: F.lit("/".join(str(part).replace("~", "~0").replace("/", "~1") for part in path))
    branches = F.create_map(
        *(item for above, below in weights.items()
          for item in (name(above), F.array(*(F.struct(name(path).alias("name"), F.lit(float(w)).alias("weight")) for path, w in below.items()))))
    )
    at = F.lit("")
    for _ in range(3):
        draws = F.transform(F.element_at(branches, at), lambda b: F.struct(_draw(key, b["name"]) / b["weight"], b["name"].alias("name")))
        at = F.array_min(draws)["name"]
    return F.substring_index(at, "/", -1).cast("int")


def with_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """``rows`` with ``slot``, their place in their shard, counted from 0 without gaps.

    Rows are numbered in each input partition, and partitions follow one
    another, so no task holds a whole shard. The rows are stored on the way:
    leave out long texts first. Repeated rows get a slot each. An input column
    named ``slot`` is replaced.
    """
    kept = [c for c in rows.columns if c.lower() != "slot"]
    place, part = fresh(rows.columns, "place"), fresh(rows.columns, "part")
    at, before = column(shard), fresh([*rows.columns, place, part], "before")
    placed = stored(rows.select(*map(column, kept), F.monotonically_increasing_id().alias(place)).withColumn(part, F.shiftright(place, 33)))
    sizes = placed.groupBy(at.alias("_shard"), F.col(part).alias("_part")).agg(F.count("*").alias("_rows"))
    starts = sizes.withColumn(before, F.sum("_rows").over(Window.partitionBy("_shard").orderBy("_part")) - F.col("_rows"))
    numbered = placed.withColumn("slot", F.row_number().over(Window.partitionBy(at, part).orderBy(place)) - 1)
    joined = numbered.join(starts, at.eqNullSafe(F.col("_shard")) & (F.col(part) == F.col("_part")))
    return joined.select(*map(column, kept), (F.col(before) + F.col("slot")).alias("slot"))
