"""Least-distance transport between places that have too much and places that lack something."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.geo import EARTH_RADIUS_KM, haversine_km
from velostar.sources.store import stored

#: Binary digits of a coordinate on the curve through all places, and of the curve's cells.
DIGITS, CELL_DIGITS = 20, 10
#: Rounds looked back on to see whether the plan still gets shorter.
PATIENCE = 4
#: Each step adds this share of the map's width to the offset of the curve.
GOLDEN = 0.618034

PLAN = "giver long, giver_lat double, giver_lon double, taker long, taker_lat double, taker_lon double, units long"
ENDS = ("giver_lat", "giver_lon", "taker_lat", "taker_lon")


def cheapest_flows(cost: np.ndarray, supply: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Units to send from each row to each column of ``cost`` (0 or more) so that all supply is sent at the least total cost.

    ``demand`` must hold at least as many units as ``supply``. Each step sends
    units along the cheapest way to a column with demand left, where units sent
    before may be turned to other columns.
    """
    flow, left = np.zeros(cost.shape, np.int64), demand.astype(np.int64)
    reduced = cost.astype(float)  # by the prices of rows and columns: 0 wherever units flow, never less
    for start, units in enumerate(supply.tolist()):
        while units:
            way, sender = reduced[start].copy(), np.full(len(left), start)
            row_way, turned_from = np.full(len(supply), np.inf), np.full(len(supply), -1)
            row_way[start] = 0
            is_open = np.ones(len(left), bool)
            while True:
                column = int(np.argmin(np.where(is_open, way, np.inf)))
                is_open[column] = False
                if left[column]:
                    break
                for row in np.flatnonzero((flow[:, column] > 0) & np.isinf(row_way)):
                    row_way[row], turned_from[row] = way[column], column
                    shorter = is_open & (way[column] + reduced[row] < way)
                    way[shorter], sender[shorter] = way[column] + reduced[row, shorter], row
            reduced -= np.where(np.isinf(row_way), 0, way[column] - row_way)[:, None]
            reduced += np.where(is_open, 0, way[column] - way)
            np.maximum(reduced, 0, out=reduced)  # rounding errors
            steps, at = [], column
            while (row := int(sender[at])) != start:
                steps.append((row, at, int(turned_from[row])))
                at = int(turned_from[row])
            sent = min([units, int(left[column]), *(int(flow[row, old]) for row, _, old in steps)])
            flow[start, at] += sent
            for row, new, old in steps:
                flow[row, new] += sent
                flow[row, old] -= sent
            left[column] -= sent
            units -= sent
    return flow


def _distances(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Kilometres from each place of ``a`` to each of ``b`` (columns: latitude, longitude); 0 where one is unknown."""
    (lat1, lon1), (lat2, lon2) = (np.radians(x.to_numpy(float)).T for x in (a, b))
    h = np.sin((lat1[:, None] - lat2) / 2) ** 2 + np.cos(lat1)[:, None] * np.cos(lat2) * np.sin((lon1[:, None] - lon2) / 2) ** 2
    return np.nan_to_num(2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1))))


def _shorten(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one partition, with their units sent anew at the least distance."""
    rows = pd.concat(parts, ignore_index=True) if (parts := list(parts)) else None
    if rows is None or rows.empty:
        return
    givers, takers = (
        rows.groupby([side, f"{side}_lat", f"{side}_lon"], dropna=False)["units"].sum().reset_index() for side in ("giver", "taker")
    )
    flow = cheapest_flows(_distances(givers.iloc[:, 1:3], takers.iloc[:, 1:3]), givers["units"].to_numpy(), takers["units"].to_numpy())
    i, j = np.nonzero(flow)
    sent = pd.concat([givers.iloc[i, :3].reset_index(drop=True), takers.iloc[j, :3].reset_index(drop=True)], axis=1).assign(units=flow[i, j])
    yield sent.astype({"giver": "Int64", "taker": "Int64"})


def _on_curve(lat: Column, lon: Column, box, offset: float) -> Column:
    """Place on a curve that visits near places mostly one after the other: the digits of both coordinates in turn."""
    def digits(value: Column, low: float, high: float) -> Column:
        return (((value - low) / max(high - low, 1e-9) + offset) / 2 * ((1 << DIGITS) - 1)).cast("long")

    bits = [
        F.shiftleft(F.shiftright(number, i).bitwiseAND(F.lit(1)), 2 * i + k)
        for k, number in enumerate((digits(lat, box["south"], box["north"]), digits(lon, box["west"], box["east"]))) for i in range(DIGITS)
    ]
    return sum(bits[1:], bits[0])


def _first_plan(places: DataFrame, box, over: int, under: int) -> DataFrame:
    """Match units in the order of the curve; those of the smaller side are spread evenly over the larger."""
    total = max(over, under)
    on_curve = places.withColumn("at", _on_curve(F.col("lat"), F.col("lon"), box, 0.0)).withColumn("cell", F.shiftright("at", 2 * (DIGITS - CELL_DIGITS)))

    def units(side: str, sign: int, held: int) -> DataFrame:
        own = on_curve.where(F.col("surplus") * sign > 0).withColumn("units", F.abs("surplus"))
        cells = own.groupBy("cell").agg(F.sum("units").alias("in_cell"))
        before = cells.select("cell", (F.sum("in_cell").over(Window.orderBy("cell")) - F.col("in_cell")).alias("before"))  # one row per cell
        within = F.sum("units").over(Window.partitionBy("cell").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, -1))
        numbered = own.withColumn("within", F.coalesce(within, F.lit(0))).join(before, "cell").withColumn("first", F.col("before") + F.col("within"))
        numbered = numbered.select("id", "lat", "lon", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("units") - 1)).alias("i"))
        number = F.floor((F.col("first") + F.col("i")).cast("decimal(18,0)") * total / max(held, 1)).cast("long")
        return numbered.select(number.alias("number"), F.col("id").alias(side), F.col("lat").alias(f"{side}_lat"), F.col("lon").alias(f"{side}_lon"))

    both = units("giver", 1, over).join(units("taker", -1, under), "number", "full")
    sides = ["giver", "giver_lat", "giver_lon", "taker", "taker_lat", "taker_lon"]
    return both.groupBy(sides).agg(F.count(F.lit(1)).alias("units"))


def _length(plan: DataFrame) -> float:
    return plan.agg(F.sum(haversine_km(*ENDS) * F.col("units"))).first()[0] or 0.0


def even_out(places: DataFrame, group: int = 1000, gain: float = 0.01) -> DataFrame:
    """Who gives how much to whom, over little distance: ``giver``, ``taker``, ``units``, ``distance_km``.

    ``places`` has a unique ``id``, ``lat``, ``lon`` and ``surplus`` (whole
    units; below 0 for a lack). As many units are sent as the smaller of all
    surplus and all lack.

    A first plan matches units in the order of a curve through all places. Each
    round then cuts the plan into groups of about ``group`` neighbouring rows,
    and sends the units of each group anew at the least distance. Units that
    stay where they are take part, so that others may go in their stead. The
    cuts lie elsewhere each time. Rounds end when the last few together
    shortened the plan by less than the share ``gain``. A plan of one group is
    the shortest there is.
    """
    places = stored(places.where("surplus != 0"))
    box = places.agg(
        F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"), F.max("lon").alias("east"),
        F.sum(F.greatest("surplus", F.lit(0))).alias("over"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("under"),
    ).first()
    if not box["over"] or not box["under"]:
        return places.sparkSession.createDataFrame([], "giver long, taker long, units long, distance_km double")
    plan = stored(_first_plan(places, box, box["over"], box["under"]))
    lengths, groups = [_length(plan)], 2
    while groups > 1 and (len(lengths) <= PATIENCE or lengths[-1] < (1 - gain) * lengths[-1 - PATIENCE]):
        groups = math.ceil(plan.count() / group)
        near = [F.coalesce((F.col(f"giver_{x}") + F.col(f"taker_{x}")) / 2, f"giver_{x}", f"taker_{x}") for x in ("lat", "lon")]
        curve = _on_curve(*near, box, len(lengths) * GOLDEN % 1)
        plan = stored(plan.repartitionByRange(groups, curve, "giver", "taker").mapInPandas(_shorten, PLAN))
        lengths.append(_length(plan))
    sent = plan.where("giver is not null and taker is not null").withColumn("distance_km", haversine_km(*ENDS))
    return sent.groupBy("giver", "taker", "distance_km").agg(F.sum("units").alias("units")).select("giver", "taker", "units", "distance_km")
