"""Clustering of integer vectors around centroids, with distances counted bit by bit.

A vector has 64 components. Its bit plane j packs bit j of all of them into one
64-bit number, and the last plane holds the signs. The dot product of two
vectors is the number of ones that two planes have in common, times the weights
of both planes, summed over all pairs of planes. It is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import stored

WIDTH = 64
#: Components beyond this could give distances that need more than 64 bits.
LARGEST = 1 << 27


def pack(vectors: np.ndarray) -> np.ndarray:
    """Bit planes of the rows of an integer matrix with 64 columns, the signs last."""
    bits = max(int(np.abs(vectors).max(initial=0)).bit_length(), 1) + 1
    planes = [np.packbits((vectors >> j) & 1, axis=1, bitorder="little").view(np.uint64) for j in range(bits)]
    return np.concatenate(planes, axis=1)


def plane_weights(planes: np.ndarray) -> np.ndarray:
    weights = 1 << np.arange(planes.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return weights


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of vectors given as bit planes; the other dimensions of ``a`` and ``b`` are broadcast."""
    total = np.int64(0)
    for i, v in enumerate(plane_weights(a)):
        for j, w in enumerate(plane_weights(b)):
            total = total + v * w * np.bitwise_count(a[:, i] & b[:, j])
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector, the first of the nearest ``centroids`` (integer rows) and its squared distance."""
    length, best, cluster = dots(planes, planes), None, np.zeros(len(planes), np.int32)
    for number, centroid in enumerate(centroids):
        distance = length - 2 * dots(planes, pack(centroid[None])) + int((centroid**2).sum())
        if best is None:
            best = distance
        else:
            cluster[distance < best] = number
            best = np.minimum(distance, best)
    return cluster, best


def _planes(column: pa.Array) -> np.ndarray:
    """Bit planes of a batch; vectors with fewer planes repeat their signs."""
    counts, flat = column.value_lengths().to_numpy(), column.flatten().to_numpy().view(np.uint64)
    planes, starts = np.empty((len(counts), counts.max(initial=1)), np.uint64), np.cumsum(counts) - counts
    for j in range(planes.shape[1]):
        planes[:, j] = flat[starts + np.minimum(j, counts - 1)] if len(counts) else 0
    return planes


def packed(vectors: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """``key`` and the bit ``planes`` of floor(``scale`` * ``vector``), for vectors of 64 finite components."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch[1]), WIDTH))
            values = pa.compute.cast(batch[1].flatten(), pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
            usable = np.isfinite(values).all(axis=1)
            with np.errstate(over="ignore"):
                scaled = np.floor(scale * values[usable])
            if np.abs(scaled).max(initial=0) > LARGEST:
                raise ValueError(f"A component is over {LARGEST / scale:g}, so distances would not fit 64 bits")
            planes = pack(scaled.astype(np.int64))
            offsets = pa.array(np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1])
            lists = pa.ListArray.from_arrays(offsets, pa.array(planes.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch[0].filter(pa.array(usable)), lists], ["key", "planes"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, vector).mapInArrow(convert, f"key {kind}, planes array<long>")


def _sums(centroids: np.ndarray):
    """Sums of the components of each cluster's vectors over a partition."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            planes = _planes(batch["planes"])
            cluster, _ = nearest(planes, centroids)
            bits = np.unpackbits(planes[:, :, None].view(np.uint8), axis=2, bitorder="little")
            for number in np.unique(cluster):
                members = cluster == number
                counts[number] += members.sum()
                sums[number] += plane_weights(planes) @ bits[members].sum(axis=0, dtype=np.int64)
        numbers = np.repeat(np.arange(len(centroids)), WIDTH)
        places = np.tile(np.arange(WIDTH), len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (numbers, places, np.repeat(counts, WIDTH), sums.ravel())], ["cluster", "place", "n", "total"])

    return add


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, scale: float = 64.0, seed: int = 1, key: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, DataFrame]:
    """Cluster floor(``scale`` * ``vector``) around ``k`` centroids in ``rounds`` rounds.

    Returns the assignments (``key``, ``cluster``, squared ``distance``) and the
    centroids (``cluster``, ``centroid``, ``n``, ``inertia``), where inertia is
    the sum of a cluster's distances.

    Vectors other than of 64 finite components are left out. The first
    centroids are the vectors with the least hash of ``seed`` and key; vectors
    with null keys come last. In each round every vector joins the nearest
    centroid, on a tie the first, which then moves to the floor of its vectors'
    mean. A centroid without vectors stays. Only centroids and their sums reach
    the driver. Fewer than ``k`` vectors give as many clusters, and none give
    empty tables. Components too large for exact 64-bit distances are an error.
    """
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType.simpleString()
    rows = stored(packed(vectors, key, vector, scale))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.orderBy(draw.asc_nulls_last(), "planes").limit(k).select("planes").toArrow()
    planes = _planes(first["planes"].combine_chunks())
    bits = np.unpackbits(planes[:, :, None].view(np.uint8), axis=2, bitorder="little").astype(np.int64)
    centroids = np.einsum("j,njc->nc", plane_weights(planes), bits)
    for _ in range(rounds if len(centroids) else 0):
        sums = rows.mapInArrow(_sums(centroids), "cluster long, place long, n long, total long")
        for cluster, place, n, total in sums.groupBy("cluster", "place").agg(F.sum("n"), F.sum("total")).collect():
            if n:
                centroids[cluster, place] = total // n

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = nearest(_planes(batch["planes"]), centroids)
                yield pa.RecordBatch.from_arrays([batch["key"], pa.array(cluster), pa.array(distance)], [key, "cluster", "distance"])

    assigned = stored(rows.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long"))
    totals = {row["cluster"]: (row["n"], row["inertia"]) for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia")).collect()}
    table = [(number, centroid.tolist(), *totals.get(number, (0, 0))) for number, centroid in enumerate(centroids)]
    return assigned, spark.createDataFrame(table, "cluster int, centroid array<long>, n long, inertia long")
