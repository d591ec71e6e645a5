"""SimHash fingerprints of documents and groups of near-duplicates.

Fingerprints within a few bits of each other are found by the generalised
pigeonhole principle: the 64 bits are cut into parts, correlated bits together,
and each part gets a threshold of its own. If the thresholds and the number of
parts add up to the distance plus one, two fingerprints within the distance
agree within the threshold on some part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import column, fresh, join_counted, stored
from velostar.llm.graph import components

#: Shingles whose bits are counted at once, which bounds the memory for very long texts.
CHUNK = 1 << 15
#: Work of shuffling one probe row, in comparisons of two candidate fingerprints.
PROBE_COST = 20


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash: bit i is set if over half the shingles' XXH64 values (seed 42) have it set."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle))))) or [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """Fingerprints of a text column; null, empty and blank texts have 0."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x, shingle) for x in texts.to_pylist()], pa.int64())

    return F.arrow_udf(run, "long")(text.cast("binary"))


def _pairs_of_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's fingerprints have both bits i and j set, as one row for each i, j."""
    both = np.zeros((64, 64), np.int64)
    for batch in batches:
        prints = np.asarray(batch.column(0)).astype("<i8")
        for i in range(0, len(prints), CHUNK):
            bits = np.unpackbits(prints[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(both.ravel())], names=["cell", "n"])


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, the share of them with both set."""
    cells = prints.mapInArrow(_pairs_of_bits, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    total, both = prints.count(), np.zeros(4096)
    for cell, n in cells:
        both[cell] = n
    return total, both.reshape(64, 64) / max(total, 1)


def correlated_parts(both: np.ndarray, n_parts: int) -> list[list[int]]:
    """The 64 bits in parts of nearly equal size; each part grows by the bit most correlated with it."""
    p = np.diag(both)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    strength = np.abs((both - np.outer(p, p)) / np.outer(spread, spread))
    np.fill_diagonal(strength, 0)
    free, parts = set(range(64)), []
    for k in range(n_parts):
        left = sorted(free)
        part = [max(left, key=lambda i: strength[i, left].sum())]
        free.discard(part[0])
        while len(part) < 64 * (k + 1) // n_parts - 64 * k // n_parts:
            part.append(max(sorted(free), key=lambda i: strength[i, part].sum()))
            free.discard(part[-1])
        parts.append(part)
    return parts


def close_chance(both: np.ndarray, part: list[int], most: int) -> np.ndarray:
    """Estimated chance that two fingerprints differ in at most 0, 1 ... ``most`` bits of the part.

    Neighbouring bits of the part form a Markov chain, with the pair shares
    measured over all fingerprints.
    """
    p = np.diag(both)
    agree = np.zeros((2, most + 1))  # by whether the last bit agrees, and the number of differing bits
    first = part[0]
    agree[1, 0] = p[first] ** 2 + (1 - p[first]) ** 2
    if most:
        agree[0, 1] = 1 - agree[1, 0]
    for a, b in zip(part, part[1:]):
        share = np.array([[1 - p[a] - p[b] + both[a, b], p[b] - both[a, b]], [p[a] - both[a, b], both[a, b]]])
        step = np.array([
            [2 * (share[0, 0] * share[1, 1] + share[0, 1] * share[1, 0]), 2 * (share[0, 0] * share[1, 0] + share[0, 1] * share[1, 1])],
            [2 * (share[0, 0] * share[0, 1] + share[1, 0] * share[1, 1]), (share**2).sum()],
        ])
        step /= np.maximum(step.sum(axis=1, keepdims=True), 1e-12)
        now = np.zeros_like(agree)
        now[1] = agree[0] * step[0, 1] + agree[1] * step[1, 1]
        now[0, 1:] = agree[0, :-1] * step[0, 0] + agree[1, :-1] * step[1, 0]
        agree = now
    return agree.sum(axis=0).cumsum()


def allocate(total: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the fingerprint and their thresholds, with the least estimated work.

    For each number of parts, dynamic programming shares out the thresholds
    (-1 leaves a part out) by the candidates and probes each would cause.
    """
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for n_parts in range(2, distance + 2) if distance else [1]:
        parts = correlated_parts(both, n_parts)
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of threshold + 1 so far
        for part in parts:
            chance, grown = close_chance(both, part, min(distance, len(part))), {}
            for spent, (cost, chosen) in plans.items():
                for t in range(-1, min(distance - spent, len(part)) + 1):
                    probes = sum(comb(len(part), k) for k in range(t + 1))
                    more = cost + (total * total / 2 * chance[t] + PROBE_COST * total * (probes + 1) if t >= 0 else 0)
                    if more < grown.get(spent + t + 1, (float("inf"),))[0]:
                        grown[spent + t + 1] = (more, [*chosen, t])
            plans = grown
        cost, thresholds = plans[distance + 1]
        if cost < best[0]:
            best = (cost, [(p, t) for p, t in zip(parts, thresholds) if t >= 0])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(bits: list[int], most: int) -> list[int]:
    """Every mask with at most ``most`` of the bits set."""
    masks = [0]
    for bit in bits:
        masks += [m | 1 << bit for m in masks if m.bit_count() < most]
    return masks


def _keys(layout: list[tuple[list[int], int]], probe: bool) -> Column:
    """A row for each part with its bits of ``fp``, for probes also with up to the part's threshold of them flipped."""
    found = []
    for i, (bits, threshold) in enumerate(layout):
        own = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        masks = _flips(bits, threshold) if probe else [0]
        found += [F.struct(F.lit(i).alias("part"), own.bitwiseXOR(F.lit(_signed(m))).alias("key")) for m in masks]
    return F.explode(F.array(*found)).alias("at")


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct fingerprints ``fp`` that differ in at most ``distance`` bits.

    A pair may come once for each part on which its fingerprints agree.
    """
    layout = allocate(*bit_statistics(prints), distance)
    probes = prints.select(F.col("fp").alias("a"), _keys(layout, True)).select("a", "at.*")
    index = prints.select(F.col("fp").alias("b"), _keys(layout, False)).select("b", "at.*")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return probes.join(index, (probes["part"] == index["part"]) & (probes["key"] == index["key"]) & near).select("a", "b")


def _hex(print_: Column) -> Column:
    return F.lower(F.lpad(F.hex(print_), 16, "0"))


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Texts are lower-cased (A-Z) and cut at ASCII white space into shingles of
    ``shingle`` words; a shorter text is one shingle, and a text without words
    has fingerprint 0, which links like any other. Documents are linked if
    their fingerprints differ in at most ``distance`` bits. ``component_id`` is
    the smallest doc_id reachable over links, the document itself included.

    Copies share a fingerprint, so only distinct fingerprints are compared.
    Repeated rows stay, each with the same result. A null doc_id is never the
    smallest unless its whole group has none.
    """
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")))
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")))
    roots = components(close_pairs(distinct.select("fp"), distance))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "n", "least", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = stored(rooted.join(smallest, "root").select("fp", "n", "component_id"))
    return join_counted(prints, groups, "fp").select("doc_id", _hex(F.col("fp")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``docs`` with one document for each group of near-duplicates: that of the smallest doc_id.

    Each row is judged by the group of its own text, also where rows share a
    doc_id. Rows of one group that share its smallest doc_id all stay. Rows
    without a doc_id stay only if nothing in their group has one.
    """
    groups = near_duplicates(docs, shingle, distance)
    own, doc_id, text = (fresh(docs.columns, name) for name in ("own_print", "dropped_id", "dropped_print"))
    dropped = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(doc_id), F.col("fingerprint").alias(text)).distinct()
    printed = docs.withColumn(own, _hex(fingerprint_column(F.col("text"), shingle)))
    return printed.join(dropped, printed["doc_id"].eqNullSafe(column(doc_id)) & (column(own) == column(text)), "left_anti").drop(own)
