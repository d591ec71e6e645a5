"""Search for benchmark passages in a corpus.

A prefix-filtered join: the shingles of each benchmark window are ordered by how
rare they are in the corpus. A text that holds a whole window holds its rarest
shingle, so only that one is looked up. The window's length and the shingle's
place in it then fix where the window must lie, and its words are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import column, fresh

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Words of a shingle whose rarity is measured; windows of fewer words are one shingle.
SHINGLE = 3
#: Benchmark text that one index holds at most, in bytes; larger benchmarks are searched in blocks.
BLOCK_BYTES = 16_000_000

MATCHES = "n_words long, spans array<struct<start:int, end:int>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a text: A-Z lower-cased, runs of letters a-z, digits and non-ASCII characters."""
    return WORD.findall((text or b"").lower())


class WindowIndex:
    """The windows of some benchmark items, found by one shingle each."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        rows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                rows.setdefault(tuple(words[i : i + window]), set()).add(item)
        self.windows = np.zeros((len(rows), window), np.int64)  # 0 fills up short windows
        self.sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        for i, row in enumerate(rows):
            self.windows[i, : len(row)] = row
        self.items = [sorted(x) for x in rows.values()]
        self.keys = np.zeros(0, np.uint64)

    def encode(self, text: bytes | None) -> np.ndarray:
        """The text's words as numbers, 0 for words that no item has."""
        words = words_of(text)
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))

    @staticmethod
    def shingles(words: np.ndarray, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each place on; 0 where one of them is in no item."""
        n = max(0, words.shape[-1] - size + 1)
        found, known = np.full((*words.shape[:-1], n), size, np.uint64), np.ones((*words.shape[:-1], n), bool)
        for k in range(size):
            part = words[..., k : k + n]
            found = (found ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            found ^= found >> np.uint64(29)
            known &= part > 0
        return np.where(known, found, np.uint64(0))

    def _by_size(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each shingle length, the windows that use it: those of fewer words are one shingle."""
        used = np.minimum(self.sizes, SHINGLE)
        for size in np.unique(used):
            yield int(size), np.flatnonzero(used == size)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each shingle of the windows occurs in the texts of one task."""
        sizes = [(size, np.setdiff1d(self.shingles(self.windows[rows], size), [0])) for size, rows in self._by_size()]
        counts = [np.zeros(len(keys), np.int64) for _, keys in sizes]
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words = self.encode(text)
                for (size, keys), n in zip(sizes, counts):
                    found = self.shingles(words, size)
                    found = found[found > 0]
                    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                    np.add.at(n, at[keys[at] == found], 1)
        for (_, keys), n in zip(sizes, counts):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    def choose(self, counts: dict[int, int]) -> None:
        """Take each window's rarest shingle as its key."""
        keys, places, lengths = (np.zeros(len(self.windows), t) for t in (np.uint64, np.int64, np.int64))
        for size, rows in self._by_size():
            found = self.shingles(self.windows[rows], size)
            often = np.array([[counts.get(int(x), 0) if x else np.inf for x in row] for row in found.view(np.int64)])
            places[rows] = often.argmin(axis=1)
            keys[rows] = found[np.arange(len(rows)), places[rows]]
            lengths[rows] = size
        order = np.argsort(keys, kind="stable")
        self.keys, self.rows, self.places, self.lengths = keys[order], order, places[order], lengths[order]

    def find(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, the joined spans of words inside a window, and the items that have such windows."""
        words = self.encode(text)
        hits, items = np.zeros(len(words) + 1, np.int64), set()
        for size in np.unique(self.lengths):
            found = self.shingles(words, int(size))
            at = np.flatnonzero(found)
            first, last = np.searchsorted(self.keys, found[at]), np.searchsorted(self.keys, found[at], side="right")
            n = last - first
            entry = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
            row, start = self.rows[entry], np.repeat(at, n) - self.places[entry]
            fits = (start >= 0) & (start + self.sizes[row] <= len(words)) & (self.lengths[entry] == size)
            row, start = row[fits], start[fits]
            for i in range(0, len(row), 1 << 16):
                r, s = row[i : i + (1 << 16)], start[i : i + (1 << 16)]
                places = np.minimum(s[:, None] + np.arange(self.windows.shape[1]), len(words) - 1)
                same = ((words[places] == self.windows[r]) | (self.windows[r] == 0)).all(axis=1)
                np.add.at(hits, s[same], 1)
                np.add.at(hits, (s + self.sizes[r])[same], -1)
                for k in np.unique(r[same]):
                    items.update(self.items[k])
        inside = np.diff(np.concatenate([[0], np.cumsum(hits) > 0]).astype(np.int8))
        return len(words), list(zip(np.flatnonzero(inside > 0), np.flatnonzero(inside < 0))), sorted(items)


def _search(shared):
    def run(texts: pa.Array) -> pa.Array:
        found = [shared.value.find(x) for x in texts.to_pylist()]
        rows = [{"n_words": n, "spans": [{"start": int(s), "end": int(e)} for s, e in spans], "items": items} for n, spans, items in found]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return F.arrow_udf(run, MATCHES)


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``item_ids`` for passages of ``items`` (``item_id``, ``text``).

    A passage is ``window`` consecutive words of an item, or the whole of a
    shorter one. ``n_hit`` counts the document's words inside any occurrence of
    a passage, and ``item_ids`` lists, as sorted strings, the items that have
    one. Null and empty texts have no words and match nothing. Items without an
    id are searched under the empty id; rows that share an id are one item.
    Input columns of the result's names are replaced.

    A benchmark over 16 MB is searched in blocks, each with an index of its own.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"), F.pmod(F.xxhash64("text"), F.lit(n_blocks)).alias("block"))
    texts, found = docs.select(F.col("text").cast("binary")), []
    out = docs
    for block in range(n_blocks):
        index = WindowIndex([row[:2] for row in named.where(F.col("block") == block).collect()], window)
        shared = spark.sparkContext.broadcast(index)
        counts = texts.mapInArrow(lambda batches, s=shared: s.value.count(batches), "shingle long, n long").groupBy("shingle").agg(F.sum("n"))
        index.choose(dict(counts.collect()))  # no more rows than the index has shingles
        found.append(fresh(out.columns, "found"))
        out = out.withColumn(found[-1], _search(spark.sparkContext.broadcast(index))(F.col("text").cast("binary")))
    spans, names = (F.concat(*(column(c)[x] for c in found)) for x in ("spans", "items"))
    inside = F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1)))
    return out.withColumns({
        "n_words": column(found[0])["n_words"],
        "n_hit": F.size(F.array_distinct(inside)).cast("long"),
        "item_ids": F.array_sort(F.array_distinct(names)),
    }).drop(*found)
