"""Removal of lines that repeat across documents.

Two Bloom filters, one of line keys seen at least once and one of keys seen at
least twice, are built over the whole corpus. Only lines that the second filter
suspects are shuffled, to count their documents exactly.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import column, fresh, join_counted, stored

#: Bits in one block of the filters. A key sets its bits within one block.
BLOCK_BITS = 1 << 16
_SPACE = b" \t\n\v\f\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The line stripped of ASCII white space, A-Z lower-cased; None if under ``min_chars`` code points."""
    if len(line) < min_chars:
        return None
    key = line.strip(_SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return key


def _distinct_keys(text: bytes | None, min_chars: int) -> set[bytes]:
    keys = {line_key(line, min_chars) for line in (text or b"").split(b"\n")}
    keys.discard(None)
    return keys


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block of each hash and its two bits in that block."""
    return (hashes >> np.uint64(32)) % np.uint64(blocks), hashes & np.uint64(0xFFFF), (hashes >> np.uint64(16)) & np.uint64(0xFFFF)


def _build(blocks: int, min_chars: int):
    """Per task: the bits of keys seen once and twice or more there, as sparse bit numbers for each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = array("Q")
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.extend(map(xxhash.xxh3_64_intdigest, _distinct_keys(text, min_chars)))
        hashes, counts = np.unique(np.frombuffer(seen, np.uint64), return_counts=True)
        if not len(hashes):
            return
        block, low, high = _bits(hashes, blocks)
        order = np.argsort(block, kind="stable")
        block, low, high, twice = block[order], low[order], high[order], counts[order] > 1
        numbers, starts = np.unique(block, return_index=True)
        ends = [*starts[1:], len(block)]

        def packed(s: int, e: int, keep: np.ndarray | slice) -> bytes:
            return np.concatenate([low[s:e][keep], high[s:e][keep]]).astype("<u2").tobytes()

        yield pa.RecordBatch.from_arrays([
            pa.array(numbers.astype(np.int64)),
            pa.array([packed(s, e, slice(None)) for s, e in zip(starts, ends)], pa.binary()),
            pa.array([packed(s, e, twice[s:e]) for s, e in zip(starts, ends)], pa.binary()),
        ], names=["block", "once", "twice"])

    return run


def _merge(parts: pa.Table) -> pa.Table:
    """The second filter's bits of one block: set by a key repeated in a task, or by two tasks."""
    once, twice = np.zeros(BLOCK_BITS, bool), np.zeros(BLOCK_BITS, bool)
    for seen, again in zip(parts["once"].to_pylist(), parts["twice"].to_pylist()):
        bits = np.unique(np.frombuffer(seen, "<u2"))
        twice[bits[once[bits]]] = True
        once[bits] = True
        twice[np.frombuffer(again, "<u2")] = True
    return pa.table({"block": parts["block"][:1], "twice": pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())})


def repeated_key_filter(docs: DataFrame, min_chars: int, bits_per_key: int, max_filter_mb: int) -> np.ndarray:
    """Bitmap, one row for each block, that holds every key found in two or more rows of ``docs``.

    It grows with the text up to ``max_filter_mb``. Beyond that it lets more
    single lines through to the exact count, and still misses no repeated one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = min(max(1, size // 50 * bits_per_key // BLOCK_BITS + 1), max_filter_mb * 8 * 1024 * 1024 // BLOCK_BITS)
    parts = docs.select(F.col("text").cast("binary")).mapInArrow(_build(blocks, min_chars), "block long, once binary, twice binary")
    merged = parts.groupBy("block").applyInArrow(_merge, "block long, twice binary")
    bitmap = np.zeros((blocks, BLOCK_BITS // 8), np.uint8)
    for block, bits in merged.toLocalIterator(prefetchPartitions=True):
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return bitmap


def _suspects(shared, min_chars: int):
    """Per document, a 128-bit digest of each distinct key that the second filter holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            keys, rows = [], array("l")
            for row, text in enumerate(batch.column(1).to_pylist()):
                found = _distinct_keys(text, min_chars)
                keys.extend(found)
                rows.extend([row] * len(found))
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
            block, low, high = (x.astype(np.int64) for x in _bits(hashes, len(bitmap)))
            held = (bitmap[block, low >> 3] >> (low & 7)) & (bitmap[block, high >> 3] >> (high & 7)) & 1
            hits = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.frombuffer(rows, np.int64)[hits])),
                pa.array([xxhash.xxh3_128_digest(keys[i]) for i in hits], pa.binary()),
            ], names=["doc_id", "digest"])

    return run


def _without(min_chars: int):
    """The text without the lines whose key is among the digests, and the number of lines dropped."""

    def run(texts: pa.Array, digests: pa.Array) -> pa.Array:
        out, dropped = [], []
        for text, drop in zip(texts.to_pylist(), digests.to_pylist()):
            if not drop:
                out.append(text or b"")
                dropped.append(0)
                continue
            drop, lines = set(drop), text.split(b"\n")
            kept = [x for x in lines if (k := line_key(x, min_chars)) is None or xxhash.xxh3_128_digest(k) not in drop]
            out.append(b"\n".join(kept))
            dropped.append(len(lines) - len(kept))
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()).cast(pa.string()), pa.array(dropped, pa.int64())], ["text", "n_dropped"])

    return F.arrow_udf(run, "text string, n_dropped long")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, bits_per_key: int = 12, max_filter_mb: int = 128
) -> DataFrame:
    """``docs`` without lines found in ``min_docs`` (2 or more) documents, save in the one with the largest doc_id.

    Lines are equal if their keys are: ASCII white space stripped at both ends
    and A-Z lower-cased. Shorter keys than ``min_chars`` code points are never
    dropped. ``text`` is replaced and ``n_lines`` (before) and ``n_dropped``
    are added; input columns of those names are replaced, others are kept.

    A null text counts as empty, which is one empty line. Each row counts as a
    document. Rows that share the largest doc_id all keep the line. Null
    doc_ids rank below all others.
    """
    bitmap = repeated_key_filter(docs, min_chars, bits_per_key, max_filter_mb)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    suspects = stored(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(_suspects(shared, min_chars), "doc_id long, digest binary"))
    repeated = stored(suspects.groupBy("digest").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs))
    drops = (
        join_counted(suspects, repeated, "digest").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id").agg(F.collect_set("digest").alias("digests"))
    )
    owner, digests, kept = (fresh(docs.columns, x) for x in ("owner", "digests", "kept"))
    drops = drops.select(F.col("doc_id").alias(owner), F.col("digests").alias(digests))
    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops[owner]), "left")
    text = F.coalesce("text", F.lit(""))
    results = {
        "text": column(kept)["text"],
        "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": column(kept)["n_dropped"],
    }
    others = [column(c) for c in docs.columns if c not in results]
    return joined.withColumn(kept, _without(min_chars)(F.col("text").cast("binary"), column(digests))).select(*others, *(e.alias(n) for n, e in results.items()))
