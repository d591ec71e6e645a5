"""Token ids of a corpus in a binary format with compact document boundaries.

The ids of all documents follow each other in doc_id order, cut into blocks of
whole documents. A block stores its ids as little-endian integers and its
documents' ends as an Elias-Fano sequence, which takes about two bits a document
plus the logarithm of the mean length, and finds any document's ends without
reading the others. Blocks are rows of a Parquet table, so that Spark writes,
commits and reads them in any store.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Every so many documents the position of an end in the upper bits is stored.
SAMPLE = 64
#: Distinct words whose ids a worker remembers between batches.
MAX_WORDS = 600_000
#: Text encoded at once, in bytes; the arrays for its words take many times that.
SLICE_BYTES = 2 << 20

BLOCKS = "shard int, before long, n_ids long, id_bytes int, doc_ids array<bigint>, low_width int, low binary, high binary, samples binary, ids binary"


class EliasFano:
    """A rising sequence of whole numbers: ``low_width`` lower bits packed, the rest as distances in unary."""

    def __init__(self, n: int, low_width: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_width = n, low_width
        self.low, self.high, self.samples = low, high, np.frombuffer(samples, "<u4")

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = np.packbits((values[:, None] >> np.arange(width)) & 1, bitorder="little").tobytes()
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, width, low, np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def _select(self, i: int) -> int:
        """Position of the i-th set upper bit, found from the nearest stored position before it."""
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, seen = at // 8, self.high[at // 8] >> at % 8 << at % 8
        while (ones := seen.bit_count()) <= left:
            left, byte = left - ones, byte + 1
            seen = self.high[byte]
        for _ in range(left):
            seen &= seen - 1
        return byte * 8 + (seen & -seen).bit_length() - 1

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        start = i * self.low_width
        piece = int.from_bytes(self.low[start // 8 : (start + self.low_width + 7) // 8], "little")
        return (self._select(i) - i) << self.low_width | piece >> start % 8 & (1 << self.low_width) - 1

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.n * self.low_width, bitorder="little")
        low = bits.reshape(self.n, self.low_width).astype(np.int64) @ (1 << np.arange(self.low_width))
        return (ones - np.arange(self.n)) << self.low_width | low


def split_words(texts: pa.Array) -> pa.ListArray:
    """Texts cut at spaces, line ends, and before a full stop or comma that ends a word in a-z."""
    parted = pc.replace_substring_regex(texts, r"([a-z])([.,])([ \n]|$)", r"\1 \2\3")
    return pc.split_pattern(pc.replace_substring(parted, "\n", " "), " ")


class WordEncoder:
    """Encodes texts. A tokenizer that drops white space and case treats words apart, so each is encoded once for a worker.

    Other tokenizers get whole texts.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.added = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        probe = "Two words, again\nand  AGAIN 12. 'Tis so.\nIt's, well."
        whole, *words = self._encode([probe, *self._words(pa.array([probe])).flatten().to_pylist()])
        self.by_word = whole == sum(words, [])
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = array("HI"[self.id_bytes == 4]), array("q", [0])

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """The texts' words with A-Z lower-cased, so that fewer are distinct.

        Texts with the name of an added token in any case stay as they are: the
        tokenizer may look for that name before it lower-cases.
        """
        lower = pc.ascii_lower(texts)
        if self.added and pc.any(named := pc.match_substring_regex(texts, self.added, ignore_case=True)).as_py():
            lower = pc.if_else(named, texts, lower)
        return split_words(lower)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in turn, and the number of ids of each text."""
        kind = f"<u{self.id_bytes}"
        if not self.by_word:
            found = self._encode(texts.to_pylist())
            return np.fromiter((i for x in found for i in x), kind), np.fromiter(map(len, found), np.int64, len(found))
        words = self._words(texts)
        coded = pc.dictionary_encode(words.flatten())
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > MAX_WORDS:
            self._forget()
        new = [w for w in distinct if w not in self.known]
        for word, ids in zip(new, self._encode(new)):
            self.known[word] = len(self.ends) - 1
            self.ids.extend(ids)
            self.ends.append(len(self.ids))
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[np.asarray(coded.indices)]
        ends = np.frombuffer(self.ends, np.int64)
        starts, sizes = ends[place], ends[place + 1] - ends[place]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(self.ids, kind)[np.repeat(starts - sums[:-1], sizes) + np.arange(sums[-1])]
        cuts = np.asarray(words.offsets, np.int64) - words.offsets[0].as_py()
        return ids, np.diff(sums[cuts])


_encoders: dict[str, WordEncoder] = {}


def _encoder(file: str) -> WordEncoder:
    """The worker's encoder for a file, kept between tasks."""
    if file not in _encoders:
        _encoders[file] = WordEncoder(file)
    return _encoders[file]


def _block(shard: int, before: int, doc_ids: list, sizes: list[np.ndarray], ids: list[np.ndarray], id_bytes: int) -> pa.RecordBatch:
    ends = EliasFano.of(np.cumsum(np.concatenate(sizes)))
    blob = np.concatenate(ids)
    row = {
        "shard": shard, "before": before, "n_ids": len(blob), "id_bytes": id_bytes, "doc_ids": doc_ids, "low_width": ends.low_width,
        "low": ends.low, "high": ends.high, "samples": ends.samples.tobytes(), "ids": blob.tobytes(),
    }
    kinds = {"shard": pa.int32(), "id_bytes": pa.int32(), "low_width": pa.int32(), "doc_ids": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k)) for k, v in row.items()], names=list(row))


def _write_blocks(file: str, end_id: int, block_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(file), TaskContext.get().partitionId()
        before, held, doc_ids, sizes, ids = 0, 0, [], [], []
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            starts = np.flatnonzero(np.diff(np.cumsum(np.asarray(pc.binary_length(texts), np.int64)) // SLICE_BYTES, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                found, counts = encoder(texts.slice(start, end - start))
                ids.append(np.insert(found, np.cumsum(counts), end_id))
                sizes.append(counts + 1)
                doc_ids += batch.column(0).slice(start, end - start).to_pylist()
                held += len(ids[-1])
                if held >= block_ids:
                    yield _block(shard, before, doc_ids, sizes, ids, encoder.id_bytes)
                    before, held, doc_ids, sizes, ids = before + held, 0, [], [], []
        if doc_ids:
            yield _block(shard, before, doc_ids, sizes, ids, encoder.id_bytes)

    return run


def write_token_blocks(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, block_ids: int = 1 << 20, by_doc_id: bool = True) -> None:
    """Encode every text and write the ids to a new table at ``path``, in ascending doc_id order or as the rows come.

    ``end_id`` closes each document. Null texts are empty, null doc_ids come
    first, and rows that share a doc_id stand together in any order. A block
    ends with the documents that bring it to ``block_ids`` ids. The tokenizer
    file must lie at the same path on every worker.
    """
    ordered = docs.select("doc_id", "text")
    if by_doc_id:
        shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = ordered.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write_blocks(tokenizer_file, end_id, block_ids), BLOCKS).write.option("compression", "zstd").parquet(path)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            n = len(row["doc_ids"])
            ends = EliasFano(n, row["low_width"], row["low"], row["high"], row["samples"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts),
                pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64()),
            ], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the table at ``path``: doc_id, start in the whole corpus, number of ids, and their CRC-32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # as many rows as the writer had tasks
    earlier = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("earlier"))
    return (
        blocks.join(F.broadcast(earlier), "shard").withColumn("before", F.col("before") + F.col("earlier"))
        .select("doc_ids", "id_bytes", "low_width", "low", "high", "samples", "ids", "before")
        .mapInArrow(_read_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )
