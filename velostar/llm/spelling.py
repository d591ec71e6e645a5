"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

The vocabulary is held as minimal acceptors. Composing an acceptor with a
transducer that makes one edit, and with the acceptor again, accepts exactly
the pairs of near words. The work is cut by initial state: words that share
their first letters lead the acceptor to one state, from where one task goes
on. An edit among these first letters leaves the last letters alone, so the
reversed words find those pairs.
"""

from __future__ import annotations

import os
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import stored

#: Letters of a word: ASCII, and the Latin letters from À to ÿ.
LETTERS = "A-Za-zÀ-ÿ"
#: Letters of the shortest word that is given a usual spelling.
MIN_LENGTH = 6
#: Words that one acceptor may hold; larger groups are cut into blocks, which meet in pairs.
BLOCK = 20_000


class State(NamedTuple):
    """A state of a minimal acceptor."""

    words: int  # accepted from here
    final: bool
    edges: dict[str, tuple[State, int]]  # letter: next state, and accepted words that sort before those behind it


def minimal_acceptor(words: Iterable[str]) -> State:
    """The smallest acyclic acceptor of distinct ``words`` given in code-point order."""
    register: dict[tuple, State] = {}
    path: list[tuple[bool, dict[str, State]]] = [(False, {})]
    last = ""

    def close() -> State:
        final, following = path.pop()
        known = (final, *((letter, id(state)) for letter, state in following.items()))
        if known not in register:
            edges, before = {}, int(final)
            for letter, state in following.items():
                edges[letter] = (state, before)
                before += state.words
            register[known] = State(before, final, edges)
        return register[known]

    def close_to(depth: int) -> None:
        while len(path) > depth + 1:
            letter, state = last[len(path) - 2], close()
            path[-1][1][letter] = state

    for word in words:
        close_to(len(os.path.commonprefix((last, word))))
        path.extend((False, {}) for _ in range(len(word) - len(path) + 1))
        path[-1] = (True, path[-1][1])
        last = word
    close_to(0)
    return close()


def near_words(acceptor: State) -> Iterator[tuple[int, int]]:
    """Positions, in order, of every two accepted words that are one edit apart, smaller one first.

    From each state, words may differ in the next letter, or one of them may
    lack it. All that read on alike are followed together while there are two.
    A way is marked with its next letter. Of two ways with one mark, the words
    do not differ here, so each pair comes up once, where its words part.
    """
    starts = [(acceptor, 0)]
    while starts:
        state, i = starts.pop()
        if state.words < 2:
            continue
        apart = [(to, i + skip, letter) for letter, (to, skip) in state.edges.items()]
        starts.extend(way[:2] for way in apart)
        together = [[(state, i, ""), *apart]]
        while together:
            ways = together.pop()
            ends = [(i, mark) for to, i, mark in ways if to.final]
            if len(ends) > 1:
                yield from ((min(i, j), max(i, j)) for (i, a), (j, b) in combinations(ends, 2) if a != b)
            following = defaultdict(list)
            for to, i, mark in ways:
                for letter, (further, skip) in to.edges.items():
                    following[letter].append((further, i + skip, mark or letter))
            together.extend(ways for ways in following.values() if len({mark for *_, mark in ways}) > 1)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each group; rows come sorted by group, then by ``rest``."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])
    found: list[tuple[str, str, int]] = []
    for (reverse, shared, one, two), group in groupby(rows, key=lambda row: row[:4]):
        words = [(shared + rest, n, block) for *_, rest, n, block in group]
        if len(words) < 2:
            continue
        for i, j in near_words(minimal_acceptor(word[len(shared):] for word, _, _ in words)):
            (u, n, a), (v, m, b) = words[i], words[j]
            if a == b and one != two:
                continue  # found where the block meets itself
            if reverse:
                u, v = u[::-1], v[::-1]
                if u[: len(shared)] == v[: len(shared)]:
                    continue  # found by the words as they stand
            found += (u, v, m), (v, u, n)
        if len(found) > 10_000:
            yield _batch(found, schema)
            found.clear()
    yield _batch(found, schema)


def near_pairs(vocabulary: DataFrame, min_length: int, block: int = BLOCK) -> DataFrame:
    """Every ordered pair of near words of ``vocabulary`` (``word``, ``n``): ``word``, ``near``, ``near_n``.

    Words are distinct and have at least ``min_length`` letters, 2 or more.
    """
    k = min_length // 2
    sides = (
        F.struct(F.lit(reverse).alias("reverse"), F.substring(word, 1, k).alias("shared"), F.substr(word, F.lit(k + 1)).alias("rest"))
        for reverse, word in ((False, F.col("word")), (True, F.reverse("word")))
    )
    tails = vocabulary.select("n", F.inline(F.array(*sides)))
    sizes = tails.groupBy("reverse", "shared").agg(F.ceil(F.count("*") / block).alias("blocks"))
    large = F.broadcast(sizes.where("blocks > 1"))  # at most two for every ``block`` words
    cut = tails.join(large, ["reverse", "shared"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("block", F.pmod(F.xxhash64("rest"), "blocks"))
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = cut.withColumn("other", meets).select(
        "reverse", "shared", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "rest", "n", "block"
    )
    group = ["reverse", "shared", "one", "two"]
    return dealt.repartition(*group).sortWithinPartitions(*group, "rest").mapInArrow(_pairs, "word string, near string, near_n long")


def words_of(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Each word of at least ``min_length`` letters in the texts of ``docs``, as often as it occurs: ``doc_id``, ``word``.

    A word is a run of letters as long as possible, with A-Z in lower case.
    Null texts have none.
    """
    runs = F.regexp_extract_all(F.translate("text", string.ascii_uppercase, string.ascii_lowercase), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 5, times: int = 5) -> DataFrame:
    """The vocabulary of ``words`` (a row for each occurrence) with the usual spelling of each word.

    Kept are words of at least ``min_length`` letters, 2 or more, with at least
    ``min_count`` occurrences ``n``. ``n_near`` counts the kept words one edit
    away. The most frequent of them, on a tie the first in code-point order, is
    the word's ``form`` with its count ``form_n`` if it occurs at least ``times``
    (over 1) as often; else both are null. ``root`` is the last word reached from
    form to form, or the word itself. Null words are left out.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= min_count))
    usual = near_pairs(vocabulary, min_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    often = -F.col("best.less") >= times * F.col("n")
    variants = stored(
        vocabulary.join(usual, "word", "left").select(
            "word", F.when(often, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, -F.col("best.less")).alias("form_n"),
        )
    )
    steps = variants.where("form is not null").select("word", F.col("form").alias("root"))
    while not (longer := steps.alias("s").join(steps.alias("t"), F.col("s.root") == F.col("t.word"))).isEmpty():
        further = longer.select("s.word", F.col("t.root").alias("further"))  # twice as far in each turn
        steps = stored(steps.join(further, "word", "left").select("word", F.coalesce("further", "root").alias("root")))
    return variants.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
