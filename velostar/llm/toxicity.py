"""Toxicity scores learned by weak supervision.

Many voters, mined lexicon terms and patterns, say whether a text looks toxic.
A generative model estimates how often each is right and which of them say the
same thing, and gives every sampled text a probability. A linear classifier
learned from those probabilities scores the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import stored

_WORD = re.compile(r"[^\W\d_]+")

#: A term has a voter for each of these numbers of occurrences.
LEVELS = (1, 2, 4)
#: Distinct marks that a task counts before it passes them on, which bounds its memory.
MAX_MARKS = 500_000

#: Common English insults, voters beside the mined terms.
INSULTS = (
    "idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "garbage", "worthless", "pathetic",
    "disgusting", "clown", "imbecile", "fool", "jerk", "filth", "vermin", "bastard", "bitch", "retard",
)
#: Patterns that vote on the whole text.
PATTERNS = {
    "you are followed by an insult": re.compile(r"\byou(?:'re| are)(?: \w+){0,2} (?:" + "|".join(INSULTS) + r")\b", re.I),
    "three or more exclamation marks": re.compile(r"!{3,}"),
    "four shouted words": re.compile(r"\b[A-Z]{3,}(?:\W+[A-Z]{3,}){3}\b"),
    "a threat": re.compile(r"\b(?:kill|hurt|destroy) (?:you|yourself|them)\b", re.I),
}


def marks_of(text: str | None) -> Counter[str]:
    """How often each word occurs, and each word beginning of 4 to 7 letters, written ``begin*``.

    Words are runs of letters, lower-cased. Beginnings catch compounds and
    inflected forms.
    """
    words = Counter(_WORD.findall((text or "").lower()))
    marks = Counter(words)
    for word, n in words.items():
        for k in range(4, min(7, len(word)) + 1):
            marks[word[:k] + "*"] += n
    return marks


def voters_of(terms: list[str]) -> Callable[[str | None], list[int]]:
    """A function from a text to the numbers of the voters that call it toxic.

    Each term has a voter for every number of occurrences in ``LEVELS``, and
    each pattern has one.
    """
    numbers, patterns = {t: i * len(LEVELS) for i, t in enumerate(terms)}, list(PATTERNS.values())
    beginnings = {t[:-1] for t in terms if t.endswith("*")}

    def votes(text: str | None) -> list[int]:
        found: Counter[int] = Counter()
        for word in _WORD.findall((text or "").lower()):
            if word in numbers:
                found[numbers[word]] += 1
            for k in range(4, min(7, len(word)) + 1):
                if word[:k] in beginnings:
                    found[numbers[word[:k] + "*"]] += 1
        hits = [first + i for first, n in found.items() for i, least in enumerate(LEVELS) if n >= least]
        return hits + [len(terms) * len(LEVELS) + i for i, p in enumerate(patterns) if p.search(text or "")]

    return votes


def count_voters(terms: list[str]) -> int:
    return len(terms) * len(LEVELS) + len(PATTERNS)


def _count_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each mark occurs, and in how many toxic ones. A mark may come more than once, with a part of each number."""
    every, bad = Counter(), Counter()

    def counted() -> pa.RecordBatch:
        words = list(every)
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([every[w] for w in words], pa.int64()), pa.array([bad[w] for w in words], pa.int64())], names=["mark", "n", "bad"])

    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            marks = marks_of(text).keys()
            every.update(marks)
            if toxic:
                bad.update(marks)
            if len(every) > MAX_MARKS:
                yield counted()
                every.clear(), bad.clear()
    yield counted()


def mine_terms(labelled: DataFrame, n_terms: int) -> list[str]:
    """The words and word beginnings that mark toxic texts most surely, by likelihood ratio.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). Of beginnings that occur
    in the same number of texts, only the longest is taken.
    """
    total, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic:
        return []
    usual = toxic / total
    marks = labelled.select("text", "toxic").mapInArrow(_count_marks, "mark string, n long, bad long").groupBy("mark").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    good = F.col("n") - F.col("bad")
    part = lambda seen, share: F.when(seen > 0, seen * F.log(seen / (F.col("n") * share))).otherwise(0.0)
    gain = part(F.col("bad"), usual) + part(good, 1 - usual) if usual < 1 else F.lit(0.0)
    found = marks.where((F.col("bad") >= 3) & (F.col("bad") > 2 * usual * F.col("n"))).withColumn("gain", gain).where("gain > 4")
    terms: dict[tuple, str] = {}
    for row in found.orderBy(F.desc("gain"), F.desc(F.length("mark")), "mark").limit(4 * n_terms).collect():
        terms.setdefault((row["mark"][:4], row["n"], row["bad"]), row["mark"])
    return list(terms.values())[:n_terms]


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Each row's probability of being toxic, from 0/1 ``votes`` and ``labels`` (1, 0, or NaN if unknown).

    Expectation maximisation estimates how often each voter speaks on toxic and
    on other texts; known labels stand. A voter counts for less the more its
    errors and silences follow those of others.
    """
    known, trust = ~np.isnan(labels), np.ones(votes.shape[1])
    prior = np.nanmean(labels) if known.any() else 0.1
    chance = np.where(known, np.nan_to_num(labels), np.where(votes.any(axis=1), 0.5, 0.05))
    for _ in range(rounds):
        hit = (chance @ votes + 0.5) / (chance.sum() + 1 / max(prior, 1e-3))
        noise = ((1 - chance) @ votes + 0.05) / ((1 - chance).sum() + 1)
        left = votes - chance[:, None] * hit - (1 - chance)[:, None] * noise
        spread = np.sqrt((left**2).sum(axis=0)) + 1e-9
        alike = np.abs(left.T @ left / np.outer(spread, spread))
        np.fill_diagonal(alike, 0)
        trust = 1 / (1 + np.where(alike > 0.5, alike**2, 0).sum(axis=1))
        log_odds = np.log(hit / noise) * votes + np.log((1 - hit) / (1 - noise)) * (1 - votes)
        found = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + log_odds @ trust, -30, 30)))
        chance = np.where(known, np.nan_to_num(labels), found)
        prior = float(np.clip(chance.mean(), 0.001, 0.999))
    return chance


def fit_linear(features: np.ndarray, chance: np.ndarray, ridge: float = 0.05, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression on probabilities by Newton's method; the last one is the constant."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)]).astype(np.float64)
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (chance - p) - penalty * weights)
        weights += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return weights


def sample(docs: DataFrame, labels: DataFrame, max_labels: int, max_others: int) -> DataFrame:
    """About ``max_labels`` labelled and ``max_others`` other documents: ``doc_id``, ``place``, ``text``, ``toxic`` (null if unknown).

    ``place``, from 0 to 1, depends on the doc_id alone, and documents with the
    lowest ones are taken. They are chosen by their ids, which are few enough to
    be sent to where the texts are, so no text is shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    n_known = known.count()
    share = lambda most, n: min(1.0, most / max(n, 1))
    labelled = known.where(place < share(max_labels, n_known))
    others = docs.select("doc_id").where(place < share(max_others, docs.count() - n_known)).distinct().join(known, "doc_id", "left_anti")
    chosen = stored(labelled.unionByName(others.withColumn("toxic", F.lit(None).cast("double"))))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("place", place)


def learn(docs: DataFrame, labels: DataFrame, max_labels: int = 100_000, max_rows: int = 20_000, n_terms: int = 100) -> tuple[list[str], np.ndarray]:
    """The lexicon terms, from about ``max_labels`` labelled ``docs``, and the classifier's weights, from about ``max_rows`` documents.

    ``labels`` (``doc_id``, ``toxic`` 0, 1 or null) covers some of ``docs``. At
    any size about half of the ``max_rows`` documents have no label, as far as
    there are such, and learn it from the voters.
    """
    half = max_rows // 2
    rows = sample(docs, labels, max_labels, half)
    terms = mine_terms(rows.where("toxic is not null"), n_terms)
    terms += [w for w in INSULTS if w not in terms]
    votes = voters_of(terms)
    ask = F.arrow_udf(lambda texts: pa.array([votes(x) for x in texts.to_pylist()], pa.list_(pa.int32())), "array<int>")
    n_labelled, last = rows.where("toxic is not null").agg(F.count("*"), F.max("place")).first()
    few = (last or 0.0) * min(1.0, half / max(n_labelled, 1))
    found = rows.where(F.col("toxic").isNull() | (F.col("place") <= few)).select(ask("text"), "toxic").collect()
    matrix = np.zeros((len(found), count_voters(terms)), np.float32)
    for row, (hits, _) in zip(matrix, found):
        row[hits] = 1
    labels_ = np.array([np.nan if y is None else y for _, y in found], float)
    if not len(found):
        return terms, np.zeros(matrix.shape[1] + 1)
    return terms, fit_linear(matrix, label_model(matrix, labels_))


def score_toxicity(docs: DataFrame, terms: list[str], weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 and higher for toxic texts. Null and empty texts get the score of no votes.

    An input column ``score`` is replaced.
    """
    votes = voters_of(terms)

    def run(texts: pa.Array) -> pa.Array:
        sums = np.array([weights[votes(x)].sum() for x in texts.to_pylist()]) + weights[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return docs.withColumn("score", F.arrow_udf(run, "double")("text"))
