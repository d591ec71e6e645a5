"""Mixing of sources to target weights.

Source weights are token shares raised to an exponent: 1 keeps the corpus as it
is, 0 makes all sources equal, and over 1 favours large ones. Bisection finds the exponent that meets a target.
Each source then fills its budget with whole passes over its blocks, each pass
in a new order, and the first blocks of one more pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velostar.llm.common import MAX_BROADCAST, SPACE, column, fresh, stored
from velostar.operators.lookups import bounded_broadcast

#: Blocks that each source is dealt into at least; a budget is met to within half a block.
BLOCKS = 256
#: Bytes of text that a block of the largest source holds at most, about, so that a long corpus stays mixed throughout.
BLOCK_BYTES = 64 << 20
#: Exponents tried in one job while bisecting for an entropy.
TRIALS = 16


def count_words(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def exponent_for_repetition(least: float, most: float, max_repeats: float) -> float:
    """The smallest exponent that repeats no source over ``max_repeats`` times as often as the largest source.

    ``least`` and ``most`` are the smallest and largest token shares.
    """
    low, high = 0.0, 1.0
    if not least or (most / least) <= max_repeats:
        return 0.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if (most / least) ** (1 - middle) <= max_repeats else (middle, high)
    return high


def exponent_for_entropy(sources: DataFrame, most: float, target: float) -> float:
    """The exponent whose weights have the ``target`` entropy in nats, or 0 if none have so much.

    ``sources`` has a row for each source with its token ``share``, ``most`` at
    the largest. Each job tries several exponents, so that few are needed. The
    first one doubles them from 1 to find an upper end. Sources of equal size
    stay equal, so if several are the largest, a target below theirs is an error.
    """
    low, high = 0.0, math.inf
    for _ in range(7):
        tried = [2.0**i if high == math.inf else low + (high - low) * (i + 1) / (TRIALS + 1) for i in range(TRIALS)]
        powers = [F.pow(F.col("share") / F.lit(most), F.lit(a)) for a in tried]
        sums = sources.where("share > 0").agg(*(f for p in powers for f in (F.sum(p), F.sum(p * F.log(p))))).first()
        if sums[0] is None:
            return 1.0
        entropies = [math.log(sums[2 * i]) - sums[2 * i + 1] / sums[2 * i] for i in range(TRIALS)]
        enough = [a for a, e in zip(tried, entropies) if e > target]  # entropy falls as the exponent grows
        low, high = (max(enough) if enough else low), min([a for a in tried if a not in enough], default=high)
        if high == math.inf:
            raise ValueError(f"No weights of these sources have an entropy of {target}; the least is {entropies[-1]}")
    return (low + high) / 2


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))


def count_blocks(docs: DataFrame) -> int:
    """Blocks for each source, so many that none is over ``BLOCK_BYTES`` by much."""
    return max(BLOCKS, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)


def _turn(source: Column, epoch: Column, block: Column) -> Column:
    """A block's place in one pass over its source, from 0 to 1."""
    return F.pmod(F.xxhash64(source, epoch, block), F.lit(1 << 40)) / float(1 << 40)


def source_plan(docs: DataFrame, n_blocks: int, max_repeats: float | None, entropy: float | None, budget: int | None) -> DataFrame:
    """Per source: its ``weight``, number of passes ``epochs``, full passes ``whole``, and the last block's turn ``cut`` of the pass begun."""
    blocks = stored(docs.groupBy("source", _block(n_blocks).alias("block")).agg(F.sum(count_words(F.col("text"))).alias("tokens")))
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    shares = sources.withColumn("share", F.col("tokens") / F.lit(float(max(total, 1))))
    least, most = shares.where("share > 0").agg(F.min("share"), F.max("share")).first()
    exponent = exponent_for_entropy(shares, most or 1.0, entropy) if entropy is not None else exponent_for_repetition(least or 0.0, most or 0.0, max_repeats or 1.0)
    powers = shares.withColumn("power", F.when(F.col("share") > 0, F.pow(F.col("share") / F.lit(most or 1.0), F.lit(exponent))).otherwise(0.0))
    norm = powers.agg(F.sum("power")).first()[0] or 1.0
    once = (most if exponent <= 1 else least) or 1.0  # the source with the fewest passes
    enough = budget if budget is not None else total * norm * once / (once / (most or 1.0)) ** exponent
    epochs = F.when(F.col("tokens") > 0, F.round(F.col("power") / norm * enough / F.col("tokens"), 9)).otherwise(1.0)
    plan = powers.select("source", (F.col("power") / norm).alias("weight"), "tokens", epochs.alias("epochs")).withColumn("whole", F.floor("epochs").cast("int"))

    turns = blocks.alias("b").join(plan.alias("p"), F.col("b.source").eqNullSafe(F.col("p.source"))).select(
        "p.source", "b.tokens", _turn(F.col("p.source"), F.col("whole"), F.col("block")).alias("turn"), ((F.col("epochs") - F.col("whole")) * F.col("p.tokens")).alias("left"),
    )
    so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy("turn"))
    cuts = turns.withColumn("so_far", so_far).where(F.col("so_far") - F.col("tokens") / 2 <= F.col("left")).where("left > 0").groupBy("source").agg(F.max("turn").alias("cut"))
    return plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select("p.*", F.coalesce("cut", F.lit(-1.0)).alias("cut"))


def mix(docs: DataFrame, max_repeats: float | None = None, entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """``docs`` repeated so that sources (``source``) have the target weights, with ``epoch``, ``position`` and ``weight``.

    Give either ``max_repeats``, how often a source may be repeated for one
    pass over the largest, or ``entropy`` of the weights in nats. ``budget`` is
    the number of words to fill; by default it is the least that reads every
    document once, which repeats large sources often if ``entropy`` is below the
    corpus's own. Rows sorted by ``position``, from 0 to 1, have nearly the
    target weights in every stretch.

    Size is counted in words. A null source is a source of its own, and a
    source without words is passed once. Repeated rows are dealt alike. Input
    columns of the result's names are replaced.
    """
    n_blocks = count_blocks(docs)
    plan = bounded_broadcast(stored(source_plan(docs, n_blocks, max_repeats, entropy, budget)), MAX_BROADCAST)
    at, epoch = fresh(docs.columns, "plan"), fresh([*docs.columns, "plan"], "turn")
    packed = plan.select(F.struct("*").alias(at))
    joined = docs.join(packed, docs["source"].eqNullSafe(packed[at]["source"]))
    turn = lambda e: _turn(F.col("source"), e, _block(n_blocks))
    started = turn(column(at)["whole"]) <= column(at)["cut"]
    passes = F.filter(F.sequence(F.lit(0), column(at)["whole"]), lambda e: (e < column(at)["whole"]) | started)
    results = {
        "epoch": column(epoch),
        "position": F.least((column(epoch) + turn(column(epoch))) / F.greatest(column(at)["epochs"], F.lit(1e-9)), F.lit(1.0)),
        "weight": column(at)["weight"],
    }
    return joined.withColumn(epoch, F.explode(passes)).select(*(column(c) for c in docs.columns if c not in results), *(v.alias(k) for k, v in results.items()))
