"""Quality rules on documents and on the hosts that they come from.

Base rules judge each document by its words, symbols and repetition. A host is
then judged by the share of its documents that fail, shrunk towards the share
usual among hosts, so that a few bad pages don't condemn a small host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import MAX_BROADCAST, SPACE, bind, column, fresh, stored
from velostar.operators.lookups import bounded_broadcast

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A host's documents are all dropped if its shrunk failure rate is above this.
MAX_HOST_RATE = 0.8


def words_of(text: Column) -> Column:
    """The words of a text, cut at ASCII white space; none for null and blank texts."""
    body = F.regexp_replace(F.coalesce(text, F.lit("")), f"^[{SPACE}]+|[{SPACE}]+$", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, f"[{SPACE}]+"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that the text holds twice or more, its first occurrence included.

    Window hashes are sorted with their positions, so equal windows meet
    without comparing all pairs.
    """
    def covered(ranked: Column) -> Column:
        n = F.size(ranked)
        same = F.zip_with(F.slice(ranked, 1, F.greatest(n - 1, F.lit(0))), F.slice(ranked, 2, F.greatest(n - 1, F.lit(0))),
                          lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
        starts = F.array_distinct(F.flatten(same))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    def windows(w: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i")))
        return F.when(F.size(w) < 4, F.lit(0)).otherwise(bind(F.sort_array(hashed), covered))

    return bind(words, windows)


def assess(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    ``word_chars`` counts code points in words, ``n_symbols`` any of
    ``#*$%&|<>``, and ``n_dup_lines`` lines with a word that equal an earlier
    line. A text fails with fewer than 50 words, or with over half its words in
    repeated 3-word windows. Null texts have no words and fail. Input columns of
    these names are replaced.
    """
    words = fresh(docs.columns, "words")
    text, w = F.coalesce("text", F.lit("")), column(words)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    measures = {
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(w).cast("long"),
    }
    judged = docs.withColumn(words, words_of(F.col("text"))).withColumns(measures).drop(words)
    return judged.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def host_rates(assessed: DataFrame, host: str) -> DataFrame:
    """Per host: documents ``n``, failures ``failed`` and the shrunk failure ``rate``.

    The beta prior takes its mean and strength from the hosts' own rates by the
    method of moments, after the spread that sampling alone would cause is
    taken off. Where hosts differ no more than by chance, the prior is as strong
    as a mean host.
    """
    hosts = assessed.groupBy(column(host).alias("host")).agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    share = F.col("failed") / F.col("n")
    usual = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.coalesce(F.var_samp(share), F.lit(0.0)).alias("spread"),
        F.avg(1 / F.col("n")).alias("inverse"), F.avg("n").alias("typical"),
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.col("spread") - chance * F.col("inverse")
    strength = F.when(beyond > 0, F.least(F.greatest(chance / beyond - 1, F.lit(1.0)), F.col("typical"))).otherwise(F.col("typical"))
    prior = usual.select("mean", strength.alias("strength"))
    return hosts.join(F.broadcast(prior)).select(  # the prior is one row
        "host", "n", "failed", ((F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))).alias("rate")
    )


def judge(assessed: DataFrame, host: str) -> DataFrame:
    """``assessed`` with ``kept``: the document passes the base rules and its host's rate is at most 0.8.

    Documents without a host form one host. An input column ``kept`` is replaced.
    """
    name, rate = fresh(assessed.columns, "host"), fresh(assessed.columns, "rate")
    rates = bounded_broadcast(stored(host_rates(assessed, host).select(F.col("host").alias(name), F.col("rate").alias(rate))), MAX_BROADCAST)
    joined = assessed.join(rates, column(host).eqNullSafe(rates[name]), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & (column(rate) <= MAX_HOST_RATE)).drop(name, rate)
