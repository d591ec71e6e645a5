"""URL filter: host and path rules first, a boosted-tree model for the rest."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.common import column, fresh, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words that mark unwanted sites when a part of the host holds them.
UNWANTED = ("adult", "ads", "bets", "betting", "casino", "pills", "poker", "porn", "spam", "tracker", "track", "warez", "xxx")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is a host, which covers its subdomains, and the start of a path."""
    fits = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        test = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fits = F.when(test, rule) if fits is None else fits.when(test, rule)
    return F.lit(None).cast("string") if fits is None else fits


def suffix_rates(labelled: DataFrame) -> DataFrame:
    """Per host suffix (last label, last three): labelled URLs ``n`` and unwanted ones ``bad``."""
    return labelled.select("label", F.explode(F.array_distinct(F.array(_suffix(1), _suffix(3)))).alias("suffix")).groupBy("suffix").agg(
        F.count("*").alias("n"), F.sum("label").alias("bad")
    )


def _suffix(n: int) -> Column:
    return F.substring_index(host_of(F.col("url")), ".", -n)


def features(urls: DataFrame, rates: DataFrame, own: Column | None = None) -> DataFrame:
    """``urls`` with ``features``: length, depth, digit share, entropy, hyphens, parameters and the rates of its host's suffixes.

    ``own`` is the row's own label where the rates were counted over these
    rows; it is taken out again. Rates are shrunk towards one in ten.
    """
    url, path = F.coalesce("url", F.lit("")), path_of(F.col("url"))
    size = F.greatest(F.length(url), F.lit(1))
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    shares = F.transform(F.filter(counts, lambda n: n > 0), lambda n: n / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
    lexical = [
        F.length(url), F.regexp_count(path, F.lit("/")), F.regexp_count(url, F.lit("[0-9]")) / size, entropy,
        F.regexp_count(host_of(F.col("url")), F.lit("-")), F.regexp_count(url, F.lit("[?&][^=&#]+=")), F.regexp_count(host_of(F.col("url")), F.lit("[.]")),
    ]
    out = urls
    rated = []
    for n in (1, 3):
        key, seen, bad = (fresh(out.columns, f"{x}{n}") for x in ("suffix", "seen", "bad"))
        out = out.join(rates.select(F.col("suffix").alias(key), F.col("n").alias(seen), F.col("bad").alias(bad)), _suffix(n) == F.col(key), "left")
        less, one = (own, F.lit(1)) if own is not None else (F.lit(0), F.lit(0))
        rated.append((F.coalesce(column(bad) - less, F.lit(0)) + 0.1) / (F.coalesce(column(seen) - one, F.lit(0)) + 1))
    vector = array_to_vector(F.array(*(x.cast("double") for x in [*lexical, *rated])))
    return out.select(*(column(c) for c in urls.columns), vector.alias("features"))


def train(labelled: DataFrame, max_rows: int = 20_000) -> tuple[DataFrame, GBTClassificationModel | None]:
    """Suffix rates over all of ``labelled`` (``url``, ``label`` 1 for unwanted) and trees fitted on about ``max_rows`` of it.

    Without rows of both labels there is no model, and URLs are judged allowed.
    """
    rates = stored(suffix_rates(labelled))
    total = labelled.agg(F.count("*"), F.sum("label")).first()
    if not total[1] or total[0] == total[1]:
        return rates, None
    share = min(1.0, max_rows / total[0])
    sample = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = stored(features(sample, rates, F.col("label")).select(F.col("label").cast("double").alias("label"), "features"))
    return rates, GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(rows)


def judge_urls(pages: DataFrame, rules: dict[str, str], rates: DataFrame, model: GBTClassificationModel | None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` for being unwanted.

    ``rules`` maps a host and path start to ``allow`` or ``block``; the longest
    that fits a ``url`` decides. Others are blocked from a score of 0.5. Null
    URLs and those without ``://`` have an empty host and path. Input columns of
    the result's names are replaced.
    """
    at = fresh(pages.columns, "page")
    packed = pages.select("url", F.struct(*(column(c) for c in pages.columns)).alias(at))
    vectors = features(packed, rates)
    if model is None:
        scored = vectors.withColumn("score", F.lit(0.0))
    else:
        names = {model.getOrDefault(p) for p in ("predictionCol", "rawPredictionCol", "probabilityCol")}
        scored = model.transform(vectors).withColumn("score", vector_to_array("probability")[1]).drop(*names)
    judged = scored.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule")) if rules else F.lit(None)
    verdict = F.coalesce(ruled, F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    results = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("rule"), "verdict": verdict, "score": F.col("score")}
    return judged.select(*(column(at)[c].alias(c) for c in pages.columns if c not in results), *(v.alias(k) for k, v in results.items()))
