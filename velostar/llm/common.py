"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.sources.store import checkpoint_root

#: The ASCII white space that separates words, as a Java regular-expression class body.
SPACE = r"\x20\x09-\x0D"

#: Rows of hosts or sources that may be broadcast; more are joined by shuffle.
MAX_BROADCAST = 100_000


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (``documents``, ``pages`` ...) under ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fresh(columns: Iterable[str], name: str) -> str:
    """``name``, with underscores appended until it equals no name in ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def column(name: str) -> Column:
    """A column by its exact name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later reads survive lost executors and do not repeat the work. Spark
    removes the files with ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once for each row.

    Inside higher-order functions the optimizer may otherwise evaluate an
    outer expression again for every array element.
    """
    return F.transform(F.array(value), body)[0]


def join_counted(rows: DataFrame, keys: DataFrame, on: str, n: str = "n") -> DataFrame:
    """Inner join of stored ``rows`` with ``keys``, which has one row for each value of ``on`` and its number ``n`` of rows.

    Values held by over one row in 2,000 are joined by broadcast: there are
    fewer than 2,000 of them at any size. The others are joined by shuffle,
    where none of them can fill a task.
    """
    often = keys.agg((F.sum(n) / 2000).cast("long")).first()[0] or 0
    hot = F.broadcast(keys.where(F.col(n) > often))
    rest = rows.join(hot.select(on), on, "left_anti")
    return rows.join(hot, on).unionByName(rest.join(keys.where(F.col(n) <= often), on))
