"""Sinks for streaming jobs: appended files, and keyed tables upserted per batch.

A keyed table is a series of complete versions, one per micro-batch, each in
its own folder, numbered onwards from the versions that the table has. A batch
writes the previous version with its updated keys replaced and marks the folder
complete; readers take the complete version with the highest number, also after
a stream starts anew with an empty checkpoint. A batch that is re-run after a
failure writes an identical version, so the table never holds a key twice and
no earlier version is modified.

A running stream keeps the newest ``keep`` versions it wrote itself and
removes its older ones, so a stream that runs for months does not pile up
one folder per micro-batch. Versions left by earlier runs are never touched.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_PREFIX = "version_"
# Versions of its own that a running stream keeps: the current one and two
# before it, for readers still reading them.
KEEP_VERSIONS = 3


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    """The folder of the newest complete version of a keyed table, or None."""
    hpath, fs = _fs(spark, table_path)
    if not fs.exists(hpath):
        return None
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            versions.append((int(name[len(VERSION_PREFIX):].split("_")[0]), name, status.getPath()))
    for _, _, path in sorted(versions, key=lambda v: (v[0], v[1]), reverse=True):
        if fs.exists(path.suffix("/_SUCCESS")):
            return path.toString()
    return None


def _next_number(spark: SparkSession, table_path: str) -> int:
    newest = latest_version(spark, table_path)
    return int(newest.rsplit(VERSION_PREFIX, 1)[1].split("_")[0]) + 1 if newest else 0


def read_keyed(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a keyed table (empty before its first batch)."""
    folder = latest_version(spark, table_path)
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def upsert_batch(table_path: str, keys: Sequence[str], keep: int = KEEP_VERSIONS):
    """A ``foreachBatch`` function that upserts each batch's rows by ``keys``.

    Keys compare NULL-safely, so a NULL key is one row like any other. Of the
    versions this function writes, the newest ``keep`` stay and older ones
    are removed once a newer one is complete.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_keyed(spark, table_path, batch.schema)
        updated = batch.select(*current.columns)
        cond = None
        for k in keys:
            test = current[k].eqNullSafe(updated[k])
            cond = test if cond is None else cond & test
        kept = current.join(updated.select(*keys), cond, "left_anti")
        folder = f"{table_path.rstrip('/')}/{VERSION_PREFIX}{_next_number(spark, table_path):012d}_{uuid.uuid4().hex[:8]}"
        kept.unionByName(updated).write.mode("errorifexists").parquet(folder)
        written.append(folder)
        while len(written) > keep:
            old_path, fs = _fs(spark, written.pop(0))
            fs.delete(old_path, True)

    return write
