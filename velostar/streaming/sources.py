"""Streaming reads of source files with the declared schema."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velostar.sources.readers import check_schema


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_stream(spark: SparkSession, path: str, declared: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` with the declared schema.

    ``path`` is a landing folder, or a single Parquet file, which is streamed
    through its folder with a file-name filter. Files already present are
    checked against the declaration before the stream starts, so a file with
    a missing or retyped column fails the job instead of streaming NULLs.
    """
    hpath, fs = _fs(spark, path)
    reader = spark.readStream.schema(declared).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        folder, name = posixpath.split(path.rstrip("/"))
        check_schema(spark.read.parquet(path).schema, declared, path)
        return reader.option("pathGlobFilter", name).load(folder)
    if fs.exists(hpath) and len(fs.listStatus(hpath)) > 0:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return reader.load(path)
