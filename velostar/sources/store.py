"""Layered storage of the mart.

Tables are never overwritten in place. ``replace`` writes a complete new
version folder and only then points the catalog entry ``layer.name`` at it,
so readers see either the old table or the whole new one. Later sessions with
the same catalog read the tables by name. Old versions stay where they are for
a retention job to remove; nothing here deletes files.

The root should be shared storage visible to every executor. Jobs that are
not given one use a folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

STAGE = "STAGE"
MART = "MART"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where the setting is absent, a local session (tests, a laptop) gets a new
    temporary folder; a cluster session must configure shared storage.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running velostar jobs")
    folder = tempfile.mkdtemp(prefix="velostar-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under the checkpoint root, so that sizing it and reading it again are cheap."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def table_location(spark: SparkSession, name: str) -> str:
    """The folder or file that holds the data of a catalog table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def new_run_id() -> str:
    """A sortable id, unique per run: wall-clock time plus a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}_{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/velostar/{purpose}/{new_run_id()}"


def clustered(df: DataFrame, partition_by: Mapping[str, Column], sort_by: Sequence[str] = ()) -> DataFrame:
    """``df`` with derived partition columns, laid out for a partitioned write.

    The rebalance hint groups rows by the partition values and lets adaptive
    execution cut each group into files of the advisory size: a large value
    is split over several tasks and small ones are packed together, so a
    write leaves neither one file per task and value nor one oversized task
    for a hot value. Rows are sorted by ``sort_by`` inside each file, which
    keeps Parquet row-group statistics tight for filters on those columns.
    """
    names = list(partition_by)
    return df.withColumns(dict(partition_by)).hint("rebalance", *names).sortWithinPartitions(*names, *sort_by)


def write_partitioned(
    df: DataFrame, path: str, mode: str, partition_by: Mapping[str, Column], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet under ``path``, one folder per derived partition value.

    Returns the frame that was written (with the partition columns).
    """
    stored = clustered(df, partition_by, sort_by)
    stored.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return stored


class Warehouse:
    """Stored tables of one mart, under ``root``.

    Layers are catalog databases (``STAGE``, ``MART``), located under the root
    of the first warehouse that uses them.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()
        self._databases: set[str] = set()

    def _database(self, layer: str) -> str:
        db = layer.lower()
        if db not in self._databases:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{layer}'")
            self._databases.add(db)
        return db

    def ensure_layers(self, *layers: str) -> None:
        """Create the layer databases up front, before concurrent writes use them."""
        for layer in layers:
            self._database(layer)

    def table_folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def replace(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Mapping[str, Column] | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Store ``df`` as a new version of ``layer.name`` and return the stored table.

        ``partition_by`` maps derived column names to expressions over ``df``;
        the table is stored with those columns, one folder per value, so
        readers that filter on them prune whole folders. The returned frame
        has the columns of ``df`` only.
        """
        path = f"{self.table_folder(layer, name)}/v_{self.run_id}"
        if partition_by:
            stored = write_partitioned(df, path, "errorifexists", partition_by, sort_by)
        else:
            stored = df
            df.write.mode("errorifexists").parquet(path)
        self.publish(path, stored.schema, layer, name)
        return self.spark.read.schema(stored.schema).parquet(path).select(*df.columns)

    def publish(self, path: str, schema: T.StructType, layer: str, name: str) -> None:
        """Point the table ``layer.name`` at the Parquet files under ``path``."""
        qualified = f"{self._database(layer)}.{name}"
        if self.spark.catalog.tableExists(qualified):
            if (kind := self.spark.catalog.getTable(qualified).tableType) != "EXTERNAL":
                raise RuntimeError(f"{qualified} is a {kind} table; refusing to replace its data")
            if self.spark.table(qualified).schema == schema:
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
                return
            self.spark.sql(f"DROP TABLE {qualified}")  # a changed schema needs a new entry; the old version's files stay
        self.spark.catalog.createTable(qualified, path=path, source="parquet", schema=schema)

    def exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)
