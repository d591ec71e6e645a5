"""Source readers that enforce a declared schema.

Spark fills a declared column that a Parquet file lacks with NULLs. These
readers instead compare every file's footer with the declaration and fail on a
missing column or a different type, then project the declared columns in
declared order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velostar import schemas
from velostar.sources.store import table_location


class SchemaMismatch(ValueError):
    """A source does not carry the declared columns with the declared types."""


def check_schema(actual: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared field exists with its type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name} ({field.dataType.simpleString()})")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def columns_of_files(spark: SparkSession, files: Sequence[str]) -> Iterator[set[str]]:
    """Names of the columns that each Parquet file holds, from the files' footers.

    ``files`` are addresses as Spark lists them, with spaces and other
    characters encoded. Many footers are read at a time, without Spark jobs.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def columns(file: str) -> set[str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
        try:
            return {field.getName() for field in reader.getFooter().getFileMetaData().getSchema().getFields()}
        finally:
            reader.close()

    with ThreadPoolExecutor(32) as pool:
        yield from pool.map(columns, files)


def read_checked(spark: SparkSession, source: str, declared: T.StructType) -> DataFrame:
    """Exactly the declared columns of ``source``: a Parquet path, which has a slash, or a catalog table's name.

    Every file is checked, since Spark would fill a column that one of them
    lacks with NULLs. One Spark job compares the types of all files.
    """
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    check_schema(df.schema, declared, source)
    files = df.inputFiles()
    if len(files) > 1:
        folder = source if "/" in source else table_location(spark, source)
        try:
            check_schema(spark.read.option("mergeSchema", "true").parquet(folder).schema, declared, source)
        except (PySparkException, Py4JJavaError) as error:
            raise SchemaMismatch(f"{source}: files differ in the type of a column") from error
        for file, columns in zip(files, columns_of_files(spark, files)):
            missing = [f.name for f in declared.fields if f.name not in columns and f"/{f.name}=" not in file]
            if missing:
                raise SchemaMismatch(f"{file}: missing column {', '.join(missing)}")
    return df.select(*[df[f.name] for f in declared.fields])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The cleansed trips source, 27 columns in source order."""
    return read_checked(spark, path, schemas.TRIPS)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """The cleansed weather source, 34 columns in source order."""
    return read_checked(spark, path, schemas.WEATHER)
