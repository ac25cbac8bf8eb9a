"""Storing marts and reports, and measuring what was stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str) -> None:
    """Writes Parquet, replacing what the folder held before."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scans a stored Parquet folder, with a declared schema when one is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_records(df: DataFrame, path: str) -> None:
    """Writes rows as JSON records named by column, writing NULLs as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads JSON records back with their declared schema."""
    return spark.read.schema(schema).json(path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the Parquet files under ``path``; file contents are not read."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller itself created in the current run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write job to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_bucketed(df: DataFrame, table: str, path: str, buckets: int, keys: Sequence[str]) -> None:
    """Stores ``df`` at ``path`` hash-bucketed and sorted by ``keys`` and names it ``table``.

    A later join or aggregation on exactly ``keys`` reads the buckets in
    place instead of shuffling this side.
    """
    # Hash partitioning on the same keys and count gives each task exactly one
    # bucket, so every bucket is one file instead of one file per task.
    (
        df.repartition(buckets, *keys)
        .write.mode("overwrite")
        .bucketBy(buckets, *keys)
        .sortBy(*keys)
        .option("path", path)
        .saveAsTable(table)
    )


def read_bucketed(
    spark: SparkSession, table: str, path: str, schema: T.StructType, buckets: int, keys: Sequence[str]
) -> DataFrame:
    """A table stored by :func:`write_bucketed`, registering its bucketing if this session lacks it.

    The bucket layout lives in the files; the table definition only tells
    Spark about it, so a new session re-declares it over the same path.
    """
    if not spark.catalog.tableExists(table):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        key_list = ", ".join(f"`{k}`" for k in keys)
        spark.sql(
            f"CREATE TABLE {table} ({cols}) USING parquet CLUSTERED BY ({key_list}) "
            f"SORTED BY ({key_list}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return spark.table(table)
