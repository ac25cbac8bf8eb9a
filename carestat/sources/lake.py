"""The partitioned treatment lake: ``year=YYYY/service=X/month=MM`` Parquet folders.

Files keep all 13 fact columns, so ``report_month`` and ``service_number``
stay exact; folder values only serve pruning and are recomputed from the
stored columns whenever a result depends on them. A NULL, empty or
non-month value lands in Spark's default partition folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestat.functions.expressions import category_of, whole_month
from carestat.functions.literals import literal_frame
from carestat.operators.changes import MERGED_PERIODS_CTE, without_records
from carestat.sources.storage import path_exists, remove_own_folder
from carestat.spec import FACT_COLUMNS, FACT_FIELDS, PERIOD_COLUMNS

LAKE_SCHEMA = T.StructType(
    FACT_FIELDS
    + [
        T.StructField("year", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)


def month_folder(report_month: Column | str = "report_month") -> Column:
    """Two-digit month, ``01`` to ``12``; NULL for anything that is not a whole month."""
    return F.lpad(whole_month(report_month).cast("string"), 2, "0")


def _with_folders(df: DataFrame) -> DataFrame:
    """Adds the folder columns and rebalances rows by folder before the write.

    The rebalance hint lets adaptive execution split a hot folder over
    several writer tasks and merge small ones, so each folder gets files of
    the advisory partition size instead of one file per task.
    """
    return (
        df.withColumn("service", category_of("service_number"))
        .withColumn("month", month_folder("report_month"))
        .hint("rebalance", "year", "service", "month")
    )


def write_lake(df: DataFrame, root: str) -> None:
    """Writes fact rows under ``root`` partitioned by year, service category and month.

    Only the folders present in ``df`` are replaced (dynamic partition
    overwrite); other folders keep their files.
    """
    _replace_folders(_with_folders(df.select(*PERIOD_COLUMNS)), root)


def _replace_folders(rows: DataFrame, root: str) -> None:
    """Writes rows that have their folder columns, replacing the folders they name."""
    (
        rows.select(*FACT_COLUMNS, "year", "service", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "service", "month")
        .parquet(root)
    )


FOLDER_KEYS = ("year", "service", "month")


def folder_keys(df: DataFrame) -> DataFrame:
    """Distinct folder keys of ``df`` (year, service, month) as the lake stores them.

    Spark writes an empty partition value to the NULL (default) folder, so
    empty strings become NULL here.
    """
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in FOLDER_KEYS]).distinct()


def in_folders(tree: DataFrame, folders: DataFrame) -> DataFrame:
    """Rows of the lake scan ``tree`` that lie in ``folders``, matching NULL folders too."""
    cond = [tree[c].eqNullSafe(folders[c]) for c in FOLDER_KEYS]
    return tree.join(folders, cond, "left_semi")


def folders_of(spark: SparkSession, root: str, folders: DataFrame | None = None, year: str | None = None) -> dict:
    """Existing lake folders as ``{(year, service, month): path}``.

    ``folders`` or ``year`` restricts the listing, and the scan is pruned to
    those folders. There is one entry per folder, which bounds what reaches
    the driver.
    """
    if not path_exists(spark, root):
        return {}
    tree = spark.read.schema(LAKE_SCHEMA).parquet(root)
    if year is not None:
        tree = tree.filter(F.col("year") == F.lit(year))
    if folders is not None:
        tree = in_folders(tree, folders)
    # The path comes percent-encoded. A plus sign stands for itself there, not for a space.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    listed = tree.select(*FOLDER_KEYS, F.regexp_extract(path, "^(.*)/[^/]*$", 1).alias("folder")).distinct()
    return {(r["year"], r["service"], r["month"]): r["folder"] for r in listed.collect()}


SWAP_SCHEMA = T.StructType([T.StructField("swap", T.StringType()), T.StructField("done", T.BooleanType())])
EMPTIED_SCHEMA = T.StructType([T.StructField("folder", T.StringType())])


def overwrite_folders(spark: SparkSession, rows: DataFrame, root: str, replaced: dict) -> None:
    """Writes ``rows`` (year and 13 columns) to their folders and empties the others in ``replaced``.

    Spark replaces folders one after the other, so a stop midway would lose rows that are only read
    from the lake itself. The new content is therefore written beside the tree first and entered in
    a journal. :func:`finish_swaps` completes what a stop has interrupted.
    """
    swap = uuid.uuid4().hex
    staged = f"{root}/_swaps/{swap}"
    write_lake(rows, f"{staged}/rows")
    filled = set()
    if path_exists(spark, f"{staged}/rows"):
        keys = folder_keys(spark.read.schema(LAKE_SCHEMA).parquet(f"{staged}/rows")).collect()
        filled = {(key["year"], key["service"], key["month"]) for key in keys}
    emptied = [(folder,) for key, folder in replaced.items() if key not in filled]
    literal_frame(spark, emptied, EMPTIED_SCHEMA).write.parquet(f"{staged}/emptied")
    _enter(spark, root, swap, done=False)
    _swap(spark, root, swap)
    remove_own_folder(spark, staged)


def _enter(spark: SparkSession, root: str, swap: str, done: bool) -> None:
    literal_frame(spark, [(swap, done)], SWAP_SCHEMA).write.mode("append").parquet(f"{root}/_swaps/journal")


def _swap(spark: SparkSession, root: str, swap: str) -> None:
    """Puts staged content in its place. Doing it again changes nothing."""
    staged = f"{root}/_swaps/{swap}"
    if path_exists(spark, f"{staged}/rows"):
        rows = spark.read.schema(LAKE_SCHEMA).parquet(f"{staged}/rows")
        # Staged files have their final size and folder, so nothing is shuffled.
        _replace_folders(rows, root)
    empty = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_FIELDS])
    for row in spark.read.schema(EMPTIED_SCHEMA).parquet(f"{staged}/emptied").collect():
        empty.write.mode("overwrite").parquet(row["folder"])
    _enter(spark, root, swap, done=True)


def finish_swaps(spark: SparkSession, root: str) -> int:
    """Completes the folder swaps that a stop has interrupted; returns how many there were.

    Every function that rewrites folders calls this first. The staged files of such swaps stay under
    ``_swaps``, which readers of the lake ignore.
    """
    journal = f"{root}/_swaps/journal"
    if not path_exists(spark, journal):
        return 0
    entries = spark.read.schema(SWAP_SCHEMA).parquet(journal)
    # One writer at a time, so at most one swap is open.
    opened = entries.groupBy("swap").agg(F.max("done").alias("done")).where("NOT done").collect()
    for row in opened:
        _swap(spark, root, row["swap"])
    return len(opened)


def replace_lake_year(spark: SparkSession, df: DataFrame, root: str, year: str) -> None:
    """Makes ``year``'s folders hold exactly the rows of ``df`` for that year; other years stay."""
    finish_swaps(spark, root)
    before = folders_of(spark, root, year=year)
    overwrite_folders(spark, df.filter(F.col("year") == F.lit(year)), root, before)


def replace_records(spark: SparkSession, root: str, keys: DataFrame, before: DataFrame, merged: DataFrame) -> None:
    """Replaces, in the lake, every row of the records in ``keys`` (year, hash_id) by ``merged``.

    ``before`` holds the records' rows as the lake has them, which tells their folders without a
    search. Only those folders, and the ones that receive merged rows, are read and rewritten.
    Replaying the same call leaves the same tree.
    """
    finish_swaps(spark, root)
    rows = before.select(*PERIOD_COLUMNS).unionByName(merged.select(*PERIOD_COLUMNS))
    folders = folder_keys(
        rows.select("year", category_of("service_number").alias("service"), month_folder("report_month").alias("month"))
    ).persist()
    try:
        tree = spark.read.schema(LAKE_SCHEMA).parquet(root)
        replaced = folders_of(spark, root, folders)
        kept = without_records(in_folders(tree, folders), keys).select(*PERIOD_COLUMNS)
        overwrite_folders(spark, kept.unionByName(merged.select(*PERIOD_COLUMNS)), root, replaced)
    finally:
        folders.unpersist()


def read_lake(
    spark: SparkSession,
    root: str,
    year: str | None = None,
    service: str | None = None,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Reads the lake with its declared schema, optionally one year, category and set of months.

    The folder filters prune the scan to the folders that can match; the same
    conditions are then checked on the stored columns, so the result is exact
    for every stored value.
    """
    df = spark.read.schema(LAKE_SCHEMA).parquet(root)
    if year is not None:
        df = df.filter(F.col("year") == F.lit(year))
    if service is not None:
        folder = F.col("service").isNull() if service == "" else F.col("service") == F.lit(service)
        df = df.filter(folder & (category_of("service_number") == F.lit(service)))
    if months is not None:
        folder = F.col("month").isin(*[f"{int(m):02d}" for m in months])
        if not all(1 <= m <= 12 for m in months):  # such values are stored in the default folder
            folder = folder | F.col("month").isNull()
        df = df.filter(folder & F.col("report_month").isin(*months))
    return df.select(*PERIOD_COLUMNS)


# DuckDB SQL stating the same results, over views treatments_2025,
# treatments_2026 and treatment_updates: the default slice (2025, category C,
# months 1 to 3) and the tree after 2026 is rewritten from the merged rows.
LAKE_SLICE_SQL = """
SELECT '2025' AS year, * FROM treatments_2025
WHERE left(service_number, 1) = 'C' AND report_month IN (1, 2, 3)
"""

LAKE_REFRESH_YEAR_SQL = (
    MERGED_PERIODS_CTE
    + """
merged_2026 AS (SELECT * FROM facts WHERE year = '2026')
SELECT * FROM merged_2026
UNION ALL
SELECT '2025' AS year, * FROM treatments_2025
"""
)
