"""Reading the yearly fact tables and the change feed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.spec import FACT_COLUMNS, FACT_SCHEMA, UPDATE_SCHEMA


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Scans one fact table (a Parquet file or folder) with the declared 13-column schema."""
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def tag_periods(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stacks per-year fact frames, each tagged with its year label; duplicates are kept.

    The year is a literal per branch, so a filter on it removes the other
    branches at planning time.
    """
    parts = [
        df.select(F.lit(year).alias("year"), *[F.col(c) for c in FACT_COLUMNS])
        for year, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_periods(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Reads one fact table per report year and stacks them with a ``year`` column.

    ``paths`` maps a year label such as ``'2025'`` to that year's table.
    """
    return tag_periods({year: read_facts(spark, p) for year, p in paths.items()})


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """Scans the change feed with its declared schema."""
    return spark.read.schema(UPDATE_SCHEMA).parquet(path)


def yearly_paths(data_dir: str, years: tuple[str, ...], prefix: str = "treatments_") -> dict[str, str]:
    """Paths of the yearly tables in a folder that holds one ``{prefix}{year}.parquet`` per year."""
    return {y: f"{data_dir.rstrip('/')}/{prefix}{y}.parquet" for y in years}
