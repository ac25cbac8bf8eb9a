"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from carestat.session import fresh_dir
from carestat.sources.storage import remove_own_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, path: str, **options: object) -> DataFrame:
    """``df`` written to ``path`` and read again. Shuffle files of the write are freed at its end."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read again.

    Like a checkpoint this cuts the lineage and survives lost executors. Spark also knows the
    size of the files, so it broadcasts the table in a join only if it is small.
    """
    return _written(df, fresh_dir(df.sparkSession, name))


@contextmanager
def passing(df: DataFrame, name: str, **options: object) -> Iterator[DataFrame]:
    """As :func:`stored`, for a table that is no longer read after the ``with`` block: its files go then."""
    path = fresh_dir(df.sparkSession, name)
    try:
        yield _written(df, path, **options)
    finally:
        remove_own_folder(df.sparkSession, path)
