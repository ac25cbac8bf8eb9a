"""The yearly tables with their change feed merged in, stored so that the next merge is cheap.

Rows with a record id are hash-bucketed by record, so a merge joins them bucket by bucket and only
shuffles the changed keys. No change can name a row without an id. Such rows lie in a plain table
beside the buckets, in files of even size, and a merge leaves them alone.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from carestat.operators.changes import RECORD_KEYS, apply_updates
from carestat.sources.storage import read_bucketed, write_bucketed
from carestat.sources.versions import VersionStore
from carestat.spec import PERIOD_COLUMNS, PERIOD_SCHEMA


def _named(folder: str) -> tuple[str, int]:
    """The session's name for a bucketed folder, and its bucket count, which the folder's name holds."""
    return "records_" + hashlib.sha1(folder.encode()).hexdigest()[:16], int(folder.rpartition("/")[2].split("-")[1])


def _parts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, int]:
    """The stored rows with a record id, in their buckets, those without, and the bucket count."""
    store = VersionStore(spark, path)
    folders = store.versions()[store.current()]
    table, buckets = _named(folders["records"])
    named = read_bucketed(spark, table, folders["records"], PERIOD_SCHEMA, buckets, RECORD_KEYS)
    return named.select(*PERIOD_COLUMNS), spark.read.schema(PERIOD_SCHEMA).parquet(folders["unnamed"]), buckets


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the merged tables stored under ``path``."""
    named, unnamed, _ = _parts(spark, path)
    return named.unionByName(unnamed)


def merge_into_store(
    spark: SparkSession, path: str, updates: DataFrame, facts: DataFrame | None = None, buckets: int | None = None
) -> DataFrame:
    """Merges the change feed into the tables stored under ``path`` and returns them.

    ``facts`` starts a store, or starts it anew. Without them the stored tables are the input. The
    merged rows become current once they are complete, so a stop leaves the tables as they were and
    merging again completes the run. Changes without a record id are ignored. ``buckets`` (default:
    the shuffle partition count) should be at least the shuffle partition count of the sessions that
    merge into the store; with fewer, Spark shuffles the stored rows to match the feed. A store
    keeps its number.
    """
    store = VersionStore(spark, path, keep=1)
    written: dict[str, str] = {}
    if facts is None:
        named, _, buckets = _parts(spark, path)
    else:
        named = facts.where("hash_id IS NOT NULL")
        written["unnamed"] = store.write(facts.where("hash_id IS NULL").select(*PERIOD_COLUMNS).hint("rebalance"), "unnamed")
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = apply_updates(named, updates.where("hash_id IS NOT NULL"))
    written["records"] = store.new_folder(f"records-{buckets}")
    write_bucketed(merged, _named(written["records"])[0], written["records"], buckets, RECORD_KEYS)
    store.publish(written)
    return read_merged(spark, path)
