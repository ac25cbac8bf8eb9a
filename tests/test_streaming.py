"""Streaming jobs fed in several files, stopped midway and restarted."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from conftest import sorted_rows
from pyspark.sql import functions as F

from carestat.operators import changes as C
from carestat.operators import marts as M
from carestat.plans import jobs as J
from carestat.spec import PERIOD_COLUMNS, UPDATE_SCHEMA
from carestat.streaming import feed
from carestat.streaming.feed import (
    ChangeApplier,
    change_stream,
    daily_volume_stream,
    feed_counts_stream,
    start_complete,
)


def split_feed(source: str, target: str, parts: int) -> list[str]:
    """Writes the feed, in its stored (arrival) order, as ``parts`` files; returns their paths."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{target}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def feed_files(sf_small, scratch):
    staged = f"{scratch}/all"
    os.makedirs(staged)
    return split_feed(f"{sf_small}/treatment_updates.parquet", staged, 4)


def move_in(paths, feed_dir):
    os.makedirs(feed_dir, exist_ok=True)
    for p in paths:
        shutil.copy(p, f"{feed_dir}/{os.path.basename(p)}")


def test_apply_stream_survives_a_restart(spark, sf_small, scratch, feed_files):
    feed_dir = f"{scratch}/feed"
    root = f"{scratch}/tables"
    facts = J.facts_of(spark, sf_small)
    applier = ChangeApplier(spark, root, buckets=4)
    applier.prepare(facts)

    move_in(feed_files[:2], feed_dir)
    applier.start(feed_dir, files_per_trigger=1).awaitTermination()
    first_half = spark.read.schema(UPDATE_SCHEMA).parquet(*feed_files[:2])
    assert sorted_rows(applier.stored_tables()) == sorted_rows(C.apply_updates(facts, first_half))

    move_in(feed_files[2:], feed_dir)
    restarted = ChangeApplier(spark, root, buckets=9)  # the stored layout's 4 buckets win
    assert restarted.buckets == 4
    restarted.prepare(facts)
    restarted.start(feed_dir, files_per_trigger=1).awaitTermination()

    updates = J.updates_of(spark, sf_small)
    assert sorted_rows(restarted.stored_tables()) == sorted_rows(C.apply_updates(facts, updates))
    assert sorted_rows(restarted.stored_mart()) == sorted_rows(M.quarter_mart(C.apply_updates(facts, updates)))


def test_replaying_a_batch_changes_nothing(spark, sf_small, scratch):
    facts = J.facts_of(spark, sf_small)
    updates = J.updates_of(spark, sf_small)
    applier = ChangeApplier(spark, f"{scratch}/tables", buckets=4)
    applier.prepare(facts)
    applier.apply_batch(updates, 0)
    tables, mart = sorted_rows(applier.stored_tables()), sorted_rows(applier.stored_mart())
    applier.apply_batch(updates, 0)
    assert sorted_rows(applier.stored_tables()) == tables
    assert sorted_rows(applier.stored_mart()) == mart
    assert tables == sorted_rows(C.apply_updates(facts, updates))


def test_a_batch_leaves_the_files_of_earlier_changes(spark, sf_small, scratch):
    facts, updates = J.facts_of(spark, sf_small), J.updates_of(spark, sf_small)
    applier = ChangeApplier(spark, f"{scratch}/tables", buckets=4, compact_every=2, keep_mart=False)
    applier.prepare(facts)
    earlier = set()
    for batch in range(3):
        applier.apply_batch(updates.filter(F.col("change_id") % 3 == batch), batch)
        files = {f for name in ("changes", "folded") for f in map(str, Path(scratch, "tables").glob(f"{name}/**/*.parquet"))}
        assert earlier < files
        earlier = files
    assert sorted_rows(applier.stored_tables()) == sorted_rows(C.apply_updates(facts, updates))


def test_feed_statistics_survive_a_restart(spark, sf_small, scratch, feed_files):
    feed_dir = f"{scratch}/feed"
    updates = J.updates_of(spark, sf_small)
    for name, build, batch in [
        ("counts", feed_counts_stream, C.feed_counts),
        ("daily", daily_volume_stream, C.daily_volume),
    ]:
        out = f"{scratch}/{name}"
        move_in(feed_files[:1], f"{feed_dir}-{name}")
        start_complete(build(change_stream(spark, f"{feed_dir}-{name}", 1)), out).awaitTermination()
        move_in(feed_files[1:], f"{feed_dir}-{name}")
        start_complete(build(change_stream(spark, f"{feed_dir}-{name}", 1)), out).awaitTermination()
        assert sorted_rows(spark.read.parquet(f"{out}/result")) == sorted_rows(batch(updates))


def test_compaction_keeps_the_mart(spark, sf_small, scratch, feed_files):
    feed_dir = f"{scratch}/feed"
    facts = J.facts_of(spark, sf_small)
    applier = ChangeApplier(spark, f"{scratch}/tables", buckets=4, compact_every=2)
    applier.prepare(facts)
    move_in(feed_files, feed_dir)
    applier.start(feed_dir, files_per_trigger=1).awaitTermination()
    assert applier.compacted_upto() == 3
    expected = sorted_rows(M.quarter_mart(C.apply_updates(facts, J.updates_of(spark, sf_small))))
    assert sorted_rows(applier.stored_mart()) == expected
    assert applier.compact() == 3
    applier.refresh_mart()
    assert sorted_rows(applier.stored_mart()) == expected


def test_lake_follows_the_stream_across_a_restart(spark, sf_small, scratch, feed_files):
    from carestat.sources import lake as L

    feed_dir = f"{scratch}/feed"
    facts = J.facts_of(spark, sf_small)
    for part in (feed_files[:2], feed_files[2:]):
        move_in(part, feed_dir)
        applier = ChangeApplier(spark, f"{scratch}/tables", buckets=4, lake_root=f"{scratch}/lake")
        applier.prepare(facts)
        applier.start(feed_dir, files_per_trigger=1).awaitTermination()
    expected = sorted_rows(C.apply_updates(facts, J.updates_of(spark, sf_small)))
    assert sorted_rows(L.read_lake(spark, f"{scratch}/lake")) == expected
    applier.apply_batch(J.updates_of(spark, sf_small), 99)
    assert sorted_rows(L.read_lake(spark, f"{scratch}/lake")) == expected


def test_a_batch_recounts_only_its_own_patients(spark, sf_small, scratch):
    facts, updates = J.facts_of(spark, sf_small), J.updates_of(spark, sf_small)
    applier = ChangeApplier(spark, f"{scratch}/tables", buckets=16, compact_every=3)
    applier.prepare(facts)
    record = updates.filter("op = 'U' AND packet_number = '9' AND is_correct AND patient_id IS NOT NULL").orderBy("change_id").limit(1)
    rest = updates.join(record, "change_id", "left_anti").select(updates.columns)
    applied = []
    for batch, part in enumerate([record.select(updates.columns), rest.filter("change_id % 2 = 0"), rest.filter("change_id % 2 = 1")]):
        applier.apply_batch(part, batch)
        applied.append(part)
        seen = applied[0]
        for other in applied[1:]:
            seen = seen.unionByName(other)
        assert sorted_rows(applier.stored_mart()) == sorted_rows(M.quarter_mart(C.apply_updates(facts, seen)))
    counted = spark.read.parquet(f"{scratch}/tables/partial_marts")
    parts = {row.batch: row.parts for row in counted.groupBy("batch").agg(F.count_distinct("part").alias("parts")).collect()}
    # One record has a patient before and one after the change. The last batch folds and stores all parts.
    assert 0 < parts[0] <= 2 and parts[-1] == parts[2] == 16
    plan = applier.grain().filter("part in (1, 2)")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part" in plan.replace("isnotnull(part#", "part") or "part#" in plan.split("PartitionFilters")[1]


def test_stored_tables_shuffle_only_records_that_may_have_changed(spark, sf_small, scratch):
    facts, updates = J.facts_of(spark, sf_small), J.updates_of(spark, sf_small)
    applier = ChangeApplier(spark, f"{scratch}/tables", buckets=4, keep_mart=False)
    applier.prepare(facts)
    applier.apply_batch(updates, 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = applier.stored_tables()
        plan = tables._jdf.queryExecution().executedPlan().toString()
        assert any("BroadcastHashJoin" in line and "LeftAnti" in line for line in plan.splitlines())
        assert sorted_rows(tables) == sorted_rows(C.apply_updates(facts, updates))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_new_lake_rows_come_from_the_changes_alone(spark, sf_small, scratch, monkeypatch):
    updates, seen = J.updates_of(spark, sf_small), []
    applier = ChangeApplier(spark, f"{scratch}/tables", buckets=4, keep_mart=False)
    applier.prepare(J.facts_of(spark, sf_small))
    applier.lake_root = f"{scratch}/lake"
    monkeypatch.setattr(feed, "replace_records", lambda *args: seen.extend([args[-1].inputFiles(), sorted_rows(args[-1])]))
    applier.apply_batch(updates, 0)
    files, rows = seen
    assert files and not any("/base/" in file for file in files)
    assert rows == sorted_rows(C.deciding_changes(updates).filter("op != 'D'").select(*PERIOD_COLUMNS))
