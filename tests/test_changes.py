"""Change-feed merging on small feeds built by the test, with odd cases."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import INC, doc, fact, facts_frame, sorted_rows, updates_frame
from pyspark.sql import functions as F

from carestat.operators import changes as C
from carestat.operators import marts as M


def change(cid, op, year, when, hash_id, patient="p", service="C1", count="1"):
    """One feed row: the change header followed by the fact columns after the change."""
    ts = dt.datetime(2026, 1, 1) + dt.timedelta(days=when)
    if op == "D":
        return (cid, op, year, ts, *([None] * 12), hash_id)
    body = fact(year, patient, 1, "9", service, True, INC, doc(count), hash_id)[1:]
    return (cid, op, year, ts, *body)


def test_latest_change_wins_whatever_the_arrival_order(spark):
    facts = facts_frame(
        spark,
        [
            fact("2025", "a", 1, "9", "C1", True, INC, doc("1"), "h1"),
            fact("2025", "a", 1, "9", "C1", True, INC, doc("1"), "h1"),  # repeated row of a changed record
            fact("2025", "b", 1, "9", "C1", True, INC, doc("1"), "h2"),
            fact("2025", "b", 1, "9", "C1", True, INC, doc("1"), "h2"),  # repeated row, record unchanged
            fact("2025", "c", 1, "9", "C1", True, INC, doc("1"), "h3"),
            fact("2025", "n", 1, "9", "C1", True, INC, doc("1"), None),  # NULL record id never matches
            fact("2026", "d", 1, "9", "C1", True, INC, doc("1"), "h1"),  # same id, other year
        ],
    )
    updates = updates_frame(
        spark,
        [
            change(1, "U", "2025", 5, "h1", patient="a-new"),
            change(2, "U", "2025", 3, "h1", patient="a-older"),  # arrives later, made earlier: ignored
            change(3, "D", "2025", 1, "h3"),
            change(4, "U", "2025", 2, "h3", patient="c-revived"),  # later than the delete: upsert wins
            change(5, "I", "2025", 1, "h9", patient="new"),
            change(5, "I", "2025", 1, "h9", patient="new"),  # delivered twice
            change(6, "D", "2026", 1, "h1"),
        ],
    )
    merged = C.apply_updates(facts, updates)
    assert sorted_rows(merged.select("year", "patient_id", "hash_id")) == sorted(
        [
            ("2025", "a-new", "h1"),
            ("2025", "b", "h2"),
            ("2025", "b", "h2"),
            ("2025", "c-revived", "h3"),
            ("2025", "n", None),
            ("2025", "new", "h9"),
        ],
        key=repr,
    )
    latest = {(r.year, r.hash_id): (r.change_id, r.op, r.changes) for r in C.latest_changes(updates).collect()}
    assert latest[("2025", "h1")] == (1, "U", 2)
    assert latest[("2025", "h3")] == (4, "U", 2)
    assert latest[("2025", "h9")] == (5, "I", 1)


def test_ties_on_time_go_to_the_larger_change_id(spark):
    facts = facts_frame(spark, [fact("2025", "a", 1, "9", "C1", True, INC, doc("1"), "h1")])
    updates = updates_frame(spark, [change(8, "D", "2025", 1, "h1"), change(7, "U", "2025", 1, "h1")])
    assert C.apply_updates(facts, updates).count() == 0


def test_merge_is_idempotent(spark):
    facts = facts_frame(spark, [fact("2025", "a", 1, "9", "C1", True, INC, doc("1"), "h1")] * 2)
    updates = updates_frame(spark, [change(1, "U", "2025", 1, "h1", patient="z"), change(2, "I", "2025", 1, "h2")])
    once = C.apply_updates(facts, updates)
    twice = C.apply_updates(once, updates)
    assert sorted_rows(once) == sorted_rows(twice)


def test_late_changes_never_decide(spark, sf_mid):
    from carestat.plans.jobs import updates_of

    updates = updates_of(spark, sf_mid)
    late = C.late_changes(updates).select("change_id")
    decided = C.latest_changes(updates).select("change_id")
    assert late.count() > 0
    assert late.join(decided, "change_id").count() == 0


def test_late_and_redelivered_on_a_small_feed(spark):
    updates = updates_frame(
        spark,
        [
            change(1, "U", "2025", 5, "h1"),
            change(2, "U", "2025", 3, "h1"),
            change(2, "U", "2025", 3, "h1"),
            change(3, "U", "2025", 9, "h1"),
        ],
    )
    late = C.late_changes(updates).collect()
    assert [(r.change_id, r.newer_updated_at.day) for r in late] == [(2, 6)]
    assert [(r.change_id, r.copies) for r in C.redelivered_changes(updates).collect()] == [(2, 2)]
    counts = C.feed_counts(updates).collect()
    assert [(r.changes, r.records) for r in counts] == [(3, 1)]


def test_merged_marts_see_deletes_and_inserts(spark):
    facts = facts_frame(
        spark,
        [
            fact("2026", "a", 1, "9", "C1", True, INC, doc("2"), "h1"),
            fact("2026", "b", 1, "9", "C1", True, INC, doc("3"), "h2"),
        ],
    )
    updates = updates_frame(
        spark, [change(1, "D", "2026", 1, "h1"), change(2, "I", "2026", 1, "h5", patient="c", service="L1", count="4")]
    )
    mart = M.category_mart(C.apply_updates(facts, updates))
    assert sorted_rows(mart) == [("2026", "C", 1, 3), ("2026", "L", 1, 4)]
    assert C.daily_volume(updates).filter(F.col("op") == "D").first().changes == 1


def brute_force_late(rows):
    """Late changes by comparing every pair of changes of a record (fine for a few rows)."""
    late = set()
    for cid, _, year, ts, *rest in rows:
        hid = rest[-1]
        earlier = [t for c, _, y, t, *r in rows if y == year and r[-1] == hid and c < cid]
        if earlier and max(earlier) > ts:
            late.add(cid)
    return late


def test_late_changes_split_a_hot_record_over_chunks(spark):
    # One record with most of the changes, whose times go up and down, plus a few quiet records.
    rows = [change(i, "U", "2025", (i * 37) % 23, "hot") for i in range(1, 200)]
    rows += [change(1000 + i, "U", "2026", 5 - i, f"q{i % 3}") for i in range(9)]
    rows += [change(7, "U", "2025", (7 * 37) % 23, "hot")]  # a repeated delivery
    updates = updates_frame(spark, rows)
    expected = brute_force_late(rows)
    for chunks in (1, 4, 16):
        got = {r.change_id for r in C.late_changes(updates, chunks).collect()}
        assert got == expected


def test_interrupted_merge_leaves_the_store_readable(spark, sf_small, scratch, monkeypatch):
    from carestat.plans import jobs as J
    from carestat.sources import merged as store

    facts, updates = J.facts_of(spark, sf_small), J.updates_of(spark, sf_small)
    early = updates.filter("change_id % 2 = 0")
    before = sorted_rows(store.merge_into_store(spark, scratch, early, facts, buckets=4))

    def stop(*_):
        raise OSError("stopped")

    # The merge stops before its rows are written, or with all of them written but not yet current.
    for owner, step in ((store, "write_bucketed"), (store.VersionStore, "publish")):
        with monkeypatch.context() as patched:
            patched.setattr(owner, step, stop)
            with pytest.raises(OSError, match="stopped"):
                store.merge_into_store(spark, scratch, updates)
        assert sorted_rows(store.read_merged(spark, scratch)) == before
    again = store.merge_into_store(spark, scratch, updates)
    assert sorted_rows(again) == sorted_rows(C.apply_updates(C.apply_updates(facts, early), updates))


def test_daily_merge_reads_the_store_in_place(spark, sf_small, scratch):
    from carestat.plans import jobs as J
    from carestat.sources import merged as store

    facts, updates = J.facts_of(spark, sf_small), J.updates_of(spark, sf_small)
    stored = store.merge_into_store(spark, scratch, updates, facts, buckets=16)
    assert sorted_rows(stored) == sorted_rows(C.apply_updates(facts, updates))

    # The next merge starts from the stored, bucketed tables: the facts side is not shuffled.
    named, _, _ = store._parts(spark, scratch)
    merged = C.apply_updates(named, updates)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below_join = plan.split("LeftAnti", 1)[1].splitlines()
    to_scan = below_join[: next(i for i, line in enumerate(below_join) if "records_" in line) + 1]
    assert not any("Exchange" in line for line in to_scan)
