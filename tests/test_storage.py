"""Round trips through stored marts, JSON records and the partitioned lake."""

from __future__ import annotations

import glob
import json
import shutil

import pytest
from conftest import INC, doc, fact, facts_frame, sorted_rows
from pyspark.sql import functions as F

from carestat.operators import changes as C
from carestat.operators import marts as M
from carestat.plans import jobs as J
from carestat.plans import reports as R
from carestat.sources import lake as L
from carestat.sources import storage as S


def test_report_records_keep_null_fields(spark, golden, scratch):
    table = R.quarter_comparison(M.quarter_mart(golden), "Q1")
    S.write_records(table, scratch)
    lines = [json.loads(x) for f in glob.glob(f"{scratch}/*.json") for x in open(f, encoding="utf-8")]
    assert len(lines) == 6
    assert all(set(x) == set(table.columns) for x in lines)
    assert any(x["category"] is None and x["category_name"] is None for x in lines)
    back = S.read_records(spark, scratch, table.schema)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in table.schema]
    assert sorted_rows(back) == sorted_rows(table)


def test_lake_round_trip_and_pruned_slice(spark, sf_small, scratch):
    facts = J.facts_of(spark, sf_small)
    L.write_lake(facts, scratch)
    assert sorted_rows(L.read_lake(spark, scratch)) == sorted_rows(facts)
    months = [1, 2, 3]
    sliced = L.read_lake(spark, scratch, year="2025", service="C", months=months)
    expected = facts.filter(
        (F.col("year") == "2025") & (F.substring("service_number", 1, 1) == "C") & F.col("report_month").isin(*months)
    )
    assert sorted_rows(sliced) == sorted_rows(expected)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan and "service" in plan
    assert M.quarter_mart(L.read_lake(spark, scratch)).count() == M.quarter_mart(facts).count()


def test_lake_refresh_year_rewrites_one_year(spark, sf_small, scratch):
    facts = J.facts_of(spark, sf_small)
    updates = J.updates_of(spark, sf_small)
    L.write_lake(facts, scratch)
    J.refresh_lake_year(spark, scratch, updates, "2026")
    tree = L.read_lake(spark, scratch).cache()
    assert sorted_rows(tree.filter("year = '2025'")) == sorted_rows(facts.filter("year = '2025'"))
    merged_2026 = C.apply_updates(facts, updates).filter("year = '2026'")
    assert sorted_rows(tree.filter("year = '2026'")) == sorted_rows(merged_2026)
    J.refresh_lake_year(spark, scratch, updates, "2026")
    assert sorted_rows(L.read_lake(spark, scratch)) == sorted_rows(tree)


@pytest.mark.parametrize("job", [J.count_quarantine_job, J.deduplicated_facts_job])
def test_stored_profiles_read_back(spark, sf_small, scratch, job):
    out = job(spark, sf_small, out_dir=f"{scratch}/out")
    assert out.count() > 0
    assert spark.read.parquet(f"{scratch}/out").count() == out.count()


def test_lake_refresh_empties_folders_that_lose_all_rows(spark, scratch):
    from conftest import updates_frame

    facts = facts_frame(
        spark,
        [
            fact("2026", "a", 1, "9", "C1", True, INC, doc("1"), "h1"),
            fact("2026", "b", 2, "9", "L1", True, INC, doc("1"), "h2"),
            fact("2025", "c", 1, "9", "C1", True, INC, doc("1"), "h3"),
        ],
    )
    L.write_lake(facts, scratch)
    deletion = (1, "D", "2026", __import__("datetime").datetime(2026, 3, 1), *([None] * 12), "h1")
    J.refresh_lake_year(spark, scratch, updates_frame(spark, [deletion]), "2026")
    assert sorted_rows(L.read_lake(spark, scratch).select("year", "hash_id")) == [("2025", "h3"), ("2026", "h2")]
    assert glob.glob(f"{scratch}/year=2026/service=C/month=01/*.parquet")  # the folder is kept, emptied
    assert L.read_lake(spark, scratch, year="2026", service="C", months=[1]).count() == 0


@pytest.mark.parametrize("code", [" 1", "%1", "С1", "+1"])
def test_a_folder_that_loses_its_last_row_is_emptied(spark, scratch, code):
    facts = facts_frame(spark, [fact("2025", "p1", 1, "9", code, True, INC, doc("1"), "r1"), fact("2025", "p2", 13, "9", "C1", True, INC, doc("1"), "r2")])
    L.write_lake(facts, scratch)
    L.replace_lake_year(spark, facts.where("hash_id = 'r2'"), scratch, "2025")
    assert sorted_rows(L.read_lake(spark, scratch), "hash_id") == [("r2",)]
    assert L.read_lake(spark, scratch, months=[13]).count() == 1


def test_cards_follow_replaced_tables(spark, scratch):
    """Two calls in one session see the files as they are at each call."""
    for year in ("2025", "2026"):
        S.write_table(facts_frame(spark, [fact(year, "p1", 1, "9", "C01", True, INC, doc("1"))]).drop("year"), f"{scratch}/treatments_{year}.parquet")
    assert {r.patients for r in J.kpi_grid_job(spark, scratch).collect() if r.category in ("C", "ALL")} == {1}
    for year in ("2025", "2026"):
        rows = [fact(year, f"p{i}", 1, "9", "C01", True, INC, doc("1")) for i in range(4)]
        S.write_table(facts_frame(spark, rows).drop("year"), f"{scratch}/treatments_{year}.parquet")
    assert {r.patients for r in J.kpi_grid_job(spark, scratch).collect() if r.category in ("C", "ALL")} == {4}
    J.refresh(spark, scratch, f"{scratch}/marts")
    stored = J.kpi_grid_job(spark, scratch, f"{scratch}/marts")
    assert stored.collect() == J.kpi_grid_job(spark, scratch).collect()
    assert not [f for f in stored.inputFiles() if "treatments_" in f]


@pytest.mark.parametrize("step", ["_swap", "_replace_folders", "_enter"])
def test_an_interrupted_lake_rewrite_is_finished_by_the_next(spark, sf_small, scratch, monkeypatch, step):
    facts, updates = J.facts_of(spark, sf_small), J.updates_of(spark, sf_small)
    L.write_lake(facts, scratch)
    calls, real = [], getattr(L, step)

    def stop(*args, **options):
        calls.append(args)
        # Staging the rows uses the first call of _replace_folders, and the journal that of _enter.
        if len(calls) == (1 if step == "_swap" else 2):
            if step == "_replace_folders":  # half of the folders are gone, as after a stop in the commit
                for folder in glob.glob(f"{scratch}/year=2026/service=[CL]"):
                    shutil.move(folder, f"{scratch}/_lost-{folder[-1]}")
            raise OSError("stopped")
        return real(*args, **options)

    monkeypatch.setattr(L, step, stop)
    with pytest.raises(OSError, match="stopped"):
        J.refresh_lake_year(spark, scratch, updates, "2026")
    monkeypatch.undo()
    J.refresh_lake_year(spark, scratch, updates, "2026")
    expected = facts.where("year = '2025'").unionByName(C.apply_updates(facts, updates).where("year = '2026'"))
    assert sorted_rows(L.read_lake(spark, scratch)) == sorted_rows(expected)
    assert L.finish_swaps(spark, scratch) == 0
