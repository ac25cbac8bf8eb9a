"""Physical-plan properties: pushed filters, pruned columns, one scan for all grains, no Python."""

from __future__ import annotations

import pytest

from carestat.operators import changes as C
from carestat.operators import marts as M
from carestat.operators import quality as Q
from carestat.plans import jobs as J
from carestat.plans import reports as R


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    """The text ``df.explain("formatted")`` prints, with full scan details."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_eligibility_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = formatted_plan(M.category_mart(J.facts_of(spark, sf_small)))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len(pushed) == 2
    for line in pushed:
        for part in ("EqualTo(packet_number,9)", "EqualTo(is_correct,true)", "EqualTo(comment_text,"):
            assert part in line
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("tech_details" not in s and "emz_list" not in s and "edrpou" not in s for s in scans)


def test_all_grains_share_one_scan(spark, sf_small):
    plan = executed_plan(M.grain_marts(J.facts_of(spark, sf_small)))
    final = plan.split("== Initial Plan ==")[0] if "== Initial Plan ==" in plan else plan
    assert final.count("ReusedExchange") == 2
    assert final.count("FileScan parquet") == 2


def test_cards_scan_the_facts_once(spark, sf_small):
    plan = executed_plan(J.kpi_grid_job(spark, sf_small))
    final = plan.split("== Initial Plan ==")[0] if "== Initial Plan ==" in plan else plan
    # One grouping-sets aggregate gives categories and totals. Nothing is cached, so new files are seen.
    assert "InMemoryTableScan" not in final
    assert final.count("FileScan parquet") == 2


@pytest.mark.parametrize(
    "build",
    [
        lambda f, u: M.quarter_mart(f),
        lambda f, u: R.quarter_comparison(M.quarter_mart(f), "Q1"),
        lambda f, u: R.kpi_grid(M.category_mart(f), M.total_mart(f)),
        lambda f, u: Q.fact_validation(f),
        lambda f, u: Q.json_count_profile(f),
        lambda f, u: C.apply_updates(f, u),
        lambda f, u: C.late_changes(u),
    ],
)
def test_no_python_in_the_plan(spark, sf_small, build):
    df = build(J.facts_of(spark, sf_small), J.updates_of(spark, sf_small))
    df.collect()
    plan = formatted_plan(df)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "PythonRDD", "MapInPandas"):
        assert marker not in plan


def test_year_filter_removes_the_other_table(spark, sf_small):
    df = J.facts_of(spark, sf_small).filter("year = '2026'")
    plan = formatted_plan(df)
    assert "treatments_2026" in plan and "treatments_2025" not in plan


@pytest.mark.parametrize("build", [M.category_mart, M.quarter_mart, M.facility_mart, M.monthly_mart])
def test_first_shuffle_is_keyed_by_patient(spark, sf_small, build):
    # A facility or category holding a third of all rows is spread by patient, not sent to one task.
    plan = executed_plan(build(J.facts_of(spark, sf_small)))
    final = plan.split("== Initial Plan ==")[0] if "== Initial Plan ==" in plan else plan
    exchanges = [line for line in final.splitlines() if "Exchange hashpartitioning" in line]
    assert "patient_id" in exchanges[-1]
