"""Publishing tables in versions, going back, and stops between any two steps."""

from __future__ import annotations

import glob

import pytest
from conftest import sorted_rows

from carestat.operators import marts as M
from carestat.operators import trends as TR
from carestat.plans import jobs as J


def test_rollback_keeps_both_versions(spark, sf_small):
    rows = J.mart_rollback_job(spark, sf_small).cache()
    facts, merged = J.facts_of(spark, sf_small), J.merged_facts(spark, sf_small)
    for number, current, source in ((1, True, facts), (2, False, merged)):
        stored = rows.where(f"version = {number}")
        assert {row.current for row in stored.collect()} == {current}
        assert sorted_rows(stored.drop("version", "current")) == sorted_rows(M.grain_marts(source))


def test_reports_read_the_typed_table(spark, sf_small):
    typed, facts = J.reporting_table_job(spark, sf_small), J.merged_facts(spark, sf_small)
    for report in (M.quarter_mart, M.facility_mart, M.monthly_mart, TR.payment_summary, TR.volume_drivers, TR.year_to_date):
        found = report(typed)
        assert sorted_rows(found) == sorted_rows(report(facts))
        assert "from_json" not in found._jdf.queryExecution().optimizedPlan().toString()
