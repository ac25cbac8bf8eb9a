"""Jobs compared with DuckDB SQL that states the same result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from carestat.operators import care as CA
from carestat.operators import changes as C
from carestat.operators import marts as M
from carestat.operators import quality as Q
from carestat.operators import trends as TR
from carestat.operators.history import FIGURES_HISTORY_SQL
from carestat.plans import jobs as J
from carestat.plans import reports as R
from carestat.sources import lake as L

CASES = {
    "read_periods": (J.read_periods_job, M.READ_PERIODS_SQL),
    "eligible_rows": (J.eligible_rows_job, M.ELIGIBLE_ROWS_SQL),
    "category_mart": (J.category_mart_job, M.CATEGORY_MART_SQL),
    "total_mart": (J.total_mart_job, M.TOTAL_MART_SQL),
    "quarter_mart": (J.quarter_mart_job, M.QUARTER_MART_SQL),
    "grain_marts": (J.grain_marts_job, M.GRAIN_MARTS_SQL),
    "facility_mart": (J.facility_mart_job, M.FACILITY_MART_SQL),
    "monthly_mart": (J.monthly_mart_job, M.MONTHLY_MART_SQL),
    "patient_retention": (J.patient_retention_job, M.PATIENT_RETENTION_SQL),
    "eligibility_funnel": (J.eligibility_funnel_job, Q.ELIGIBILITY_FUNNEL_SQL),
    "category_profile": (J.category_profile_job, Q.CATEGORY_PROFILE_SQL),
    "month_quarter_profile": (J.month_quarter_profile_job, Q.MONTH_QUARTER_PROFILE_SQL),
    "duplicate_fact_rows": (J.duplicate_fact_rows_job, Q.DUPLICATE_FACT_ROWS_SQL),
    "deduplicated_facts": (J.deduplicated_facts_job, Q.DEDUPLICATED_FACTS_SQL),
    "patient_id_variants": (J.patient_id_variants_job, Q.PATIENT_ID_VARIANTS_SQL),
    "latest_changes": (J.latest_changes_job, C.LATEST_CHANGES_SQL),
    "late_changes": (J.late_changes_job, C.LATE_CHANGES_SQL),
    "redelivered_changes": (J.redelivered_changes_job, C.REDELIVERED_CHANGES_SQL),
    "apply_updates": (J.apply_updates_job, C.APPLY_UPDATES_SQL),
    "change_feed_counts": (J.change_feed_counts_job, C.CHANGE_FEED_COUNTS_SQL),
    "daily_change_volume": (J.daily_change_volume_job, C.DAILY_CHANGE_VOLUME_SQL),
    "export_lake": (J.export_lake_job, M.READ_PERIODS_SQL),
    "quarter_mart_from_lake": (J.quarter_mart_from_lake_job, M.QUARTER_MART_SQL),
    "stream_apply_updates": (J.stream_apply_updates_job, C.APPLY_UPDATES_SQL),
    "stream_lake_refresh": (J.stream_lake_refresh_job, C.APPLY_UPDATES_SQL),
    "merged_category_mart": (J.merged_category_mart_job, C.MERGED_CATEGORY_MART_SQL),
    "merged_total_mart": (J.merged_total_mart_job, C.MERGED_TOTAL_MART_SQL),
    "merged_quarter_mart": (J.merged_quarter_mart_job, C.MERGED_QUARTER_MART_SQL),
    "stream_quarter_mart": (J.stream_quarter_mart_job, C.MERGED_QUARTER_MART_SQL),
    "quarter_comparison": (J.quarter_comparison_job, R.QUARTER_COMPARISON_SQL),
    "annual_comparison": (J.annual_comparison_job, R.ANNUAL_COMPARISON_SQL),
    "quarter_comparison_all": (J.quarter_comparison_all_job, R.QUARTER_COMPARISON_ALL_SQL),
    "report_records": (J.report_records_job, R.QUARTER_COMPARISON_SQL),
    "annual_volume": (J.annual_volume_job, R.ANNUAL_VOLUME_SQL),
    "labeled_category_mart": (J.labeled_category_mart_job, R.LABELED_CATEGORY_MART_SQL),
    "labeled_quarter_mart": (J.labeled_quarter_mart_job, R.LABELED_QUARTER_MART_SQL),
    "category_grid": (J.category_grid_job, R.CATEGORY_GRID_SQL),
    "json_count_profile": (J.json_count_profile_job, Q.JSON_COUNT_PROFILE_SQL),
    "count_quarantine": (J.count_quarantine_job, Q.COUNT_QUARANTINE_SQL),
    "fact_validation": (J.fact_validation_job, Q.FACT_VALIDATION_SQL),
    "late_loaded_rows": (J.late_loaded_rows_job, Q.LATE_LOADED_ROWS_SQL),
    "category_reconciliation": (J.category_reconciliation_job, Q.CATEGORY_RECONCILIATION_SQL),
    "lake_slice": (J.lake_slice_job, L.LAKE_SLICE_SQL),
    "lake_refresh_year": (J.lake_refresh_year_job, L.LAKE_REFRESH_YEAR_SQL),
    "refresh_marts": (J.refresh_marts_job, J.REFRESH_MARTS_SQL),
    "kpi_grid": (J.kpi_grid_job, R.KPI_GRID_SQL),
    "quarter_series": (J.quarter_series_job, R.QUARTER_SERIES_SQL),
    "quarter_comparison_sparse": (J.quarter_comparison_sparse_job, R.QUARTER_COMPARISON_SPARSE_SQL),
    "category_share": (J.category_share_job, R.CATEGORY_SHARE_SQL),
    "quarter_share": (J.quarter_share_job, R.QUARTER_SHARE_SQL),
    "category_pct_of_max": (J.category_pct_of_max_job, R.CATEGORY_PCT_OF_MAX_SQL),
    "quarter_pct_of_max": (J.quarter_pct_of_max_job, R.QUARTER_PCT_OF_MAX_SQL),
    "daily_refresh": (J.daily_refresh_job, J.DAILY_REFRESH_SQL),
    "payment_summary": (J.payment_summary_job, TR.PAYMENT_SUMMARY_SQL),
    "year_to_date": (J.year_to_date_job, TR.YEAR_TO_DATE_SQL),
    "volume_drivers": (J.volume_drivers_job, TR.VOLUME_DRIVERS_SQL),
    "quarter_restatement": (J.quarter_restatement_job, TR.QUARTER_RESTATEMENT_SQL),
    "mart_rollback": (J.mart_rollback_job, J.MART_ROLLBACK_SQL),
    "reporting_table": (J.reporting_table_job, J.REPORTING_TABLE_SQL),
    "figures_history": (J.figures_history_job, FIGURES_HISTORY_SQL),
    "clinician_workload": (J.clinician_workload_job, CA.CLINICIAN_WORKLOAD_SQL),
    "diagnosis_followup": (J.diagnosis_followup_job, CA.DIAGNOSIS_FOLLOWUP_SQL),
    "reused_medical_records": (J.reused_medical_records_job, CA.REUSED_MEDICAL_RECORDS_SQL),
    "lake_check": (J.lake_check_job, TR.FOLDER_DIFFERENCES_SQL),
}


def canon(v):
    """Comparable form of one value from Spark rows or DuckDB tuples."""
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, dt.datetime):
        return (v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def multiset(rows):
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("treatments_2025", "treatments_2026", "treatment_updates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, which):
    folder = f"{data_root}/{which}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {which} tables")
    job, sql = CASES[name]
    got = multiset(job(spark, folder).collect())
    want = multiset(duck(folder, sql))
    assert len(got) == len(want)
    assert got == want
