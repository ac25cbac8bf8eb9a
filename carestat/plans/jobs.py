"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``treatments_<year>.parquet`` per report year and
``treatment_updates.parquet``. Jobs that store results write under a fresh
folder below the session's shared checkpoint directory and return what they
read back, so a caller sees exactly what was stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.operators import care as CA
from carestat.operators import changes as C
from carestat.operators import marts as M
from carestat.operators import quality as Q
from carestat.operators import trends as TR
from carestat.operators.eligibility import eligible
from carestat.operators.history import figures_history
from carestat.operators.reporting import reporting_rows
from carestat.plans import reports as R
from carestat.session import fresh_dir
from carestat.sources import lake as L
from carestat.sources import storage as S
from carestat.sources.database import read_database_periods
from carestat.sources.facts import read_periods, read_updates, yearly_paths
from carestat.sources.merged import merge_into_store
from carestat.sources.versions import VersionStore, publish_builds
from carestat.spec import (
    CATEGORY_MART_SCHEMA,
    DEFAULT_SPEC,
    PERIOD_COLUMNS,
    PERIOD_SCHEMA,
    QUARTER_MART_SCHEMA,
    ReportSpec,
)
from carestat.streaming.feed import (
    ChangeApplier,
    change_stream,
    daily_volume_stream,
    feed_counts_stream,
    start_complete,
)


def facts_of(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Both yearly tables tagged with their year, read with the declared schema."""
    return read_periods(spark, yearly_paths(data_dir, spec.years))


def updates_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed of the folder."""
    return read_updates(spark, f"{data_dir.rstrip('/')}/treatment_updates.parquet")


def _stored(spark: SparkSession, df: DataFrame, name: str, schema, out_dir: str | None) -> DataFrame:
    """Writes ``df`` as Parquet (replacing the folder) and returns it read back with ``schema``."""
    path = out_dir or fresh_dir(spark, name)
    S.write_table(df, path)
    return S.read_table(spark, path, schema)


# Reading and filtering ------------------------------------------------------


def read_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fact rows of both years with a ``year`` column, repeated rows and values kept exactly as stored."""
    return facts_of(spark, data_dir)


def eligible_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that count in reports: package ``9``, valid and marked as included; other rows never
    raise.
    """
    return eligible(facts_of(spark, data_dir))


# Marts ----------------------------------------------------------------------


def category_mart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Category mart: exact distinct patients and summed services per year and first service-code
    character, stored as Parquet.
    """
    mart = M.category_mart(facts_of(spark, data_dir))
    return _stored(spark, mart, "category_mart", CATEGORY_MART_SCHEMA, out_dir)


def total_mart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total mart: one ``ALL`` row per report year (0 for a year without rows), counted over all
    eligible rows, stored as Parquet.
    """
    mart = M.total_mart(facts_of(spark, data_dir))
    return _stored(spark, mart, "total_mart", CATEGORY_MART_SCHEMA, out_dir)


def quarter_mart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarter mart: patients and services per year, category and quarter (Q4 takes every month outside
    1-9), stored as Parquet.
    """
    mart = M.quarter_mart(facts_of(spark, data_dir))
    return _stored(spark, mart, "quarter_mart", QUARTER_MART_SCHEMA, out_dir)


def grain_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, category and quarter rows in one frame with a ``level`` column, every level counted from
    the facts in one scan.
    """
    return M.grain_marts(facts_of(spark, data_dir))


def facility_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and services per year and facility registry code, codes that lost leading zeros padded
    back to 8 digits.
    """
    return M.facility_mart(facts_of(spark, data_dir))


def monthly_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and services per year, category and whole report month (NULL for months that are not 1-12)."""
    return M.monthly_mart(facts_of(spark, data_dir))


def patient_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per category served in both years, only the base year or only the current year."""
    return M.patient_retention(facts_of(spark, data_dir))


def approx_category_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mart with a HyperLogLog++ patient estimate (within a few percent) for very large fact
    sets; services exact.
    """
    return M.approx_category_mart(facts_of(spark, data_dir))


def approx_quarter_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter mart with a HyperLogLog++ patient estimate; services exact."""
    return M.approx_quarter_mart(facts_of(spark, data_dir))


def approx_total_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total mart with a HyperLogLog++ patient estimate; services exact, empty years 0."""
    return M.approx_total_mart(facts_of(spark, data_dir))


def labeled_category_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mart with the Ukrainian display name of each listed category; other codes keep their
    rows with a NULL name.
    """
    return R.with_labels(M.category_mart(facts_of(spark, data_dir)))


def labeled_quarter_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter mart with category display names, as the dashboard holds it for the quarter views."""
    return R.with_labels(M.quarter_mart(facts_of(spark, data_dir)))


# Dashboard reports ------------------------------------------------------------


def _quarters(spark: SparkSession, data_dir: str, marts_dir: str | None) -> DataFrame:
    """The stored quarter mart below ``marts_dir``, or one built from the yearly tables."""
    if marts_dir is None:
        return M.quarter_mart(facts_of(spark, data_dir))
    return VersionStore(spark, marts_dir).read("quarter")[0]


def kpi_grid_job(spark: SparkSession, data_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Dashboard cards: patients per listed category and in total, both years, always 12 rows with
    space-grouped text. With ``marts_dir`` the cards come from the marts that a refresh stored there.
    """
    if marts_dir is None:
        return R.kpi_grid(M.category_and_total(facts_of(spark, data_dir)))
    return R.kpi_grid(*VersionStore(spark, marts_dir).read("category", "total"))


def dashboard_page_job(spark: SparkSession, data_dir: str, marts_dir: str | None = None) -> DataFrame:
    """All items of the dashboard page, read from stored marts. Without ``marts_dir`` a refresh stores them first."""
    if marts_dir is None:
        marts_dir = fresh_dir(spark, "marts")
        refresh(spark, data_dir, marts_dir)
    return R.dashboard_page(*VersionStore(spark, marts_dir).read(*MART_NAMES))


def category_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and services for the five listed categories and ``ALL``, both years, zero-filled:
    always 12 rows.
    """
    return R.category_grid(M.category_and_total(facts_of(spark, data_dir)))


def quarter_series_job(spark: SparkSession, data_dir: str, quarter: str = "Q1", marts_dir: str | None = None) -> DataFrame:
    """Bar-chart series of one quarter: 10 labelled patient counts (5 categories x 2 years) with the
    chart title.
    """
    return R.quarter_series(_quarters(spark, data_dir, marts_dir), quarter)


def quarter_comparison_job(
    spark: SparkSession, data_dir: str, quarter: str = "Q1", marts_dir: str | None = None
) -> DataFrame:
    """Year-over-year patient comparison of one quarter: zero-filled values, signed change and
    percentage change text.
    """
    return R.quarter_comparison(_quarters(spark, data_dir, marts_dir), quarter)


def quarter_comparison_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled quarter comparison for Q1 to Q4 at once, with a ``quarter`` column."""
    return R.quarter_comparison_all(M.quarter_mart(facts_of(spark, data_dir)))


def quarter_comparison_sparse_job(spark: SparkSession, data_dir: str, quarter: str = "Q1") -> DataFrame:
    """Notebook comparison of one quarter: missing years stay NULL, changes always signed,
    ``inf``/``nan`` on a zero base.
    """
    return R.quarter_comparison_sparse(M.quarter_mart(facts_of(spark, data_dir)), quarter)


def annual_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-year patient comparison per category, zero-filled, with the same change texts as the
    quarter comparison.
    """
    return R.annual_comparison(M.category_mart(facts_of(spark, data_dir)))


def annual_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual service volume per category with the two years as columns, NULL where a year has no row,
    ordered by name.
    """
    return R.annual_volume(M.category_mart(facts_of(spark, data_dir)))


def category_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donut chart: each listed category's share and running share of the year's summed patients."""
    return R.category_share(M.category_mart(facts_of(spark, data_dir)))


def quarter_share_job(spark: SparkSession, data_dir: str, quarter: str = "Q1") -> DataFrame:
    """Donut chart shares within one quarter."""
    return R.quarter_share(M.quarter_mart(facts_of(spark, data_dir)), quarter)


def category_pct_of_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar heights: each listed category's yearly patients as a percentage of the largest value over
    both years.
    """
    return R.category_pct_of_max(M.category_mart(facts_of(spark, data_dir)))


def quarter_pct_of_max_job(spark: SparkSession, data_dir: str, quarter: str = "Q1") -> DataFrame:
    """Bar heights within one quarter."""
    return R.quarter_pct_of_max(M.quarter_mart(facts_of(spark, data_dir)), quarter)


# Trends ------------------------------------------------------------------------


def payment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of paid treatments per year and category."""
    return TR.payment_summary(facts_of(spark, data_dir))


def year_to_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and services of the year so far against the same months of the year before."""
    return TR.year_to_date(facts_of(spark, data_dir))


def volume_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service codes behind each category's change in volume, largest change first."""
    return TR.volume_drivers(facts_of(spark, data_dir))


def quarter_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the change feed restates the quarter figures."""
    return TR.quarter_restatement(facts_of(spark, data_dir), updates_of(spark, data_dir))


def figures_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and services per year and category as they stood at the start of each month."""
    return figures_history(facts_of(spark, data_dir), updates_of(spark, data_dir))


# Care ----------------------------------------------------------------------------


def clinician_workload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatments, distinct patients and services of each clinician per year."""
    return CA.clinician_workload(facts_of(spark, data_dir))


def diagnosis_followup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from a patient's first consultation to the next diagnosis."""
    return CA.diagnosis_followup(facts_of(spark, data_dir))


def reused_medical_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medical records behind more than one reported treatment, with their patients and facilities."""
    return CA.reused_medical_records(facts_of(spark, data_dir))


# Data quality -------------------------------------------------------------------


def eligibility_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct patients per year by the first eligibility check they fail (packet, validity,
    status) or ``eligible``.
    """
    return Q.eligibility_funnel(facts_of(spark, data_dir))


def fact_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: rows breaking each of nine rules per year, every rule present (0 when clean)."""
    return Q.fact_validation(facts_of(spark, data_dir))


def category_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and eligible rows per year and first service-code character as stored, flagged when it is a
    listed category.
    """
    return Q.category_profile(facts_of(spark, data_dir))


def month_quarter_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored report month per year with its quarter and row counts, to audit the Q4
    catch-all.
    """
    return Q.month_quarter_profile(facts_of(spark, data_dir))


def json_count_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year by how the service count is written in ``details`` (number, text, null, missing,
    ...) and how many convert.
    """
    return Q.json_count_profile(facts_of(spark, data_dir))


def duplicate_fact_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows identical in all 13 columns within a year, with their copy counts."""
    return Q.duplicate_fact_rows(facts_of(spark, data_dir))


def category_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why category patients do not add up to the yearly total: total, listed, unlisted-only and summed
    counts per year.
    """
    return Q.category_reconciliation(facts_of(spark, data_dir))


def late_loaded_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year and report month, with how many have a load time and how many loaded after the
    following month.
    """
    return Q.late_loaded_rows(facts_of(spark, data_dir))


def patient_id_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids stored under several spellings (case, surrounding spaces), which inflate distinct
    counts.
    """
    return Q.patient_id_variants(facts_of(spark, data_dir))


def count_quarantine_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores rows with unreadable service counts in their own table and reads it back."""
    path = out_dir or fresh_dir(spark, "count_quarantine")
    S.write_table(Q.quarantine(facts_of(spark, data_dir)), path)
    return S.read_table(spark, path)


def deduplicated_facts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the yearly tables without exact repeats (one folder per year) and reads them back."""
    path = out_dir or fresh_dir(spark, "deduplicated_facts")
    Q.deduplicated_facts(facts_of(spark, data_dir)).write.mode("overwrite").partitionBy("year").parquet(path)
    return spark.read.schema(PERIOD_SCHEMA).parquet(path).select(*PERIOD_COLUMNS)


# Change feed --------------------------------------------------------------------


def latest_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per changed record: the deciding change (latest ``updated_at``, then larger ``change_id``) and
    its number of changes.
    """
    return C.latest_changes(updates_of(spark, data_dir))


def late_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived after an earlier-arriving change of the same record made later, for auditing."""
    return C.late_changes(updates_of(spark, data_dir))


def redelivered_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change ids delivered more than once, with their copy counts."""
    return C.redelivered_changes(updates_of(spark, data_dir))


def merged_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly tables with the change feed merged in (lazy)."""
    return C.apply_updates(facts_of(spark, data_dir), updates_of(spark, data_dir))


def apply_updates_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the merged yearly tables, rows with a record id bucketed by it, and reads them back."""
    path = out_dir or fresh_dir(spark, "apply_updates")
    return merge_into_store(spark, path, updates_of(spark, data_dir), facts_of(spark, data_dir))


def merged_category_mart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Category mart over the merged tables, stored and read back."""
    mart = M.category_mart(merged_facts(spark, data_dir))
    return _stored(spark, mart, "merged_category_mart", CATEGORY_MART_SCHEMA, out_dir)


def merged_total_mart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total mart over the merged tables, stored and read back."""
    mart = M.total_mart(merged_facts(spark, data_dir))
    return _stored(spark, mart, "merged_total_mart", CATEGORY_MART_SCHEMA, out_dir)


def merged_quarter_mart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarter mart over the merged tables, stored and read back."""
    mart = M.quarter_mart(merged_facts(spark, data_dir))
    return _stored(spark, mart, "merged_quarter_mart", QUARTER_MART_SCHEMA, out_dir)


# Mart storage ---------------------------------------------------------------------

MART_NAMES = ("category", "total", "quarter")


def refresh(
    spark: SparkSession,
    data_dir: str,
    root: str,
    names: Sequence[str] = MART_NAMES,
    spec: ReportSpec = DEFAULT_SPEC,
    validate: bool = False,
) -> DataFrame:
    """Rebuilds the requested marts under ``root`` and returns the full status with timings.

    The marts become current together, and up to two earlier versions stay readable. The eligible
    rows are scanned once and reduced to the patient grain, which is checkpointed; each mart is then
    a small aggregation of it. With ``validate`` the data-quality report is stored first, as table
    ``validation``, so every row is checked before the marts are built (it groups full rows to count
    repeats, so it is off by default).
    """
    store, along = VersionStore(spark, root), {}
    if validate:
        along["validation"] = store.write(Q.fact_validation(facts_of(spark, data_dir, spec), spec), "validation")
    return publish_builds(store, _mart_builds(facts_of(spark, data_dir, spec), spec), names, along)


def _mart_builds(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> dict[str, Callable[[], DataFrame]]:
    """One build for each mart. The first one that runs reduces ``facts`` to the patient grain for all."""
    grain = cache(lambda: M.patient_grain(M.mart_rows(facts, spec)).checkpoint())
    return {name: (lambda name=name: M.marts_from_grain(grain(), spec)[name]) for name in MART_NAMES}


def daily_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges the change feed, validates the merged rows, sets unreadable ones aside and rebuilds the marts.

    Stores the merged ``tables``, their ``validation`` report, the ``quarantine`` of unreadable rows,
    the typed ``reporting`` table of all others and the three marts built on it. They become current
    together at the end. The run always starts from the yearly tables, so a rerun completes a
    stopped one. If a mart fails, the rest is still published, its files of the version before stay
    and the run raises. Returns the stored marts.
    """
    store = VersionStore(spark, out_dir or fresh_dir(spark, "daily_refresh"))
    written = {"tables": store.write(merged_facts(spark, data_dir), "tables")}
    tables = S.read_table(spark, written["tables"], PERIOD_SCHEMA)
    written["validation"] = store.write(Q.fact_validation(tables), "validation")
    written["quarantine"] = store.write(Q.quarantine(tables), "quarantine")
    written["reporting"] = store.write(readable_rows(tables), "reporting")
    builds = _mart_builds(spark.read.parquet(written["reporting"]))
    failed = publish_builds(store, builds, MART_NAMES, written).where("not written").select("mart", "error").collect()
    if failed:
        raise RuntimeError("; ".join(f"{row.mart}: {row.error}" for row in failed))
    return M.stacked_marts(dict(zip(MART_NAMES, store.read(*MART_NAMES), strict=True)))


def readable_rows(facts: DataFrame) -> DataFrame:
    """The typed rows of reports without those whose service count can't be read."""
    return reporting_rows(facts.where(~Q.unreadable_count()), strict=False)


def reporting_table_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores the merged treatments that count in reports as one typed table and reads it back."""
    store = VersionStore(spark, out_dir or fresh_dir(spark, "reporting_table"))
    store.publish({"reporting": store.write(readable_rows(merged_facts(spark, data_dir)), "reporting")})
    return store.read("reporting")[0]


def mart_rollback_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the marts of the yearly tables, then those after the change feed, and takes these back.

    Returns the marts of both versions as stored, with which one is current.
    """
    store, versions = VersionStore(spark, out_dir or fresh_dir(spark, "marts")), []
    for facts in (facts_of(spark, data_dir), merged_facts(spark, data_dir)):
        builds = _mart_builds(facts)
        versions.append(store.publish({name: store.write(builds[name](), name) for name in MART_NAMES}))
    store.make_current(versions[0])
    current, stored = store.current(), []
    for number, version in enumerate(versions, 1):
        marts = M.stacked_marts(dict(zip(MART_NAMES, store.read(*MART_NAMES, version=version), strict=True)))
        marked = F.lit(number).alias("version"), F.lit(version == current).alias("current")
        stored.append(marts.select(*marked, *marts.columns))
    return stored[0].unionByName(stored[1])


# DuckDB SQL stating the marts of the daily run: unreadable counts leave the merged rows first.
DAILY_REFRESH_SQL = C.MERGED_PERIODS_CTE.replace("\nfacts AS", "\nmerged AS") + """
facts AS (
    SELECT * FROM (
        SELECT *, trim((SELECT je.value ->> '$' FROM json_each(details) je
                        WHERE json_type(details) = 'OBJECT' AND je.key = 'К-сть послуг'
                        ORDER BY je.id DESC LIMIT 1)) AS count_text FROM merged
    ) WHERE count_text IS NULL OR try_cast(CASE WHEN regexp_full_match(count_text, '[+-]?[0-9]+') THEN count_text END AS INTEGER) IS NOT NULL
),
""" + M.GRAIN_MARTS_SQL.removeprefix(M.PERIODS_CTE)


# DuckDB SQL stating the typed rows that reports read.
REPORTING_TABLE_SQL = DAILY_REFRESH_SQL.partition("eligible_facts AS (")[0].rstrip().rstrip(",") + """
SELECT year, hash_id, patient_id, edrpou, service_number, left(service_number, 1) AS category,
       CASE WHEN report_month BETWEEN 1 AND 12 AND report_month = floor(report_month) THEN CAST(report_month AS INTEGER) END AS month,
       CASE WHEN report_month IN (1, 2, 3) THEN 'Q1' WHEN report_month IN (4, 5, 6) THEN 'Q2'
            WHEN report_month IN (7, 8, 9) THEN 'Q3' ELSE 'Q4' END AS quarter,
       CAST(count_text AS INTEGER) AS services, is_payed
FROM facts WHERE packet_number = '9' AND is_correct AND comment_text = 'Пацієнт включений до звіту'
"""


# DuckDB SQL stating the marts of both published versions, the first one current.
MART_ROLLBACK_SQL = "".join(
    f"{head}SELECT {number} AS version, {number == 1} AS current, * FROM ({sql.strip()})"
    for number, head, sql in ((1, "", M.GRAIN_MARTS_SQL), (2, "\nUNION ALL\n", C.MERGED_PERIODS_CTE + M.GRAIN_MARTS_SQL.removeprefix(M.PERIODS_CTE)))
)


# DuckDB SQL stating the same status rows: every mart stored, with its row count.
REFRESH_MARTS_SQL = (
    M.MART_ROWS_SQL
    + ",\ncategory AS (" + M.CATEGORY_MART_SELECT + "),\ntotal AS (" + M.TOTAL_MART_SELECT
    + "),\nquarter AS (" + M.QUARTER_MART_SELECT + """)
SELECT 'category' AS mart, true AS written, (SELECT count(*) FROM category) AS rows, NULL::VARCHAR AS error
UNION ALL
SELECT 'total', true, (SELECT count(*) FROM total), NULL
UNION ALL
SELECT 'quarter', true, (SELECT count(*) FROM quarter), NULL
"""
)


def refresh_marts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuilds all three marts and reports per mart whether it was stored."""
    status = refresh(spark, data_dir, out_dir or fresh_dir(spark, "marts"))
    return status.select("mart", "written", "rows", "error")


def audit_marts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuilds all three marts and reports rows, stored bytes and build seconds of each."""
    status = refresh(spark, data_dir, out_dir or fresh_dir(spark, "marts"))
    return status.filter(F.col("written")).select("mart", "rows", "bytes", "seconds")


def report_records_job(spark: SparkSession, data_dir: str, quarter: str = "Q1", out_dir: str | None = None) -> DataFrame:
    """Writes a quarter's comparison as JSON records with null fields and reads them back."""
    path = out_dir or fresh_dir(spark, "report_records")
    table = R.quarter_comparison(M.quarter_mart(facts_of(spark, data_dir)), quarter)
    S.write_records(table, path)
    return S.read_records(spark, path, table.schema).orderBy(F.asc_nulls_first("category"))


# Lake ----------------------------------------------------------------------------


def export_lake_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exports both years to the partitioned lake and reads every row back."""
    root = out_dir or fresh_dir(spark, "lake")
    L.write_lake(facts_of(spark, data_dir), root)
    return L.read_lake(spark, root)


def lake_check_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exports the lake, then lists by how many rows each folder lags behind the merged tables."""
    root = out_dir or fresh_dir(spark, "lake")
    L.write_lake(facts_of(spark, data_dir), root)
    return TR.folder_differences(L.read_lake(spark, root), merged_facts(spark, data_dir))


def lake_slice_job(
    spark: SparkSession,
    data_dir: str,
    year: str = "2025",
    service: str = "C",
    months: Sequence[int] = (1, 2, 3),
    out_dir: str | None = None,
) -> DataFrame:
    """Exports the lake, then reads one year, category and set of months from it."""
    root = out_dir or fresh_dir(spark, "lake")
    L.write_lake(facts_of(spark, data_dir), root)
    return L.read_lake(spark, root, year=year, service=service, months=months)


def quarter_mart_from_lake_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exports the lake and builds the quarter mart from the folder tree."""
    root = out_dir or fresh_dir(spark, "lake")
    L.write_lake(facts_of(spark, data_dir), root)
    return M.quarter_mart(L.read_lake(spark, root))


def refresh_lake_year(spark: SparkSession, root: str, updates: DataFrame, year: str) -> None:
    """Replaces one year of the lake by its rows after the change feed; rerunning changes nothing."""
    L.finish_swaps(spark, root)
    current = L.read_lake(spark, root, year=year)
    merged = C.apply_updates(current, updates.filter(F.col("year") == F.lit(year)))
    L.replace_lake_year(spark, merged, root, year)


def lake_refresh_year_job(
    spark: SparkSession, data_dir: str, year: str = "2026", out_dir: str | None = None
) -> DataFrame:
    """Exports the lake, rewrites one year from the merged rows and reads the tree back."""
    root = out_dir or fresh_dir(spark, "lake")
    L.write_lake(facts_of(spark, data_dir), root)
    refresh_lake_year(spark, root, updates_of(spark, data_dir), year)
    return L.read_lake(spark, root)


# Streaming -------------------------------------------------------------------------


def feed_source(data_dir: str) -> str:
    """Glob of the change-feed files in a table folder, for the file stream source."""
    return f"{data_dir.rstrip('/')}/treatment_updates*.parquet"


def change_feed_counts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the feed to the end and returns the stored distinct change and record counts."""
    out = out_dir or fresh_dir(spark, "change_feed_counts")
    start_complete(feed_counts_stream(change_stream(spark, feed_source(data_dir))), out).awaitTermination()
    return spark.read.parquet(f"{out}/result")


def daily_change_volume_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the feed to the end and returns the stored daily change volume."""
    out = out_dir or fresh_dir(spark, "daily_change_volume")
    start_complete(daily_volume_stream(change_stream(spark, feed_source(data_dir))), out).awaitTermination()
    return spark.read.parquet(f"{out}/result")


def _applied(spark: SparkSession, data_dir: str, out_dir: str | None, keep_mart: bool) -> ChangeApplier:
    applier = ChangeApplier(spark, out_dir or fresh_dir(spark, "stream_tables"), keep_mart=keep_mart)
    applier.prepare(facts_of(spark, data_dir))
    applier.start(feed_source(data_dir)).awaitTermination()
    return applier


def stream_apply_updates_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the feed into the stored tables and returns them once caught up."""
    return _applied(spark, data_dir, out_dir, keep_mart=False).stored_tables()


def stream_lake_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keeps the partitioned lake current while the change feed streams in; returns the lake read back."""
    root = out_dir or fresh_dir(spark, "stream_lake")
    applier = ChangeApplier(spark, f"{root}/tables", lake_root=f"{root}/lake", keep_mart=False)
    applier.prepare(facts_of(spark, data_dir))
    applier.start(feed_source(data_dir)).awaitTermination()
    return L.read_lake(spark, f"{root}/lake")


def stream_quarter_mart_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the feed while keeping the stored quarter mart current; returns the mart."""
    return _applied(spark, data_dir, out_dir, keep_mart=True).stored_mart()


# Source database -------------------------------------------------------------------


def warehouse_download(
    spark: SparkSession,
    url: str,
    tables: dict[str, str],
    lake_root: str,
    properties: dict[str, str] | None = None,
    portions: int = 64,
) -> None:
    """Copies the yearly tables from the source database into the partitioned lake.

    ``tables`` maps a year label to a database table. Each table is read in
    ``portions`` parallel, disjoint portions, and only the lake folders that
    receive rows are replaced.
    """
    L.write_lake(read_database_periods(spark, url, tables, properties, portions), lake_root)
