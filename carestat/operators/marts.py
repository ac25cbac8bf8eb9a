"""Exact distinct-patient and service-volume marts at three grains.

Every grain is counted from the fact rows: distinct counts do not add up, so
quarters are never summed into years nor categories into the total. A NULL
patient is not counted, but its services are summed.

Shuffle shape: Spark plans ``count_distinct`` with ``sum`` as a partial
aggregate keyed by (grain, patient_id), a shuffle on those keys, then a small
shuffle on the grain alone. The first shuffle is keyed by the patient, so few
categories or one hot facility do not limit parallelism, and map-side
combining collapses a patient's repeated visits before they leave the task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestat.functions.literals import literal_frame
from carestat.operators.reporting import reporting_rows
from carestat.spec import DEFAULT_SPEC, TOTAL_LABEL, ReportSpec

CATEGORY_KEYS = ["year", "category"]
QUARTER_KEYS = ["year", "category", "quarter"]


def mart_rows(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC, strict: bool = True) -> DataFrame:
    """Eligible rows reduced to what the marts need.

    Columns: year, category, quarter, patient_id, services. The filter comes
    first, so an unreadable count in an ineligible row never raises; in an
    eligible row it fails the job (``strict``) or gives NULL.
    """
    return reporting_rows(facts, spec, strict).select("year", "category", "quarter", "patient_id", "services")


def exact_measures() -> list[Column]:
    """Distinct non-NULL patients and the service sum, 0 when nothing is summed."""
    return [
        F.count_distinct("patient_id").alias("patients"),
        F.coalesce(F.sum("services"), F.lit(0)).cast("long").alias("services"),
    ]


def approx_measures() -> list[Column]:
    """Patient estimate from one fixed-size sketch per group (about 1% error), with exact services."""
    hashed = F.when(F.col("patient_id").isNotNull(), F.xxhash64("patient_id"))
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, 14)), F.lit(0))
    return [
        estimate.cast("double").alias("patients_estimate"),
        F.coalesce(F.sum("services"), F.lit(0)).cast("long").alias("services"),
    ]


def years_frame(df: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per declared report year (a literal of ``len(spec.years)`` rows)."""
    schema = T.StructType([T.StructField("year", T.StringType())])
    return literal_frame(df.sparkSession, [(y,) for y in spec.years], schema)


def summarize(rows: DataFrame, keys: list[str], measures: list[Column] | None = None) -> DataFrame:
    """Groups mart rows by ``keys`` with the exact measures unless others are given."""
    return rows.groupBy(*keys).agg(*(measures or exact_measures()))


def summarize_total(
    rows: DataFrame, spec: ReportSpec = DEFAULT_SPEC, measures: list[Column] | None = None
) -> DataFrame:
    """One ``ALL`` row per declared year, also for a year without eligible rows.

    Grouping alone drops empty years, so the aggregate is left-joined from
    the declared years and gaps become 0.
    """
    agg = rows.groupBy("year").agg(*(measures or exact_measures()))
    value_cols = [c for c in agg.columns if c != "year"]
    joined = years_frame(rows, spec).join(agg, "year", "left")
    return joined.select(
        "year",
        F.lit(TOTAL_LABEL).alias("category"),
        *[F.coalesce(F.col(c), F.lit(0).cast(agg.schema[c].dataType)).alias(c) for c in value_cols],
    )


def category_mart(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Patients and services per year and category; a NULL category is its own group."""
    return summarize(mart_rows(facts, spec), CATEGORY_KEYS)


def total_mart(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Patients and services per year over all eligible rows, labelled ``ALL``."""
    return summarize_total(mart_rows(facts, spec), spec)


def quarter_mart(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Patients and services per year, category and quarter."""
    return summarize(mart_rows(facts, spec), QUARTER_KEYS)


def patient_grain(rows: DataFrame) -> DataFrame:
    """Mart rows pre-aggregated to one row per (year, category, quarter, patient).

    This is the finest grain any mart needs. It is usually far smaller than
    the facts, so the three marts can be derived from it after one scan and
    one shuffle of the facts.
    """
    return rows.groupBy(*QUARTER_KEYS, "patient_id").agg(F.sum("services").alias("services"))


def marts_from_grain(grain: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> dict[str, DataFrame]:
    """The category, total and quarter marts from :func:`patient_grain` output.

    At the quarter grain every (grain, patient) row is already unique, so a
    plain count replaces the distinct count there.
    """
    quarter = grain.groupBy(*QUARTER_KEYS).agg(
        F.count("patient_id").alias("patients"),
        F.coalesce(F.sum("services"), F.lit(0)).cast("long").alias("services"),
    )
    return {
        "category": summarize(grain, CATEGORY_KEYS),
        "total": summarize_total(grain, spec),
        "quarter": quarter,
    }


def category_and_total(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Category rows and yearly totals (category ``ALL``) from one scan with grouping sets.

    Totals are told apart by ``grouping_id``, never by a NULL category, which
    is a real group. A year without eligible rows has no total here; the
    dashboard grids fill it with 0.
    """
    both = (
        mart_rows(facts, spec)
        .groupingSets([["year", "category"], ["year"]], "year", "category")
        .agg(*exact_measures(), F.grouping_id().alias("level"))
    )
    category = F.when(F.col("level") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("category"))
    return both.select("year", category.alias("category"), "patients", "services")


def patient_retention(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per category (and ``ALL``): patients served in both years, only in the base year, only in the current.

    It splits the year-over-year change in distinct patients into retained,
    lost and new patients: base-year patients = both + base_only, current
    = both + current_only. Rows are reduced to distinct (category, patient,
    year) first, then each (category, patient) is classified, so the
    shuffles are keyed by patient and a hot category is spread over tasks.
    """
    rows = mart_rows(facts, spec).filter(F.col("patient_id").isNotNull())
    seen = rows.select(
        F.explode(F.array("category", F.lit(TOTAL_LABEL))).alias("category"), "patient_id", "year"
    ).filter(F.col("year").isin(*spec.years))
    per_patient = seen.groupBy("category", "patient_id").agg(
        F.max((F.col("year") == F.lit(spec.base_year)).cast("int")).alias("in_base"),
        F.max((F.col("year") == F.lit(spec.current_year)).cast("int")).alias("in_current"),
    )
    return per_patient.groupBy("category").agg(
        F.count(F.when((F.col("in_base") == 1) & (F.col("in_current") == 1), 1)).alias("both_years"),
        F.count(F.when((F.col("in_base") == 1) & (F.col("in_current") == 0), 1)).alias("base_only"),
        F.count(F.when((F.col("in_base") == 0) & (F.col("in_current") == 1), 1)).alias("current_only"),
    )


def grain_marts(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """All three grains in one frame with a ``level`` column.

    The three branches share one fact scan and one shuffle: the plan reuses
    the exchange under :func:`patient_grain`.
    """
    return stacked_marts(marts_from_grain(patient_grain(mart_rows(facts, spec)), spec))


def stacked_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """The ``total``, ``category`` and ``quarter`` marts in one frame with a ``level`` column."""
    no_quarter = F.lit(None).cast("string").alias("quarter")
    return (
        marts["total"]
        .select(F.lit("total").alias("level"), "year", "category", no_quarter, "patients", "services")
        .unionByName(
            marts["category"].select(
                F.lit("category").alias("level"), "year", "category", no_quarter, "patients", "services"
            )
        )
        .unionByName(
            marts["quarter"].select(
                F.lit("quarter").alias("level"), "year", "category", "quarter", "patients", "services"
            )
        )
    )


def approx_category_mart(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Category mart with a patient estimate. No patient id is shuffled."""
    return mart_rows(facts, spec).groupBy(*CATEGORY_KEYS).agg(*approx_measures())


def approx_quarter_mart(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Quarter mart with a patient estimate."""
    return mart_rows(facts, spec).groupBy(*QUARTER_KEYS).agg(*approx_measures())


def approx_total_mart(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Total mart with a patient estimate; empty years give 0."""
    per_year = mart_rows(facts, spec).groupBy("year").agg(*approx_measures())
    joined = years_frame(facts, spec).join(per_year, "year", "left")
    return joined.select(
        "year",
        F.lit(TOTAL_LABEL).alias("category"),
        F.coalesce("patients_estimate", F.lit(0.0)).alias("patients_estimate"),
        F.coalesce("services", F.lit(0)).cast("long").alias("services"),
    )


def facility_code(edrpou: Column | str = "edrpou") -> Column:
    """Facility registry code as 8 digits: an all-digit code that lost leading zeros is padded.

    Other values are kept as stored; NULL stays NULL.
    """
    c = F.col(edrpou) if isinstance(edrpou, str) else edrpou
    return F.when(c.rlike("^[0-9]{1,7}$"), F.lpad(c, 8, "0")).otherwise(c)


def facility_mart(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Patients and services per year and facility over eligible rows.

    Codes that lost their leading zero are joined with their padded form. One
    facility can hold a large share of all rows; the distinct count is still
    shuffled by (year, facility, patient) after map-side combining, so that
    facility's rows are spread over many tasks.
    """
    rows = reporting_rows(facts, spec).select("year", facility_code("edrpou").alias("edrpou"), "patient_id", "services")
    return summarize(rows, ["year", "edrpou"])


def monthly_mart(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Patients and services per year, category and report month over eligible rows.

    ``month`` is the report month when it is a whole number 1 to 12, else
    NULL, which is its own group.
    """
    return summarize(reporting_rows(facts, spec), ["year", "category", "month"])


# DuckDB SQL stating the same results, over views treatments_2025 and treatments_2026, built
# from pieces so that the change-feed module can put merged rows under the
# same mart queries. PERIODS_CTE names both tables' rows ``facts``;
# MART_ROWS_CTE keeps the eligible ones with category, quarter and the
# last-key service count as ``mart_rows``.
PERIODS_CTE = """
WITH facts AS (
    SELECT '2025' AS year, * FROM treatments_2025
    UNION ALL
    SELECT '2026' AS year, * FROM treatments_2026
),
"""

MART_ROWS_CTE = """
eligible_facts AS (
    SELECT * FROM facts
    WHERE packet_number = '9' AND is_correct
      AND comment_text = 'Пацієнт включений до звіту'
),
mart_rows AS (
    SELECT year,
           left(service_number, 1) AS category,
           CASE WHEN report_month IN (1, 2, 3) THEN 'Q1'
                WHEN report_month IN (4, 5, 6) THEN 'Q2'
                WHEN report_month IN (7, 8, 9) THEN 'Q3'
                ELSE 'Q4' END AS quarter,
           patient_id,
           CAST(trim((SELECT je.value ->> '$' FROM json_each(details) je
                      WHERE json_type(details) = 'OBJECT' AND je.key = 'К-сть послуг'
                      ORDER BY je.id DESC LIMIT 1)) AS INTEGER) AS services
    FROM eligible_facts
)
"""

MART_ROWS_SQL = PERIODS_CTE + MART_ROWS_CTE

CATEGORY_MART_SELECT = """
SELECT year, category, count(DISTINCT patient_id) AS patients,
       CAST(coalesce(sum(services), 0) AS BIGINT) AS services
FROM mart_rows GROUP BY year, category
"""

QUARTER_MART_SELECT = """
SELECT year, category, quarter, count(DISTINCT patient_id) AS patients,
       CAST(coalesce(sum(services), 0) AS BIGINT) AS services
FROM mart_rows GROUP BY year, category, quarter
"""

TOTAL_MART_SELECT = """
SELECT y.year, 'ALL' AS category, coalesce(a.patients, 0) AS patients,
       coalesce(a.services, 0) AS services
FROM (VALUES ('2025'), ('2026')) y(year)
LEFT JOIN (SELECT year, count(DISTINCT patient_id) AS patients,
                  CAST(coalesce(sum(services), 0) AS BIGINT) AS services
           FROM mart_rows GROUP BY year) a ON a.year = y.year
"""

CATEGORY_MART_SQL = MART_ROWS_SQL + CATEGORY_MART_SELECT
QUARTER_MART_SQL = MART_ROWS_SQL + QUARTER_MART_SELECT
TOTAL_MART_SQL = MART_ROWS_SQL + TOTAL_MART_SELECT

GRAIN_MARTS_SQL = (
    MART_ROWS_SQL
    + """
SELECT 'total' AS level, y.year, 'ALL' AS category, NULL::VARCHAR AS quarter,
       coalesce(a.patients, 0) AS patients, coalesce(a.services, 0) AS services
FROM (VALUES ('2025'), ('2026')) y(year)
LEFT JOIN (SELECT year, count(DISTINCT patient_id) AS patients,
                  CAST(coalesce(sum(services), 0) AS BIGINT) AS services
           FROM mart_rows GROUP BY year) a ON a.year = y.year
UNION ALL
SELECT 'category', year, category, NULL, count(DISTINCT patient_id),
       CAST(coalesce(sum(services), 0) AS BIGINT)
FROM mart_rows GROUP BY year, category
UNION ALL
SELECT 'quarter', year, category, quarter, count(DISTINCT patient_id),
       CAST(coalesce(sum(services), 0) AS BIGINT)
FROM mart_rows GROUP BY year, category, quarter
"""
)

# Eligible rows of both years with the last-key service count, for reports
# keyed by other columns than the marts.
ELIGIBLE_COUNTS_SQL = """
WITH facts AS (
    SELECT '2025' AS year, * FROM treatments_2025
    UNION ALL
    SELECT '2026' AS year, * FROM treatments_2026
),
counted AS (
    SELECT *,
           CAST(trim((SELECT je.value ->> '$' FROM json_each(details) je
                      WHERE json_type(details) = 'OBJECT' AND je.key = 'К-сть послуг'
                      ORDER BY je.id DESC LIMIT 1)) AS INTEGER) AS services
    FROM facts
    WHERE packet_number = '9' AND is_correct
      AND comment_text = 'Пацієнт включений до звіту'
)
"""

FACILITY_MART_SQL = (
    ELIGIBLE_COUNTS_SQL
    + """
SELECT year,
       CASE WHEN regexp_full_match(edrpou, '[0-9]{1,7}') THEN lpad(edrpou, 8, '0') ELSE edrpou END AS edrpou,
       count(DISTINCT patient_id) AS patients,
       CAST(coalesce(sum(services), 0) AS BIGINT) AS services
FROM counted GROUP BY 1, 2
"""
)

MONTHLY_MART_SQL = (
    ELIGIBLE_COUNTS_SQL
    + """
SELECT year, left(service_number, 1) AS category,
       CASE WHEN report_month BETWEEN 1 AND 12 AND report_month = floor(report_month)
            THEN CAST(report_month AS INTEGER) END AS month,
       count(DISTINCT patient_id) AS patients,
       CAST(coalesce(sum(services), 0) AS BIGINT) AS services
FROM counted GROUP BY 1, 2, 3
"""
)

PATIENT_RETENTION_SQL = (
    MART_ROWS_SQL
    + """,
seen AS (
    SELECT DISTINCT category, patient_id, year FROM mart_rows WHERE patient_id IS NOT NULL
    UNION
    SELECT DISTINCT 'ALL', patient_id, year FROM mart_rows WHERE patient_id IS NOT NULL
),
per_patient AS (
    SELECT category, patient_id,
           bool_or(year = '2025') AS in_base, bool_or(year = '2026') AS in_current
    FROM seen GROUP BY category, patient_id
)
SELECT category,
       count(*) FILTER (WHERE in_base AND in_current) AS both_years,
       count(*) FILTER (WHERE in_base AND NOT in_current) AS base_only,
       count(*) FILTER (WHERE in_current AND NOT in_base) AS current_only
FROM per_patient GROUP BY category
"""
)

ELIGIBLE_ROWS_SQL = """
WITH facts AS (
    SELECT '2025' AS year, * FROM treatments_2025
    UNION ALL
    SELECT '2026' AS year, * FROM treatments_2026
)
SELECT * FROM facts
WHERE packet_number = '9' AND is_correct AND comment_text = 'Пацієнт включений до звіту'
"""

READ_PERIODS_SQL = """
SELECT '2025' AS year, * FROM treatments_2025
UNION ALL
SELECT '2026' AS year, * FROM treatments_2026
"""
