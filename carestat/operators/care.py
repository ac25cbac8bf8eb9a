"""How care is delivered: follow-up of consultations, workload of clinicians, reused medical records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestat.functions.expressions import category_of, normalized_id, row_digest, service_count, whole_month
from carestat.operators.eligibility import eligible
from carestat.operators.marts import PERIODS_CTE, exact_measures, facility_code
from carestat.spec import DEFAULT_SPEC, PERIOD_COLUMNS, ReportSpec

#: Service categories: consultations, and laboratory or instrumental diagnoses.
CONSULTATION, DIAGNOSES = "C", ("L", "I")


def _listed(ids: str) -> Column:
    """One row for each different id of a list; none for a NULL or empty list."""
    return F.explode(F.array_distinct(F.array_compact(ids)))


def clinician_workload(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Treatments, distinct patients and services per year and clinician.

    A treatment counts in full for each clinician in its list. Patients are shuffled by clinician and
    patient after combining, so a clinician with very many treatments is spread over many tasks.
    """
    rows = eligible(facts, spec).select(
        "year", "patient_id", service_count("details", spec.count_key).alias("services"), _listed("performer_list").alias("performer_id")
    )
    return rows.groupBy("year", "performer_id").agg(F.count("*").alias("treatments"), *exact_measures())


def diagnosis_followup(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Patients by the month of their first consultation and the months until a diagnosis followed.

    Both years are one timeline. A diagnosis in the month of the consultation follows after 0 months.
    Spellings of a patient's id that differ in case or surrounding spaces are one patient.
    """
    category, year = category_of("service_number"), F.array_position(F.array(*map(F.lit, spec.years)), F.col("year"))
    rows = eligible(facts, spec).select(
        normalized_id("patient_id").alias("patient"), (year * 12 + whole_month("report_month") - 13).cast("int").alias("month"), category.alias("category")
    )
    # A patient has at most one entry for each month.
    patients = rows.where("patient IS NOT NULL AND month IS NOT NULL").groupBy("patient").agg(
        F.min(F.when(F.col("category") == CONSULTATION, F.col("month"))).alias("start"),
        F.collect_set(F.when(F.col("category").isin(*DIAGNOSES), F.col("month"))).alias("diagnoses"),
    )
    followed = F.array_min(F.filter("diagnoses", lambda month: month >= F.col("start"))) - F.col("start")
    counted = patients.where("start IS NOT NULL").groupBy("start", followed.alias("months_to_diagnosis")).agg(F.count("*").alias("patients"))
    start_year = F.element_at(F.array(*map(F.lit, spec.years)), F.floor(F.col("start") / 12).cast("int") + 1)
    return counted.select(start_year.alias("start_year"), (F.col("start") % 12 + 1).alias("start_month"), "months_to_diagnosis", "patients")


def reused_medical_records(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Medical records that at least two reported treatments list, with who claimed them.

    Exact copies of a row count once. Returns ``record_id``, its treatments in both years, and its
    distinct patients and facilities in normal form.
    """
    rows = eligible(facts, spec).select(
        "year",
        F.array_distinct(F.array_compact("emz_list")).alias("records"),
        normalized_id("patient_id").alias("patient"),
        facility_code("edrpou").alias("facility"),
        row_digest(PERIOD_COLUMNS).alias("digest"),
    )
    claims = rows.where(F.size("records") > 0).dropDuplicates(["year", "digest"]).select("year", "patient", "facility", F.explode("records").alias("record_id"))
    counted = claims.groupBy("record_id").agg(
        F.count_if(F.col("year") == spec.base_year).alias("base_treatments"),
        F.count_if(F.col("year") == spec.current_year).alias("current_treatments"),
        F.count_distinct("patient").alias("patients"),
        F.count_distinct("facility").alias("facilities"),
    )
    return counted.where("base_treatments + current_treatments > 1")


# DuckDB SQL stating the same results, over the views treatments_2025 and treatments_2026.
_ELIGIBLE_CTE = PERIODS_CTE + """
counted AS (
    SELECT * FROM facts WHERE packet_number = '9' AND is_correct AND comment_text = 'Пацієнт включений до звіту'
)
"""

CLINICIAN_WORKLOAD_SQL = _ELIGIBLE_CTE + """,
listed AS (
    SELECT year, patient_id, unnest(list_distinct(performer_list)) AS performer_id,
           CAST(trim((SELECT je.value ->> '$' FROM json_each(details) je
                      WHERE json_type(details) = 'OBJECT' AND je.key = 'К-сть послуг'
                      ORDER BY je.id DESC LIMIT 1)) AS INTEGER) AS services
    FROM counted
)
SELECT year, performer_id, count(*) AS treatments, count(DISTINCT patient_id) AS patients,
       CAST(coalesce(sum(services), 0) AS BIGINT) AS services
FROM listed WHERE performer_id IS NOT NULL GROUP BY year, performer_id
"""

DIAGNOSIS_FOLLOWUP_SQL = _ELIGIBLE_CTE + """,
visits AS (
    SELECT lower(regexp_replace(patient_id, '^\\s+|\\s+$', '', 'g')) AS patient, left(service_number, 1) AS category,
           (CAST(year AS INTEGER) - 2025) * 12 + CAST(report_month AS INTEGER) - 1 AS month
    FROM counted
    WHERE patient_id IS NOT NULL AND report_month BETWEEN 1 AND 12 AND report_month = floor(report_month)
),
starts AS (SELECT patient, min(month) AS start FROM visits WHERE category = 'C' GROUP BY patient),
followed AS (
    SELECT s.patient, s.start, min(v.month) - s.start AS months
    FROM starts s LEFT JOIN visits v ON v.patient = s.patient AND v.category IN ('L', 'I') AND v.month >= s.start
    GROUP BY s.patient, s.start
)
SELECT CAST(2025 + start // 12 AS VARCHAR) AS start_year, start % 12 + 1 AS start_month, months AS months_to_diagnosis, count(*) AS patients
FROM followed GROUP BY start, months
"""

REUSED_MEDICAL_RECORDS_SQL = _ELIGIBLE_CTE + """,
claims AS (
    SELECT year, unnest(list_distinct(emz_list)) AS record_id,
           lower(regexp_replace(patient_id, '^\\s+|\\s+$', '', 'g')) AS patient,
           CASE WHEN regexp_full_match(edrpou, '[0-9]{1,7}') THEN lpad(edrpou, 8, '0') ELSE edrpou END AS facility
    FROM (SELECT DISTINCT * FROM counted)
)
SELECT record_id, count(*) FILTER (WHERE year = '2025') AS base_treatments,
       count(*) FILTER (WHERE year = '2026') AS current_treatments,
       count(DISTINCT patient) AS patients, count(DISTINCT facility) AS facilities
FROM claims WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1
"""
