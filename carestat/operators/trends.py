"""What moved between the two report years, and what the change feed moved afterwards.

Each function reads the facts once and shuffles them by patient, service code or record after
map-side combining, so a large category or facility is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestat.functions.expressions import (
    category_of,
    delta_text,
    pct_text,
    quarter_of,
    row_digest,
    service_count,
    whole_month,
)
from carestat.operators.changes import MERGED_PERIODS_CTE, RECORD_KEYS, deciding_changes
from carestat.operators.eligibility import eligible
from carestat.operators.marts import MART_ROWS_SQL, PERIODS_CTE, QUARTER_KEYS, years_frame
from carestat.operators.reporting import reporting_rows
from carestat.spec import DEFAULT_SPEC, PERIOD_COLUMNS, TOTAL_LABEL, ReportSpec


def _sum_where(condition: Column, value: str) -> Column:
    """Sum of ``value`` over the rows that meet ``condition``, 0 without any."""
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("long")


def payment_summary(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Paid, unpaid and unmarked treatments per year and category, with the paid share.

    Every declared year also has an ``ALL`` row, whose share is NULL if the year has no treatments.
    """
    marks = {"paid": F.col("is_payed"), "unpaid": ~F.col("is_payed"), "unmarked": F.col("is_payed").isNull()}
    names = ["treatments", *marks]
    counted = (
        reporting_rows(facts, spec)
        .groupBy("year", "category")
        .agg(F.count("*").alias("treatments"), *[F.count_if(mark).alias(name) for name, mark in marks.items()])
    )
    both = counted.withColumn("category", F.explode(F.array("category", F.lit(TOTAL_LABEL))))
    none = years_frame(facts, spec).select("year", F.lit(TOTAL_LABEL).alias("category"), *[F.lit(0).cast("long").alias(name) for name in names])
    summed = both.unionByName(none).groupBy("year", "category").agg(*[F.sum(name).alias(name) for name in names])
    return summed.withColumn("paid_pct", F.try_divide(F.lit(100.0) * F.col("paid"), F.col("treatments")))


def year_to_date(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Patients and services from January up to each month, this year and in the same months before.

    A patient counts from the first month with a visit on, so running totals never count one twice.
    Months run to the latest one of the current year; rows without a whole month are left out.
    """
    rows = reporting_rows(facts, spec).where("month is not null")
    visits = rows.groupBy("year", "category", "month", "patient_id").agg(F.sum("services").alias("services"))
    visits = visits.withColumn("category", F.explode(F.array("category", F.lit(TOTAL_LABEL))))
    first = visits.where("patient_id is not null").groupBy("year", "category", "patient_id").agg(F.min("month").alias("month"))
    joined = first.groupBy("year", "category", "month").agg(F.count("*").alias("patients"))
    monthly = visits.groupBy("year", "category", "month").agg(F.coalesce(F.sum("services"), F.lit(0)).alias("services"))
    # At most one row for each year, category and month. It is read twice.
    monthly = monthly.join(joined, [monthly[c].eqNullSafe(joined[c]) for c in joined.columns[:3]], "left").select(monthly["*"], "patients").checkpoint()

    last = monthly.where(F.col("year") == spec.current_year).agg(F.max("month")).first()[0]
    upto = F.explode(F.sequence(F.lit(1), F.lit(last).cast("int")))
    spread = monthly.where(F.col("month") <= F.lit(last).cast("int")).select("*", upto.alias("upto"))
    base, current = ((F.col("year") == year) & (F.col("month") <= F.col("upto")) for year in spec.years)
    return (
        spread.groupBy("category", F.col("upto").alias("month"))
        .agg(
            _sum_where(base, "patients").alias("base_patients"),
            _sum_where(current, "patients").alias("current_patients"),
            _sum_where(base, "services").alias("base_services"),
            _sum_where(current, "services").alias("current_services"),
        )
        .withColumn("delta_text", delta_text("base_patients", "current_patients"))
        .withColumn("delta_pct_text", pct_text("base_patients", "current_patients"))
    )


def volume_drivers(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Service codes ranked within their category by how much their volume changed.

    Codes are compared as stored. The ranking sorts one row per code.
    """
    codes = reporting_rows(facts, spec).groupBy("service_number").agg(
        _sum_where(F.col("year") == spec.base_year, "services").alias("base_services"),
        _sum_where(F.col("year") == spec.current_year, "services").alias("current_services"),
    )
    codes = codes.withColumn("change", F.col("current_services") - F.col("base_services"))
    codes = codes.select(category_of("service_number").alias("category"), *codes.columns)
    largest = Window.partitionBy("category").orderBy(F.abs("change").desc(), "service_number")
    return codes.withColumn("position", F.row_number().over(largest))


def quarter_restatement(facts: DataFrame, updates: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Quarter figures before and after the change feed, and patients who joined or left.

    Rows without a change count on both sides, changed rows only before and their new versions only
    after, so the facts are read and aggregated once and not once per side.
    """
    decided = deciding_changes(updates)
    changed = decided.select(*RECORD_KEYS, F.lit(True).alias("changed"))
    stored = facts.join(changed, RECORD_KEYS, "left").select(*PERIOD_COLUMNS, F.lit(True).alias("before"), F.col("changed").isNull().alias("after"))
    new = decided.where("op <> 'D'").select(*PERIOD_COLUMNS, F.lit(False).alias("before"), F.lit(True).alias("after"))
    rows = eligible(stored.unionByName(new), spec).select(
        "year",
        category_of("service_number").alias("category"),
        quarter_of("report_month").alias("quarter"),
        "patient_id",
        "before",
        "after",
        service_count("details", spec.count_key).alias("services"),
    )
    patients = rows.groupBy(*QUARTER_KEYS, "patient_id").agg(
        F.max("before").alias("before"),
        F.max("after").alias("after"),
        _sum_where(F.col("before"), "services").alias("services_before"),
        _sum_where(F.col("after"), "services").alias("services_after"),
    )
    known = F.col("patient_id").isNotNull()
    return patients.groupBy(*QUARTER_KEYS).agg(
        F.count_if(known & F.col("before")).alias("patients_before"),
        F.count_if(known & F.col("after")).alias("patients_after"),
        F.count_if(known & F.col("after") & ~F.col("before")).alias("patients_joined"),
        F.count_if(known & F.col("before") & ~F.col("after")).alias("patients_left"),
        F.sum("services_before").alias("services_before"),
        F.sum("services_after").alias("services_after"),
    )


def folder_differences(tree: DataFrame, current: DataFrame) -> DataFrame:
    """Rows by which the stored ``tree`` differs from the ``current`` tables, per year, category and month.

    Rows are compared with all their columns, each copy with one copy. Only a digest of each row is
    shuffled.
    """

    def rows(side: DataFrame, in_tree: int) -> DataFrame:
        return side.select(
            "year",
            category_of("service_number").alias("category"),
            whole_month("report_month").alias("month"),
            row_digest(PERIOD_COLUMNS).alias("digest"),
            F.lit(in_tree).alias("in_tree"),
        )

    keys = ["year", "category", "month"]
    counted = rows(tree, 1).unionByName(rows(current, 0)).groupBy(*keys, "digest").agg(
        F.sum("in_tree").alias("lake"), F.sum(1 - F.col("in_tree")).alias("table")
    )
    compared = counted.groupBy(*keys).agg(
        F.sum("lake").alias("lake_rows"),
        F.sum("table").alias("table_rows"),
        F.sum(F.greatest(F.col("table") - F.col("lake"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("lake") - F.col("table"), F.lit(0))).alias("extra_rows"),
    )
    return compared.withColumn("up_to_date", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))


# DuckDB SQL stating the same results, over the views treatments_2025, treatments_2026 and
# treatment_updates.
PAYMENT_SUMMARY_SQL = (
    PERIODS_CTE
    + """
counted AS (
    SELECT year, left(service_number, 1) AS category, is_payed FROM facts
    WHERE packet_number = '9' AND is_correct AND comment_text = 'Пацієнт включений до звіту'
),
labelled AS (
    SELECT year, category, is_payed, 1 AS one FROM counted
    UNION ALL SELECT year, 'ALL', is_payed, 1 FROM counted
    UNION ALL SELECT '2025', 'ALL', NULL, 0
    UNION ALL SELECT '2026', 'ALL', NULL, 0
)
SELECT year, category, sum(one)::BIGINT AS treatments,
       count(*) FILTER (WHERE is_payed) AS paid,
       count(*) FILTER (WHERE NOT is_payed) AS unpaid,
       count(*) FILTER (WHERE is_payed IS NULL AND one = 1) AS unmarked,
       100.0::DOUBLE * count(*) FILTER (WHERE is_payed) / nullif(sum(one), 0) AS paid_pct
FROM labelled GROUP BY year, category
"""
)

# ``mart_rows`` leaves the month and the service code out, so they are added to its columns.
_CODED_ROWS_SQL = MART_ROWS_SQL.replace("patient_id,\n", "patient_id, report_month, service_number,\n")

YEAR_TO_DATE_SQL = (
    _CODED_ROWS_SQL
    + """,
monthly AS (
    SELECT * FROM mart_rows WHERE report_month BETWEEN 1 AND 12 AND report_month = floor(report_month)
),
both_levels AS (
    SELECT year, category, report_month, patient_id, services FROM monthly
    UNION ALL SELECT year, 'ALL', report_month, patient_id, services FROM monthly
),
months AS (
    SELECT unnest(range(1, (SELECT max(report_month)::INTEGER + 1 FROM monthly WHERE year = '2026')))::INTEGER AS month
),
groups AS (
    SELECT DISTINCT category FROM both_levels WHERE report_month <= (SELECT max(month) FROM months)
),
totals AS (
    SELECT g.category, m.month,
           count(DISTINCT patient_id) FILTER (WHERE year = '2025') AS b,
           count(DISTINCT patient_id) FILTER (WHERE year = '2026') AS c,
           coalesce(sum(services) FILTER (WHERE year = '2025'), 0)::BIGINT AS base_services,
           coalesce(sum(services) FILTER (WHERE year = '2026'), 0)::BIGINT AS current_services
    FROM groups g CROSS JOIN months m
    LEFT JOIN both_levels r ON r.category IS NOT DISTINCT FROM g.category AND r.report_month <= m.month
    GROUP BY g.category, m.month
)
SELECT category, month, b AS base_patients, c AS current_patients, base_services, current_services,
       CASE WHEN c > b THEN '+' ELSE '' END || (c - b)::VARCHAR AS delta_text,
       CASE WHEN b = 0 THEN 'N/A'
            ELSE CASE WHEN c > b THEN '+' ELSE '' END
                 || printf('%.1f', round_even((c - b)::DOUBLE / b * 100 * 10, 0) / 10) || '%' END AS delta_pct_text
FROM totals
"""
)

VOLUME_DRIVERS_SQL = (
    _CODED_ROWS_SQL
    + """,
codes AS (
    SELECT category, service_number,
           coalesce(sum(services) FILTER (WHERE year = '2025'), 0)::BIGINT AS base_services,
           coalesce(sum(services) FILTER (WHERE year = '2026'), 0)::BIGINT AS current_services
    FROM mart_rows GROUP BY category, service_number
)
SELECT *, current_services - base_services AS change,
       row_number() OVER (PARTITION BY category
                          ORDER BY abs(current_services - base_services) DESC, service_number)::INTEGER AS position
FROM codes
"""
)

# The mart query runs over the stored rows (``periods``) and again over the merged ones (``facts``).
QUARTER_RESTATEMENT_SQL = (
    MERGED_PERIODS_CTE
    + """
sides AS (
    SELECT *, true AS before FROM periods UNION ALL SELECT *, false FROM facts
),
counted AS (
    SELECT before, year, left(service_number, 1) AS category,
           CASE WHEN report_month IN (1, 2, 3) THEN 'Q1' WHEN report_month IN (4, 5, 6) THEN 'Q2'
                WHEN report_month IN (7, 8, 9) THEN 'Q3' ELSE 'Q4' END AS quarter,
           patient_id,
           CAST(trim((SELECT je.value ->> '$' FROM json_each(details) je
                      WHERE json_type(details) = 'OBJECT' AND je.key = 'К-сть послуг'
                      ORDER BY je.id DESC LIMIT 1)) AS INTEGER) AS services
    FROM sides
    WHERE packet_number = '9' AND is_correct AND comment_text = 'Пацієнт включений до звіту'
),
patients AS (
    SELECT year, category, quarter, patient_id, bool_or(before) AS was, bool_or(NOT before) AS stays,
           sum(services) FILTER (WHERE before) AS services_before,
           sum(services) FILTER (WHERE NOT before) AS services_after
    FROM counted GROUP BY ALL
)
SELECT year, category, quarter,
       count(patient_id) FILTER (WHERE was) AS patients_before,
       count(patient_id) FILTER (WHERE stays) AS patients_after,
       count(patient_id) FILTER (WHERE stays AND NOT was) AS patients_joined,
       count(patient_id) FILTER (WHERE was AND NOT stays) AS patients_left,
       coalesce(sum(services_before), 0)::BIGINT AS services_before,
       coalesce(sum(services_after), 0)::BIGINT AS services_after
FROM patients GROUP BY year, category, quarter
"""
)

FOLDER_DIFFERENCES_SQL = (
    MERGED_PERIODS_CTE
    + """
sides AS (
    SELECT p AS record, year, service_number, report_month, 1 AS lake FROM periods p
    UNION ALL SELECT f, year, service_number, report_month, 0 FROM facts f
),
counted AS (
    SELECT year, left(service_number, 1) AS category,
           CASE WHEN report_month BETWEEN 1 AND 12 AND report_month = floor(report_month)
                THEN report_month::INTEGER END AS month,
           record, sum(lake) AS l, sum(1 - lake) AS t
    FROM sides GROUP BY ALL
)
SELECT year, category, month, sum(l)::BIGINT AS lake_rows, sum(t)::BIGINT AS table_rows,
       sum(greatest(t - l, 0))::BIGINT AS missing_rows, sum(greatest(l - t, 0))::BIGINT AS extra_rows,
       bool_and(l = t) AS up_to_date
FROM counted GROUP BY year, category, month
"""
)
