"""Data-quality profiles of the yearly fact tables.

They explain the marts: which rows the filter drops and why, which service
counts cannot be read, which rows repeat, which patients hide behind several
spellings. Each is one or two aggregations keyed so that a hot facility or
patient is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestat.functions.expressions import (
    category_of,
    int_text_value,
    json_text,
    json_value,
    normalized_id,
    quarter_of,
    row_digest,
    whole_month,
)
from carestat.operators.eligibility import eligible_flag, failed_check
from carestat.operators.marts import MART_ROWS_SQL, mart_rows, years_frame
from carestat.spec import DEFAULT_SPEC, PERIOD_COLUMNS, ReportSpec


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def eligibility_funnel(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows and distinct patients per year by the first eligibility check they fail."""
    return (
        facts.select("year", "patient_id", failed_check(spec).alias("reason"))
        .groupBy("year", "reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("patient_id").alias("patients"))
    )


def category_profile(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows and eligible rows per year and first character of the service code as stored."""
    listed = F.coalesce(F.col("category").isin(*spec.listed), F.lit(False))
    return (
        facts.select("year", category_of("service_number").alias("category"), eligible_flag(spec).alias("ok"))
        .groupBy("year", "category")
        .agg(F.count(F.lit(1)).alias("rows"), _count_if(F.col("ok")).alias("eligible_rows"))
        .select("year", "category", "rows", "eligible_rows", listed.alias("listed"))
    )


def month_quarter_profile(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Quarter of each stored report_month value (numeric equality), with row counts."""
    return (
        facts.select("year", "report_month", eligible_flag(spec).alias("ok"))
        .groupBy("year", "report_month")
        .agg(F.count(F.lit(1)).alias("rows"), _count_if(F.col("ok")).alias("eligible_rows"))
        .select("year", "report_month", quarter_of("report_month").alias("quarter"), "rows", "eligible_rows")
    )


def count_forms(details: Column | str = "details", key: str = DEFAULT_SPEC.count_key) -> tuple[Column, Column]:
    """How the service count is written, and whether it converts strictly.

    Returns ``(form, valid)``. One JSON parse into a VARIANT field tells a
    missing key (SQL NULL) from a JSON null and a number from a string.
    """
    doc = F.col(details) if isinstance(details, str) else details
    value = json_value(doc, key)
    kind = F.schema_of_variant(value)
    is_object = F.json_object_keys(doc).isNotNull()
    form = (
        F.when(doc.isNull(), F.lit("no_document"))
        .when(~is_object, F.lit("not_object"))
        .when(value.isNull(), F.lit("missing_key"))
        .when(F.is_variant_null(value), F.lit("json_null"))
        .when(kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"), F.lit("number"))
        .when(kind == F.lit("STRING"), F.lit("text"))
        .otherwise(F.lit("other"))
    )
    # The mart converts the JSON text, in which 7.0 is not an integer.
    valid = F.coalesce(int_text_value(json_text(doc, key)).isNotNull(), F.lit(False))
    return form, valid


def json_count_profile(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows per year and form of the service count, with how many convert strictly."""
    form, valid = count_forms("details", spec.count_key)
    return (
        facts.select("year", form.alias("form"), valid.alias("valid"))
        .groupBy("year", "form")
        .agg(F.count(F.lit(1)).alias("rows"), _count_if(F.col("valid")).alias("valid_rows"))
    )


def unreadable_count(spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Whether a row has a service count that is not a 32-bit integer text; never NULL."""
    raw = json_text("details", spec.count_key)
    return raw.isNotNull() & int_text_value(raw).isNull()


def quarantine(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose service count is present but not a 32-bit integer text.

    Columns: year, hash_id, patient_id, eligible, raw_value. Such a row in an
    eligible position would fail a strict mart build.
    """
    raw = json_text("details", spec.count_key)
    return facts.filter(unreadable_count(spec)).select(
        "year", "hash_id", "patient_id", eligible_flag(spec).alias("eligible"), raw.alias("raw_value")
    )


def duplicate_fact_rows(facts: DataFrame) -> DataFrame:
    """Groups of identical rows (all 13 columns, NULL equal to NULL) occurring at least twice within a year.

    Rows are shuffled by digest with the two reported columns only, not with their long texts.
    """
    rows = facts.select("year", "hash_id", "patient_id", row_digest(PERIOD_COLUMNS).alias("digest"))
    copies = rows.groupBy("year", "hash_id", "patient_id", "digest").agg(F.count("*").alias("copies"))
    return copies.filter(F.col("copies") >= 2).drop("digest")


def deduplicated_facts(facts: DataFrame) -> DataFrame:
    """One copy of every distinct row; rows differing in any column are all kept."""
    return facts.select(*PERIOD_COLUMNS).dropDuplicates()


VALIDATION_RULES = (
    "patient_missing",
    "patient_not_canonical",
    "month_invalid",
    "packet_missing",
    "category_unlisted",
    "correct_missing",
    "count_missing",
    "count_invalid",
    "repeated_row",
)


def _rule_flags(rows: DataFrame, spec: ReportSpec) -> DataFrame:
    """The year, a digest of the row and one boolean column per per-row rule.

    The service count text is projected once and the flags refer to it, so
    the JSON document is parsed once per row.
    """
    pid = F.col("patient_id")
    with_raw = rows.withColumns({"raw": json_text("details", spec.count_key), "digest": row_digest(PERIOD_COLUMNS)})
    raw = F.col("raw")
    flags = {
        "patient_missing": pid.isNull(),
        "patient_not_canonical": F.coalesce(pid != normalized_id(pid), F.lit(False)),
        "month_invalid": whole_month("report_month").isNull(),
        "packet_missing": F.col("packet_number").isNull(),
        "category_unlisted": ~F.coalesce(category_of("service_number").isin(*spec.listed), F.lit(False)),
        "correct_missing": F.col("is_correct").isNull(),
        "count_missing": raw.isNull(),
        "count_invalid": raw.isNotNull() & int_text_value(raw).isNull(),
    }
    return with_raw.select("year", "digest", *[cond.alias(name) for name, cond in flags.items()])


def fact_validation(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows breaking each rule per year; every (year, rule) pair is present.

    Repeated rows are those beyond one for each distinct row. The shuffle that
    counts distinct rows carries a digest of each row and the counts per rule.
    """
    flagged = _rule_flags(facts, spec)
    sums = [_count_if(F.col(rule)).alias(rule) for rule in VALIDATION_RULES if rule != "repeated_row"]
    sums.append((F.count("*") - F.count_distinct("digest")).alias("repeated_row"))
    per_year = flagged.groupBy("year").agg(*sums)
    dense = years_frame(facts, spec).join(per_year, "year", "left")
    stacked = dense.select(
        "year",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("rows"))
                    for r in VALIDATION_RULES
                ]
            )
        ).alias("r"),
    )
    return stacked.select("year", "r.rule", "r.rows")


def category_reconciliation(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Why listed-category patients do not add up to the yearly total.

    total = listed + unlisted_only holds by construction and total is at
    most category_sum, the sum of the category mart's patient counts.
    """
    pairs = (
        mart_rows(facts, spec)
        .filter(F.col("patient_id").isNotNull())
        .select("year", "category", "patient_id")
        .distinct()
    )
    per_patient = pairs.groupBy("year", "patient_id").agg(
        F.count(F.lit(1)).alias("categories"),
        F.max(F.coalesce(F.col("category").isin(*spec.listed), F.lit(False)).cast("int")).alias("listed"),
    )
    per_year = per_patient.groupBy("year").agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.sum("listed").cast("long").alias("listed_patients"),
        F.sum("categories").cast("long").alias("category_sum"),
    )
    dense = years_frame(facts, spec).join(per_year, "year", "left")
    total = F.coalesce(F.col("total_patients"), F.lit(0)).cast("long")
    listed = F.coalesce(F.col("listed_patients"), F.lit(0)).cast("long")
    return dense.select(
        "year",
        total.alias("total_patients"),
        listed.alias("listed_patients"),
        (total - listed).alias("unlisted_only_patients"),
        F.coalesce(F.col("category_sum"), F.lit(0)).cast("long").alias("category_sum"),
    )


def loaded_at(tech_details: Column | str = "tech_details") -> Column:
    """``loaded_at`` of the technical payload as a UTC timestamp; NULL when unreadable."""
    text = json_text(tech_details, "loaded_at")
    iso = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d)$"
    seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(Z|[+-])", "$1:00$2")
    return F.when(text.rlike(iso), seconds.try_cast("timestamp"))


def late_loaded_rows(facts: DataFrame) -> DataFrame:
    """Rows per year and report month loaded after the month following their report month.

    The threshold is midnight UTC on the first day of the second month after
    the report month, built with an explicit UTC zone so that the session
    time zone does not matter.
    """
    month = whole_month("report_month")
    serial = F.col("year").cast("int") * 12 + (F.col("month") - 1) + 2
    threshold = F.make_timestamp(
        F.floor(serial / 12).cast("int"), (serial % 12 + 1).cast("int"), F.lit(1), F.lit(0), F.lit(0),
        F.lit(0).cast("decimal(8,6)"), F.lit("UTC"),
    )
    rows = facts.select("year", month.alias("month"), loaded_at("tech_details").alias("loaded_at"))
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("loaded_at").alias("with_load_time"),
        _count_if(F.col("month").isNotNull() & (F.col("loaded_at") >= threshold)).alias("late_rows"),
    )


def patient_id_variants(facts: DataFrame) -> DataFrame:
    """Normalized patient ids stored under at least two distinct spellings."""
    return (
        facts.filter(F.col("patient_id").isNotNull())
        .select(normalized_id("patient_id").alias("normalized_id"), "patient_id")
        .groupBy("normalized_id")
        .agg(F.count_distinct("patient_id").alias("variants"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("variants") >= 2)
    )


_FACTS_CTE = """
WITH facts AS (
    SELECT '2025' AS year, * FROM treatments_2025
    UNION ALL
    SELECT '2026' AS year, * FROM treatments_2026
)
"""

# DuckDB SQL stating the same results for the profiles that SQL can express.
ELIGIBILITY_FUNNEL_SQL = (
    _FACTS_CTE
    + """
SELECT year,
       CASE WHEN packet_number IS DISTINCT FROM '9' THEN 'packet'
            WHEN is_correct IS NOT TRUE THEN 'not_correct'
            WHEN comment_text IS DISTINCT FROM 'Пацієнт включений до звіту' THEN 'status'
            ELSE 'eligible' END AS reason,
       count(*) AS rows, count(DISTINCT patient_id) AS patients
FROM facts GROUP BY 1, 2
"""
)

CATEGORY_PROFILE_SQL = (
    _FACTS_CTE
    + """
SELECT year, left(service_number, 1) AS category, count(*) AS rows,
       count(*) FILTER (WHERE packet_number = '9' AND is_correct
                        AND comment_text = 'Пацієнт включений до звіту') AS eligible_rows,
       coalesce(left(service_number, 1) IN ('C', 'L', 'I', 'P', 'E'), false) AS listed
FROM facts GROUP BY 1, 2
"""
)

MONTH_QUARTER_PROFILE_SQL = (
    _FACTS_CTE
    + """
SELECT year, report_month,
       CASE WHEN report_month IN (1, 2, 3) THEN 'Q1'
            WHEN report_month IN (4, 5, 6) THEN 'Q2'
            WHEN report_month IN (7, 8, 9) THEN 'Q3'
            ELSE 'Q4' END AS quarter,
       count(*) AS rows,
       count(*) FILTER (WHERE packet_number = '9' AND is_correct
                        AND comment_text = 'Пацієнт включений до звіту') AS eligible_rows
FROM facts GROUP BY 1, 2
"""
)

DUPLICATE_FACT_ROWS_SQL = (
    _FACTS_CTE
    + """
SELECT year, hash_id, patient_id, count(*) AS copies
FROM facts
GROUP BY year, patient_id, edrpou, report_month, packet_number, service_number, is_payed,
         is_correct, emz_list, performer_list, details, tech_details, comment_text, hash_id
HAVING count(*) >= 2
"""
)

DEDUPLICATED_FACTS_SQL = _FACTS_CTE + "SELECT DISTINCT * FROM facts\n"

PATIENT_ID_VARIANTS_SQL = (
    _FACTS_CTE
    + """
SELECT lower(regexp_replace(patient_id, '^\\s+|\\s+$', '', 'g')) AS normalized_id,
       count(DISTINCT patient_id) AS variants, count(*) AS rows
FROM facts WHERE patient_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT patient_id) >= 2
"""
)

# Rows of both years with the last value under the service-count key, as JSON
# (SQL NULL when the key is absent or the document is not an object), and
# whether its text is a valid 32-bit integer.
_COUNT_VALUES_CTE = (
    _FACTS_CTE
    + """,
kv AS (
    SELECT f.*,
           (SELECT je.value FROM json_each(f.details) je
            WHERE json_type(f.details) = 'OBJECT' AND je.key = 'К-сть послуг'
            ORDER BY je.id DESC LIMIT 1) AS kv_json
    FROM facts f
),
counted AS (
    SELECT *,
           coalesce(try_cast(regexp_extract(kv_json ->> '$', '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT)
                    BETWEEN -2147483648 AND 2147483647, false) AS valid,
           coalesce(packet_number = '9' AND is_correct
                    AND comment_text = 'Пацієнт включений до звіту', false) AS eligible
    FROM kv
)
"""
)

JSON_COUNT_PROFILE_SQL = (
    _COUNT_VALUES_CTE
    + """
SELECT year,
       CASE WHEN details IS NULL THEN 'no_document'
            WHEN json_type(details) <> 'OBJECT' THEN 'not_object'
            WHEN kv_json IS NULL THEN 'missing_key'
            WHEN json_type(kv_json) = 'NULL' THEN 'json_null'
            WHEN json_type(kv_json) IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
            WHEN json_type(kv_json) = 'VARCHAR' THEN 'text'
            ELSE 'other' END AS form,
       count(*) AS rows,
       count(*) FILTER (WHERE valid) AS valid_rows
FROM counted GROUP BY 1, 2
"""
)

COUNT_QUARANTINE_SQL = (
    _COUNT_VALUES_CTE
    + """
SELECT year, hash_id, patient_id, eligible, kv_json ->> '$' AS raw_value
FROM counted
WHERE kv_json IS NOT NULL AND json_type(kv_json) <> 'NULL' AND NOT valid
"""
)

FACT_VALIDATION_SQL = (
    _COUNT_VALUES_CTE
    + """,
per_row AS (
    SELECT year,
           count(*) FILTER (WHERE patient_id IS NULL) AS patient_missing,
           count(*) FILTER (WHERE patient_id <> lower(regexp_replace(patient_id, '^\\s+|\\s+$', '', 'g')))
               AS patient_not_canonical,
           count(*) FILTER (WHERE NOT coalesce(report_month BETWEEN 1 AND 12
                                               AND report_month = floor(report_month), false)) AS month_invalid,
           count(*) FILTER (WHERE packet_number IS NULL) AS packet_missing,
           count(*) FILTER (WHERE NOT coalesce(left(service_number, 1) IN ('C', 'L', 'I', 'P', 'E'), false))
               AS category_unlisted,
           count(*) FILTER (WHERE is_correct IS NULL) AS correct_missing,
           count(*) FILTER (WHERE kv_json IS NULL OR json_type(kv_json) = 'NULL') AS count_missing,
           count(*) FILTER (WHERE kv_json IS NOT NULL AND json_type(kv_json) <> 'NULL' AND NOT valid)
               AS count_invalid
    FROM counted GROUP BY year
),
repeats AS (
    SELECT year, sum(copies - 1) AS repeated_row
    FROM (SELECT year, count(*) AS copies FROM facts
          GROUP BY year, patient_id, edrpou, report_month, packet_number, service_number, is_payed,
                   is_correct, emz_list, performer_list, details, tech_details, comment_text, hash_id) g
    GROUP BY year
),
wide AS (
    SELECT y.year,
           coalesce(p.patient_missing, 0) AS patient_missing,
           coalesce(p.patient_not_canonical, 0) AS patient_not_canonical,
           coalesce(p.month_invalid, 0) AS month_invalid,
           coalesce(p.packet_missing, 0) AS packet_missing,
           coalesce(p.category_unlisted, 0) AS category_unlisted,
           coalesce(p.correct_missing, 0) AS correct_missing,
           coalesce(p.count_missing, 0) AS count_missing,
           coalesce(p.count_invalid, 0) AS count_invalid,
           CAST(coalesce(r.repeated_row, 0) AS BIGINT) AS repeated_row
    FROM (VALUES ('2025'), ('2026')) y(year)
    LEFT JOIN per_row p ON p.year = y.year
    LEFT JOIN repeats r ON r.year = y.year
)
SELECT year, rule, rows FROM wide
UNPIVOT (rows FOR rule IN (patient_missing, patient_not_canonical, month_invalid, packet_missing,
                           category_unlisted, correct_missing, count_missing, count_invalid, repeated_row))
"""
)

LATE_LOADED_ROWS_SQL = (
    _FACTS_CTE
    + """,
loads AS (
    SELECT year,
           CASE WHEN report_month BETWEEN 1 AND 12 AND report_month = floor(report_month)
                THEN CAST(report_month AS INTEGER) END AS month,
           try_strptime(tech_details ->> 'loaded_at', '%Y-%m-%dT%H:%M:%SZ') AS loaded_at
    FROM facts
)
SELECT year, month, count(*) AS rows, count(loaded_at) AS with_load_time,
       count(*) FILTER (WHERE month IS NOT NULL
                        AND loaded_at >= make_timestamp(CAST(year AS INTEGER), month, 1, 0, 0, 0)
                                         + INTERVAL 2 MONTH) AS late_rows
FROM loads GROUP BY 1, 2
"""
)

CATEGORY_RECONCILIATION_SQL = (
    MART_ROWS_SQL
    + """,
pairs AS (SELECT DISTINCT year, category, patient_id FROM mart_rows WHERE patient_id IS NOT NULL),
per_year AS (
    SELECT year,
           count(DISTINCT patient_id) AS total_patients,
           count(DISTINCT patient_id) FILTER (WHERE category IN ('C', 'L', 'I', 'P', 'E')) AS listed_patients,
           count(*) AS category_sum
    FROM pairs GROUP BY year
)
SELECT y.year,
       coalesce(p.total_patients, 0) AS total_patients,
       coalesce(p.listed_patients, 0) AS listed_patients,
       coalesce(p.total_patients - p.listed_patients, 0) AS unlisted_only_patients,
       coalesce(p.category_sum, 0) AS category_sum
FROM (VALUES ('2025'), ('2026')) y(year) LEFT JOIN per_year p ON p.year = y.year
"""
)
