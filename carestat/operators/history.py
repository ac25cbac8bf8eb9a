"""How the published figures stood over time, as the change feed came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestat.functions.expressions import category_of, service_count
from carestat.operators.changes import RECORD_KEYS, change_order, utc_day
from carestat.operators.eligibility import eligible
from carestat.operators.marts import years_frame
from carestat.spec import DEFAULT_SPEC, FACT_COLUMNS, PERIOD_COLUMNS, TOTAL_LABEL, ReportSpec


def _month_number(day: Column) -> Column:
    """Months since the year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def figures_history(facts: DataFrame, updates: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Patients and services per year and category at the start of each month of the change feed.

    Returns ``as_of``, ``year``, ``category`` (``ALL`` for the whole year), ``patients`` and
    ``services``, as the marts give them for the tables merged with all changes made before
    ``as_of``. The months run from that of the first change to the one after the last.

    The tables are not merged once a month. Each row, stored or changed, holds for a span of months:
    from its change to the next one of its record. Rows are reduced to patients and spans first, and
    as few records change, nearly all patients have one span over all months.
    """
    first, last = updates.agg(*[_month_number(utc_day(day("updated_at"))) for day in (F.min, F.max)]).first()
    # Cut-offs are numbered from 0. No change is made before the first one.
    months = 0 if first is None else last - first + 2
    made = (_month_number(utc_day("updated_at")) - F.lit(first) + 1).cast("int")
    # Only the last change of a month can be in force at a cut-off, so a record has few of them.
    payload = F.struct("op", *[name for name in FACT_COLUMNS if name != "hash_id"])
    monthly = updates.withColumn("since", made).groupBy(*RECORD_KEYS, "since").agg(F.max_by(payload, change_order()).alias("row"))
    following = F.lead("since").over(Window.partitionBy(*RECORD_KEYS).orderBy("since"))
    changed = monthly.withColumn("until", F.coalesce(following, F.lit(months))).select(*RECORD_KEYS, "row.*", "since", "until")
    changed = changed.where("op <> 'D'").select(*PERIOD_COLUMNS, "since", "until")

    replaced = updates.groupBy(*RECORD_KEYS).agg(F.min(made).alias("replaced"))
    stored = facts.join(replaced, RECORD_KEYS, "left")
    stored = stored.select(*PERIOD_COLUMNS, F.lit(0).alias("since"), F.coalesce("replaced", F.lit(months)).alias("until"))
    rows = eligible(stored.unionByName(changed), spec).where("since < until").select(
        "year",
        category_of("service_number").alias("category"),
        "patient_id",
        service_count("details", spec.count_key).alias("services"),
        "since",
        "until",
    )
    counted = rows.groupBy("year", "category", "patient_id", "since", "until").agg(F.sum("services").alias("services"))
    counted = counted.withColumn("category", F.explode(F.array("category", F.lit(TOTAL_LABEL)))).checkpoint()

    every = F.explode(F.expr("sequence(since, until - 1)")).alias("number")
    summed = counted.groupBy("year", "category", "since", "until").agg(F.coalesce(F.sum("services"), F.lit(0)).alias("services"))
    services = summed.select("year", "category", every, "services").groupBy("year", "category", "number").agg(F.sum("services").alias("services"))

    # A patient has at most one span for each pair of months, and mostly the one over all of them.
    spans = F.collect_set(F.struct("since", "until")).alias("spans")
    patients = counted.where("patient_id IS NOT NULL").groupBy("year", "category", "patient_id").agg(spans)
    patients = patients.groupBy("year", "category", F.array_sort("spans").alias("spans")).agg(F.count("*").alias("patients"))
    covered = F.explode(F.expr("array_distinct(flatten(transform(spans, s -> sequence(s.since, s.until - 1))))")).alias("number")
    patients = patients.select("year", "category", covered, "patients").groupBy("year", "category", "number").agg(F.sum("patients").alias("patients"))

    # Every year has its total, even without a row.
    totals = years_frame(facts, spec).select("year", F.lit(TOTAL_LABEL).alias("category"), F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("number"))
    totals = totals.where(F.lit(months > 0)).withColumn("services", F.lit(0).cast("long"))
    services = services.unionByName(totals).groupBy("year", "category", "number").agg(F.sum("services").alias("services"))
    same = [services[name].eqNullSafe(patients[name]) for name in ("year", "category", "number")]
    month = F.lit(first) + services["number"]
    return services.join(patients, same, "left").select(
        F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("as_of"),
        services["year"],
        services["category"],
        F.coalesce("patients", F.lit(0)).alias("patients"),
        "services",
    )


# DuckDB SQL stating the same result, over the views treatments_2025, treatments_2026 and
# treatment_updates: the tables are merged anew for every month.
FIGURES_HISTORY_SQL = """
WITH cuts AS (
    SELECT unnest(generate_series(date_trunc('month', min(timezone('UTC', updated_at))),
                                  date_trunc('month', max(timezone('UTC', updated_at))) + INTERVAL 1 MONTH,
                                  INTERVAL 1 MONTH)) AS as_of
    FROM treatment_updates
),
periods AS (
    SELECT '2025' AS year, * FROM treatments_2025 UNION ALL SELECT '2026', * FROM treatments_2026
),
ranked AS (
    SELECT as_of, u.*, row_number() OVER (PARTITION BY as_of, year, hash_id ORDER BY updated_at DESC, change_id DESC) AS rn
    FROM cuts JOIN treatment_updates u ON timezone('UTC', updated_at) < as_of
),
decided AS (SELECT * FROM ranked WHERE rn = 1),
merged AS (
    SELECT as_of, p.year, patient_id, packet_number, service_number, is_correct, comment_text, details
    FROM cuts, periods p
    WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.as_of = cuts.as_of AND d.year = p.year AND d.hash_id = p.hash_id)
    UNION ALL
    SELECT as_of, year, patient_id, packet_number, service_number, is_correct, comment_text, details FROM decided WHERE op <> 'D'
),
counted AS (
    SELECT as_of, year, left(service_number, 1) AS category, patient_id,
           CAST(trim((SELECT je.value ->> '$' FROM json_each(details) je
                      WHERE json_type(details) = 'OBJECT' AND je.key = 'К-сть послуг'
                      ORDER BY je.id DESC LIMIT 1)) AS INTEGER) AS services
    FROM merged WHERE packet_number = '9' AND is_correct AND comment_text = 'Пацієнт включений до звіту'
),
both_levels AS (
    SELECT * FROM counted
    UNION ALL SELECT as_of, year, 'ALL', patient_id, services FROM counted
    UNION ALL SELECT as_of, unnest(['2025', '2026']), 'ALL', NULL, 0 FROM cuts
)
SELECT CAST(as_of AS DATE) AS as_of, year, category, count(DISTINCT patient_id) AS patients,
       CAST(coalesce(sum(services), 0) AS BIGINT) AS services
FROM both_levels GROUP BY ALL
"""
