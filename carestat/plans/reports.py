"""Dashboard and notebook reports built on the marts.

Reports take mart frames as arguments. Marts hold at most one row per year,
category and quarter, so every frame here is small whatever the fact volume;
the dense grids are literal dimension frames left-joined to a mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestat.functions.expressions import (
    caption,
    delta_text,
    grouped_text,
    label_of,
    pct_text,
    signed_grouped_text,
    signed_pct_text,
    wrap_label,
)
from carestat.functions.literals import literal_frame
from carestat.operators.marts import MART_ROWS_SQL
from carestat.spec import (
    CARD_TITLE,
    DEFAULT_SPEC,
    QUARTER_NAMES,
    SERIES_TITLE_PREFIX,
    TABLE_TITLE_PREFIX,
    TOTAL_CARD_NAME,
    TOTAL_LABEL,
    ReportSpec,
)

QUARTERS = tuple(QUARTER_NAMES)
GRID_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("year", T.StringType()),
    ]
)


def category_name(spec: ReportSpec = DEFAULT_SPEC, code: str = "category") -> Column:
    """Display name of a listed category; NULL for any other code."""
    return label_of(code, spec.categories)


def with_labels(mart: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ``category_name`` after the key columns; no row is dropped or added."""
    keys = [c for c in mart.columns if c not in ("patients", "services")]
    values = [c for c in mart.columns if c in ("patients", "services")]
    return mart.select(*keys, category_name(spec).alias("category_name"), *values)


def grid(df: DataFrame, codes: list[str], spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Dense dimension of (position, category, year): ``len(codes) x len(years)`` literal rows."""
    rows = [(i, code, y) for i, code in enumerate(codes, start=1) for y in spec.years]
    return literal_frame(df.sparkSession, rows, GRID_SCHEMA)


def densify(values: DataFrame, dims: DataFrame, measures: list[str]) -> DataFrame:
    """One row per dimension row: gaps become 0 and codes outside the dimension are dropped."""
    joined = dims.join(values, ["category", "year"], "left")
    return joined.select(
        *dims.columns, *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures]
    )


def _stacked(category: DataFrame, total: DataFrame | None, measures: list[str]) -> DataFrame:
    """Category rows and totals together; without ``total``, ``category`` holds both already."""
    cols = ["year", "category", *measures]
    if total is None:
        return category.select(*cols)
    return category.select(*cols).unionByName(total.select(*cols))


def category_grid(category: DataFrame, total: DataFrame | None = None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Patients and services for the listed categories plus ``ALL``, both years, zero-filled."""
    dims = grid(category, [*spec.listed, TOTAL_LABEL], spec)
    out = densify(_stacked(category, total, ["patients", "services"]), dims, ["patients", "services"])
    return out.select("position", "category", "year", "patients", "services").orderBy("position", "year")


def kpi_grid(category: DataFrame, total: DataFrame | None = None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The twelve dashboard cards: patients per listed category and in total, formatted."""
    dims = grid(category, [*spec.listed, TOTAL_LABEL], spec)
    out = densify(_stacked(category, total, ["patients"]), dims, ["patients"])
    return out.select(
        "position", "category", "year", "patients", grouped_text("patients", 10).alias("patients_text")
    ).orderBy("position", "year")


def slice_period(df: DataFrame, quarter: str, year: str | None = None) -> DataFrame:
    """Rows of one quarter, optionally of one year only."""
    cond = F.col("quarter") == F.lit(quarter)
    if year is not None:
        cond = cond & (F.col("year") == F.lit(year))
    return df.filter(cond)


def ensure_columns(df: DataFrame, names: list[str], fill: int = 0) -> DataFrame:
    """Makes each named column present and non-NULL: NULLs become ``fill``, absent columns are added."""
    present = set(df.columns)
    out = df
    for name in names:
        value = F.coalesce(F.col(name), F.lit(fill)) if name in present else F.lit(fill)
        out = out.withColumn(name, value.cast("long"))
    return out


def quarter_series(quarter_mart: DataFrame, quarter: str = "Q1", spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Chart series: ten labelled patient counts for one quarter, also for an empty quarter."""
    dims = grid(quarter_mart, list(spec.listed), spec)
    values = slice_period(quarter_mart, quarter).select("year", "category", "patients")
    out = densify(values, dims, ["patients"])
    return out.select(
        "position",
        "category",
        wrap_label(category_name(spec)).alias("label"),
        "year",
        "patients",
        caption(SERIES_TITLE_PREFIX, F.lit(quarter), QUARTER_NAMES).alias("title"),
    ).orderBy("position", "year")


def pivot_years(df: DataFrame, index: list[str], value: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Base and current year of ``value`` as columns ``base_value`` and ``current_value``.

    Each (index, year) cell holds at most one mart row, so picking the
    single value is exact; missing cells stay NULL.
    """
    return df.groupBy(*index).agg(
        F.max(F.when(F.col("year") == F.lit(spec.base_year), F.col(value))).alias("base_value"),
        F.max(F.when(F.col("year") == F.lit(spec.current_year), F.col(value))).alias("current_value"),
    )


def _comparison(wide: DataFrame, keys: list[str], spec: ReportSpec) -> DataFrame:
    filled = ensure_columns(wide, ["base_value", "current_value"])
    return filled.select(
        *keys,
        category_name(spec).alias("category_name"),
        "base_value",
        "current_value",
        delta_text("base_value", "current_value").alias("delta_text"),
        pct_text("base_value", "current_value").alias("delta_pct_text"),
    ).orderBy(*[F.asc_nulls_first(k) for k in keys])


def quarter_comparison(quarter_mart: DataFrame, quarter: str = "Q1", spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Zero-filled year-over-year patient comparison for one quarter, ordered by code, NULL first."""
    rows = slice_period(quarter_mart, quarter)
    return _comparison(pivot_years(rows, ["category"], "patients", spec), ["category"], spec)


def quarter_comparison_all(quarter_mart: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """:func:`quarter_comparison` for Q1 to Q4 at once, with a ``quarter`` column."""
    rows = quarter_mart.filter(F.col("quarter").isin(*QUARTERS))
    return _comparison(pivot_years(rows, ["quarter", "category"], "patients", spec), ["quarter", "category"], spec)


def dashboard_page(
    category: DataFrame, total: DataFrame, quarter_mart: DataFrame, spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Every card, chart value and table row of the dashboard, for all quarters, from the three marts.

    A quarter without table rows keeps one row with position 0 for its caption.
    """
    columns = {
        "section": "string", "quarter": "string", "position": "int", "category": "string", "label": "string",
        "title": "string", "base_value": "long", "current_value": "long", "base_text": "string",
        "current_text": "string", "delta_text": "string", "delta_pct_text": "string",
    }

    def section(name: str, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("section", F.lit(name))
        return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])

    def of_year(year: str, value: str) -> Column:
        return F.max(F.when(F.col("year") == year, F.col(value)))

    cards = kpi_grid(category, total, spec).groupBy("position", "category").agg(
        of_year(spec.base_year, "patients").alias("base_value"),
        of_year(spec.current_year, "patients").alias("current_value"),
        of_year(spec.base_year, "patients_text").alias("base_text"),
        of_year(spec.current_year, "patients_text").alias("current_text"),
    )
    cards = cards.withColumns({"label": label_of("category", {**spec.categories, TOTAL_LABEL: TOTAL_CARD_NAME}), "title": F.lit(CARD_TITLE)})

    compared = quarter_comparison_all(quarter_mart, spec)
    text, number = T.StringType(), T.IntegerType()
    places = T.StructType([T.StructField("quarter", text), T.StructField("position", number), T.StructField("category", text)])
    bars = [(quarter, i, code) for quarter in QUARTERS for i, code in enumerate(spec.listed, start=1)]
    charts = literal_frame(quarter_mart.sparkSession, bars, places).join(
        compared.select("quarter", "category", "base_value", "current_value"), ["quarter", "category"], "left"
    )
    charts = ensure_columns(charts, ["base_value", "current_value"]).withColumns(
        {"label": wrap_label(category_name(spec)), "title": caption(SERIES_TITLE_PREFIX, "quarter", QUARTER_NAMES)}
    )

    order = Window.partitionBy("quarter").orderBy(F.asc_nulls_first("category"))
    tables = compared.withColumn("position", F.row_number().over(order)).withColumnRenamed("category_name", "label")
    quarters = literal_frame(quarter_mart.sparkSession, [(quarter,) for quarter in QUARTERS], T.StructType(places.fields[:1]))
    tables = quarters.join(tables, "quarter", "left").withColumns(
        {"position": F.coalesce("position", F.lit(0)), "title": caption(TABLE_TITLE_PREFIX, "quarter", QUARTER_NAMES)}
    )
    return section("cards", cards).unionByName(section("chart", charts)).unionByName(section("table", tables))


def annual_comparison(category_mart: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Zero-filled whole-year patient comparison per category."""
    return _comparison(pivot_years(category_mart, ["category"], "patients", spec), ["category"], spec)


def quarter_comparison_sparse(
    quarter_mart: DataFrame, quarter: str = "Q1", spec: ReportSpec = DEFAULT_SPEC
) -> DataFrame:
    """Notebook comparison: missing years stay NULL and every change carries a sign."""
    wide = pivot_years(slice_period(quarter_mart, quarter), ["category"], "patients", spec)
    diff = F.col("current_value") - F.col("base_value")
    return wide.select(
        "category",
        category_name(spec).alias("category_name"),
        "base_value",
        "current_value",
        signed_grouped_text(diff).alias("delta_text"),
        signed_pct_text("base_value", "current_value").alias("delta_pct_text"),
    ).orderBy(F.asc_nulls_first("category"))


def annual_volume(category_mart: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Services per category with the two years as columns, NULL where a year has no row.

    The pivot is keyed by the code, so unknown codes sharing a NULL name keep
    separate rows. Ordered by name (UTF-8 bytes, NULL first), then code.
    """
    wide = pivot_years(category_mart, ["category"], "services", spec)
    return wide.select(
        "category", category_name(spec).alias("category_name"), "base_value", "current_value"
    ).orderBy(F.asc_nulls_first("category_name"), F.asc_nulls_first("category"))


def _shares(values: DataFrame, spec: ReportSpec) -> DataFrame:
    dims = grid(values, list(spec.chart_order), spec)
    dense = densify(values, dims, ["patients"])
    by_year = Window.partitionBy("year")
    running = by_year.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("patients").over(by_year)
    cumulative = F.sum("patients").over(running)
    return dense.select(
        "year",
        "position",
        "category",
        "patients",
        F.when(total != 0, F.lit(100.0) * F.col("patients") / total).alias("share_pct"),
        F.when(total != 0, F.lit(100.0) * cumulative / total).alias("cumulative_pct"),
    ).orderBy("year", "position")


def category_share(category_mart: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Each listed category's share and running share of the year's summed patients."""
    return _shares(category_mart.select("year", "category", "patients"), spec)


def quarter_share(quarter_mart: DataFrame, quarter: str = "Q1", spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """:func:`category_share` within one quarter."""
    return _shares(slice_period(quarter_mart, quarter).select("year", "category", "patients"), spec)


def _pct_of_max(values: DataFrame, spec: ReportSpec) -> DataFrame:
    dims = grid(values, list(spec.chart_order), spec)
    dense = densify(values, dims, ["patients"])
    # The dense grid has exactly len(chart_order) x len(years) rows, so one
    # window over all of them is bounded.
    largest = F.max("patients").over(Window.partitionBy())
    return dense.select(
        "category",
        "year",
        "position",
        "patients",
        F.when(largest != 0, F.lit(100.0) * F.col("patients") / largest).alias("pct_of_max"),
    ).orderBy("position", "year")


def category_pct_of_max(category_mart: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Bar heights: yearly patients as a percentage of the largest value over both years."""
    return _pct_of_max(category_mart.select("year", "category", "patients"), spec)


def quarter_pct_of_max(quarter_mart: DataFrame, quarter: str = "Q1", spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """:func:`category_pct_of_max` within one quarter."""
    return _pct_of_max(slice_period(quarter_mart, quarter).select("year", "category", "patients"), spec)


# DuckDB SQL stating the same results, over views treatments_2025 and treatments_2026 for the
# reports whose formats SQL can state. Category names as in the spec.
_NAMES_SQL = """CASE category WHEN 'C' THEN 'Консультування та лікування'
                     WHEN 'L' THEN 'Лабораторна діагностика'
                     WHEN 'I' THEN 'Інструментальна діагностика'
                     WHEN 'P' THEN 'Процедури'
                     WHEN 'E' THEN 'Ургентні стани' END"""

_PCT_SQL = """CASE WHEN b = 0 THEN 'N/A'
            ELSE CASE WHEN c - b > 0 THEN '+' ELSE '' END
                 || printf('%.1f', round_even((c - b)::DOUBLE / b * 100 * 10, 0) / 10) || '%' END"""

_DELTA_SQL = "CASE WHEN c - b > 0 THEN '+' || (c - b)::VARCHAR ELSE (c - b)::VARCHAR END"


def _comparison_sql(where: str, keys: str) -> str:
    return (
        MART_ROWS_SQL
        + f""",
cells AS (
    SELECT {keys}, year, count(DISTINCT patient_id) AS patients
    FROM mart_rows WHERE {where} GROUP BY {keys}, year
),
wide AS (
    SELECT {keys},
           coalesce(max(patients) FILTER (WHERE year = '2025'), 0) AS b,
           coalesce(max(patients) FILTER (WHERE year = '2026'), 0) AS c
    FROM cells GROUP BY {keys}
)
SELECT {keys}, {_NAMES_SQL} AS category_name, b AS base_value, c AS current_value,
       {_DELTA_SQL} AS delta_text,
       {_PCT_SQL} AS delta_pct_text
FROM wide
"""
    )


QUARTER_COMPARISON_SQL = _comparison_sql("quarter = 'Q1'", "category")
ANNUAL_COMPARISON_SQL = _comparison_sql("true", "category")
QUARTER_COMPARISON_ALL_SQL = _comparison_sql("quarter IN ('Q1', 'Q2', 'Q3', 'Q4')", "quarter, category")

ANNUAL_VOLUME_SQL = (
    MART_ROWS_SQL
    + f""",
cells AS (
    SELECT category, year, CAST(coalesce(sum(services), 0) AS BIGINT) AS services
    FROM mart_rows GROUP BY category, year
)
SELECT category, {_NAMES_SQL} AS category_name,
       max(services) FILTER (WHERE year = '2025') AS base_value,
       max(services) FILTER (WHERE year = '2026') AS current_value
FROM cells GROUP BY category
"""
)

LABELED_CATEGORY_MART_SQL = (
    MART_ROWS_SQL
    + f"""
SELECT year, category, {_NAMES_SQL} AS category_name, count(DISTINCT patient_id) AS patients,
       CAST(coalesce(sum(services), 0) AS BIGINT) AS services
FROM mart_rows GROUP BY year, category
"""
)

LABELED_QUARTER_MART_SQL = (
    MART_ROWS_SQL
    + f"""
SELECT year, category, quarter, {_NAMES_SQL} AS category_name, count(DISTINCT patient_id) AS patients,
       CAST(coalesce(sum(services), 0) AS BIGINT) AS services
FROM mart_rows GROUP BY year, category, quarter
"""
)

CATEGORY_GRID_SQL = (
    MART_ROWS_SQL
    + """,
dims AS (
    SELECT * FROM (VALUES (1, 'C'), (2, 'L'), (3, 'I'), (4, 'P'), (5, 'E'), (6, 'ALL')) c(position, category),
                  (VALUES ('2025'), ('2026')) y(year)
),
cells AS (
    SELECT year, category, count(DISTINCT patient_id) AS patients,
           CAST(coalesce(sum(services), 0) AS BIGINT) AS services
    FROM mart_rows GROUP BY year, category
    UNION ALL
    SELECT year, 'ALL', count(DISTINCT patient_id), CAST(coalesce(sum(services), 0) AS BIGINT)
    FROM mart_rows GROUP BY year
)
SELECT d.position, d.category, d.year, coalesce(c.patients, 0) AS patients, coalesce(c.services, 0) AS services
FROM dims d LEFT JOIN cells c ON c.category = d.category AND c.year = d.year
"""
)

_LISTED_DIMS_SQL = """SELECT * FROM (VALUES (1, 'C'), (2, 'L'), (3, 'I'), (4, 'P'), (5, 'E')) c(position, category),
                  (VALUES ('2025'), ('2026')) y(year)"""
_CHART_DIMS_SQL = """SELECT * FROM (VALUES (1, 'C'), (2, 'P'), (3, 'L'), (4, 'I'), (5, 'E')) c(position, category),
                  (VALUES ('2025'), ('2026')) y(year)"""


def _dense_patients_sql(dims: str, where: str) -> str:
    return (
        MART_ROWS_SQL
        + f""",
dims AS ({dims}),
cells AS (
    SELECT year, category, count(DISTINCT patient_id) AS patients
    FROM mart_rows WHERE {where} GROUP BY year, category
),
dense AS (
    SELECT d.position, d.category, d.year, coalesce(c.patients, 0) AS patients
    FROM dims d LEFT JOIN cells c ON c.category = d.category AND c.year = d.year
)
"""
    )


KPI_GRID_SQL = (
    MART_ROWS_SQL
    + """,
dims AS (
    SELECT * FROM (VALUES (1, 'C'), (2, 'L'), (3, 'I'), (4, 'P'), (5, 'E'), (6, 'ALL')) c(position, category),
                  (VALUES ('2025'), ('2026')) y(year)
),
cells AS (
    SELECT year, category, count(DISTINCT patient_id) AS patients FROM mart_rows GROUP BY year, category
    UNION ALL
    SELECT year, 'ALL', count(DISTINCT patient_id) FROM mart_rows GROUP BY year
),
dense AS (
    SELECT d.position, d.category, d.year, coalesce(c.patients, 0) AS patients,
           replace(format('{:,}', coalesce(c.patients, 0)), ',', ' ') AS t
    FROM dims d LEFT JOIN cells c ON c.category = d.category AND c.year = d.year
)
SELECT position, category, year, patients,
       CASE WHEN length(t) >= 10 THEN t ELSE lpad(t, 10, ' ') END AS patients_text
FROM dense
"""
)

QUARTER_SERIES_SQL = (
    _dense_patients_sql(_LISTED_DIMS_SQL, "quarter = 'Q1'")
    + f"""
SELECT position, category, regexp_replace({_NAMES_SQL}, '^([^ ]*) ', '\\1<br>') AS label, year, patients,
       'Кількість унікальних пацієнтів за Квартал 1' AS title
FROM dense
"""
)

QUARTER_COMPARISON_SPARSE_SQL = (
    MART_ROWS_SQL
    + f""",
cells AS (
    SELECT category, year, count(DISTINCT patient_id) AS patients
    FROM mart_rows WHERE quarter = 'Q1' GROUP BY category, year
),
wide AS (
    SELECT category,
           max(patients) FILTER (WHERE year = '2025') AS b,
           max(patients) FILTER (WHERE year = '2026') AS c
    FROM cells GROUP BY category
)
SELECT category, {_NAMES_SQL} AS category_name, b AS base_value, c AS current_value,
       CASE WHEN b IS NULL OR c IS NULL THEN NULL
            ELSE CASE WHEN c - b >= 0 THEN '+' ELSE '-' END || replace(format('{{:,}}', abs(c - b)), ',', ' ')
       END AS delta_text,
       CASE WHEN b IS NULL OR c IS NULL THEN NULL
            WHEN b = 0 AND c - b > 0 THEN '+inf%'
            WHEN b = 0 AND c - b < 0 THEN '-inf%'
            WHEN b = 0 THEN '+nan%'
            ELSE printf('%+.1f', round_even((c - b)::DOUBLE / b * 100 * 10, 0) / 10) || '%'
       END AS delta_pct_text
FROM wide
"""
)


def _shares_sql(where: str) -> str:
    return (
        _dense_patients_sql(_CHART_DIMS_SQL, where)
        + """,
sums AS (
    SELECT *, sum(patients) OVER (PARTITION BY year) AS s,
           sum(patients) OVER (PARTITION BY year ORDER BY position
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
    FROM dense
)
SELECT year, position, category, patients,
       CASE WHEN s <> 0 THEN 100.0::DOUBLE * patients / s END AS share_pct,
       CASE WHEN s <> 0 THEN 100.0::DOUBLE * running / s END AS cumulative_pct
FROM sums
"""
    )


def _pct_of_max_sql(where: str) -> str:
    return (
        _dense_patients_sql(_CHART_DIMS_SQL, where)
        + """
SELECT category, year, position, patients,
       CASE WHEN max(patients) OVER () <> 0 THEN 100.0::DOUBLE * patients / max(patients) OVER () END AS pct_of_max
FROM dense
"""
    )


CATEGORY_SHARE_SQL = _shares_sql("true")
QUARTER_SHARE_SQL = _shares_sql("quarter = 'Q1'")
CATEGORY_PCT_OF_MAX_SQL = _pct_of_max_sql("true")
QUARTER_PCT_OF_MAX_SQL = _pct_of_max_sql("quarter = 'Q1'")
