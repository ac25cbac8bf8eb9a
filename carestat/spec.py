"""Schemas, dimensions and the report specification.

Everything the reports treat as fixed business knowledge lives here: the
fact-table schema, the eligibility rule's constants, the listed service
categories with their display names, and the quarter names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Fact columns as they leave the source database, in source order.
FACT_FIELDS: list[T.StructField] = [
    T.StructField("patient_id", T.StringType()),
    T.StructField("edrpou", T.StringType()),
    T.StructField("report_month", T.DecimalType(38, 18)),
    T.StructField("packet_number", T.StringType()),
    T.StructField("service_number", T.StringType()),
    T.StructField("is_payed", T.BooleanType()),
    T.StructField("is_correct", T.BooleanType()),
    T.StructField("emz_list", T.ArrayType(T.StringType())),
    T.StructField("performer_list", T.ArrayType(T.StringType())),
    T.StructField("details", T.StringType()),
    T.StructField("tech_details", T.StringType()),
    T.StructField("comment_text", T.StringType()),
    T.StructField("hash_id", T.StringType()),
]
FACT_SCHEMA = T.StructType(FACT_FIELDS)
FACT_COLUMNS: list[str] = [f.name for f in FACT_FIELDS]

# Facts of several report years in one frame: the year label comes first.
PERIOD_SCHEMA = T.StructType([T.StructField("year", T.StringType())] + FACT_FIELDS)
PERIOD_COLUMNS: list[str] = ["year"] + FACT_COLUMNS

# The change feed: a change header followed by the fact columns after the change.
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
    + FACT_FIELDS
)

CATEGORY_MART_SCHEMA = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("patients", T.LongType()),
        T.StructField("services", T.LongType()),
    ]
)
QUARTER_MART_SCHEMA = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("patients", T.LongType()),
        T.StructField("services", T.LongType()),
    ]
)

# JSON key inside `details` that holds the number of delivered services.
SERVICE_COUNT_KEY = "К-сть послуг"
# Status text of a row that counts in reports ("patient included in the report").
INCLUDED_STATUS = "Пацієнт включений до звіту"
# Outpatient package number, compared as text.
OUTPATIENT_PACKET = "9"
# Label of the whole-year total row.
TOTAL_LABEL = "ALL"

# Listed service categories in dashboard display order: code and display name
# (consultation and treatment, laboratory diagnostics, instrumental
# diagnostics, procedures, urgent conditions).
CATEGORY_NAMES: dict[str, str] = {
    "C": "Консультування та лікування",
    "L": "Лабораторна діагностика",
    "I": "Інструментальна діагностика",
    "P": "Процедури",
    "E": "Ургентні стани",
}
# Category order of the donut chart and the bar chart.
CHART_ORDER: tuple[str, ...] = ("C", "P", "L", "I", "E")

# Quarter codes and their display names ("Quarter 1" ... "Quarter 4").
QUARTER_NAMES: dict[str, str] = {
    "Q1": "Квартал 1",
    "Q2": "Квартал 2",
    "Q3": "Квартал 3",
    "Q4": "Квартал 4",
}
# Shown for a quarter value outside Q1..Q4 ("wrong quarter number").
UNKNOWN_QUARTER_NAME = "помилковий номер квартала"
# Title prefix of the quarter chart ("Number of unique patients for ").
SERIES_TITLE_PREFIX = "Кількість унікальних пацієнтів за "
# Title of the dashboard cards, and title prefix of the comparison table ("Data for ").
CARD_TITLE = "Кількість унікальних пацієнтів"
TABLE_TITLE_PREFIX = "Дані за "
# Name of the card that counts the whole package.
TOTAL_CARD_NAME = "Загалом по пакету"

# Months of each quarter; any other month value, NULL included, is Q4.
QUARTER_MONTHS: dict[str, tuple[int, ...]] = {
    "Q1": (1, 2, 3),
    "Q2": (4, 5, 6),
    "Q3": (7, 8, 9),
}


@dataclass(frozen=True)
class ReportSpec:
    """What a report run treats as fixed: compared years, filter constants, dimensions.

    ``base_year`` is the comparison base and ``current_year`` the year compared
    with it; ``years`` lists every report year, in order, that must appear in
    totals even when it has no eligible rows.
    """

    base_year: str = "2025"
    current_year: str = "2026"
    packet: str = OUTPATIENT_PACKET
    status: str = INCLUDED_STATUS
    count_key: str = SERVICE_COUNT_KEY
    categories: dict[str, str] = field(default_factory=lambda: dict(CATEGORY_NAMES))
    chart_order: tuple[str, ...] = CHART_ORDER

    @property
    def years(self) -> tuple[str, ...]:
        return (self.base_year, self.current_year)

    @property
    def listed(self) -> tuple[str, ...]:
        return tuple(self.categories)


DEFAULT_SPEC = ReportSpec()
