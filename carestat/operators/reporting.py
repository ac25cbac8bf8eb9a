"""The treatments that count in reports, with typed values.

Months, categories and service counts are read from the facts once, so reports on this table parse
no text and scan a tenth of the columns' bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.functions.expressions import category_of, quarter_of, service_count, whole_month
from carestat.operators.eligibility import eligible
from carestat.spec import DEFAULT_SPEC, ReportSpec


def reporting_rows(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC, strict: bool = True) -> DataFrame:
    """One typed row for each eligible row of ``facts``, repeated rows kept.

    ``month`` is NULL unless it is a whole number 1 to 12; ``quarter`` follows the stored month, so
    a NULL one gives ``Q4``. An unreadable service count fails the job (``strict``) or gives NULL;
    it is only read where ``services`` is used. A frame that already has ``services`` is a stored
    table of this kind and comes back as it is, so every report on facts takes either.
    """
    if "services" in facts.columns:
        return facts
    return eligible(facts, spec).select(
        "year",
        "hash_id",
        "patient_id",
        "edrpou",
        "service_number",
        category_of("service_number").alias("category"),
        whole_month("report_month").alias("month"),
        quarter_of("report_month").alias("quarter"),
        service_count("details", spec.count_key, strict=strict).alias("services"),
        "is_payed",
    )
