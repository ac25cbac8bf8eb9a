"""Which fact rows count in reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestat.spec import DEFAULT_SPEC, ReportSpec


def packet_ok(spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Package compared as text: ``'09'``, ``' 9'`` and NULL fail."""
    return F.coalesce(F.col("packet_number") == F.lit(spec.packet), F.lit(False))


def correct_ok() -> Column:
    """Validity flag must be true; NULL fails."""
    return F.coalesce(F.col("is_correct") == F.lit(True), F.lit(False))


def status_ok(spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Inclusion status compared byte for byte; other case or trailing spaces fail."""
    return F.coalesce(F.col("comment_text") == F.lit(spec.status), F.lit(False))


def eligible_condition(spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """The eligibility predicate as plain comparisons so Parquet scans get it pushed down."""
    return (
        (F.col("packet_number") == F.lit(spec.packet))
        & (F.col("is_correct") == F.lit(True))
        & (F.col("comment_text") == F.lit(spec.status))
    )


def eligible(facts: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Keeps valid rows of the outpatient package marked as included; ``is_payed`` is ignored."""
    return facts.filter(eligible_condition(spec))


def eligible_flag(spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Non-null boolean: does the row pass all three checks."""
    return packet_ok(spec) & correct_ok() & status_ok(spec)


def failed_check(spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Name of the first eligibility check a row fails, or ``'eligible'``."""
    return (
        F.when(~packet_ok(spec), F.lit("packet"))
        .when(~correct_ok(), F.lit("not_correct"))
        .when(~status_ok(spec), F.lit("status"))
        .otherwise(F.lit("eligible"))
    )
