"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame, SparkSession

from carestat.spec import FACT_COLUMNS, INCLUDED_STATUS, PERIOD_SCHEMA, SERVICE_COUNT_KEY, UPDATE_SCHEMA


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("carestat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="carestat-cp-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf_small(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="carestat-test-")


K = SERVICE_COUNT_KEY
INC = INCLUDED_STATUS


def doc(value: str) -> str:
    """A details document whose service-count key holds the given JSON text."""
    return '{"%s": %s}' % (K, value)


def fact(year, patient, month, packet, service, correct, comment, details, hash_id=None, **extra):
    """One period row; unlisted columns are NULL."""
    row = dict.fromkeys(FACT_COLUMNS)
    row.update(
        patient_id=patient,
        report_month=None if month is None else Decimal(str(month)),
        packet_number=packet,
        service_number=service,
        is_correct=correct,
        comment_text=comment,
        details=details,
        hash_id=hash_id,
    )
    row.update(extra)
    return (year, *[row[c] for c in FACT_COLUMNS])


def facts_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, PERIOD_SCHEMA)


def updates_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, UPDATE_SCHEMA)


# The 20-row comparison input: each row exercises one rule of the marts.
GOLDEN = [
    fact("2025", "p1", 1, "9", "C01", True, INC, doc("2")),
    fact("2025", "p1", 2, "9", "C02", True, INC, doc('"3"')),
    fact("2025", "p2", 3, "9", "C01", True, INC, doc("1")),
    fact("2025", "p1", 4, "9", "C01", True, INC, doc("1")),
    fact("2025", "p1", 1, "9", "L01", True, INC, doc("4")),
    fact("2025", "p3", 2, "9", "I01", True, INC, "{}"),
    fact("2025", None, 3, "9", "P01", True, INC, doc("5")),
    fact("2025", "p4", None, "9", "L02", True, INC, doc("null")),
    fact("2025", "p5", 13, "9", "L02", True, INC, doc("1")),
    fact("2025", "p6", 1, "09", "C01", True, INC, doc('"x"')),
    fact("2025", "p6", 1, "9", "C01", False, INC, doc("9")),
    fact("2025", "p6", 1, "9", "C01", None, INC, doc("9")),
    fact("2025", "p6", 1, "9", "C01", True, "other", doc("9")),
    fact("2026", "p1", 1, "9", "C01", True, INC, doc("1")),
    fact("2026", "p1", 2, "9", "L01", True, INC, doc("2")),
    fact("2026", "p2", 3, "9", "L01", True, INC, doc("2")),
    fact("2026", "p3", 1, "9", "I01", True, INC, None),
    fact("2026", "p7", 1, "9", "P01", True, INC, doc("1")),
    fact("2026", "p8", 2, "9", "X01", True, INC, doc("-1")),
    fact("2026", "p9", 3, "9", None, True, INC, doc("7")),
]


@pytest.fixture(scope="session")
def golden(spark: SparkSession) -> DataFrame:
    return facts_frame(spark, GOLDEN)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    """Collected rows as tuples, in the frame's own order."""
    return [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]


def sorted_rows(df: DataFrame, *cols: str) -> list[tuple]:
    return sorted(rows_of(df, *cols), key=repr)
