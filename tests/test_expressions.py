"""Scalar edge cases of the column expressions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from conftest import INC, K, doc, fact, facts_frame
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from carestat.functions import expressions as X
from carestat.operators import marts as M


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_service_count_reads_the_last_key_and_trims(spark):
    escaped = "".join("\\u%04x" % ord(c) for c in K)
    docs = [doc('" 7 "'), '{"%s": 1, "%s": 2}' % (K, K), '{"%s": 4}' % escaped, "[1]", "{}", doc("null"),
            None, doc('"+3"'), doc("-2"), '{"%s": 5, "%s": null}' % (K, K)]
    out = one_column(spark, docs, "string").select(X.service_count("v").alias("n")).collect()
    assert [r.n for r in out] == [7, 2, 4, None, None, None, None, 3, -2, None]


@pytest.mark.parametrize("bad", ["2.5", '"2.5"', '""', '"  "', "3000000000", "true", '"1e3"', '"x"', "[1]", "7.0"])
def test_service_count_is_strict(spark, bad):
    df = one_column(spark, [doc(bad)], "string")
    assert df.select(X.service_count("v", strict=False).alias("n")).first().n is None
    with pytest.raises(PySparkException):
        df.select(X.service_count("v").alias("n")).collect()


def test_invalid_counts_in_ineligible_rows_never_raise(spark):
    rows = [
        fact("2025", "p1", 1, "09", "C1", True, INC, doc('"x"')),
        fact("2025", "p1", 1, "9", "C1", False, INC, doc("2.5")),
        fact("2025", "p1", 1, "9", "C1", True, "other", doc("true")),
        fact("2025", "p1", 1, "9", "C1", True, INC, doc("3")),
    ]
    assert [tuple(r) for r in M.category_mart(facts_frame(spark, rows)).collect()] == [("2025", "C", 1, 3)]


def test_invalid_count_in_an_eligible_row_fails_the_build(spark):
    rows = [fact("2025", "p1", 1, "9", "C1", True, INC, doc("2.5"))]
    with pytest.raises(PySparkException):
        M.category_mart(facts_frame(spark, rows)).collect()


def test_category_of(spark):
    out = one_column(spark, ["", None, "С01", "C01", " c"], "string").select(X.category_of("v").alias("c")).collect()
    assert [r.c for r in out] == ["", None, "С", "C", " "]
    assert out[2].c != out[3].c


def test_quarter_of(spark):
    months = [Decimal(m) for m in ("3.000", "3.5", "0", "13", "12", "4", "9")] + [None]
    out = one_column(spark, months, "decimal(38,18)").select(X.quarter_of("v").alias("q")).collect()
    assert [r.q for r in out] == ["Q1", "Q4", "Q4", "Q4", "Q4", "Q2", "Q3", "Q4"]


def pct(spark, pairs, fn):
    df = spark.createDataFrame(pairs, "b long, c long")
    return [r.t for r in df.select(fn("b", "c").alias("t")).collect()]


def test_pct_text(spark):
    assert pct(spark, [(16, 17), (10000, 9999), (1, 100001), (0, 5), (5, 5), (2, 1)], X.pct_text) == [
        "+6.2%", "-0.0%", "+10000000.0%", "N/A", "0.0%", "-50.0%",
    ]


def test_signed_pct_text(spark):
    pairs = [(0, 0), (0, 3), (0, -3), (5, 5), (None, 1), (10000, 9999), (16, 17)]
    assert pct(spark, pairs, X.signed_pct_text) == ["+nan%", "+inf%", "-inf%", "+0.0%", None, "-0.0%", "+6.2%"]


def test_delta_text(spark):
    assert pct(spark, [(1, 2), (2, 2), (2, 1)], X.delta_text) == ["+1", "0", "-1"]


def test_grouped_text(spark):
    out = one_column(spark, [10756, 1234567890, 0], "long").select(X.grouped_text("v").alias("t")).collect()
    assert [r.t for r in out] == ["    10 756", "1 234 567 890", "         0"]


def test_signed_grouped_text(spark):
    out = one_column(spark, [-5521, 0, None, 5521], "long").select(X.signed_grouped_text("v").alias("t")).collect()
    assert [r.t for r in out] == ["-5 521", "+0", None, "+5 521"]


def test_wrap_label(spark):
    out = one_column(spark, ["a b c", "ab", None], "string").select(X.wrap_label("v").alias("t")).collect()
    assert [r.t for r in out] == ["a<br>b c", "ab", None]


def test_normalized_id(spark):
    out = one_column(spark, ["AbC ", " abc", "abc"], "string").select(X.normalized_id("v").alias("t")).collect()
    assert {r.t for r in out} == {"abc"}


def test_whole_month(spark):
    months = [Decimal(m) for m in ("6.000", "6.5", "0", "13", "1")] + [None]
    out = one_column(spark, months, "decimal(38,18)").select(X.whole_month("v").alias("m")).collect()
    assert [r.m for r in out] == [6, None, None, None, 1, None]


def test_label_of_defaults(spark):
    out = one_column(spark, ["Q1", "Q7", None], "string").select(
        X.quarter_name("v", {"Q1": "one"}).alias("t")
    ).collect()
    assert [r.t for r in out][0] == "one" and out[1].t == out[2].t == "помилковий номер квартала"


def test_expressions_stay_in_the_jvm(spark):
    df = one_column(spark, [doc("1")], "string").select(X.service_count("v"), X.pct_text(F.lit(1), F.lit(2)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
