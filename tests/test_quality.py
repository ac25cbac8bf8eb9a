"""Laws of the data-quality profiles and of the approximate counts."""

from __future__ import annotations

import pytest
from conftest import INC, K, doc, fact, facts_frame, sorted_rows
from pyspark.sql import functions as F

from carestat.operators import marts as M
from carestat.operators import quality as Q
from carestat.operators.eligibility import eligible
from carestat.plans import jobs as J


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return J.facts_of(spark, f"{data_root}/sf0.01").cache()


def test_validation_has_every_rule_for_every_year(facts):
    out = Q.fact_validation(facts).collect()
    assert len(out) == 18
    assert {r.rule for r in out} == set(Q.VALIDATION_RULES)
    repeated = {r.year: r.rows for r in out if r.rule == "repeated_row"}
    copies = Q.duplicate_fact_rows(facts).groupBy("year").agg(F.sum(F.col("copies") - 1).alias("n")).collect()
    assert repeated == {r.year: r.n for r in copies}


def test_validation_keeps_an_empty_year(spark):
    only_2025 = facts_frame(spark, [fact("2025", None, None, None, None, None, None, None)])
    rows = {(r.year, r.rule): r.rows for r in Q.fact_validation(only_2025).collect()}
    assert len(rows) == 18 and rows[("2026", "patient_missing")] == 0 and rows[("2025", "patient_missing")] == 1


def test_funnel_eligible_equals_eligible_rows(facts):
    funnel = {(r.year, r.reason): r.rows for r in Q.eligibility_funnel(facts).collect()}
    by_year = {r.year: r["count"] for r in eligible(facts).groupBy("year").count().collect()}
    assert {y: funnel[(y, "eligible")] for y in by_year} == by_year
    assert sum(funnel.values()) == facts.count()


def test_reconciliation_laws(facts):
    out = Q.category_reconciliation(facts).collect()
    totals = {r.year: r.patients for r in M.total_mart(facts).collect()}
    sums = {r.year: r.n for r in M.category_mart(facts).groupBy("year").agg(F.sum("patients").alias("n")).collect()}
    for r in out:
        assert r.total_patients == totals[r.year]
        assert r.total_patients == r.listed_patients + r.unlisted_only_patients
        assert r.total_patients <= r.category_sum == sums[r.year]


def test_quarantine_and_json_forms(spark):
    escaped = "".join("\\u%04x" % ord(c) for c in K)
    docs = [doc("7"), doc('" 7 "'), doc("2.5"), doc('"x"'), doc("true"), doc('""'), doc("3000000000"),
            doc("null"), "{}", "[1]", None, '{"%s": 4}' % escaped, doc("[1]")]
    rows = [fact("2025", f"p{i}", 1, "9", "C1", True, INC, d, f"h{i}") for i, d in enumerate(docs)]
    df = facts_frame(spark, rows)
    quarantined = {r.hash_id: (r.raw_value, r.eligible) for r in Q.quarantine(df).collect()}
    assert quarantined == {
        "h2": ("2.5", True), "h3": ("x", True), "h4": ("true", True), "h5": ("", True),
        "h6": ("3000000000", True), "h12": ("[1]", True),
    }
    forms = {(r.form, r.rows, r.valid_rows) for r in Q.json_count_profile(df).collect()}
    assert forms == {
        ("number", 4, 2), ("text", 3, 1), ("other", 2, 0), ("json_null", 1, 0),
        ("missing_key", 1, 0), ("not_object", 1, 0), ("no_document", 1, 0),
    }


def test_late_loaded_rows(spark):
    tech = '{"batch": "b", "loaded_at": "%s", "src": "s"}'
    rows = [
        fact("2025", "a", 12, "9", "C1", True, INC, None, tech_details=tech % "2026-01-31T23:59:59Z"),
        fact("2025", "a", 12, "9", "C1", True, INC, None, tech_details=tech % "2026-02-01T00:00:00Z"),
        fact("2025", "a", 12, "9", "C1", True, INC, None, tech_details=tech % "not a time"),
        fact("2025", "a", None, "9", "C1", True, INC, None, tech_details=tech % "2030-01-01T00:00:00Z"),
    ]
    out = sorted_rows(Q.late_loaded_rows(facts_frame(spark, rows)))
    assert out == sorted([("2025", 12, 3, 2, 1), ("2025", None, 1, 1, 0)], key=repr)


def test_patient_variants_and_profiles(spark):
    rows = [fact("2025", p, 1, "9", s, True, INC, doc("1")) for p, s in
            [("ab", "C1"), ("AB", "c1"), ("ab ", "С1"), ("cd", ""), ("cd", None)]]
    df = facts_frame(spark, rows)
    assert sorted_rows(Q.patient_id_variants(df)) == [("ab", 3, 3)]
    profile = {r.category: r.listed for r in Q.category_profile(df).collect()}
    assert profile == {"C": True, "c": False, "С": False, "": False, None: False}


@pytest.mark.parametrize("grain", ["category", "quarter", "total"])
@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.1"])
def test_approximate_patients_stay_within_five_percent(spark, data_root, grain, which):
    facts = J.facts_of(spark, f"{data_root}/{which}")
    exact = {"category": M.category_mart, "quarter": M.quarter_mart, "total": M.total_mart}[grain](facts)
    approx = {"category": M.approx_category_mart, "quarter": M.approx_quarter_mart, "total": M.approx_total_mart}[grain](facts)
    keys = [c for c in exact.columns if c not in ("patients", "services")]
    truth = {tuple(r[k] for k in keys): (r.patients, r.services) for r in exact.collect()}
    guess = {tuple(r[k] for k in keys): (r.patients_estimate, r.services) for r in approx.collect()}
    assert guess.keys() == truth.keys()
    for key, (patients, services) in truth.items():
        estimate, approx_services = guess[key]
        assert approx_services == services
        assert abs(estimate - patients) <= 0.05 * patients


def test_duplicating_rows_doubles_services_only(facts):
    once = {(r.year, r.category): (r.patients, r.services) for r in M.category_mart(facts).collect()}
    twice = {(r.year, r.category): (r.patients, r.services) for r in M.category_mart(facts.unionByName(facts)).collect()}
    assert twice == {k: (p, 2 * s) for k, (p, s) in once.items()}


def test_repartitioning_changes_nothing(facts):
    assert sorted_rows(M.quarter_mart(facts.repartition(3))) == sorted_rows(M.quarter_mart(facts))


def test_profile_agrees_with_the_mart_on_decimal_counts(spark):
    """A count written 7.0 is not an integer to the mart, so the profile must not call it valid."""
    facts = facts_frame(spark, [fact("2025", "p1", 1, "9", "C01", True, INC, doc(v)) for v in ("7.0", "7", '"7"')])
    assert sorted_rows(Q.json_count_profile(facts), "form", "rows", "valid_rows") == [("number", 2, 1), ("text", 1, 1)]


def test_load_times_in_every_iso_form(spark):
    texts = ["2026-02-01T00:00Z", "2026-02-01T00:00:00.123456789Z", "2026-02-01T02:00:00+02:00", "2026-02-01", "soon"]
    frame = spark.createDataFrame([(f'{{"loaded_at": "{text}"}}',) for text in texts], "tech_details string")
    found = [row[0] for row in frame.select(Q.loaded_at().cast("string")).collect()]
    assert found == ["2026-02-01 00:00:00", "2026-02-01 00:00:00.123456", "2026-02-01 00:00:00", None, None]
