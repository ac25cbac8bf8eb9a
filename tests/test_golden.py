"""Marts and reports on the 20-row comparison input, checked value by value and in order."""

from __future__ import annotations

import pytest
from conftest import GOLDEN, facts_frame, rows_of, sorted_rows
from pyspark.sql import functions as F

from carestat.operators import marts as M
from carestat.plans import reports as R


@pytest.fixture(scope="module")
def marts(golden):
    return {
        "category": M.category_mart(golden).cache(),
        "total": M.total_mart(golden).cache(),
        "quarter": M.quarter_mart(golden).cache(),
    }


def test_category_mart(marts):
    assert sorted_rows(marts["category"]) == sorted(
        [
            ("2025", "C", 2, 7),
            ("2025", "I", 1, 0),
            ("2025", "L", 3, 5),
            ("2025", "P", 0, 5),
            ("2026", None, 1, 7),
            ("2026", "C", 1, 1),
            ("2026", "I", 1, 0),
            ("2026", "L", 2, 4),
            ("2026", "P", 1, 1),
            ("2026", "X", 1, -1),
        ],
        key=repr,
    )


def test_total_mart_counts_distinct_over_the_year(marts):
    assert sorted_rows(marts["total"]) == [("2025", "ALL", 5, 17), ("2026", "ALL", 6, 12)]


def test_total_mart_keeps_an_empty_year(spark):
    only_2025 = facts_frame(spark, [r for r in GOLDEN if r[0] == "2025"])
    assert sorted_rows(M.total_mart(only_2025)) == [("2025", "ALL", 5, 17), ("2026", "ALL", 0, 0)]


def test_quarter_mart(marts):
    assert sorted_rows(marts["quarter"]) == sorted(
        [
            ("2025", "C", "Q1", 2, 6),
            ("2025", "C", "Q2", 1, 1),
            ("2025", "I", "Q1", 1, 0),
            ("2025", "L", "Q1", 1, 4),
            ("2025", "L", "Q4", 2, 1),
            ("2025", "P", "Q1", 0, 5),
            ("2026", None, "Q1", 1, 7),
            ("2026", "C", "Q1", 1, 1),
            ("2026", "I", "Q1", 1, 0),
            ("2026", "L", "Q1", 2, 4),
            ("2026", "P", "Q1", 1, 1),
            ("2026", "X", "Q1", 1, -1),
        ],
        key=repr,
    )


def test_grain_marts_equal_the_three_marts(golden, marts):
    grains = M.grain_marts(golden).cache()
    total = grains.filter(F.col("level") == "total").select("year", "category", "patients", "services")
    category = grains.filter(F.col("level") == "category").select("year", "category", "patients", "services")
    quarter = grains.filter(F.col("level") == "quarter").select("year", "category", "quarter", "patients", "services")
    assert sorted_rows(total) == sorted_rows(marts["total"])
    assert sorted_rows(category) == sorted_rows(marts["category"])
    assert sorted_rows(quarter) == sorted_rows(marts["quarter"])


def test_kpi_grid(marts):
    out = R.kpi_grid(marts["category"], marts["total"])
    assert [r[:4] for r in rows_of(out)] == [
        (1, "C", "2025", 2), (1, "C", "2026", 1),
        (2, "L", "2025", 3), (2, "L", "2026", 2),
        (3, "I", "2025", 1), (3, "I", "2026", 1),
        (4, "P", "2025", 0), (4, "P", "2026", 1),
        (5, "E", "2025", 0), (5, "E", "2026", 0),
        (6, "ALL", "2025", 5), (6, "ALL", "2026", 6),
    ]
    assert rows_of(out, "patients_text")[0] == ("         2",)


def test_category_grid(marts):
    out = rows_of(R.category_grid(marts["category"], marts["total"]))
    assert len(out) == 12
    assert out[-2:] == [(6, "ALL", "2025", 5, 17), (6, "ALL", "2026", 6, 12)]
    assert out[8:10] == [(5, "E", "2025", 0, 0), (5, "E", "2026", 0, 0)]


def test_quarter_series(marts):
    out = R.quarter_series(marts["quarter"], "Q1")
    values = rows_of(out, "category", "year", "patients")
    assert [v[2] for v in values if v[1] == "2025"] == [2, 1, 1, 0, 0]
    assert [v[2] for v in values if v[1] == "2026"] == [1, 2, 1, 1, 0]
    first = out.first()
    assert first["label"] == "Консультування<br>та лікування"
    assert first["title"] == "Кількість унікальних пацієнтів за Квартал 1"
    empty = R.quarter_series(marts["quarter"], "Q3")
    assert [r[0] for r in rows_of(empty, "patients")] == [0] * 10
    wrong = R.quarter_series(marts["quarter"], "Q9").first()
    assert wrong["title"].endswith("помилковий номер квартала")


def test_quarter_comparison(marts):
    out = R.quarter_comparison(marts["quarter"], "Q1")
    assert rows_of(out, "category", "base_value", "current_value", "delta_text", "delta_pct_text") == [
        (None, 0, 1, "+1", "N/A"),
        ("C", 2, 1, "-1", "-50.0%"),
        ("I", 1, 1, "0", "0.0%"),
        ("L", 1, 2, "+1", "+100.0%"),
        ("P", 0, 1, "+1", "N/A"),
        ("X", 0, 1, "+1", "N/A"),
    ]
    names = rows_of(out, "category_name")
    assert names[0] == (None,) and names[-1] == (None,) and names[1] == ("Консультування та лікування",)
    assert rows_of(R.quarter_comparison(marts["quarter"], "Q4"), "category", "base_value", "current_value",
                   "delta_text", "delta_pct_text") == [("L", 2, 0, "-2", "-100.0%")]
    assert R.quarter_comparison(marts["quarter"], "Q3").count() == 0


def test_quarter_comparison_all_matches_single_quarters(marts):
    every = R.quarter_comparison_all(marts["quarter"]).cache()
    for q in ("Q1", "Q2", "Q3", "Q4"):
        one = R.quarter_comparison(marts["quarter"], q)
        assert rows_of(every.filter(F.col("quarter") == q).drop("quarter")) == rows_of(one)


def test_annual_volume(marts):
    out = R.annual_volume(marts["category"])
    assert rows_of(out, "category", "base_value", "current_value") == [
        (None, None, 7),
        ("X", None, -1),
        ("I", 0, 0),
        ("C", 7, 1),
        ("L", 5, 4),
        ("P", 5, 1),
    ]


def test_quarter_comparison_sparse(marts):
    out = R.quarter_comparison_sparse(marts["quarter"], "Q1")
    assert rows_of(out, "category", "base_value", "current_value", "delta_text", "delta_pct_text") == [
        (None, None, 1, None, None),
        ("C", 2, 1, "-1", "-50.0%"),
        ("I", 1, 1, "+0", "+0.0%"),
        ("L", 1, 2, "+1", "+100.0%"),
        ("P", 0, 1, "+1", "+inf%"),
        ("X", None, 1, None, None),
    ]


def test_annual_comparison(marts):
    out = rows_of(R.annual_comparison(marts["category"]), "category", "base_value", "current_value", "delta_pct_text")
    assert out[0] == (None, 0, 1, "N/A")
    assert ("L", 3, 2, "-33.3%") in out
    assert ("X", 0, 1, "N/A") in out


def test_labels_keep_unknown_codes(marts):
    labeled = R.with_labels(marts["category"])
    assert labeled.columns == ["year", "category", "category_name", "patients", "services"]
    assert R.with_labels(marts["quarter"]).columns == [
        "year", "category", "quarter", "category_name", "patients", "services"
    ]
    assert labeled.count() == marts["category"].count()
    unknown = labeled.filter(F.col("category_name").isNull()).select("category").collect()
    assert sorted(r[0] or "" for r in unknown) == ["", "X"]


def test_shares_and_bar_heights(marts):
    shares = rows_of(R.category_share(marts["category"]), "year", "category", "share_pct", "cumulative_pct")
    assert [s[1] for s in shares[:5]] == ["C", "P", "L", "I", "E"]
    c25 = shares[0]
    assert c25[2] == pytest.approx(100.0 * 2 / 6) and shares[4][3] == pytest.approx(100.0)
    bars = rows_of(R.category_pct_of_max(marts["category"]), "category", "year", "pct_of_max")
    assert ("L", "2025", 100.0) in bars
    assert ("E", "2026", 0.0) in bars
    empty = rows_of(R.quarter_share(marts["quarter"], "Q3"), "share_pct", "cumulative_pct")
    assert empty == [(None, None)] * 10
    assert rows_of(R.quarter_pct_of_max(marts["quarter"], "Q3"), "pct_of_max") == [(None,)] * 10


def test_mock_up_donut_and_bar_numbers(spark):
    counts = {"C": (10756, 5235), "P": (5756, 2235), "L": (1756, 235), "I": (5756, 2235), "E": (10756, 5235)}
    mart = spark.createDataFrame(
        [(y, c, n[i], 0) for c, n in counts.items() for i, y in enumerate(("2025", "2026"))],
        "year string, category string, patients long, services long",
    )
    shares = rows_of(R.category_share(mart).filter("year = '2026'"), "share_pct", "cumulative_pct")
    assert [round(s, 1) for s, _ in shares] == [34.5, 14.7, 1.5, 14.7, 34.5]
    assert [round(c, 1) for _, c in shares] == [34.5, 49.2, 50.8, 65.5, 100.0]
    bars = {(c, y): round(p, 1) for c, y, p in rows_of(R.category_pct_of_max(mart), "category", "year", "pct_of_max")}
    assert [bars[(c, "2025")] for c in "CPLIE"] == [100.0, 53.5, 16.3, 53.5, 100.0]
    assert [bars[(c, "2026")] for c in "CPLIE"] == [48.7, 20.8, 2.2, 20.8, 48.7]


def test_patient_retention_splits_the_change(golden, marts):
    out = {r.category: (r.both_years, r.base_only, r.current_only) for r in M.patient_retention(golden).collect()}
    # 2025 patients p1..p5, 2026 patients p1, p2, p3, p7, p8, p9.
    assert out["ALL"] == (3, 2, 3)
    assert out["C"] == (1, 1, 0) and out["L"] == (1, 2, 1)
    base = {r.category: r.base_value for r in R.annual_comparison(marts["category"]).collect()}
    current = {r.category: r.current_value for r in R.annual_comparison(marts["category"]).collect()}
    for category, (both, base_only, current_only) in out.items():
        if category != "ALL":
            assert (both + base_only, both + current_only) == (base[category], current[category])
