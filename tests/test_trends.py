"""Year-over-year movements, the dashboard page and the daily run, with expected values written out."""

from __future__ import annotations

from conftest import INC, doc, fact, facts_frame, sorted_rows, updates_frame

from carestat.operators import care as CA
from carestat.operators import marts as M
from carestat.operators import quality as Q
from carestat.operators import trends as TR
from carestat.operators.history import figures_history
from carestat.plans import reports as R


def test_patients_count_once_in_the_year_to_date(golden):
    rows = TR.year_to_date(golden).where("category = 'C'")
    assert sorted_rows(rows) == [
        ("C", 1, 1, 1, 2, 1, "0", "0.0%"),
        ("C", 2, 1, 1, 5, 1, "0", "0.0%"),
        ("C", 3, 2, 1, 6, 1, "-1", "-50.0%"),
    ]


def test_year_to_date_is_empty_without_a_current_month(golden):
    assert TR.year_to_date(golden.where("year = '2025'")).count() == 0


def test_equal_changes_are_ranked_by_code(golden):
    rows = TR.volume_drivers(golden).where("category = 'C'")
    assert sorted_rows(rows) == [("C", "C01", 4, 1, -3, 1), ("C", "C02", 3, 0, -3, 2)]


def test_a_year_without_treatments_has_no_paid_share(golden):
    rows = TR.payment_summary(golden.where("year = '2025'")).where("category = 'ALL'")
    assert sorted_rows(rows) == [("2025", "ALL", 9, 0, 0, 9, 0.0), ("2026", "ALL", 0, 0, 0, 0, None)]


def test_dashboard_page(golden):
    page = R.dashboard_page(M.category_mart(golden), M.total_mart(golden), M.quarter_mart(golden))
    rows = {(row.section, row.quarter, row.position): row for row in page.collect()}
    assert sum(section == "cards" for section, _, _ in rows) == 6
    assert sum(section == "chart" for section, _, _ in rows) == 20
    card = rows["cards", None, 1]
    assert (card.category, card.base_value, card.current_value, card.base_text.strip()) == ("C", 2, 1, "2")
    assert rows["cards", None, 6].label == "Загалом по пакету"
    assert rows["chart", "Q3", 1].base_value == 0
    row = rows["table", "Q2", 1]
    assert (row.category, row.base_value, row.current_value, row.delta_text, row.delta_pct_text) == ("C", 1, 0, "-1", "-100.0%")
    empty = rows["table", "Q3", 0]
    assert (empty.title, empty.category, empty.base_value) == ("Дані за Квартал 3", None, None)


def test_facilities_and_months(spark):
    facts = facts_frame(
        spark,
        [
            fact("2025", "p1", 1, "9", "C01", True, INC, doc("2"), edrpou="01234567"),
            fact("2025", "p1", 2, "9", "C01", True, INC, doc("3"), edrpou="1234567"),
            fact("2025", "p2", "3.5", "9", "L01", True, INC, doc("1"), edrpou=None),
        ],
    )
    assert sorted_rows(M.facility_mart(facts)) == [("2025", "01234567", 1, 5), ("2025", None, 1, 1)]
    assert sorted_rows(M.monthly_mart(facts)) == [("2025", "C", 1, 1, 2), ("2025", "C", 2, 1, 3), ("2025", "L", None, 1, 1)]


def test_rows_are_repeated_only_if_all_columns_agree(spark):
    lists = [["a"], ["a"], [], None, ["a", None], [None, "a"], ["a,b"], ["a", "b"]]
    facts = facts_frame(spark, [fact("2025", "p", 1, "9", "C01", True, INC, None, "h", emz_list=ids) for ids in lists])
    assert sorted_rows(Q.duplicate_fact_rows(facts)) == [("2025", "h", "p", 2)]
    assert Q.deduplicated_facts(facts).count() == 7
    repeated = Q.fact_validation(facts).where("rule = 'repeated_row' and year = '2025'")
    assert repeated.first()["rows"] == 1


def test_history_of_an_empty_feed_has_no_rows(spark, golden):
    assert figures_history(golden, updates_frame(spark, [])).count() == 0


def test_care_reports_on_odd_lists(spark):
    lists = {"emz_list": ["e1", "e1", None], "performer_list": ["d1", "d1", None]}
    rows = [
        fact("2025", "P1", 12, "9", "C01", True, INC, doc("2"), "a", edrpou="1234567", **lists),
        fact("2025", "P1", 12, "9", "C01", True, INC, doc("2"), "a", edrpou="1234567", **lists),
        fact("2026", "p1 ", 1, "9", "L01", True, INC, doc("3"), "b", edrpou="01234567", **lists),
        fact("2026", "p1", 3.5, "9", "L01", True, INC, None, "c", emz_list=[], performer_list=None),
        fact("2026", None, 1, "9", "C01", True, INC, None, "d"),
    ]
    facts = facts_frame(spark, rows)
    assert sorted_rows(CA.clinician_workload(facts)) == [("2025", "d1", 2, 1, 4), ("2026", "d1", 1, 1, 3)]
    assert sorted_rows(CA.diagnosis_followup(facts)) == [("2025", 12, 1, 1)]
    assert sorted_rows(CA.reused_medical_records(facts)) == [("e1", 1, 1, 1, 1)]
