"""Marts on generated odd inputs, compared with a brute-force count in Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from conftest import INC, doc, fact, facts_frame, sorted_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carestat.operators import marts as M

PATIENTS = ["p1", "p2", "P1", "p1 ", None]
MONTHS = [1, 2, 3, 4, 7, 9, 10, 12, 13, 0, None, Decimal("3.5"), Decimal("6.000")]
PACKETS = ["9", "9", "09", None]
SERVICES = ["C1", "L2", "c1", "С1", "", None, "X9"]
CORRECT = [True, True, False, None]
COMMENTS = [INC, INC, INC + " ", None]
# Service-count documents and the count each one stands for (NULL when unreadable as absent).
DETAILS = {doc("1"): 1, doc('"2"'): 2, doc('" 3 "'): 3, doc("-1"): -1, "{}": None, doc("null"): None,
           "[1]": None, None: None, '{"%s": 5, "%s": 7}' % ("К-сть послуг", "К-сть послуг"): 7}

row = st.tuples(
    st.sampled_from(["2025", "2026"]),
    st.sampled_from(PATIENTS),
    st.sampled_from(MONTHS),
    st.sampled_from(PACKETS),
    st.sampled_from(SERVICES),
    st.sampled_from(CORRECT),
    st.sampled_from(COMMENTS),
    st.sampled_from(list(DETAILS)),
)


def quarter(month):
    for q, months in (("Q1", (1, 2, 3)), ("Q2", (4, 5, 6)), ("Q3", (7, 8, 9))):
        if month is not None and Decimal(month) in [Decimal(m) for m in months]:
            return q
    return "Q4"


def brute_force(rows):
    """The three marts by direct counting over eligible rows."""
    keep = [r for r in rows if r[3] == "9" and r[5] is True and r[6] == INC]
    grains = {"category": lambda r: (r[0], None if r[4] is None else r[4][:1]),
              "quarter": lambda r: (r[0], None if r[4] is None else r[4][:1], quarter(r[2])),
              "total": lambda r: (r[0], "ALL")}
    out = {}
    for name, key in grains.items():
        patients, services = defaultdict(set), defaultdict(int)
        groups = {("2025", "ALL"), ("2026", "ALL")} if name == "total" else set()
        for r in keep:
            k = key(r)
            groups.add(k)
            if r[1] is not None:
                patients[k].add(r[1])
            services[k] += DETAILS[r[7]] or 0
        out[name] = sorted([(*k, len(patients[k]), services[k]) for k in groups], key=repr)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40))
def test_marts_match_a_brute_force_count(spark, rows):
    facts = facts_frame(spark, [fact(*r) for r in rows])
    expected = brute_force(rows)
    got = {
        "category": sorted_rows(M.category_mart(facts)),
        "quarter": sorted_rows(M.quarter_mart(facts)),
        "total": sorted_rows(M.total_mart(facts)),
    }
    assert got == expected
    for year in ("2025", "2026"):
        total = next(r for r in got["total"] if r[0] == year)
        cats = [r for r in got["category"] if r[0] == year]
        quarters = [r for r in got["quarter"] if r[0] == year]
        assert sum(r[3] for r in cats) == sum(r[4] for r in quarters) == total[3]
        assert max([r[2] for r in cats], default=0) <= total[2] <= sum(r[2] for r in cats)
