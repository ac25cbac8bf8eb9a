"""The parallel database read splits every table into disjoint portions that cover all rows."""

from __future__ import annotations

import duckdb
import pytest

import re

from carestat.sources.database import block_predicates, split_predicates

# The same split written for DuckDB's hash function, evaluated in-process.
DUCKDB_BUCKET = "abs(hash(coalesce(hash_id, ''))) % {n}"


@pytest.mark.parametrize("portions", [1, 7, 64])
def test_portions_cover_every_row_once(data_root, portions):
    con = duckdb.connect()
    con.execute(
        f"CREATE TABLE t AS SELECT *, row_number() OVER () AS rid "
        f"FROM read_parquet('{data_root}/odd/treatments_2025.parquet')"
    )
    con.execute("INSERT INTO t SELECT * REPLACE (NULL AS hash_id, NULL AS report_month, -rid AS rid) FROM t LIMIT 5")
    seen = []
    for predicate in split_predicates(portions, DUCKDB_BUCKET):
        seen += [r[0] for r in con.execute(f"SELECT rid FROM t WHERE {predicate}").fetchall()]
    total = con.execute("SELECT count(*) FROM t").fetchall()[0][0]
    assert len(seen) == total
    assert len(set(seen)) == total


def test_hash_predicates():
    assert split_predicates(2) == [
        "(mod(abs(hashtext(coalesce(hash_id::text, ''))), 2)) = 0",
        "(mod(abs(hashtext(coalesce(hash_id::text, ''))), 2)) = 1",
    ]
    with pytest.raises(ValueError):
        split_predicates(0)


@pytest.mark.parametrize("portions,pages", [(1, 1), (4, 10), (8, 3), (64, 100000), (3, 0)])
def test_block_ranges_cover_every_page_once(portions, pages):
    preds = block_predicates(portions, pages)
    assert len(preds) == portions
    ranges = []
    for p in preds:
        bounds = [int(x) for x in re.findall(r"\((\d+),0\)", p)]
        ranges.append((bounds[0], bounds[1] if len(bounds) > 1 else None))
    assert ranges[0][0] == 0 and ranges[-1][1] is None
    for (a, b), (c, _) in zip(ranges, ranges[1:]):
        assert a < b == c
    # Every page, including pages added beyond the recorded size, is in exactly one range.
    for page in range(max(pages, 1) + 50):
        assert sum(1 for a, b in ranges if a <= page and (b is None or page < b)) == 1
