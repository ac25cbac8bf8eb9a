"""Reading the yearly tables from the relational source database over JDBC.

Each table is read in parallel portions, one Spark task per SQL predicate.
The predicates partition the rows exactly: every row satisfies one and only
one of them, NULL and invalid values included, so no row is lost or read
twice. A split by month would not be even (one month can hold far more rows
than another), so two splits are offered:

* by physical block range (PostgreSQL ``ctid``): each portion reads only
  its own pages through a TID range scan, so the table is read once in
  total. The last range is open-ended, so rows on pages added after the
  size was looked up are still read.
* by a hash of the record id: portable to any database with a hash
  function, but every portion scans the whole table unless the database can
  use an index on the expression.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.sources.facts import tag_periods
from carestat.spec import FACT_COLUMNS

# Bucket of a row for PostgreSQL: a total function of the record id, so a
# NULL id still falls in a bucket.
POSTGRES_BUCKET = "mod(abs(hashtext(coalesce(hash_id::text, ''))), {n})"


def split_predicates(portions: int, bucket_sql: str = POSTGRES_BUCKET) -> list[str]:
    """``portions`` disjoint WHERE clauses that together cover every row."""
    if portions < 1:
        raise ValueError("portions must be at least 1")
    expr = bucket_sql.format(n=portions)
    return [f"({expr}) = {k}" for k in range(portions)]


def block_predicates(portions: int, pages: int) -> list[str]:
    """``portions`` disjoint PostgreSQL ``ctid`` ranges covering every page, the last one open-ended."""
    if portions < 1:
        raise ValueError("portions must be at least 1")
    step = max(1, -(-max(pages, 1) // portions))
    starts = list(range(0, step * portions, step))
    preds = [f"ctid >= '({a},0)'::tid AND ctid < '({a + step},0)'::tid" for a in starts[:-1]]
    preds.append(f"ctid >= '({starts[-1]},0)'::tid")
    return preds


def table_pages(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> int:
    """The table's size in pages as PostgreSQL last recorded it (one small query)."""
    query = f"(SELECT relpages FROM pg_class WHERE oid = '{table}'::regclass) AS pages"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return int(row[0]) if row and row[0] is not None else 1


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    portions: int = 64,
    bucket_sql: str | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Reads one table through JDBC in ``portions`` parallel, disjoint portions.

    Without ``bucket_sql`` the table is split by PostgreSQL block ranges;
    with it, by ``bucket_sql`` (a total bucket expression with ``{n}`` for
    the number of portions, such as :data:`POSTGRES_BUCKET`). JSON columns
    arrive as text and arrays as arrays; the 13 fact columns are selected
    in their standard order.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if bucket_sql is None:
        predicates = block_predicates(portions, table_pages(spark, url, table, properties))
    else:
        predicates = split_predicates(portions, bucket_sql)
    df = spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return df.select(*[F.col(c) for c in FACT_COLUMNS])


def read_database_periods(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str],
    properties: Mapping[str, str] | None = None,
    portions: int = 64,
    bucket_sql: str | None = None,
) -> DataFrame:
    """Reads one database table per report year and tags the rows with the year.

    ``tables`` maps a year label to a table name, for example
    ``{'2025': 'analytics.treatments_2025'}``.
    """
    return tag_periods(
        {
            year: read_database(spark, url, table, properties, portions, bucket_sql)
            for year, table in tables.items()
        }
    )
