"""Merging the change feed into the yearly fact tables.

The feed delivers corrections (``U``), deletions (``D``) and late inserts
(``I``) for records named by ``(year, hash_id)``. For each record the
deciding change is the one made last at the source: the latest
``updated_at``, ties broken by the larger ``change_id``. Arrival order does
not matter, and repeated deliveries of one ``change_id`` are identical rows,
so picking a maximum is already insensitive to them.

Shuffle shape: the feed is aggregated on ``(year, hash_id)`` with map-side
partial aggregation, so a record changed very often is combined before the
shuffle. The year is a literal per yearly table, so the anti-join runs per
table on ``hash_id`` alone: the facts are shuffled once on it, while only
the distinct record keys of the feed are shuffled to meet them. Spark
broadcasts the keys instead only when adaptive execution measures them
below the broadcast threshold, and its skew handling splits a hot
``hash_id`` (for example many exact copies of one row) over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestat.operators.marts import (
    CATEGORY_MART_SELECT,
    MART_ROWS_CTE,
    QUARTER_MART_SELECT,
    TOTAL_MART_SELECT,
)
from carestat.spec import FACT_COLUMNS, PERIOD_COLUMNS

RECORD_KEYS = ["year", "hash_id"]
#: Bits that tell which records may have a change.
_KEY_BITS = 1 << 26


def change_order() -> Column:
    """Ordering of changes of one record: made later wins, then arrived later."""
    return F.struct("updated_at", "change_id")


def distinct_changes(updates: DataFrame) -> DataFrame:
    """One row per ``change_id``: repeated deliveries are identical rows."""
    return updates.dropDuplicates(["change_id"])


def latest_changes(updates: DataFrame) -> DataFrame:
    """Deciding change per record and the number of distinct changes it had."""
    agg = updates.groupBy(*RECORD_KEYS).agg(
        F.max_by(F.struct("change_id", "op", "updated_at"), change_order()).alias("d"),
        F.count_distinct("change_id").alias("changes"),
    )
    return agg.select(*RECORD_KEYS, "d.change_id", "d.op", "d.updated_at", "changes")


def deciding_changes(updates: DataFrame) -> DataFrame:
    """Per record: the deciding change's ``updated_at``, ``change_id``, ``op`` and fact columns."""
    payload = F.struct("updated_at", "change_id", "op", *[c for c in FACT_COLUMNS if c != "hash_id"])
    agg = updates.groupBy(*RECORD_KEYS).agg(F.max_by(payload, change_order()).alias("d"))
    return agg.select(*RECORD_KEYS, "d.*")


def merge_decided(facts: DataFrame, decided: DataFrame) -> DataFrame:
    """Applies already decided changes: ``D`` removes, anything else replaces or inserts.

    Every fact row whose record has a decided change is dropped (repeated rows
    included); records without a change keep all their rows. Rows with a NULL
    ``hash_id`` never match a change and stay.
    """
    kept = facts.join(decided.select(*RECORD_KEYS), RECORD_KEYS, "left_anti").select(*PERIOD_COLUMNS)
    upserts = decided.filter(F.col("op") != F.lit("D")).select(*PERIOD_COLUMNS)
    return kept.unionByName(upserts)


def without_records(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``facts`` whose record is not in ``keys``, for many rows and few keys.

    A bitmap of the keys, of at most 8 MB, tells most rows apart where they are read. Only rows that
    may be in ``keys`` are shuffled and compared exactly. Many more keys than bits make it spare
    fewer rows, with the same result.
    """
    place = F.xxhash64(*RECORD_KEYS).bitwiseAND(F.lit(_KEY_BITS - 1)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    marks = F.broadcast(keys.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (part == F.col("_part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    others = facts.join(marks, marked, "left_semi").join(keys, RECORD_KEYS, "left_anti")
    return facts.join(marks, marked, "left_anti").unionByName(others.select(facts.columns))


def apply_updates(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """The yearly tables after merging the change feed: the latest change per record wins."""
    return merge_decided(facts, deciding_changes(updates))


def late_changes(updates: DataFrame, chunks: int | None = None) -> DataFrame:
    """Changes that arrived after an earlier-arriving change of the same record made later.

    Arrival order is ``change_id`` order. A change is late when the latest
    ``updated_at`` among its record's earlier-arriving changes is later than
    its own; such a change never decides its record.

    The running maximum is computed as a two-level prefix scan so that a
    record with a huge number of changes is split over many tasks: rows are
    range-partitioned by (year, hash_id, change_id) into ``chunks`` contiguous
    chunks, each chunk computes its own running maximum, and the maximum of
    all earlier chunks of the same record is carried in from a small
    per-chunk summary. The chunk assignment is checkpointed (eagerly, to the
    session's checkpoint folder): both branches read the same chunks, which
    a recomputed range exchange, with freshly sampled bounds, would not
    guarantee.
    """
    n = chunks or int(updates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        distinct_changes(updates)
        .select("change_id", "year", "hash_id", "op", "updated_at")
        .repartitionByRange(n, "year", "hash_id", "change_id")
        .withColumn("chunk", F.spark_partition_id())
        .checkpoint()
    )
    summary = ranged.groupBy("chunk", *RECORD_KEYS).agg(F.max("updated_at").alias("chunk_max"))
    earlier_chunks = Window.partitionBy(*RECORD_KEYS).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("chunk", *RECORD_KEYS, F.max("chunk_max").over(earlier_chunks).alias("carry_in"))
    earlier_rows = (
        Window.partitionBy("chunk", *RECORD_KEYS).orderBy("change_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("local_max", F.max("updated_at").over(earlier_rows))
    flagged = local.join(carry, ["chunk", *RECORD_KEYS], "left").select(
        "change_id", "year", "hash_id", "op", "updated_at",
        F.greatest("local_max", "carry_in").alias("newer_updated_at"),
    )
    return flagged.filter(F.col("newer_updated_at") > F.col("updated_at"))


def redelivered_changes(updates: DataFrame) -> DataFrame:
    """Change ids delivered more than once, with their copy counts."""
    return (
        updates.groupBy("change_id")
        .agg(
            F.any_value("year").alias("year"),
            F.any_value("hash_id").alias("hash_id"),
            F.count(F.lit(1)).alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )


def feed_counts(updates: DataFrame) -> DataFrame:
    """Distinct changes and changed records per year and operation."""
    return updates.groupBy("year", "op").agg(
        F.count_distinct("change_id").alias("changes"),
        F.count_distinct("hash_id").alias("records"),
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def daily_volume(updates: DataFrame) -> DataFrame:
    """Distinct changes per UTC day they were made and operation."""
    return updates.groupBy(utc_day("updated_at").alias("day"), "op").agg(
        F.count_distinct("change_id").alias("changes")
    )


# DuckDB SQL stating the same results, over the views treatments_2025, treatments_2026 and
# treatment_updates.
LATEST_CHANGES_SQL = """
SELECT year, hash_id,
       arg_max(change_id, (updated_at, change_id)) AS change_id,
       arg_max(op, (updated_at, change_id)) AS op,
       timezone('UTC', max(updated_at)) AS updated_at,
       count(DISTINCT change_id) AS changes
FROM treatment_updates GROUP BY year, hash_id
"""

REDELIVERED_CHANGES_SQL = """
SELECT change_id, any_value(year) AS year, any_value(hash_id) AS hash_id, count(*) AS copies
FROM treatment_updates GROUP BY change_id HAVING count(*) > 1
"""

LATE_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT change_id, year, hash_id, op, updated_at FROM treatment_updates),
w AS (
    SELECT *, max(updated_at) OVER (PARTITION BY year, hash_id ORDER BY change_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_updated_at
    FROM c
)
SELECT change_id, year, hash_id, op, timezone('UTC', updated_at) AS updated_at,
       timezone('UTC', newer_updated_at) AS newer_updated_at
FROM w WHERE newer_updated_at > updated_at
"""

APPLY_UPDATES_SQL = """
WITH facts AS (
    SELECT '2025' AS year, * FROM treatments_2025
    UNION ALL
    SELECT '2026' AS year, * FROM treatments_2026
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, hash_id
                                 ORDER BY updated_at DESC, change_id DESC) AS rn
    FROM treatment_updates
),
decided AS (SELECT * FROM ranked WHERE rn = 1)
SELECT f.* FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.year = f.year AND d.hash_id = f.hash_id)
UNION ALL
SELECT year, patient_id, edrpou, report_month, packet_number, service_number, is_payed,
       is_correct, emz_list, performer_list, details, tech_details, comment_text, hash_id
FROM decided WHERE op <> 'D'
"""

CHANGE_FEED_COUNTS_SQL = """
SELECT year, op, count(DISTINCT change_id) AS changes, count(DISTINCT hash_id) AS records
FROM treatment_updates GROUP BY year, op
"""

DAILY_CHANGE_VOLUME_SQL = """
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, op, count(DISTINCT change_id) AS changes
FROM treatment_updates GROUP BY 1, 2
"""

# The merged rows named ``facts``, so the mart queries run over them unchanged.
MERGED_PERIODS_CTE = """
WITH periods AS (
    SELECT '2025' AS year, * FROM treatments_2025
    UNION ALL
    SELECT '2026' AS year, * FROM treatments_2026
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, hash_id
                                 ORDER BY updated_at DESC, change_id DESC) AS rn
    FROM treatment_updates
),
decided AS (SELECT * FROM ranked WHERE rn = 1),
facts AS (
    SELECT p.* FROM periods p
    WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.year = p.year AND d.hash_id = p.hash_id)
    UNION ALL
    SELECT year, patient_id, edrpou, report_month, packet_number, service_number, is_payed,
           is_correct, emz_list, performer_list, details, tech_details, comment_text, hash_id
    FROM decided WHERE op <> 'D'
),
"""

MERGED_CATEGORY_MART_SQL = MERGED_PERIODS_CTE + MART_ROWS_CTE + CATEGORY_MART_SELECT
MERGED_TOTAL_MART_SQL = MERGED_PERIODS_CTE + MART_ROWS_CTE + TOTAL_MART_SELECT
MERGED_QUARTER_MART_SQL = MERGED_PERIODS_CTE + MART_ROWS_CTE + QUARTER_MART_SELECT
