"""Structured Streaming over the change feed.

Two kinds of jobs live here.

Feed statistics (:func:`feed_counts_stream`, :func:`daily_volume_stream`)
are native streaming aggregations. Repeated deliveries are removed by the
state store's deduplication, so each change counts once across restarts;
no watermark is set because a change arriving days late must still count.
The deduplication state therefore holds every seen key; use the RocksDB
state store provider for large feeds.

Applying the feed (:class:`ChangeApplier`) keeps a merge-on-read copy of the
yearly tables under one root folder:

``base/``
    the yearly tables as first loaded, partitioned by ``year`` and a hash
    ``bucket`` of ``hash_id``; never rewritten.
``changes/batch=<id>/`` and ``folded/v=<id>/``
    the changes of each micro-batch, same partitioning, and now and then all
    changes up to batch ``id`` folded into one per record (listed in
    ``foldings/`` once complete). A batch writes only its own folder, so a
    stop loses nothing. Reading takes the maximum by ``(updated_at,
    change_id)``, which is idempotent and order-free: a replayed batch, a
    repeated delivery or an older change arriving late all leave it right.
``deltas/batch=<id>/``
    per micro-batch, the change in (rows, services) at the patient grain of
    the quarter mart caused by the records whose deciding change moved.
    It is computed once per batch id, before the batch's changes are stored, and kept.
``base_grain/`` and ``compacted/v=<id>/``
    the patient grain of the base tables, and compacted grains that fold in
    every delta up to batch ``id`` (listed in ``compactions/`` once complete).
``partial_marts/batch=<id>/`` and ``quarter_mart/``
    the grain is stored by a hash ``part`` of the patient. No patient is in two
    parts, so the patients of a group add up over them. A batch recounts only the
    parts of its own patients (those whose row count is positive) and the mart is
    the sum of the latest count of each part.

An optional partitioned lake (``lake_root``) is kept current too: after
each batch the batch's records are replaced there by their merged rows,
rewriting only the folders they leave or enter.

The stored tables are ``base`` merged with these changes (:func:`stored_tables`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carestat.functions.literals import literal_frame
from carestat.operators.changes import RECORD_KEYS, deciding_changes, merge_decided, utc_day, without_records
from carestat.operators.marts import QUARTER_KEYS, mart_rows
from carestat.sources.lake import replace_records, write_lake
from carestat.sources.storage import committed, path_exists
from carestat.spec import (
    DEFAULT_SPEC,
    FACT_FIELDS,
    PERIOD_COLUMNS,
    PERIOD_SCHEMA,
    QUARTER_MART_SCHEMA,
    UPDATE_SCHEMA,
    ReportSpec,
)

GRAIN_KEYS = [*QUARTER_KEYS, "patient_id"]
LAYOUT_SCHEMA = T.StructType([T.StructField("buckets", T.IntegerType())])
COMPACTION_SCHEMA = T.StructType([T.StructField("upto", T.LongType())])
LAKE_MARK_SCHEMA = T.StructType([T.StructField("lake_root", T.StringType())])

STATE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("hash_id", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
    ]
    + [f for f in FACT_FIELDS if f.name != "hash_id"]
)
BASE_SCHEMA = T.StructType(list(PERIOD_SCHEMA.fields) + [T.StructField("bucket", T.IntegerType())])
GRAIN_SCHEMA = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("services", T.LongType()),
        T.StructField("part", T.IntegerType()),
    ]
)
DELTA_SCHEMA = T.StructType([*GRAIN_SCHEMA.fields, T.StructField("batch", T.LongType())])
#: Groups of one part of the patients. A part without any group has one row without a year.
PARTIAL_SCHEMA = T.StructType([*QUARTER_MART_SCHEMA.fields, T.StructField("batch", T.LongType()), T.StructField("part", T.IntegerType())])
#: Changes as each batch stores them.
CHANGES_SCHEMA = T.StructType([*STATE_SCHEMA.fields, T.StructField("batch", T.LongType())])


def change_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files under ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def feed_counts_stream(changes: DataFrame) -> DataFrame:
    """Streaming distinct changes and distinct changed records per year and operation.

    Each change yields two keys, its ``change_id`` and its record's
    ``hash_id``; one deduplication over both kinds lets a single stateful
    aggregation count the two distinct numbers.
    """
    keys = changes.select(
        "year",
        "op",
        F.explode(
            F.array(
                F.struct(F.lit("change").alias("kind"), F.col("change_id").cast("string").alias("key")),
                F.struct(F.lit("record").alias("kind"), F.col("hash_id").alias("key")),
            )
        ).alias("k"),
    ).select("year", "op", "k.kind", "k.key")
    return (
        keys.dropDuplicates(["kind", "year", "op", "key"])
        .groupBy("year", "op")
        .agg(
            F.count(F.when(F.col("kind") == "change", F.lit(1))).alias("changes"),
            F.count(F.when(F.col("kind") == "record", F.lit(1))).alias("records"),
        )
    )


def daily_volume_stream(changes: DataFrame) -> DataFrame:
    """Streaming distinct changes per UTC day they were made and operation; late ones included."""
    return (
        changes.dropDuplicates(["change_id"])
        .groupBy(utc_day("updated_at").alias("day"), "op")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def start_complete(result: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Runs a streaming aggregation, storing its full current result at ``out_dir/result``.

    The result is small (one row per group), so each trigger rewrites it
    whole; a replayed batch rewrites the same rows. Progress is checkpointed
    at ``out_dir/_checkpoint``, so a restart resumes without counting twice.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/result")

    return (
        result.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def bucket_of(hash_id: Column | str, buckets: int) -> Column:
    """Stable hash bucket of a record id; a NULL id has a bucket too."""
    c = F.col(hash_id) if isinstance(hash_id, str) else hash_id
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def contributions(rows: DataFrame, sign: int, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Eligible rows reduced to the mart's patient grain, with signed row and service counts."""
    return (
        mart_rows(rows, spec)
        .groupBy(*GRAIN_KEYS)
        .agg(
            (F.count(F.lit(1)) * F.lit(sign)).alias("rows"),
            (F.coalesce(F.sum("services"), F.lit(0)).cast("long") * F.lit(sign)).alias("services"),
        )
    )


def counted_parts(grain: DataFrame) -> DataFrame:
    """Patients and services of each group and part; a patient counts where its rows add up to more than 0."""
    totals = grain.groupBy("part", *GRAIN_KEYS).agg(
        F.sum("rows").alias("rows"), F.sum("services").alias("services")
    ).filter(F.col("rows") > 0)
    return totals.groupBy("part", *QUARTER_KEYS).agg(
        F.count("patient_id").alias("patients"),
        F.coalesce(F.sum("services"), F.lit(0)).cast("long").alias("services"),
    )


class ChangeApplier:
    """Applies change-feed micro-batches to a merge-on-read copy of the yearly tables.

    Use :meth:`prepare` once with the yearly tables, then :meth:`start` a
    stream; the same root and checkpoint resume after a stop.

    ``buckets`` (default: the session's shuffle partition count) fixes how
    records are spread over folders. It is stored with the layout on first
    use, and a later run on the same root keeps the stored value whatever it
    asks for, because records must stay in the buckets they were written to.

    Without ``keep_mart`` only the tables are kept, and no service count has
    to be readable.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        spec: ReportSpec = DEFAULT_SPEC,
        compact_every: int = 10,
        lake_root: str | None = None,
        keep_mart: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.requested_buckets = buckets
        self.spec = spec
        self.compact_every = compact_every
        self.lake_root = lake_root
        self.keep_mart = keep_mart
        self._buckets: int | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def buckets(self) -> int:
        """Bucket count of this root's layout, stored on first use."""
        if self._buckets is None:
            layout = self.path("layout")
            if committed(self.spark, layout):
                self._buckets = int(self.spark.read.parquet(layout).first()["buckets"])
            else:
                n = self.requested_buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                literal_frame(self.spark, [(n,)], LAYOUT_SCHEMA).write.mode("overwrite").parquet(layout)
                self._buckets = n
        return self._buckets

    def prepare(self, facts: DataFrame) -> None:
        """Stores the base tables and their patient grain, unless a previous run already did."""
        if not committed(self.spark, self.path("base")):
            (
                facts.select(*PERIOD_COLUMNS)
                .withColumn("bucket", bucket_of("hash_id", self.buckets))
                .hint("rebalance", "year", "bucket")
                .write.mode("overwrite")
                .option("compression", "zstd")
                .partitionBy("year", "bucket")
                .parquet(self.path("base"))
            )
        if self.keep_mart and not committed(self.spark, self.path("base_grain")):
            self._write_grain(contributions(self.base(), 1, self.spec), self.path("base_grain"))
        if self.keep_mart and not committed(self.spark, self.path("quarter_mart")):
            self._count_parts(range(self.buckets), -1)
            self.refresh_mart()
        if self.lake_root and not committed(self.spark, self.path("lake_exported")):
            # A dynamic partition overwrite leaves no marker at the lake root, so the
            # finished export is recorded under this root instead.
            write_lake(self.base(), self.lake_root)
            literal_frame(self.spark, [(self.lake_root,)], LAKE_MARK_SCHEMA).write.mode("overwrite").parquet(
                self.path("lake_exported")
            )

    def base(self) -> DataFrame:
        return self.spark.read.schema(BASE_SCHEMA).parquet(self.path("base"))

    def state(self, before: int | None = None) -> DataFrame:
        """The deciding change of each changed record, from the folded changes and the batches since.

        With ``before``, as it was when the batch of that id began.
        """
        upto = self._last_recorded("foldings", before)
        parts = [literal_frame(self.spark, [], STATE_SCHEMA)]
        if upto is not None:
            parts.append(self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.path('folded')}/v={upto}"))
        if path_exists(self.spark, self.path("changes")):
            later = self.spark.read.schema(CHANGES_SCHEMA).parquet(self.path("changes"))
            if before is not None:
                later = later.filter(F.col("batch") < F.lit(before))
            parts.append(later.filter(F.col("batch") > F.lit(-1 if upto is None else upto)).drop("batch"))
        # The keys stay plain columns, so a filter on year and bucket prunes the folders read.
        keys = ["year", "bucket", "hash_id"]
        others = [c for c in STATE_SCHEMA.fieldNames() if c not in keys]
        latest = F.max_by(F.struct(*others), F.struct("updated_at", "change_id")).alias("latest")
        changes = reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(latest)
        return changes.select(*keys, "latest.*").select(*STATE_SCHEMA.fieldNames())

    def fold_changes(self, upto: int) -> None:
        """Folds the changes of all batches up to ``upto``, the last one applied, into a new folder.

        The folder is recorded once it is complete. Until then the changes are read from the
        folders before, which stay as they are.
        """
        if self._last_recorded("foldings") == upto:
            return
        folded = self.state().hint("rebalance", "year", "bucket").write.mode("overwrite")
        folded.partitionBy("year", "bucket").parquet(f"{self.path('folded')}/v={upto}")
        self._record("foldings", upto)

    def _last_recorded(self, name: str, before: int | None = None) -> int | None:
        """Last batch id recorded under ``name``, if any, optionally only ids below ``before``."""
        if not path_exists(self.spark, self.path(name)):
            return None
        recorded = self.spark.read.schema(COMPACTION_SCHEMA).parquet(self.path(name))
        if before is not None:
            recorded = recorded.filter(F.col("upto") < F.lit(before))
        upto = recorded.agg(F.max("upto")).first()[0]
        return None if upto is None else int(upto)

    def _record(self, name: str, upto: int) -> None:
        literal_frame(self.spark, [(upto,)], COMPACTION_SCHEMA).write.mode("append").parquet(self.path(name))

    def compacted_upto(self) -> int | None:
        """Last batch id folded into a complete compacted grain, if any."""
        return self._last_recorded("compactions")

    def _write_grain(self, grain: DataFrame, path: str) -> None:
        """Stores grain rows by part of the patients."""
        with_part = grain.withColumn("part", bucket_of("patient_id", self.buckets)).hint("rebalance", "part")
        with_part.select(*GRAIN_SCHEMA.fieldNames()).write.mode("overwrite").partitionBy("part").parquet(path)

    def deltas(self) -> DataFrame:
        """The deltas of all batches."""
        if not path_exists(self.spark, self.path("deltas")):
            return literal_frame(self.spark, [], DELTA_SCHEMA)
        return self.spark.read.schema(DELTA_SCHEMA).parquet(self.path("deltas"))

    def grain(self) -> DataFrame:
        """Signed patient-grain rows whose sum is the current grain: latest base plus later deltas."""
        upto = self.compacted_upto()
        base = self.path("base_grain") if upto is None else f"{self.path('compacted')}/v={upto}"
        later = self.deltas().filter(F.col("batch") > F.lit(-1 if upto is None else upto)).drop("batch")
        return self.spark.read.schema(GRAIN_SCHEMA).parquet(base).unionByName(later)

    def compact(self) -> int | None:
        """Folds every committed delta into a new compacted grain; returns its last batch id.

        The new grain is written to a fresh folder and only then recorded in
        ``compactions/``, so an interrupted compaction is simply ignored and
        readers never see a half-written grain.
        """
        upto = self.deltas().agg(F.max("batch")).first()[0]
        if upto is None or upto == self.compacted_upto():
            return self.compacted_upto()
        totals = self.grain().groupBy(*GRAIN_KEYS).agg(F.sum("rows").alias("rows"), F.sum("services").alias("services"))
        self._write_grain(totals.filter(F.col("rows") != 0), f"{self.path('compacted')}/v={upto}")
        self._record("compactions", int(upto))
        return int(upto)

    def partial_marts(self, before: int | None = None) -> DataFrame:
        """The latest count of each part of the patients, optionally only those of batches below ``before``."""
        stored = self.spark.read.schema(PARTIAL_SCHEMA).parquet(self.path("partial_marts"))
        # A whole count of all parts makes the ones before it needless.
        whole = self._last_recorded("whole_counts", before)
        stored = stored.filter(F.col("batch") >= F.lit(-1 if whole is None else whole))
        if before is not None:
            stored = stored.filter(F.col("batch") < F.lit(before))
        latest = stored.groupBy("part").agg(F.max("batch").alias("batch"))
        return stored.join(latest, ["part", "batch"], "left_semi")

    def _count_parts(self, parts: Sequence[int], batch_id: int, whole: bool = False) -> None:
        """Counts the given parts of the patients anew; with ``whole``, stores the other parts along."""
        schema = T.StructType([T.StructField("part", T.IntegerType())])
        counted = counted_parts(self.grain().filter(F.col("part").isin(*parts)))
        # A part that has lost its last patient still has to replace its count before.
        rows = literal_frame(self.spark, [(part,) for part in parts], schema).unionByName(counted, allowMissingColumns=True)
        if whole:
            rows = rows.unionByName(self.partial_marts(batch_id).filter(~F.col("part").isin(*parts)).drop("batch"))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.path('partial_marts')}/batch={batch_id}")
        if whole:
            self._record("whole_counts", batch_id)

    def refresh_mart(self) -> None:
        """Stores the quarter mart: the sum of the latest counts, a few rows for each part."""
        mart = self.partial_marts().filter(F.col("year").isNotNull()).groupBy(*QUARTER_KEYS)
        mart = mart.agg(F.sum("patients").alias("patients"), F.sum("services").alias("services"))
        mart.write.mode("overwrite").parquet(self.path("quarter_mart"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Applies one micro-batch; safe to run again for the same ``batch_id``."""
        decided = deciding_changes(batch).withColumn("bucket", bucket_of("hash_id", self.buckets)).persist()
        try:
            # At most one row per year and bucket, whatever the batch size.
            touched = [(r["year"], r["bucket"]) for r in decided.select("year", "bucket").distinct().collect()]
            if not touched:
                return
            by_year: dict[str, list[int]] = {}
            for year, bucket in touched:
                by_year.setdefault(year, []).append(bucket)
            # One set-membership test per year: prunes to the touched folders and
            # stays small however many buckets the layout has.
            in_touched = reduce(
                lambda a, b: a | b,
                [(F.col("year") == F.lit(y)) & F.col("bucket").isin(sorted(bs)) for y, bs in by_year.items()],
            )
            old_state = self.state().filter(in_touched)
            delta_dir = f"{self.path('deltas')}/batch={batch_id}"
            if self.keep_mart and not committed(self.spark, delta_dir):
                self._write_grain(self._delta(decided, old_state, in_touched), delta_dir)
            # A batch only ever writes its own folder, so a stop loses no earlier change.
            (
                decided.select(*STATE_SCHEMA.fieldNames())
                .hint("rebalance", "year", "bucket")
                .write.mode("overwrite")
                .partitionBy("year", "bucket")
                .parquet(f"{self.path('changes')}/batch={batch_id}")
            )
            folds = self.compact_every and (batch_id + 1) % self.compact_every == 0
            if folds:
                self.fold_changes(batch_id)
            if self.keep_mart:
                if folds:
                    self.compact()
                changed = self.deltas().filter(F.col("batch") == F.lit(batch_id)).select("part").distinct().collect()
                self._count_parts([row["part"] for row in changed], batch_id, whole=bool(folds))
                self.refresh_mart()
            if self.lake_root:
                self._refresh_lake(decided.select(*RECORD_KEYS), in_touched, batch_id)
        finally:
            decided.unpersist()

    def _refresh_lake(self, keys: DataFrame, in_touched: Column, batch_id: int) -> None:
        """Replaces the batch's records in the partitioned lake by their merged rows.

        The rows before and after the batch come from the base and the applied changes, which are
        stored by record, so the lake is not searched for them and a replayed batch writes the same
        folders again.
        """
        base = self.base().filter(in_touched).join(keys, RECORD_KEYS, "left_semi")
        earlier, now = (
            state.filter(in_touched).join(keys, RECORD_KEYS, "left_semi")
            for state in (self.state(before=batch_id), self.state())
        )
        # Each of the records has a deciding change now, so no base row of theirs is left.
        after = now.filter(F.col("op") != F.lit("D")).select(*PERIOD_COLUMNS)
        replace_records(self.spark, self.lake_root, keys, merge_decided(base, earlier), after)

    def _delta(self, decided: DataFrame, old_state: DataFrame, in_touched: Column) -> DataFrame:
        """Grain change caused by the records whose deciding change moves in this batch."""
        old = old_state.select("year", "hash_id", F.struct("updated_at", "change_id").alias("old_order"))
        winners = (
            decided.join(old, ["year", "hash_id"], "left")
            .filter(F.col("old_order").isNull() | (F.struct("updated_at", "change_id") > F.col("old_order")))
            .drop("old_order")
        )
        keys = winners.select(*RECORD_KEYS)
        base = self.base().filter(in_touched).join(keys, RECORD_KEYS, "left_semi")
        old_rows = merge_decided(base, old_state.join(keys, RECORD_KEYS, "left_semi"))
        new_rows = winners.filter(F.col("op") != F.lit("D")).select(*PERIOD_COLUMNS)
        signed = contributions(new_rows, 1, self.spec).unionByName(contributions(old_rows, -1, self.spec))
        return signed.groupBy(*GRAIN_KEYS).agg(F.sum("rows").alias("rows"), F.sum("services").alias("services"))

    def start(
        self, source: str, files_per_trigger: int | None = None, trigger: dict | None = None
    ) -> StreamingQuery:
        """Starts applying the change files under ``source``; progress is kept under the root."""
        return (
            change_stream(self.spark, source, files_per_trigger)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def stored_tables(self) -> DataFrame:
        """The yearly tables as stored now: base rows merged with the applied changes."""
        state = self.state()
        kept = without_records(self.base(), state.select(*RECORD_KEYS)).select(*PERIOD_COLUMNS)
        return kept.unionByName(state.filter(F.col("op") != F.lit("D")).select(*PERIOD_COLUMNS))

    def stored_mart(self) -> DataFrame:
        """The quarter mart as stored after the latest applied batch."""
        return self.spark.read.parquet(self.path("quarter_mart"))
