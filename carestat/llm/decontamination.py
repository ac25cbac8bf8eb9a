"""Finding benchmark items inside long documents, by MinHash containment.

An item counts as leaked if a document contains most of its word shingles. How similar the two
texts are as a whole says nothing here, since a document is much longer than an item. The sketch
of an item is therefore made for containment: it holds its smallest shingle hashes, one more than
may be missing, so at least one of them stands in every document that contains the item.

Items are partitioned by size. Each partition has a largest hash in its sketches, and documents
are only searched for hashes up to that bound, in partitions whose items they are long enough to
contain. Every pair found is verified on all shingles of the item.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm.tables import stored

SHINGLE = 5
#: Part of an item's shingles that a document must contain, in per cent.
CONTAINED = 80


def shingles(text: Column, size: int = SHINGLE) -> Column:
    """Hashes of all runs of ``size`` lower-cased words. A shorter text is one run, a blank one none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\n\x0B\f\r]+"), lambda word: word != "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def runs(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - size + 1, F.lit(1)))
        return F.when(F.size(found) == 0, F.array().cast("array<long>")).otherwise(
            F.transform(starts, lambda start: F.xxhash64(F.slice(found, start, size)))
        )

    # The outer transform binds the word hashes, so they are worked out once and not for each run.
    return F.transform(F.array(hashes), runs)[0]


def find_leaks(docs: DataFrame, items: DataFrame, size: int = SHINGLE, percent: int = CONTAINED) -> DataFrame:
    """Pairs of documents and benchmark items they contain.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns one row
    for each pair in which at least ``percent`` of the item's distinct shingles stand in the
    document: ``doc_id``, ``item_id`` and ``contained`` (that part, 0 to 1). Blank and null texts
    contain nothing and are in nothing. An item of fewer than ``size`` words is only found in
    texts of just these words. Equal items are each reported; rows that repeat an id are one
    document or item whose best match counts. Rows without an id are not reported.
    """
    whole = F.array_sort(F.array_distinct(shingles(F.col("text"), size)))
    items = items.where("item_id is not null").select("item_id", whole.alias("item")).where(F.size("item") > 0)
    items = stored(items.withColumn("size", F.size("item")), "items")
    least = F.ceil(F.col("size") * percent / 100).cast("int")
    sketch = items.select("item_id", F.floor(F.log2("size")).alias("part"), least.alias("least"), F.explode(F.slice("item", F.lit(1), F.col("size") - least + 1)).alias("hash"))
    sketch = stored(sketch, "item-sketches")

    # At most 31 partitions: one for each power of two.
    parts = sketch.groupBy("part").agg(F.max("hash").alias("bound"), F.min("least").alias("least")).collect()
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = docs.select("doc_id", shingles(F.col("text"), size).alias("runs"))
    found = found.select("doc_id", F.size("runs").alias("size"), F.explode("runs").alias("hash"))
    searched = reduce(or_, [(F.col("size") >= part["least"]) & (F.col("hash") <= part["bound"]) for part in parts], F.lit(False))
    pairs = found.where(searched).join(sketch.select("item_id", "hash"), "hash").select("doc_id", "item_id").distinct()
    pairs = stored(pairs, "leak-candidates")

    suspects = docs.join(stored(pairs.select("doc_id").distinct(), "suspects"), "doc_id", "left_semi")
    suspects = suspects.select("doc_id", shingles(F.col("text"), size).alias("runs"))
    common = F.size(F.array_intersect("item", "runs"))
    verified = pairs.join(items, "item_id").join(suspects, "doc_id").select("doc_id", "item_id", "size", common.alias("common"))
    verified = verified.where(100 * F.col("common") >= percent * F.col("size"))
    return verified.groupBy("doc_id", "item_id").agg(F.max(F.col("common") / F.col("size")).alias("contained"))


def find_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in all ``documents``."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item. Rows without ``doc_id`` stay."""
    leaked = stored(find_leaks(docs, items).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti")
