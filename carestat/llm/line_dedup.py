"""Removing lines that many documents repeat, with levelled runs of line hashes.

Documents arrive in batches. Each batch adds one run: a sorted table of its line hashes, with the
number of documents that hold a line and the last of them. A run is new at level 0; when a level
has ``FANOUT`` runs they are merged into one run of the next level. So each hash is rewritten only
once per level, and few runs have to be read. A batch of documents is cleaned by a join with the
runs that drops the lines they mark as repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm.tables import stored

#: Runs of one level that are merged into the next.
FANOUT = 4
#: Only lines of at least this many characters count as repeats.
SHORTEST = 40
#: A line is repeated if at least this many documents hold it.
DOCUMENTS = 5
#: Batches into which a whole table is cut.
BATCHES = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACE = " \t\n\x0b\x0c\r"


def line_keys(text: Column) -> Column:
    """For each line of a text, 128 bits that name it, or null for a line that is too short.

    White space at both ends and the case of A-Z don't matter.
    """

    def key(line: Column) -> Column:
        line = F.btrim(line, F.lit(_SPACE))
        lowered = F.translate(line, _UPPER, _LOWER)
        return F.when(F.char_length(line) >= SHORTEST, F.struct(F.xxhash64(lowered).alias("h1"), F.xxhash64(F.lit(1), lowered).alias("h2")))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), key)


class LineRuns:
    """The levelled runs of one corpus, each a stored table."""

    def __init__(self):
        self.levels: list[list[DataFrame]] = []

    def add(self, keyed: DataFrame) -> None:
        """Adds a batch (``doc_id``, ``keys``) as a run and merges levels that are full."""
        # Distinct keys of a text by sorting them, as comparing each with all others takes too long in long texts.
        ranked = keyed.select("doc_id", F.sort_array(F.filter("keys", lambda key: key.isNotNull())).alias("keys"))
        first = F.filter("keys", lambda key, place: (place == 0) | (F.get("keys", place - 1) != key))
        lines = ranked.select("doc_id", F.explode(first).alias("key"))
        run = self._sorted(lines.groupBy("key.h1", "key.h2").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")))
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FANOUT:
                break
            run, self.levels[level] = self._sorted(self._merged(self.levels[level])), []

    @staticmethod
    def _sorted(run: DataFrame) -> DataFrame:
        return stored(run.sortWithinPartitions("h1", "h2"), "line-run")

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        if len(runs) == 1:
            return runs[0]
        return reduce(DataFrame.unionByName, runs).groupBy("h1", "h2").agg(F.sum("n").alias("n"), F.max("last").alias("last"))

    def repeated(self, documents: int) -> DataFrame:
        """Hashes found in at least ``documents`` documents, with the last of these."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("n") >= documents).select("h1", "h2", "last")


def drop_repeated_lines(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """Removes from each text the lines that at least ``documents`` documents hold.

    The document with the largest ``doc_id`` keeps them. ``docs`` has ``doc_id`` and ``text``.
    Returns all its rows and columns with the new ``text``, and ``n_lines`` (before) and
    ``n_dropped`` (long), which replace columns of these names. Only ``\\n`` breaks lines. A null
    or empty text is one empty line and becomes an empty text. Every row counts as a document;
    rows that share the largest ``doc_id`` all keep the line. Null ids come before all others.
    """
    # Equal ids may stand for different texts, so a text is named by both.
    own_id, own_text = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), F.xxhash64("text")
    keyed = docs.select(own_id.alias("doc_id"), own_text.alias("of"), line_keys(F.col("text")).alias("keys"))
    keyed = keyed.where(F.exists("keys", lambda key: key.isNotNull())).checkpoint()
    runs = LineRuns()
    for i in range(BATCHES):
        runs.add(keyed.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == i))

    repeated = stored(runs.repeated(documents), "repeated-lines")
    lines = keyed.select("doc_id", "of", F.posexplode("keys").alias("line", "key")).where("key is not null")
    lines = lines.select("doc_id", "of", "line", "key.*").join(repeated, ["h1", "h2"]).where(F.col("doc_id") < F.col("last"))
    gone = lines.groupBy(F.col("doc_id").alias("gone_id"), F.col("of").alias("gone_of")).agg(F.collect_set("line").alias("gone"))
    # This table grows with the corpus, so it is never broadcast.
    same = (own_id == F.col("gone_id")) & (own_text == F.col("gone_of"))
    joined = docs.drop("n_lines", "n_dropped").join(gone.hint("merge"), same, "left")

    # The lines are a column of their own, so that each one is found by its place without splitting again.
    split = joined.withColumns({"text": F.coalesce("text", F.lit("")), "gone_lines": F.split(F.coalesce("text", F.lit("")), "\n")})
    places = F.array_except(F.sequence(F.lit(0), F.size("gone_lines") - 1), "gone")
    kept = F.array_join(F.transform(places, lambda place: F.get("gone_lines", place)), "\n")
    counted = split.withColumns(
        {
            "n_lines": F.size("gone_lines").cast("long"),
            "n_dropped": F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long"),
            "text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept),
        }
    )
    return counted.drop("gone_id", "gone_of", "gone", "gone_lines")


def drop_repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drops repeated lines from all ``documents`` and names each new text by its SHA-256."""
    cleaned = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
