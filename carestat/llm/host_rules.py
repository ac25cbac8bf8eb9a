"""Quality rules judged by host: a host whose documents mostly fail loses all of them.

A host with few documents says little about itself. Its failure rate is therefore shrunk towards
the rates of all hosts, by a beta distribution fitted to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm.words import WordHashes, texts, windows

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: Each rule is an SQL condition on the counts of a document that fails it.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "3 * n_dup_lines > n_lines",
    "symbols": "5 * n_symbols > word_chars",
}
#: A document that fails one of these goes, whatever its host.
STRICT = ("too_short", "repeated_words")
#: A host is refused if its shrunk failure rate for one rule is above this.
MOST_FAILED = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def text_counts(text: bytes | None, hashes: WordHashes) -> tuple[int, ...]:
    """The ``COUNTS`` of one text. ``hashes`` remembers words between texts."""
    words = text.split() if text else []
    if not words:
        return (0,) * len(COUNTS)
    seen, lines, repeated = set(), 0, 0
    for line in text.split(b"\n"):
        if line.strip():
            lines += 1
            repeated += line in seen
            seen.add(line)
    covered = 0
    if len(words) > 3:
        found = windows(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)), 3)
        _, place, times = np.unique(found, return_inverse=True, return_counts=True)
        twice = times[place] > 1
        inside = np.zeros(len(words), bool)
        for i in range(3):
            inside[i : i + len(twice)] |= twice
        covered = int(inside.sum())
    solid = text.translate(None, SPACE)
    return len(words), len(solid.decode()), len(solid) - len(solid.translate(None, SYMBOLS)), lines, repeated, covered


def host_verdicts(failures: DataFrame) -> DataFrame:
    """Shrunk failure rates by ``host`` and rule.

    ``failures`` has ``host``, ``rule``, ``n`` documents and ``failed`` ones. Returns ``host``,
    ``rule`` and ``rate``. The beta distribution of a rule has the mean of all documents and the
    spread of the hosts' rates beyond what chance gives.
    """
    overall = failures.groupBy("rule").agg(
        ((F.sum("failed") + 1) / (F.sum("n") + 2)).alias("mean"),
        F.sum("n").alias("all"),
        F.count("*").alias("hosts"),
        F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares"),
    )
    mean, chance = F.col("mean"), F.col("mean") * (1 - F.col("mean"))
    spread = F.greatest((F.col("squares") - F.col("all") * mean * mean - F.col("hosts") * chance) / F.col("all"), F.lit(1e-9))
    weight = F.least(F.greatest(chance / spread - 1, F.lit(2.0)), F.lit(1000.0))
    prior = overall.select("rule", "mean", weight.alias("weight"))
    rate = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("n") + F.col("weight"))
    return failures.join(prior, "rule").select("host", "rule", rate.alias("rate"))


def judge_by_host(docs: DataFrame) -> DataFrame:
    """Counts each text and keeps it if neither it nor its host fails the rules.

    ``docs`` has ``doc_id``, ``text`` and ``host``. Returns one row per input row: ``doc_id``,
    ``host``, the ``COUNTS``, ``base_failed`` and ``kept``. A null, empty or blank text has zero
    counts and fails as too short. Documents with a null host form a host of their own. Ids may be
    null or repeated.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = np.array([text_counts(text, hashes) for text in texts(batch)], np.int64).reshape(-1, len(COUNTS))
            columns = [batch.column("doc_id"), batch.column("host"), *map(pa.array, rows.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "host", *COUNTS])

    kind = f"doc_id long, host string, {', '.join(f'{name} long' for name in COUNTS)}"
    counted = docs.select(F.col("doc_id").cast("long"), F.col("host").cast("string"), "text").mapInArrow(count, kind).checkpoint()
    failed = counted.groupBy("host").agg(F.count("*").alias("n"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()])
    failed = failed.unpivot(["host", "n"], list(RULES), "rule", "failed")
    refused = host_verdicts(failed).where(F.col("rate") > MOST_FAILED).select(F.col("host").alias("refused")).distinct()
    refused = refused.withColumn("host_refused", F.lit(True))
    strict = F.expr(" or ".join(f"({RULES[name]})" for name in STRICT))
    judged = counted.join(refused, F.col("host").eqNullSafe(F.col("refused")), "left")
    return judged.select(
        *counted.columns, strict.alias("base_failed"), (~strict & ~F.coalesce("host_refused", F.lit(False))).alias("kept")
    )


def judge_by_host_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges all ``documents``, with their ``source`` as host."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumnRenamed("source", "host")
    return judge_by_host(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host"
    )
