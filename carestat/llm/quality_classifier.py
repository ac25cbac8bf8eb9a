"""Text quality by logistic regression on hashed word n-grams.

A word gives two tokens: its letters, and its style (the marks in it, and whether it is written in
capitals). Runs of one and two tokens of either kind are hashed into a fixed number of features.
The weights are learned with follow-the-regularised-leader updates, one document at a time, and a
score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm.words import REMEMBERED, texts

#: Features, by hash. The weights take this many numbers.
FEATURES = 1 << 18
#: Labelled documents to learn from, chosen by hash; more are not needed for two classes.
TRAINING_DOCUMENTS = 10_000
PASSES = 8
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 1e-4, 1e-3
_NOT_LETTERS = regex.compile(r"[\p{L}\p{N}]+")
_MASK = np.uint64(FEATURES - 1)


class _Tokens(dict):
    """Maps a word to one number that holds the hashes of its letters and of its style."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        written = word.decode()
        letters = "".join(_NOT_LETTERS.findall(written))
        style = _NOT_LETTERS.sub("a", written).strip("a") + ("A" if len(letters) > 1 and letters.isupper() else "")
        value = self[word] = xxhash.xxh32_intdigest(letters.lower()) << 32 | xxhash.xxh32_intdigest(style)
        return value

    def features(self, text: bytes | None) -> np.ndarray:
        """Feature numbers of a text, repeated as often as they occur."""
        words = text.split() if text else []
        tokens = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        again = tokens[1:][tokens[:-1] == tokens[1:]]
        # Besides one feature for any text, one stands for each word that repeats the word before it.
        found = [np.zeros(1, np.uint64), np.ones(len(again), np.uint64)]
        for kind in (tokens >> np.uint64(32), tokens & np.uint64(0xFFFFFFFF)):
            found += [kind, (kind[:-1] * np.uint64(0x9E3779B1)) ^ (kind[1:] >> np.uint64(3))]
        return (np.concatenate(found) & _MASK).astype(np.int32)


def _scores(weights: np.ndarray, features: np.ndarray) -> float:
    return float(weights[features].sum() / np.sqrt(len(features)))


def _counted(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and how often each occurs, in the smallest type that holds the counts."""
    found, times = np.unique(features, return_counts=True)
    return found, times.astype(np.min_scalar_type(int(times.max(initial=0))))


def learned_weights(examples: Iterable[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights after ``PASSES`` rounds of follow-the-regularised-leader over the examples.

    Of each example only its counted features are kept, so pass an iterator to save memory.
    """
    z, n, weights = np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(FEATURES)
    counted = [(*_counted(features), np.float64(len(features)), label) for features, label in examples]
    for _ in range(PASSES):
        for found, times, size, label in counted:
            values = times / np.sqrt(size)
            # The weight of a feature follows from its sums, so it is only worked out where used.
            now = np.where(np.abs(z[found]) > L1, (np.sign(z[found]) * L1 - z[found]) / ((SMOOTHING + np.sqrt(n[found])) / RATE + L2), 0)
            slope = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label) * values
            z[found] += slope - (np.sqrt(n[found] + slope**2) - np.sqrt(n[found])) / RATE * now
            n[found] += slope**2
    used = np.abs(z) > L1
    weights[used] = (np.sign(z[used]) * L1 - z[used]) / ((SMOOTHING + np.sqrt(n[used])) / RATE + L2)
    return weights


def fit(labelled: DataFrame) -> np.ndarray:
    """Weights learned from ``labelled``: ``doc_id``, ``text`` and ``label`` (0 or 1; other rows are ignored).

    At most about ``TRAINING_DOCUMENTS`` rows are learned from, by one task. Without rows all
    weights are 0.
    """
    labelled = labelled.where("label in (0, 1)").select("doc_id", "text", F.col("label").cast("int"))
    share = TRAINING_DOCUMENTS / max(1, labelled.count())
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    examples = labelled.withColumn("place", order).where(F.col("place") < share)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _Tokens()
        rows = (row for batch in batches for row in zip(texts(batch), batch.column("label").to_pylist(), strict=True))
        weights = learned_weights((tokens.features(text), label) for text, label in rows)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(weights[used])], ["feature", "weight"])

    rows = examples.repartition(1).sortWithinPartitions("place").select("text", "label").mapInArrow(learn, "feature int, weight double").toArrow()
    weights = np.zeros(FEATURES, np.float32)
    weights[rows["feature"].to_numpy()] = rows["weight"].to_numpy()
    return weights


def _text_scores(batch: pa.RecordBatch, tokens: _Tokens, weights: np.ndarray) -> np.ndarray:
    sums = [_scores(weights, tokens.features(text)) for text in texts(batch)]
    return 1 / (1 + np.exp(-np.array(sums, np.float64)))


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Scores each text from 0 to 1: how likely its label is 1.

    ``docs`` has ``doc_id`` and ``text``; for ``labelled`` see :func:`fit`. Returns one row per
    input row: ``doc_id`` and ``score``. Null, empty and blank texts all get the score of a text
    without words. Without labelled rows every score is 0.5. Ids may be null or repeated.
    """
    weights = docs.sparkSession.sparkContext.broadcast(fit(labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _Tokens()
        for batch in batches:
            scores = pa.array(_text_scores(batch, tokens, weights.value))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


#: Documents below this score are rejected.
ACCEPTED = 0.3


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``ACCEPTED``, with all their columns.

    ``labels`` has ``doc_id`` and ``quality`` for some of the documents. Odd rows are scored as by
    :func:`score_quality`. Without labels all rows stay.
    """
    weights = docs.sparkSession.sparkContext.broadcast(fit(_training(docs, labels)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _Tokens()
        for batch in batches:
            yield batch.filter(pa.array(_text_scores(batch, tokens, weights.value) >= ACCEPTED))

    return docs.mapInArrow(keep, docs.schema)


def _training(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts outside the held-out fifth."""
    quality = labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return docs.select("doc_id", "text").join(quality, "doc_id")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all ``documents``, learning from ``labels.quality``; a fifth is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = score_quality(docs, _training(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    predicted = (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    return scores.select("doc_id", _held_out().alias("held_out"), "score", predicted)
