"""Language identification: each document as a mixture of languages.

Counts of letter trigrams say how likely a word is in each language. Expectation-maximisation then
estimates in which proportions a text mixes languages, and a penalty for each further language
decides how many it really has.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm.words import texts

#: Classes of letter trigrams, by hash. It bounds the model to this many counts a language.
GRAMS = 1 << 15
#: A further language must raise the log likelihood by this much for each doubling of the words.
PENALTY = 3.0
UNKNOWN = "und"
_ROUNDS = 12
_FLUSH = 200_000
_LETTERS = regex.compile(r"\p{L}+")


def _grams(word: bytes) -> list[int]:
    """Trigram classes of the letters of a word, with its borders."""
    found = []
    for letters in _LETTERS.findall(word.decode().lower()):
        bordered = f" {letters} "
        found += [xxhash.xxh32_intdigest(bordered[i : i + 3]) % GRAMS for i in range(len(letters))]
    return found


def _gram_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``n`` over whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in words.items():
                total = np.zeros(GRAMS, np.int64)
                for word, n in counts.items():
                    np.add.at(total, _grams(word), n)
                found = np.flatnonzero(total)
                columns = [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int32)), pa.array(total[found])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])
            words.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch), strict=True):
                words.setdefault(lang, Counter()).update(text.split() if text else ())
                if len(words[lang]) > _FLUSH:
                    yield from rows()
        yield from rows()

    kind = "lang string, gram int, n long"
    return docs.select("lang", "text").mapInArrow(count, kind).groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class _Likelihoods(dict):
    """Row number of each word in a table of its log likelihoods by language."""

    def __init__(self, grams: np.ndarray):
        super().__init__()
        self.grams = grams
        self.table = np.zeros((max(1000, 8_000_000 // max(1, grams.shape[1])), grams.shape[1]), np.float32)

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        found = _grams(word)
        # A word without letters says nothing. It is marked and left out.
        self.table[row] = self.grams[found].sum(0) if found else np.nan
        return row

    def of(self, text: bytes) -> np.ndarray:
        words = text.split()
        parts = []
        for start in range(0, len(words), 1000):
            if len(self) > len(self.table) - 1000:
                self.clear()
            part = words[start : start + 1000]
            parts.append(self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))])
        found = np.concatenate(parts or [self.table[:0]])
        return found[~np.isnan(found[:, 0])]


def proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Mixture proportions of the columns, the log likelihood they reach, and a bound that no proportions exceed."""
    peak = likelihoods.max(1, keepdims=True)
    odds = np.exp(likelihoods - peak)
    shares = np.full(odds.shape[1], 1 / odds.shape[1], odds.dtype)
    for _ in range(_ROUNDS):
        shares = shares * ((1 / (odds @ shares)) @ odds) / len(odds)
    mixed = odds @ shares
    reached = float(np.log(mixed).sum() + peak.sum())
    return shares, reached, reached + len(odds) * max(0.0, float(np.log(((1 / mixed) @ odds).max() / len(odds))))


def mixture(likelihoods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The languages of a text (words by languages) and their shares, the largest first."""
    totals = likelihoods.sum(0)
    chosen, shares, best = np.array([totals.argmax()]), np.ones(1), float(totals.max())
    every, _, bound = proportions(likelihoods)
    order = np.argsort(-every, kind="stable")
    charge = PENALTY * np.log2(len(likelihoods) + 1)
    for size in range(2, len(totals) + 1):
        if bound - charge * (size - 1) <= best:  # nor can any larger set pay
            break
        some = order[:size]
        found, reached, _ = proportions(likelihoods[:, some])
        if reached - charge * (size - 1) > best:
            chosen, shares, best = some, found, reached - charge * (size - 1)
    order = np.lexsort((chosen, -shares))
    return chosen[order], shares[order]


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The languages of each text of ``docs`` and their shares of the text.

    ``training`` has ``text`` and ``lang``; all its rows with a ``lang`` count. ``docs`` has
    ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``lang_pred`` (a learned
    language), ``score`` (its share, 0 to 1) and ``languages`` (``lang`` and ``share`` of all its
    languages, the largest first). A text that is null or has no letter gets ``und``, 0 and no
    languages, as does every text if nothing was learned. Equal shares go to the language that
    sorts first. Ids may be null or repeated.
    """
    rows = _gram_counts(training.where("lang is not null")).toArrow()
    langs = sorted(set(rows["lang"].to_pylist()))
    counts = np.full((GRAMS, len(langs)), 0.5)
    place = {lang: i for i, lang in enumerate(langs)}
    counts[rows["gram"].to_numpy(), [place[x] for x in rows["lang"].to_pylist()]] += rows["n"].to_numpy()
    learned = docs.sparkSession.sparkContext.broadcast(np.log(counts / counts.sum(0)).astype(np.float32))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Likelihoods(learned.value)
        for batch in batches:
            found, shares, sizes = [], [], [0]
            for text in texts(batch):
                likelihoods = known.of(text) if text and langs else ()
                chosen, parts = mixture(likelihoods) if len(likelihoods) else ((), ())
                found += [langs[lang] for lang in chosen]
                shares += [min(1.0, float(share)) for share in parts]
                sizes.append(len(found))
            each = pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(shares, pa.float64())], ["lang", "share"])
            languages = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), each)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), languages], ["doc_id", "languages"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, languages array<struct<lang:string,share:double>>")
    main = F.get("languages", F.lit(0))
    lang, score = F.coalesce(main["lang"], F.lit(UNKNOWN)), F.coalesce(main["share"], F.lit(0.0))
    return found.select("doc_id", lang.alias("lang_pred"), score.alias("score"), "languages")


def identify_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all ``documents``; a third of them is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
