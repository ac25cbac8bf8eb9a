"""Licence scan: notices and licence expressions in texts, and how much they ask of a user.

One Aho-Corasick automaton finds all notice phrases and identifier tags of a text in one pass over
its words. What follows a tag (``SPDX-License-Identifier: GPL-2.0-only OR MIT``) is read as a licence
expression and evaluated with two stacks: ``or`` lets the user choose, so the milder side counts;
``and`` asks for both sides; ``with`` adds an exception, which softens a copyleft licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm.words import texts

#: What each licence family asks of a user, from 0 (nothing) to 1 (no use without permission).
RESTRAINT = {
    "public-domain": 0.1,
    "cc0": 0.1,
    "unlicense": 0.1,
    "mit": 0.2,
    "bsd": 0.2,
    "isc": 0.2,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.8,
    "reserved": 1.0,
}
#: A copyleft licence asks no more than this once it has an exception.
EXCEPTED = 0.4
#: Phrases that name a licence, and its family.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "public domain": "public-domain",
    "mit license": "mit",
    "bsd license": "bsd",
    "isc license": "isc",
    "apache license": "apache",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
}
#: Phrases that a licence expression follows, after a colon.
TAGS = ("spdx license identifier", "license", "licence")

NORMAL = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte > 0x7F else 32
    for byte in range(256)
)
WORD = re.compile(rb"[^ ]+")
COLON = re.compile(rb"[ \t]*:")
TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
BINDS = {"or": 1, "and": 2, "with": 3}


def family(name: str) -> str | None:
    """The licence family of an identifier such as ``gpl-2.0-or-later``, if it is known."""
    while name and name not in RESTRAINT:
        name = name.rpartition("-")[0]
    return name or None


def read_expression(text: bytes, start: int) -> list[str]:
    """The lower-case tokens of ``text`` from ``start``, as far as they form one expression."""
    tokens, complete, depth = [], 0, 0
    while found := TOKEN.match(text, start):
        token, start = found[1].decode().lower(), found.end()
        before = tokens[-1] if tokens else "("
        if before in BINDS or before == "(":
            if token == ")" or token in BINDS or (token != "(" and before != "with" and not family(token)):
                break
        elif token != ")" and token not in BINDS:
            break
        depth += (token == "(") - (token == ")")
        if depth < 0:
            break
        tokens.append(token)
        if not depth and token not in BINDS:
            complete = len(tokens)
    return tokens[:complete]


def evaluate(tokens: list[str]) -> tuple[float, frozenset[str]]:
    """What an expression asks of a user, and the families that stay after every choice.

    Two stacks, one of values and one of waiting operators, give each operator its operands. Of
    two sides that ask the same, ``or`` takes the first.
    """
    values, waiting = [], []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "or":
            values.append(min(left, right, key=lambda side: side[0]))
        elif operator == "and":
            values.append((max(left[0], right[0]), left[1] | right[1]))
        else:
            copyleft = EXCEPTED < left[0] <= RESTRAINT["agpl"]
            values.append((EXCEPTED if copyleft else left[0], left[1]))

    for token in tokens:
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[token]:
                apply()
            waiting.append(token)
        else:
            name = family(token)
            values.append((RESTRAINT.get(name, 0.0), frozenset([name] if name else [])))
    while waiting:
        apply()
    return values[0]


def automaton() -> ahocorasick.Automaton:
    """Finds notices and tags between spaces, so that only whole words match."""
    found = ahocorasick.Automaton()
    for phrase in [*NOTICES, *TAGS]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes, known: ahocorasick.Automaton) -> tuple[int, list[dict], list[dict], float]:
    """Number of words, notices, expressions and restraint of one text.

    A notice inside a longer one is listed, but only the longer one counts for the restraint.
    """
    plain = text.translate(NORMAL)
    words = plain.split()
    # One character for each byte, which is all the automaton needs.
    joined = f" {b' '.join(words).decode('latin-1')} "
    hits = sorted((end + 1 - len(phrase) - 2, -len(phrase), phrase) for end, phrase in known.iter(joined))
    notices, expressions, score, word, before, covered = [], [], 0.0, 0, 0, 0
    offsets = None
    for start, length, phrase in hits:
        word, before = word + joined.count(" ", before, start), start
        if phrase in NOTICES:
            notices.append({"phrase": phrase, "label": NOTICES[phrase], "word": word})
            if start - length > covered:
                score, covered = max(score, RESTRAINT[NOTICES[phrase]]), start - length
            continue
        offsets = offsets or [found.end() for found in WORD.finditer(plain)]
        colon = COLON.match(text, offsets[word + phrase.count(" ")])
        tokens = read_expression(text, colon.end()) if colon else []
        if tokens:
            asks, chosen = evaluate(tokens)
            expressions.append({"text": " ".join(tokens), "labels": sorted(chosen), "restraint": asks, "word": word})
            score = max(score, asks)
    return len(words), notices, expressions, score


NOTICE_TYPE = "array<struct<phrase string, label string, word long>>"
EXPRESSION_TYPE = "array<struct<text string, labels array<string>, restraint double, word long>>"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Finds the licence notices and expressions of each whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of digits,
    letters and all characters beyond ASCII, with A-Z in lower case. Returns one row per input row:
    ``doc_id``, ``n_words``, ``notices`` (``phrase``, ``label`` and first ``word``, from 0),
    ``expressions`` (``text``, ``labels`` left after every choice, ``restraint``, ``word`` of the
    tag) and ``score``, the highest restraint, 0 without any sign. A null or empty text has none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton()
        kinds = [pa.int64(), of_notices, of_expressions, pa.float64()]
        for batch in batches:
            rows = [scan(text or b"", known) for text in texts(batch)]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "notices", "expressions", "score"])

    of_notices = pa.list_(pa.struct({"phrase": pa.string(), "label": pa.string(), "word": pa.int64()}))
    of_expressions = pa.list_(
        pa.struct({"text": pa.string(), "labels": pa.list_(pa.string()), "restraint": pa.float64(), "word": pa.int64()})
    )
    kind = f"doc_id long, n_words long, notices {NOTICE_TYPE}, expressions {EXPRESSION_TYPE}, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, kind)


#: The notices that reports count by place.
COUNTED = ("cc by", "general public license", "all rights reserved")


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all ``documents``: places of the counted notices, and all labels."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counted = F.filter("notices", lambda notice: notice.phrase.isin(*COUNTED))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = found.withColumn("counted", counted)
    return found.select(
        "doc_id",
        "n_words",
        F.size("counted").cast("long").alias("n_base"),
        F.array_min("counted.word").alias("first_word"),
        F.array_max("counted.word").alias("last_word"),
        joined(F.col("counted.label")).alias("base_labels"),
        joined(F.concat("notices.label", F.flatten("expressions.labels"))).alias("labels"),
        "score",
        "expressions",
    )
