"""Collocations against brute force, on small odd texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carestat.llm import collocations as module
from carestat.llm.collocations import collocations, equal_parts

SCHEMA = "doc_id long, text string, lang string, n long, words string, rank int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up(seed: int, count: int) -> str:
    """Words that often follow each other, with all kinds of separators."""
    draw = random.Random(seed)
    phrases = ["new York city", "new york", "of the", "the Élan vital", "in\x00side", "a a a a", "x"]
    return "".join(draw.choice(phrases) + draw.choice([" ", "  ", "\t", ", ", "\n", "\x0b", " ", " ", " "]) for _ in range(count))


TEXTS = [None, "", " \t\n", "..", "one", *[made_up(i, 40) for i in range(12)], made_up(99, 3000)]
ROWS = [(i, text, ("en", "fr", None, "")[i % 4], 1, "w", 2) for i, text in enumerate([*TEXTS, TEXTS[7]])]


def brute_force(rows, longest: int, least: int, best: int) -> set:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            total[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    expected = set()
    for lang, known in counts.items():
        phrases = {phrase: a for phrase, a in known.items() if len(phrase) > 1 and a >= least}
        longer = Counter()
        for phrase, a in phrases.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(longer[phrase[i : i + size]], a)
        ranked = []
        for phrase, a in phrases.items():
            if longer[phrase] and 100 * longer[phrase] >= 50 * a:
                continue
            cuts = [(known[phrase[:k]], known[phrase[k:]], k) for k in range(1, len(phrase))]
            score, _, left, right = min((1000000 * a * a // (left * right), k, left, right) for left, right, k in cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            expected.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return expected


@pytest.mark.parametrize(("longest", "least", "best", "together"), [(3, 10, 2000, 1 << 20), (3, 3, 4, 8), (4, 2, 2000, 8)])
def test_collocations_equal_brute_force(spark, monkeypatch, longest, least, best, together):
    # With few suffixes in a sort, the common leading words are spread over many buckets.
    monkeypatch.setattr(module, "SORTED", together)
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    found = {tuple(row) for row in collocations(docs, longest, least, best).collect()}
    assert found == brute_force(ROWS, longest, least, best)
    assert found


def test_texts_without_phrases(spark):
    for rows in ([], ROWS[:5]):
        assert collocations(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_equal_parts_weigh_what_their_members_weigh():
    draw = np.random.default_rng(3)
    columns = [draw.integers(0, 5, 500), draw.integers(0, 9, 500), draw.integers(-1, 4, 500)]
    weights = draw.integers(1, 4, 500)
    expected = Counter()
    for row, weight in zip(zip(*columns, strict=True), weights, strict=True):
        for size in range(1, 4):
            if -1 not in row[:size]:
                expected[tuple(map(int, row[:size]))] += int(weight)
    found = {tuple(int(column[place]) for column in columns[:size]): weight for place, size, weight in equal_parts(columns, weights, [1, 20, 7]).tolist()}
    heavy = {row: weight for row, weight in expected.items() if weight >= [1, 20, 7][len(row) - 1]}
    assert found == {row: weight for row, weight in heavy.items() if len(row) < 3 or row[:2] in heavy}
