"""The licence scan against brute force and written-out expressions. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from carestat.llm.license_scan import COUNTED, NOTICES, automaton, evaluate, read_expression, scan, scan_licenses, scan_licenses_job

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up(seed: int, count: int) -> str:
    draw = random.Random(seed)
    parts = ["CC", "BY", "cc-by", "General", "Public", "License", "public license", "all rights reserved", "lesser", "é", "ccby", "nc"]
    return "".join(draw.choice(parts) + draw.choice([" ", "-", ". ", "\n", "\x00"]) for _ in range(count))


TEXTS = [None, "", " \n", "CC-BY", *[made_up(i, 60) for i in range(8)], made_up(50, 20_000)]


def places(text: str | None, phrase: str) -> list[int]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
    wanted = phrase.split()
    return [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]


def test_notices_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, notices int")
    rows = {row.doc_id: row for row in scan_licenses(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        expected = sorted((phrase, place) for phrase in NOTICES for place in places(text, phrase))
        assert sorted((notice.phrase, notice.word) for notice in rows[i].notices) == expected
        assert rows[i].n_words == len(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER)))
    assert scan_licenses(docs.limit(0)).count() == 0


def test_report_counts_places(spark, scratch):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {row.doc_id: row for row in scan_licenses_job(spark, scratch).collect()}
    for i, text in enumerate(TEXTS):
        found = {phrase: places(text, phrase) for phrase in COUNTED}
        every = sorted(place for where in found.values() for place in where)
        row = rows[i]
        assert row.n_base == len(every)
        assert (row.first_word, row.last_word) == ((every[0], every[-1]) if every else (None, None))
        assert row.base_labels == ",".join(sorted({NOTICES[phrase] for phrase, where in found.items() if where}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
        assert 0 <= row.score <= 1


@pytest.mark.parametrize(
    ("text", "asks", "labels"),
    [
        ("MIT", 0.2, {"mit"}),
        ("GPL-2.0-or-later OR MIT", 0.2, {"mit"}),
        ("gpl-2.0-only and mit", 0.6, {"gpl", "mit"}),
        ("MIT OR GPL-2.0-only AND Apache-2.0", 0.2, {"mit"}),
        ("(MIT OR GPL-2.0-only) AND MPL-2.0", 0.4, {"mit", "mpl"}),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", 0.4, {"gpl", "mit"}),
        ("CC-BY-NC-SA-4.0", 0.8, {"cc-by-nc"}),
        ("MIT and other things", 0.2, {"mit"}),
        ("MIT */ more", 0.2, {"mit"}),
        ("(MIT OR", None, None),
        ("see the file", None, None),
        (") MIT", None, None),
        ("", None, None),
    ],
)
def test_expressions(text, asks, labels):
    tokens = read_expression(text.encode(), 0)
    assert (evaluate(tokens) if tokens else (None, None)) == (asks, labels)


def test_expression_follows_its_tag():
    text = "é // SPDX-License-Identifier: Apache-2.0 OR AGPL-3.0-only\nLicense: MIT\nA license is needed: BSD"
    words, notices, expressions, score = scan(text.encode(), automaton())
    assert [(found["text"], found["word"]) for found in expressions] == [
        ("apache-2.0 or agpl-3.0-only", 1),
        ("mit", 12),
    ]
    assert (words, notices, score) == (19, [], 0.2)


def test_a_longer_notice_decides_the_score():
    assert scan(b"GNU Lesser General Public License", automaton())[3] == 0.4
    assert scan(b"General Public License, CC BY-NC", automaton())[3] == 0.8
