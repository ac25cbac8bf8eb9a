"""Near copies in a large family of variants, against brute force. All texts are made up for these tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from carestat.llm import jaccard_join
from carestat.llm.jaccard_join import FREQUENT, LARGE, similar_groups


def variants(count: int, seed: int) -> list[str]:
    """Variants of one text: most differ from it by several words, and some by nearly the same ones."""
    draw = random.Random(seed)
    base = [f"w{draw.randrange(400)}" for _ in range(120)]
    texts = [list(base)]
    while len(texts) < count:
        text = list(draw.choice(texts[-20:]) if draw.random() < 0.3 else base)
        for _ in range(draw.randint(0, 6)):
            place = draw.randrange(len(text))
            text[place : place + draw.randint(0, 2)] = [f"n{draw.randrange(30)}"]
        texts.append(text)
    draw.shuffle(texts)
    return [" ".join(text) for text in texts]


def brute_force(texts: list[str], size: int, percent: int) -> list[int]:
    sets = [{tuple(words[i : i + size]) for i in range(len(words) - size + 1)} for words in map(str.split, texts)]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if one == high else one for one in group]
    return group


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_in_a_large_family_equal_brute_force(spark, size, percent):
    texts = variants(2 * FREQUENT, 5) + variants(LARGE // 2, 6)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {row.doc_id: row.component_id for row in similar_groups(docs, size, percent).collect()}
    expected = brute_force(texts, size, percent)
    assert found == dict(enumerate(expected))
    assert 20 < len(set(expected)) < len(texts) - 20


def test_variants_are_compared_by_their_differences(spark, monkeypatch):
    """All pairs of a family would be over 30,000. A text without id and a repeated id change nothing."""
    texts = variants(2 * FREQUENT, 7)
    rows = [*enumerate(texts), (None, texts[3]), (9, texts[9]), (10, "quite another text")]
    compared = []
    linked = jaccard_join._linked

    def counted(pairs, *others):
        compared.append(pairs.count())
        return linked(pairs, *others)

    monkeypatch.setattr(jaccard_join, "_linked", counted)
    groups = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    expected = brute_force(texts, 3, 90)
    assert len(groups) == len(rows)
    assert {row.doc_id: row.component_id for row in groups if row.doc_id not in (None, 10)} == {
        i: group for i, group in enumerate(expected) if i != 10
    }
    assert sum(compared) < len(texts) ** 2 / 8


def test_texts_that_share_a_passage_are_not_all_compared(spark, monkeypatch):
    """Half of each text is a passage of all; every tenth text has a near copy. All pairs would be over 50,000.

    Each shingle is said to be equally frequent, as the counters have it once a large corpus fills them.
    """
    draw = random.Random(8)
    passage = [f"p{i}" for i in range(90)]
    texts = [[*passage, *(f"w{draw.randrange(10**6)}" for _ in range(110))] for _ in range(300)]
    texts += [[*text[:-1], "end"] for text in texts[::10]]
    texts = [" ".join(text) for text in texts]
    compared = []
    linked = jaccard_join._linked

    def counted(pairs, *others):
        compared.append(pairs.count())
        return linked(pairs, *others)

    monkeypatch.setattr(jaccard_join, "_linked", counted)
    monkeypatch.setattr(jaccard_join, "text_counts", lambda docs, size: np.full(2 * jaccard_join.COUNTERS, 100))
    groups = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 90).collect()
    assert {row.doc_id: row.component_id for row in groups} == dict(enumerate(brute_force(texts, 3, 90)))
    assert sum(compared) < 3 * len(texts)
