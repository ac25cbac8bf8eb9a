"""The text operators against brute force, on small odd tables made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestat.llm.decontamination import find_leaks, without_leaks
from carestat.llm.host_rules import judge_by_host
from carestat.llm.jaccard_join import one_of_each_group, similar_groups
from carestat.llm.language_mixture import identify_languages
from carestat.llm.line_dedup import drop_repeated_lines
from carestat.llm.link_trust import judge_urls, trust_ranks
from carestat.llm.mixing import leaf_budgets, mix
from carestat.llm.quality_classifier import accepted, score_quality
from carestat.llm.suffix_tree import _PORTIONS, _counted, _filter, _hashed, suffix_tree_scores
from carestat.llm.warc import archive_pages
from carestat.llm.words import WordHashes
from carestat.session import shared_dir

# Columns whose names clash with some that the operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_lines long, component_id string, hash int"


def words(seed: int, count: int) -> list[str]:
    """Made-up words, few enough that shingles repeat."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé", k=draw.randint(2, 5))) for _ in range(count)]


def changed(text: list[str], places: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [word if i not in set(draw.sample(range(len(text)), places)) else f"x{seed}" for i, word in enumerate(text)]


LINE = "The same line stands in very many of these documents."
BASE = words(1, 150)
TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "One",
    "two words",
    *[" ".join(words(i, 60)) for i in range(2, 7)],
    *[" ".join(changed(BASE, places, places)) for places in (0, 0, 1, 2, 3, 5, 9)],
    *[f"start {i}\n  {LINE.upper() if i % 2 else LINE} \n{LINE}\nend" for i in range(6)],
    " ".join(words(9, 20_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ("en", "fr", None)[i % 3], "s1" if i % 4 else None, 7, "c", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text: str | None, size: int) -> set:
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def test_similar_groups_equal_brute_force(docs):
    sets = [shingles(text, 3) for text in TEXTS]
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {tuple(row) for row in similar_groups(docs, 3, 90).collect()}
    assert found == {(i, len(sets[i]), group[i]) for i in range(len(sets))}
    assert len(set(group)) == len(group) - 5  # one equal pair and four near copies
    assert one_of_each_group(docs, 3, 90).columns == docs.columns


def test_repeated_lines_stay_in_the_last_document(docs):
    rows = {row.doc_id: row for row in drop_repeated_lines(docs).collect()}
    last = max(i for i, text in enumerate(TEXTS) if text and LINE in text)
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = lines if i == last else [line for line in lines if line.strip().lower() != LINE.lower()]
        assert (rows[i].text, rows[i].n_lines, rows[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_leaks_equal_brute_force(spark, docs):
    long = TEXTS[-1].split()
    texts = [" ".join(long[900:940]), " ".join([*long[100:130], "other"]), " ".join(words(77, 40)), "one", None, ""]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    expected = set()
    for item, text in enumerate(texts):
        own = shingles(text, 5)
        expected |= {(i, item) for i, doc in enumerate(TEXTS) if own and 100 * len(own & shingles(doc, 5)) >= 80 * len(own)}
    assert {(row.doc_id, row.item_id) for row in find_leaks(docs, items).collect()} == expected
    assert {(len(TEXTS) - 1, 0), (len(TEXTS) - 1, 1)} <= expected
    assert without_leaks(docs, items).count() == len(TEXTS) - len({doc for doc, _ in expected})


def test_base_scores_equal_word_frequencies(docs):
    tokens = [[*(text or "").encode().lower().split(), b"\n"] for text in TEXTS]
    counts = Counter(token for i, some in enumerate(tokens) if i % 2 for token in some)
    total = counts.total()
    for row in suffix_tree_scores(docs, docs.where("doc_id % 2 = 1")).collect():
        own = tokens[row.doc_id]
        score = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in own)
        assert row.base_score == pytest.approx(score)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(token in counts for token in own), total)
        assert row.score <= 0


def test_scoring_leaves_no_tables_that_only_learning_reads(spark, docs):
    folder = Path(shared_dir(spark).removeprefix("file:"), "carestat")
    before = set(folder.glob("*"))
    assert suffix_tree_scores(docs, docs).count() == len(TEXTS)
    left = {path.name.split("-")[0] for path in set(folder.glob("*")) - before}
    assert "word" in left and not left & {"hashed", "steps"}


def test_portions_of_word_pairs_hold_each_pair_once(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice("abcdefgh") for _ in range(30)) for _ in range(50)]
    hashed = _hashed(spark.createDataFrame([(text,) for text in texts], "text string")).cache()
    hashes = WordHashes()
    tokens = [[int(np.uint64(hashes[word]).astype(np.int64)) for word in [*text.encode().split(), b"\n"]] for text in texts]
    expected = Counter(pair for some in tokens for pair in pairwise(some))
    frequent = _filter(spark.createDataFrame([(word,) for word in {word for some in tokens for word in some}], "run long"))
    wide = np.array([tokens[0][0]]).view(np.uint64)
    found = [row for i in range(_PORTIONS) for row in _counted(hashed, 1, 7, frequent, wide=wide, portion=i).collect()]
    assert len(found) == len(expected)
    tails = {(row.context, row.tail): row.n for row in found}
    assert tails == expected


def test_the_suffix_tree_learns_what_follows_a_word(spark):
    draw = random.Random(3)
    follows = {"a": "b", "b": "c", "c": "a"}
    texts = []
    for _ in range(60):
        text = ["a"]
        while len(text) < 50:
            text.append(follows[text[-1]] if draw.random() < 0.9 else draw.choice("abc"))
        texts.append((len(texts), " ".join(text)))
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    rows = suffix_tree_scores(frame.where("doc_id < 10"), frame.where("doc_id >= 10")).collect()
    assert all(row.score > row.base_score + 5 for row in rows)


def test_suffix_tree_scores_equal_brute_force_in_a_large_corpus(spark):
    """Rare but repeated contexts of three words decide what follows, whatever else the corpus holds."""
    draw = random.Random(4)
    texts = [f"{x} q r {y}" for x, y in (("k", "m"), ("l", "n")) for _ in range(40)] + ["z r o"] * 80
    texts += [" ".join(f"f{draw.randrange(3000)}" for _ in range(5000)) for _ in range(100)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = spark.createDataFrame([(0, "k q r m"), (1, "k q r n"), (2, "new q r m")], "doc_id long, text string")
    found = {row.doc_id: row.score for row in suffix_tree_scores(docs, training).collect()}

    tokens = [[*text.split(), "\n"] for text in texts]
    words = Counter(token for some in tokens for token in some)
    follows: dict[tuple, Counter] = {}
    for some in tokens[:160]:
        for i in range(1, len(some)):
            for start in range(i):
                follows.setdefault(tuple(some[start:i]), Counter())[some[i]] += 1

    def chance(context: tuple, word: str) -> float:
        if not context:
            return (words[word] + 0.5) / (words.total() + 0.5 * (len(words) + 1))
        shorter, counts = chance(context[1:], word), follows.get(context, Counter())
        before = {w: chance(context[1:], w) for w in counts}
        gain = sum(n * math.log((n - 1 + 5 * before[w]) / (counts.total() + 4) / before[w]) for w, n in counts.items())
        known = counts.total() >= 20 and gain > math.log(words.total()) and (len(context) == 1 or state(context[1:]))
        states[context] = known
        return (counts[word] + 5 * shorter) / (counts.total() + 5) if known else shorter

    def state(context: tuple) -> bool:
        if context not in states:
            chance(context, "")
        return states[context]

    states: dict[tuple, bool] = {}
    for i, text in enumerate(("k q r m", "k q r n", "new q r m")):
        some = [*text.split(), "\n"]
        assert found[i] == pytest.approx(sum(math.log10(chance(tuple(some[:j]), word)) for j, word in enumerate(some)))
    assert states["k", "q", "r"] and found[0] > found[1] + 0.5


def test_languages_of_unseen_texts(spark):
    draw = random.Random(5)
    make = lambda parts, count: " ".join("".join(draw.choices(parts, k=3)) for _ in range(count))
    parts = {"xx": ["the", "ing", "wh"], "yy": ["sch", "ung", "ü"]}
    training = [(None, lang, make(part, 40)) for lang, part in parts.items() for _ in range(5)] + [(None, None, "???")]
    unseen = [(0, None, make(parts["xx"], 30)), (1, None, make(parts["yy"], 30)), (2, None, None), (3, None, "12 -- !"), (4, None, "")]
    unseen.append((5, None, f"{make(parts['xx'], 20)} {make(parts['yy'], 60)}"))
    schema = "doc_id long, lang string, text string"
    rows = identify_languages(spark.createDataFrame(unseen, schema), spark.createDataFrame(training, schema)).collect()
    found = {row.doc_id: (row.lang_pred, pytest.approx(row.score, abs=0.05)) for row in rows}
    assert found == {0: ("xx", 1.0), 1: ("yy", 1.0), 2: ("und", 0.0), 3: ("und", 0.0), 4: ("und", 0.0), 5: ("yy", 0.75)}


def test_a_text_can_mix_all_learned_languages(spark):
    draw = random.Random(6)
    parts = {"pp": "abcd", "qq": "efgh", "rr": "ijkl", "ss": "mnop", "tt": "qrst"}
    make = lambda lang, count: " ".join("".join(draw.choices(parts[lang], k=6)) for _ in range(count))
    training = spark.createDataFrame([(lang, make(lang, 300)) for lang in parts], "lang string, text string")
    sizes = {"pp": 90, "qq": 60, "rr": 50, "ss": 40}
    texts = [(0, " ".join(make(lang, n) for lang, n in sizes.items())), (1, " ".join(make(lang, 40) for lang in parts)), (2, make("tt", 50)), (3, None)]
    rows = {row.doc_id: row for row in identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), training).collect()}
    assert [(x.lang, pytest.approx(x.share, abs=0.01)) for x in rows[0].languages] == [(lang, n / 240) for lang, n in sizes.items()]
    assert {x.lang for x in rows[1].languages} == set(parts) and rows[1].score == pytest.approx(0.2, abs=0.01)
    assert [x.lang for x in rows[2].languages] == ["tt"] and rows[3].languages == []


def test_host_rules_refuse_bad_hosts_only(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), " ".join(["* # $ | a"] * 60)
    rows = [(i, "good", good) for i in range(20)] + [(i, "bad", bad if i % 10 else good) for i in range(20)] + [(99, None, None)]
    found = judge_by_host(spark.createDataFrame(rows, "doc_id long, host string, text string")).collect()
    assert {(row.host, row.kept) for row in found} == {("good", True), ("bad", False), (None, False)}
    assert any(not row.base_failed for row in found if row.host == "bad")
    counts = next(row for row in found if row.host == "bad" and row.base_failed)
    assert (counts.n_words, counts.n_symbols, counts.n_repeat_words) == (300, 240, 300)


def test_quality_of_unseen_texts(spark):
    texts = [(i, " ".join(f"{word}{'***' * (i % 4 == 0)}" for word in words(i, 40)), i % 4 > 0) for i in range(200)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, good boolean")
    labelled = frame.where("doc_id < 150").select("doc_id", "text", F.col("good").cast("int").alias("label"))
    rows = score_quality(frame.where("doc_id >= 150"), labelled).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 4 > 0) for row in rows)
    kept = accepted(frame, labelled.select("doc_id", F.col("label").alias("quality")))
    assert kept.columns == frame.columns and kept.where("not good").count() == 0 and kept.count() == 150


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", "1", 10.0), ("a", "x", "2", 500.0), ("a", "y", "1", 500.0), ("b", "x", "1", 20.0)]
    leaves = spark.createDataFrame(leaves, "domain string, lang string, source string, capacity double")
    found = {tuple(row)[:3]: round(row.budget) for row in leaf_budgets(leaves, {}, 400.0).collect()}
    # b can only take 20 of its 200; a shares 380 between x and y; in x, source 2 takes what 1 lacks.
    assert found == {("b", "x", "1"): 20, ("a", "y", "1"): 190, ("a", "x", "1"): 10, ("a", "x", "2"): 180}


def test_mixing_keeps_to_the_budget(docs):
    tokens = {i: len((text or "").split()) for i, text in enumerate(TEXTS)}
    rows = mix(docs, budget=1.5).collect()
    assert sum(row.n_tokens for row in rows) <= 1.5 * sum(tokens.values())
    assert all(row.n_tokens == tokens[row.doc_id] > 0 and row.epoch in (1, 2) for row in rows)
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)


def test_mixing_keeps_the_domains_of_the_table(spark):
    rows = [(i, " ".join(["word"] * 10), "en", "s", ("law", "medical")[i % 2]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, domain string")
    taken = Counter(row.domain for row in mix(docs, {"domain": {"law": 3.0}}, budget=0.5, epochs=1).collect())
    assert taken == {"law": 750, "medical": 250}


def test_archives_hold_each_payload_once(spark):
    html = ["<p>é</p>", "same\r\n\r\nWARC/1.1\r\n", None, "", "same\r\n\r\nWARC/1.1\r\n", "x" * 300_000]
    rows = [(i, "http://a.org/ b\r\nc" if i else None, text) for i, text in enumerate(html)]
    found = {row.page_id: row for row in archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: (row.kind, row.refers_to) for i, row in found.items() if row.kind == "revisit"} == {1: ("revisit", 4), 2: ("revisit", 3)}
    assert [found[i].size for i in range(6)] == [len((text or "").encode()) for text in html]
    assert found[3].digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and hashlib.sha1(b"").hexdigest().startswith("da39")


def blocked_hosts(spark):
    return spark.createDataFrame([("casino.net",), ("casino.example.net",), ("casino.net",), (None,)], "host string")


def test_urls_by_rule_and_by_host(spark):
    link = '<a href="http://casino.example.net/win">'
    rows = [
        (1, "HTTP://WWW.Example.ORG/es/1?x", None),
        (2, "https://a.org#top", ""),
        (3, "http://b.com/de/", ""),
        (4, "http://casino.example.net/fr/", ""),
        (5, "http://farm.net/1", link),
        (6, "http://fine.net/a", "<p>"),
        (7, None, None),
        (8, "no address", None),
    ]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [tuple(row) for row in judge_urls(frame, blocked=blocked_hosts(spark)).orderBy("page_id").collect()]
    assert found == [
        (1, "www.example.org", "/es/1", "example.org/es/", "block"),
        (2, "a.org", "", None, "allow"),
        (3, "b.com", "/de/", "com/de/", "block"),
        (4, "casino.example.net", "/fr/", None, "block"),
        (5, "farm.net", "/1", None, "block"),
        (6, "fine.net", "/a", None, "allow"),
        (7, "", "", None, "allow"),
        (8, "", "", None, "allow"),
    ]


def verdicts(spark, pages: list[tuple[str, str]]) -> dict[str, str]:
    """The verdict on each host of made-up pages, given as url and html."""
    frame = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    return {row.host: row.verdict for row in judge_urls(frame, blocked=blocked_hosts(spark)).collect()}


def test_host_names_alone_block_nothing(spark):
    found = verdicts(spark, [("http://alphabets.net/", ""), ("http://antispam.net/", ""), ("http://casino.net/", "")])
    assert found == {"alphabets.net": "allow", "antispam.net": "allow", "casino.net": "block"}


def test_ranks_settle_as_in_plain_iteration(spark):
    draw = random.Random(4)
    chain = [(f"h{i}", f"h{i + 1}") for i in range(16)]
    links = sorted({*chain, *((f"{draw.choice(['h16', 'g1', 'g2', 'g3'])}", f"g{draw.randrange(5)}") for _ in range(20))})
    found = {row.host: row for row in trust_ranks(spark.createDataFrame(links, "source string, target string"), spark.createDataFrame([("h0", "trust")], "host string, kind string")).collect()}
    degree = Counter(source for source, _ in links)
    ranks = {"h0": 0.15}
    for _ in range(200):
        after = {"h0": 0.15}
        for source, target in links:
            after[target] = after.get(target, 0) + 0.85 * ranks.get(source, 0) / degree[source]
        ranks = after
    assert found["h16"].trust > 0
    assert all(abs(found[host].trust - rank) < 1e-3 for host, rank in ranks.items())


def test_distrust_does_not_shrink_with_the_number_of_linking_hosts(spark):
    bad, other = '<a href="http://casino.net/">', "".join(f'<a href="http://other{i}.net/">' for i in range(19))
    pages = [("http://casino.net/", ""), *((f"http://farm{i}.net/", bad) for i in range(30)), ("http://forum.net/", bad + other)]
    found = verdicts(spark, [*pages, ("http://hub.net/", '<a href="http://farm1.net/">')])
    assert {host for host, verdict in found.items() if verdict == "allow"} == {"forum.net"}


def test_trusted_links_do_not_free_a_blocked_host(spark):
    bad, out = '<a href="http://casino.net/">', '<a href="http://casino.net/"><a href="http://partner.net/">'
    pages = [*((f"http://good{i}.org/", bad) for i in range(5)), ("http://casino.net/", '<a href="http://partner.net/">')]
    found = verdicts(spark, [*pages, ("http://partner.net/", out)])
    assert (found["casino.net"], found["partner.net"], found["good1.org"]) == ("block", "block", "allow")


def test_links_in_any_case_and_without_scheme_count(spark):
    links = ['<A HREF="HTTP://Casino.net/">', '<a href="//casino.net/x">', "<IMG Src = //casino.net>", '<a href="/casino.net/">']
    found = verdicts(spark, [("http://casino.net/", ""), *((f"http://h{i}.net/", link) for i, link in enumerate(links))])
    assert [found[f"h{i}.net"] for i in range(4)] == ["block", "block", "block", "allow"]


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    items, labels = none.select(F.col("doc_id").alias("item_id"), "text"), none.select("doc_id", F.lit(1).alias("quality"))
    pages = none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"))
    results = [similar_groups(none), drop_repeated_lines(none), find_leaks(none, items), suffix_tree_scores(none, none)]
    results += [identify_languages(none, none), judge_by_host(none.withColumnRenamed("source", "host")), accepted(none, labels), mix(none)]
    results += [archive_pages(pages), judge_urls(pages)]
    assert [frame.count() for frame in results] == [0] * len(results)
