"""Removal of repeated lines in long texts and texts that share an id. All texts are made up for these tests."""

from __future__ import annotations

from carestat.llm.line_dedup import drop_repeated_lines


def test_long_texts_lose_each_repeated_line_wherever_it_stands(spark):
    shared = [f"line {i} of a passage that all of these texts repeat" for i in range(3000)]
    texts = [[f"own {i}", *shared, "", *shared[:2], "end"] for i in range(6)]
    docs = spark.createDataFrame([(i, "\n".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    rows = {row.doc_id: row for row in drop_repeated_lines(docs).collect()}
    for i, text in enumerate(texts[:-1]):
        assert (rows[i].text, rows[i].n_lines, rows[i].n_dropped) == (f"own {i}\n\nend", len(text), 3002)
    assert (rows[5].text, rows[5].n_dropped) == ("\n".join(texts[5]), 0)


def test_texts_that_share_an_id_each_lose_their_own_lines(spark):
    line = "this made-up line is repeated in every one of these texts"
    rows = [(1, f"{line}\na"), (1, f"b\n{line}"), (1, f"b\n{line}"), (2, line), (3, line), (3, None)]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((row.doc_id, row.text, row.n_dropped) for row in found.collect()) == [
        (1, "a", 1),
        (1, "b", 1),
        (1, "b", 1),
        (2, "", 1),
        (3, "", 0),
        (3, line, 0),
    ]
