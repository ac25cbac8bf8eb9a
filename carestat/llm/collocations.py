"""Collocations: phrases whose words stand together more often than their parts explain.

Every word of the corpus starts a suffix: itself and the words after it, up to the longest phrase.
Suffixes with the same leading words are brought to the same task, which sorts pointers to them by
multikey three-way quicksort: the pointers are parted by one word into less, equal and greater. The
weight of an equal part is the number of times its words occur, and it is parted again by the next
word. A part that is too light to hold a frequent phrase is abandoned.

Suffixes are counted within each block of texts and listed by leading word before they move. A word
that leads very many different suffixes is routed together with the next word, so its suffixes are
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestat.llm.tables import stored
from carestat.llm.words import texts

#: A-Z in lower case, every character that ends a piece as a line feed, and tabs as spaces.
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")
BREAK, SPACE = 10, 32
#: Texts are counted together up to so many bytes. A longer text is counted alone.
BLOCK = 8 << 20
#: Different suffixes that one sort takes on average, at most.
SORTED = 1 << 19
#: A word that leads a larger share of the suffixes, or too many for half a sort, is routed with the next one.
SPLIT_SHARE = 1 / 512
#: Parts into which the phrases of one language are dealt before the best ones are chosen.
DEALT = 64


def _lists(lang: pa.DictionaryArray, lead: pa.DictionaryArray, tail: pa.Array, n: pa.Array) -> pa.RecordBatch:
    """One row for each ``lang`` and ``lead``, with its number of ``suffixes`` and their ``tails``.

    Each tail is a line. If it occurs more than once, its number follows after a vertical tab, which
    no word contains.
    """
    key = lang.indices.to_numpy().astype(np.int64) * len(lead.dictionary) + lead.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    offsets = pa.array(np.append(first, len(key)).astype(np.int32))
    number = pc.if_else(pc.equal(n, 1), "", pc.binary_join_element_wise("\v", n.cast(pa.string()), ""))
    lines = pc.binary_join_element_wise(tail, number, "").take(pa.array(order))
    tails = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
    sizes = pa.array(np.diff(offsets.to_numpy()))
    names = (column.dictionary.take(column.indices.take(pa.array(order[first]))) for column in (lang, lead))
    return pa.RecordBatch.from_arrays([*names, sizes, tails], ["lang", "lead", "suffixes", "tails"])


def _listed(lead: pa.Array, tails: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array, pa.Array]:
    """The row, lead, tail and number of each suffix of some lists."""
    lines = pc.split_pattern(tails, "\n")
    row = pc.list_parent_indices(lines)
    parts = pc.split_pattern(lines.flatten(), "\v", max_splits=1)
    first, flat = parts.offsets.to_numpy()[:-1], parts.flatten()
    once = pc.list_value_length(parts).to_numpy() < 2
    n = pc.fill_null(flat.take(pa.array(first + 1 - once, mask=once)).cast(pa.int64()), 1)
    return row.to_numpy(), lead.take(row), flat.take(pa.array(first)), n


def _after(lead: pa.Array, tail: pa.Array) -> pa.Array:
    """``lead`` and ``tail`` joined by a space, or the one that is not empty."""
    return pc.if_else(pc.equal(tail, ""), lead, pc.binary_join_element_wise(lead, tail, " "))


def suffix_lists(block: list[bytes], langs: list[str], longest: int) -> pa.RecordBatch:
    """The different suffixes of some texts, listed by language and leading word.

    A suffix has up to ``longest`` words of a piece. ``tails`` has the words after the first one.
    """
    data = np.frombuffer(b"\n".join(block).translate(NORMAL), np.uint8)
    solid = (data != BREAK) & (data != SPACE)
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[solid])])
    found = found.dictionary_encode()
    ids = found.indices.to_numpy()

    piece = np.searchsorted(np.flatnonzero(data == BREAK), starts)
    text = np.searchsorted(np.cumsum([len(one) + 1 for one in block]), starts, "right")
    known = pa.array(langs, pa.string()).dictionary_encode()
    columns = {"lang": known.indices.to_numpy()[text], "w0": ids}
    for ahead in range(1, longest):
        after = np.full(len(ids), -1, ids.dtype)
        after[:-ahead] = np.where(piece[ahead:] == piece[:-ahead], ids[ahead:], -1)
        columns[f"w{ahead}"] = after
    counted = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")]).combine_chunks()
    lang, lead, *after, n = (counted.column(name).chunk(0) for name in [*columns, "count_all"])
    tail = pa.repeat("", len(lead))
    for places in reversed(after):
        word = found.dictionary.take(pc.if_else(pc.less(places, 0), None, places))
        tail = _after(pc.fill_null(word, ""), tail)
    lang, lead = pa.DictionaryArray.from_arrays(lang, known.dictionary), pa.DictionaryArray.from_arrays(lead, found.dictionary)
    return _lists(lang, lead, tail, n)


LISTS = "lang string, lead string, suffixes int, tails string"


def _suffixes(docs: DataFrame, longest: int) -> DataFrame:
    """``suffix_lists`` of all texts, block by block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, langs, size = [], [], 0
        for batch in batches:
            for text, lang in zip(texts(batch), batch.column("lang").to_pylist(), strict=True):
                if size + len(text) > BLOCK and block:
                    yield suffix_lists(block, langs, longest)
                    block, langs, size = [], [], 0
                block.append(text)
                langs.append(lang)
                size += len(text)
        if block:
            yield suffix_lists(block, langs, longest)

    filled = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit(empty)).alias(name) for name, empty in (("text", ""), ("lang", "und"))])
    # A text of separators alone has no suffix.
    return filled.where(F.col("text").rlike("[^.,;:!?\\x09-\\x0d ]")).mapInArrow(count, LISTS)


def _by_next_word(lists: DataFrame) -> DataFrame:
    """The same suffixes, with one more word in each lead."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, lead, tail, n = _listed(batch.column("lead"), batch.column("tails"))
            words = pc.split_pattern(tail, " ", max_splits=1)
            first, length, flat = words.offsets.to_numpy()[:-1], pc.list_value_length(words).to_numpy(), words.flatten()
            rest = pc.fill_null(flat.take(pa.array(first + length - 1, mask=length < 2)), "")
            lang = batch.column("lang").take(pa.array(row)).dictionary_encode()
            yield _lists(lang, _after(lead, flat.take(pa.array(first))).dictionary_encode(), rest, n)

    return lists.select("lang", "lead", "tails").mapInArrow(split, LISTS)


def equal_parts(columns: list[np.ndarray], weights: np.ndarray, least: list[int]) -> np.ndarray:
    """Parts of equal leading values, by multikey three-way quicksort of pointers.

    ``columns[d][p]`` is value ``d`` of sequence ``p``, or -1 after its end. Returns a row for each
    part that weighs at least ``least[d]`` after its value ``d``: a pointer to one member, the number
    of leading values and the weight. Lighter parts are abandoned. All parts are split at once, each
    by a member of its own, so a step costs a few operations on whole arrays.
    """
    values, least = np.stack(columns), np.array(least)
    pointers = np.random.default_rng(0).permutation(len(weights))
    part, depth = np.zeros(len(pointers), np.int64), np.zeros(1, np.int64)
    found = [np.empty((0, 3), np.int64)]
    while len(pointers):
        own = values[depth[part], pointers]
        # The last assignment stands. The pointers are shuffled, so it is a random member.
        pivot, member = np.empty(len(depth), own.dtype), np.empty(3 * len(depth), np.int64)
        pivot[part] = own
        side = 3 * part + np.sign(own - pivot[part]) + 1
        member[side] = pointers
        weight = np.bincount(side, weights[pointers], 3 * len(depth)).astype(np.int64)
        heavy = weight.reshape(-1, 3) >= least[depth][:, None]
        heavy[:, 1] &= pivot >= 0
        equal = np.flatnonzero(heavy[:, 1])
        found.append(np.stack([member[3 * equal + 1], depth[equal] + 1, weight[3 * equal + 1]], 1))
        heavy[:, 1] &= depth + 1 < len(columns)
        heavy = heavy.ravel() & (weight > 0)
        stays = heavy[side]
        pointers, part = pointers[stays], (np.cumsum(heavy) - 1)[side[stays]]
        depth = (depth[:, None] + [0, 1, 0]).ravel()[heavy]
    return np.concatenate(found)


def _sort(longest: int, least: int):
    """A function that counts the phrases at the start of the suffixes of one bucket."""

    def sort(table: pa.Table) -> pa.Table:
        lists = pc.split_pattern(table.column("list").combine_chunks(), "\n", max_splits=1).flatten()
        row, lead, tail, n = _listed(lists[::2], lists[1::2])
        lang, depth = table.column("lang").combine_chunks().take(pa.array(row)), table.column("depth").to_numpy()[row]
        n, split = n.to_numpy(), pc.split_pattern(_after(lead, tail), " ")
        known = split.flatten().dictionary_encode()
        ids, first, length = known.indices.to_numpy(), split.offsets.to_numpy()[:-1], pc.list_value_length(split).to_numpy()
        columns = [lang.dictionary_encode().indices.to_numpy()]
        for ahead in range(longest):
            columns.append(np.where(length > ahead, ids[np.minimum(first + ahead, len(ids) - 1)], -1))
        parts = []
        for routed in np.unique(depth):
            # A bucket has all suffixes that begin with the words it was chosen by. With fewer of
            # these words it has only some, so no part is too light to count.
            own = np.flatnonzero(depth == routed)
            found = equal_parts([column[own] for column in columns], n[own], [1] * routed + [least] * (longest + 1 - routed))
            found[:, 0] = own[found[:, 0]]
            parts.append(found)
        place, values, weight = np.concatenate(parts).T
        phrase = [known.dictionary.take(pa.array(columns[i][place], mask=values <= i)) for i in range(1, longest + 1)]
        phrase = pc.binary_join_element_wise(pc.fill_null(phrase[0], ""), *phrase[1:], " ", null_handling="skip")
        columns = [lang.take(pa.array(place)), phrase, pa.array((values - 1).astype(np.int32)), pa.array(weight)]
        return pa.table(columns, ["lang", "phrase", "size", "n"])

    return sort


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """``lang``, ``phrase``, its ``size`` in words and its number ``n``, if that is at least ``least``.

    The phrase of no words counts all words of the language, however few.
    """
    lists, routed = stored(_suffixes(docs, longest), "suffixes"), []
    # Each shuffle partition sorts a bucket, or several if one would be too much for its memory.
    total = lists.agg(F.sum("suffixes")).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + total // SORTED)
    for depth in range(1, longest):
        long = lists.groupBy("lang", "lead").agg(F.sum("suffixes").alias("all")).where(F.col("all") > min(SPLIT_SHARE * total, SORTED / 2))
        long = stored(long.select("lang", "lead"), "long-lists")
        routed.append(lists.join(long, ["lang", "lead"], "left_anti").withColumn("depth", F.lit(depth)))
        lists = stored(_by_next_word(lists.join(long, ["lang", "lead"], "left_semi")), "split-lists")
    routed = reduce(DataFrame.unionByName, [*routed, lists.withColumn("depth", F.lit(longest))])
    bucket = F.pmod(F.xxhash64("lang", "lead"), F.lit(buckets)).alias("bucket")
    routed = routed.select(bucket, "depth", "lang", F.concat_ws("\n", "lead", "tails").alias("list"))
    kind = "lang string, phrase string, size int, n long"
    parts = routed.groupBy("bucket").applyInArrow(_sort(longest, least), kind)
    counts = parts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each language, from ``least`` occurrences.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. Words are separated by spaces and
    tabs, and no phrase goes on after ``.,;:!?`` or the end of a line. A null language is ``und``.
    Returns ``lang``, ``rank``, ``phrase``, its number ``a``, the numbers ``l`` and ``r`` of its two
    parts, ``n`` words of the language and ``score``, ``1000000 * a * a / (l * r)`` rounded down,
    for the cut that scores lowest, the first one of equals. A phrase goes if a longer one holds at
    least half of its occurrences. Null and empty texts and an empty table have no phrases.
    """
    counts = stored(phrase_counts(docs, longest, least), "phrase-counts")
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")

    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    wide = {name: f"cast({name} AS decimal(19, 0))" for name in "alr"}
    cuts = cuts.withColumn("score", F.expr(f"(1000000 * {wide['a']} * {wide['a']}) div ({wide['l']} * {wide['r']})"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = "flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(split(phrase, ' '), i, s), ' '))))"
    held = phrases.where("size > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "a")
    held = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(held, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 50 * a")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    chosen = alone.select("lang", "phrase", "a", "cut.*").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(DEALT)))
    for keys in (["lang", "part"], ["lang"]):
        chosen = chosen.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    total = counts.where("size = 0").select("lang", "n")
    return chosen.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of two and three words in all ``documents``."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
