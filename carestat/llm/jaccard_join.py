"""Jaccard self-join of documents on word shingles, by token-combination prefixes.

Two texts are linked when their shingle sets overlap in at least ``percent`` of their union.
Every set is sorted by one global order, rare shingles first. If two sets link, few of the first
shingles of either can be missing from the other, so a short prefix is enough to find the pair:

* a rare shingle of the prefix is indexed alone;
* shingles made of frequent words would give long index lists alone. They are indexed in pairs,
  and the prefix is longer to make up for it. Pairs are only formed inside small subclasses of
  shingles (low bits of their hash), so a text has a few pairs for each prefix shingle, not all.

With ``g`` subclasses and ``e`` shingles that may be missing, a prefix of ``e + 1 + g`` shingles
always keeps one rare shingle or one whole pair: removing every pair of a subclass of ``m``
shingles takes ``m - 1`` removals. If the first ``e + 1`` shingles are all rare, they are enough.

Candidates first have to pass a bound: the profile of a set counts its shingles by a few bits of
their hash, and two sets cannot share more than their profiles do. The rest are verified on their
whole sets, so texts are read again only for documents that are very likely copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestat.llm.components import components
from carestat.llm.tables import stored
from carestat.llm.words import WordHashes, scramble, texts, windows

#: Counters for words, and as many for shingles. Their number does not depend on the corpus.
COUNTERS = 1 << 18
#: A shingle is frequent if its counters say that it may stand in at least this many texts.
FREQUENT = 128
#: Up to so many variants of one text are compared with each other directly.
LARGE = 64
#: Index lists of up to so many documents are paired up directly.
LONG = 16


def text_counts(docs: DataFrame, size: int) -> np.ndarray:
    """In how many texts the words of each class stand, followed by the same for shingles.

    Words share one of ``COUNTERS`` classes by hash, and so do shingles, so a count can only be too
    high. The counts cover every text and only order shingles: any order gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(2 * COUNTERS, np.int64)
        for batch in batches:
            for text in texts(batch):
                words = hashes.of(text)
                counts[np.unique(_class(words))] += 1
                counts[COUNTERS + np.unique(_class(windows(words, size)))] += 1
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], ["place", "n"])

    rows = docs.select("text").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * COUNTERS, np.int64)
    counts[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _class(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def text_rarity(words: np.ndarray, shingles: np.ndarray, first: np.ndarray, size: int, counts: np.ndarray) -> np.ndarray:
    """For each shingle, at most how many texts hold it; ``first`` is the word it starts with.

    Both its rarest word and its own class bound the number. Words alone would take a passage that
    thousands of texts share for rare, if its words are found nowhere else.
    """
    by_word, span = counts[_class(words)], min(size, len(words))
    rarest = np.minimum.reduce([by_word[i : len(words) - span + 1 + i] for i in range(span)] or [by_word])
    return np.maximum(np.minimum(rarest[first], counts[COUNTERS + _class(shingles)]), 1)


def missing(size: int, percent: int) -> int:
    """How many shingles of a set may be absent from a set linked to it."""
    return size - -(-size * percent // 100)


def level(size: int, percent: int) -> int:
    """Bits that choose a subclass: about three prefix shingles fall into each of ``2**level``."""
    return max(0, ((missing(size, percent) + 1) // 3).bit_length() - 1)


def signatures(shingles: np.ndarray, rarity: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set: its rare prefix shingles and pairs of its frequent ones.

    ``rarity`` holds for each shingle at most how many texts hold it.
    """
    size = len(shingles)
    if not size:
        return shingles
    steps = np.log2(rarity).astype(np.uint64)
    order = (steps << np.uint64(58)) | (scramble(shingles) >> np.uint64(6))
    length = min(size, missing(size, percent) + 1 + (1 << level(size, percent)))
    prefix = np.argpartition(order, length - 1)[:length]
    often = np.uint64(FREQUENT.bit_length() - 1)
    if np.count_nonzero(steps[prefix] < often) > missing(size, percent):
        length = missing(size, percent) + 1
        prefix = prefix[np.argpartition(order[prefix], length - 1)[:length]]
    frequent = steps[prefix] >= often
    single, often = shingles[prefix[~frequent]], shingles[prefix[frequent]]
    # The smallest set that can link to this one may use fewer subclasses. Its pairs include these.
    classes = np.uint64((1 << level(-(-size * percent // 100), percent)) - 1)
    often = often[np.lexsort((often, often & classes))]
    pairs, apart = [single], 1
    while apart < len(often):
        same = (often[apart:] & classes) == (often[:-apart] & classes)
        if not same.any():
            break
        pairs.append(scramble(often[:-apart][same]) * np.uint64(31) + often[apart:][same])
        apart += 1
    return np.concatenate(pairs)


def profile(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of ``2**k`` classes by hash, two to four of them on average."""
    classes = 1 << max(0, (len(shingles) // 2).bit_length() - 1)
    counts = np.bincount((shingles % np.uint64(classes)).astype(np.int64), minlength=classes)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def most_common(left: bytes, right: bytes) -> int:
    """An upper bound of the shingles that two sets share, from their profiles."""
    one, other = sorted((np.frombuffer(side, np.uint8).astype(np.int64) for side in (left, right)), key=len)
    return int(np.minimum(one, other.reshape(-1, len(one)).sum(0)).sum())


def _indexed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, number of shingles, a 128-bit key of the whole set, its signatures and its profile."""
    known = docs.sparkSession.sparkContext.broadcast(text_counts(docs, size))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys, entries, profiles = [], [], [], []
            for text in texts(batch):
                words = hashes.of(text)
                shingles, first = np.unique(windows(words, size), return_index=True)
                rarity = text_rarity(words, shingles, first, size, known.value)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                entries.append(signatures(shingles, rarity, percent).view(np.int64))
                profiles.append(profile(shingles))
            offsets = np.cumsum([0, *map(len, entries)], dtype=np.int32)
            entries = pa.ListArray.from_arrays(offsets, np.concatenate(entries or [np.empty(0, np.int64)]))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), entries]
            columns.append(pa.array(profiles, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "entries", "profile"])

    kind = "doc_id long, n_shingles long, key binary, entries array<long>, profile binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, kind)


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` as ``id`` and the whole shingle set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [np.unique(windows(hashes.of(text), size)).view(np.int64) for text in texts(part)]
                columns = [part.column("doc_id"), pa.array(found, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "id long, shingles array<long>")


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar enough as far as their profiles tell."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("n_a", "n_b", "of_a", "of_b")), strict=True)
            passed = []
            for n_a, n_b, of_a, of_b in rows:
                common = min(most_common(of_a, of_b), n_a, n_b)
                passed.append(100 * common >= percent * (n_a + n_b - common))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("profile").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("profile").alias("of_b"))
    near = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return pairs.join(left, "a").join(right, "b").where(near).mapInArrow(check, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough."""
    pairs = stored(_possible(pairs, sets, percent), "candidates")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    shingles = _shingle_sets(docs.join(ids, "doc_id", "left_semi"), size).checkpoint()
    left = shingles.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = shingles.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    similar = 100 * common >= percent * (F.size("left") + F.size("right") - common)
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b").checkpoint()


def _nearest_hubs(entries: DataFrame) -> DataFrame:
    """Each document with that first document of its index lists which shares most of them."""
    shared = entries.where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("lists"))
    return shared.groupBy("id").agg(F.max_by("hub", F.struct("lists", -F.col("hub"))).alias("b")).select(F.col("id").alias("a"), "b")


def _followed(links: DataFrame, times: int) -> DataFrame:
    """``links`` leads from a document ``a`` to a smaller one, ``b``. Follows it on from there, up to ``2**times`` links."""
    for _ in range(times):
        onward = links.select(F.col("a").alias("b"), F.col("b").alias("next"))
        links = links.join(onward, "b", "left").select("a", F.coalesce("next", "b").alias("b"))
    return links


def _differences(hubs: DataFrame, indexed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """What the documents of a large family lack or have beside the text at its centre.

    A family are the documents that ``hubs`` lead to one centre. Returns ``id``, ``centre``, ``n``
    (shingles), ``other`` (the differing ones) and ``near``, whether the two are linked. Documents
    that differ in more shingles than they have are left out, and so are repeated ids.
    """
    family = stored(_followed(hubs, 3).select(F.col("a").alias("id"), F.col("b").alias("centre")), "families")
    large = family.groupBy("centre").count().where(F.col("count") > LARGE).select("centre")
    family = family.join(large, "centre").unionByName(large.select("centre", F.col("centre").alias("id")))
    once = indexed.select(F.col("doc_id").alias("id")).join(family, "id", "left_semi").groupBy("id").count().where("count = 1")
    family = stored(family.join(once.select("id"), "id").select("id", "centre"), "large-families")

    wanted = docs.join(family.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = stored(_shingle_sets(wanted, size), "family-sets")
    centres = sets.join(family.where("id = centre"), "id").select("centre", F.col("shingles").alias("common"))
    both = sets.join(family, "id").join(centres, "centre")
    other = F.concat(F.array_except("shingles", "common"), F.array_except("common", "shingles"))
    both = both.select("id", "centre", F.size("shingles").alias("n"), F.size("common").alias("n_centre"), other.alias("other"))
    near = (100 + percent) * F.size("other") <= (100 - percent) * (F.col("n") + F.col("n_centre"))
    return stored(both.where(F.size("other") <= F.col("n")).select("id", "centre", "n", "other", near.alias("near")), "differences")


def _within(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs of one family that can be linked, though not both are linked to its centre.

    Two linked sets of ``m`` and ``n`` shingles differ in at most ``(m + n) * (100 - percent) /
    (100 + percent)``. If one of them is not linked to the centre, it is further from it than that
    allows, so the other one shares some of its differences. These are sorted by one order, rare
    ones first. The set with fewer differences lacks at most half of what the two differ in, so a
    short prefix of its own meets a longer one of the other set.
    """
    apart = lambda both: F.floor((100 - percent) * both / (100 + percent))
    most = apart(F.col("n") + F.floor(100 * F.col("n") / percent))
    rows = differences.select("id", "centre", "n", "near", F.size("other").alias("d"), most.alias("most"), F.explode("other").alias("shingle"))
    held = rows.groupBy("centre", "shingle").agg(F.count("*").alias("held"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("held", "shingle"))
    prefix = rows.join(held, ["centre", "shingle"]).withColumn("place", place).where("place <= most + 1 and held > 1")
    # Stored, as both sides of the join below read it.
    prefix = stored(prefix.drop("held"), "difference-index")

    fewer = prefix.where("place <= floor(most / 2) + 1").select("centre", "shingle", *(F.col(c).alias(f"{c}_a") for c in ("id", "n", "d", "near")))
    more = prefix.select("centre", "shingle", *(F.col(c).alias(f"{c}_b") for c in ("id", "n", "d", "near")))
    ordered = F.struct("d_a", "id_a") < F.struct("d_b", "id_b")
    close = F.col("d_b") - F.col("d_a") <= apart(F.col("n_a") + F.col("n_b"))
    pairs = fewer.join(more, ["centre", "shingle"]).where(ordered & close & ~(F.col("near_a") & F.col("near_b")))
    return pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def _indexed_again(chosen: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Index entries of the documents ``chosen`` (``id``, ``own``), in the order of exact counts.

    Shingles that only one of these texts holds come first. So texts that share a long passage,
    but differ in more than a link allows, have no entry in common.
    """
    wanted = docs.join(chosen.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = _shingle_sets(wanted, size).select("id", F.xxhash64("shingles").alias("text"), F.size("shingles").alias("n"), "shingles")
    # Stored, as both sides of the join below read it.
    rows = stored(sets.select("id", "text", "n", F.explode("shingles").alias("entry")), "shared-texts")
    held = rows.groupBy("entry").agg(F.count("*").alias("held"))
    # Rows that repeat a text with its id get the same places.
    place = F.dense_rank().over(Window.partitionBy("id", "text").orderBy("held", "entry"))
    prefix = rows.join(held, "entry").withColumn("place", place)
    prefix = prefix.where((F.col("place") <= F.floor(F.col("n") * (100 - percent) / 100) + 1) & (F.col("held") > 1))
    return stored(prefix.select("entry", "id", "n").join(chosen, "id"), "second-index")


def _by_size(percent: int, *steps: int) -> Column:
    """The index entry within a class of set sizes, for the set's own class and those ``steps`` above it.

    Two sets can only be linked if their classes are the same or next to each other.
    """
    kind = F.floor(F.log("n") / math.log(100 / (percent - 0.5)))
    return F.explode(F.array(*(F.xxhash64("entry", kind + step) for step in steps)))


def _meeting(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share an entry and are close in size. ``left`` also stands in the next class of sizes."""
    left = left.select("entry", *(F.col(name).alias(f"{name}_a") for name in ("id", "n", "own")))
    right = right.select(_by_size(percent, 0).alias("entry"), *(F.col(name).alias(f"{name}_b") for name in ("id", "n", "own")))
    near = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    pairs = left.join(right, "entry").where((F.col("own_a") != F.col("own_b")) & (F.col("n_a") <= F.col("n_b")) & near)
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))


def _across(entries: DataFrame, links: DataFrame, differences: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs that share an index list and are neither in one large family nor known to be in one group.

    ``links`` leads from a document to one smaller one, so following it a few times finds most of
    a group together. Pairs inside a group that are missed here are only compared in vain. Only
    short lists are paired up. The documents of longer ones, which mostly share a passage and are
    no copies, are indexed again by exact counts.
    """
    now = entries.join(_followed(links, 2).withColumnRenamed("a", "id"), "id", "left").join(differences.select("id", "centre"), "id", "left")
    own = F.struct(F.col("centre").isNull().alias("small"), F.coalesce("centre", "b", "id").alias("name"))
    # Stored, as both sides of the join below read it.
    now = stored(now.select("entry", "id", "n", own.alias("own")), "index-by-group")
    placed = now.select(_by_size(percent, 0, 1).alias("entry"), "id", "n", "own")
    lists = placed.groupBy("entry").agg(F.min("own").alias("low"), F.max("own").alias("high"), F.count("*").alias("held"))
    lists = stored(lists.where("low < high").select("entry", "held"), "mixed-lists")
    short = _meeting(placed.join(lists.where(F.col("held") <= LONG), "entry", "left_semi"), now, percent)

    chosen = stored(placed.join(lists.where(F.col("held") > LONG), "entry", "left_semi").select("id", "own").distinct(), "in-long-lists")
    again = _indexed_again(chosen, docs, size, percent)
    long = _meeting(again.select(_by_size(percent, 0, 1).alias("entry"), "id", "n", "own"), again, percent)
    return short.unionByName(long).distinct()


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that are linked by a Jaccard similarity of at least ``percent``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_shingles`` (distinct runs of ``size`` words; a shorter text is one run)
    and ``component_id``, the smallest ``doc_id`` that links reach. A null, empty or blank text
    has no shingles and is alone. A row without ``doc_id`` takes the component of equal texts, or
    null. Rows that repeat a ``doc_id`` are each placed by their own text. An empty table gives
    no rows.

    Equal sets are merged first, so a group of exact copies costs one row. A near copy is first
    compared with one document that heads its index lists. Documents that share a list and are
    still in different groups afterwards are compared with each other, so no link between groups
    is missed. Where many documents share a list, they are first indexed again by exact counts of
    their shingles, since most of them only have a passage in common. Very many variants of one text would make very many such pairs. They are indexed
    again by what differs from that text, and only those that share a rare difference are compared.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must be from 67 to 100: lower ones need longer prefixes for sets of two")
    indexed = _indexed(docs, size, percent).checkpoint()
    known = indexed.where("doc_id is not null and n_shingles > 0")
    sets = stored(known.groupBy("key").agg(F.min("doc_id").alias("id")), "sets")
    known = known.withColumn("row", F.xxhash64("doc_id", "key"))
    copies = stored(known.select("doc_id", "key", "row").join(sets, "key").where("doc_id > id").select("row"), "equal-sets")
    single = known.join(copies, "row", "left_anti").withColumnsRenamed({"doc_id": "id", "n_shingles": "n"})

    entries = single.select("id", "n", F.explode("entries").alias("entry"))
    lists = entries.groupBy("entry").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    entries = stored(entries.join(lists.select("entry", "hub"), "entry"), "index")

    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    hubs = stored(_nearest_hubs(entries), "nearest")
    links = _linked(hubs, single, docs, size, percent)
    differences = _differences(hubs, indexed, docs, size, percent)
    pairs = _across(entries, links, differences, docs, size, percent).unionByName(_within(differences, percent))
    rest = _linked(pairs, single, docs, size, percent)
    to_centre = differences.where("near and id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    groups = components(links.unionByName(rest).unionByName(to_centre))

    named = sets.select("key", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("key", F.coalesce("component", "id").alias("component_id"))
    return indexed.join(named, "key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among ``documents``: three-word shingles, similarity 0.9."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: the smallest ``doc_id`` of each group stays, with all its columns.

    Rows without ``doc_id`` stay. Of rows that repeat a ``doc_id``, all stay or all go.
    """
    groups = similar_groups(docs, size, percent)
    copies = stored(groups.where("component_id < doc_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti")
