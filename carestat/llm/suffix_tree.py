"""Language-model scores from a probabilistic suffix tree over words.

The next word depends on the longest known context before it. A context of one or more words is
kept as a state if it is frequent, its shorter context is a state too, and it predicts the next
word better than that one by more than chance. Each state mixes its own counts with the shorter
context's distribution, down to the smoothed word frequencies at the root. Contexts grow until
none of a length passes.

All words, states and transitions stand in Spark tables, so the tree grows with the corpus. The
log probability of a text is a sum over its runs of words: a word adds its frequency, a state the
weight it leaves to the shorter context, and a transition what it differs from that. So a text is
scored by joining its runs with one table. Tasks hold the most frequent runs themselves; that
saves the join for most words and changes no score.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm.tables import passing, stored
from carestat.llm.words import WordHashes, texts

#: A context must occur this often in training.
LEAST = 20
#: Weight of the shorter context in a state, in observations.
PRIOR = 5.0
#: Tasks hold the runs that make up at least this share of the training tokens (at most 2,000,000 of each length).
HELD_SHARE = 5e-7
#: Stands for the end of a text. No word contains it.
END = b"\n"
_FLUSH = 2_000_000
#: Word pairs are counted, and texts scored, in this many portions one after another: only one of them is in shuffle files.
_PORTIONS = 4
#: Runs are dealt to parts of about this many training tokens, each of which one task holds at a time.
_PART = 1 << 20
#: Texts are scored together until they have this many tokens.
_TOGETHER = 200_000
#: Texts whose runs are looked up together. Their numbers fit in two bytes.
_MOST_TEXTS = 32_000
#: Bits of a filter of runs. Once it is full it spares no rows any more, but results stay the same.
_BITS = 1 << 27
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _rotated(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The same as Spark's ``xxhash64(first, second)``."""
    value = np.full(len(first), 42, np.uint64)
    for part in (first, second):
        value = (value + _P5 + np.uint64(8)) ^ (_rotated(part * _P2, 31) * _P1)
        value = _rotated(value, 27) * _P1 + _P4
        value = (value ^ (value >> np.uint64(33))) * _P2
        value = (value ^ (value >> np.uint64(29))) * _P3
        value ^= value >> np.uint64(32)
    return value


def _longer(runs: np.ndarray) -> np.ndarray:
    """Hashes of all runs with one more word. A run is known by itself without its last and without its first word."""
    return _joined(runs[:-1], runs[1:])


def _filter(runs: DataFrame) -> np.ndarray:
    """A bit for the hash ``run`` of each row."""
    place = F.col("run").bitwiseAND(F.lit(_BITS - 1)) + 1
    rows = runs.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    bits = np.zeros((_BITS >> 15, 1 << 12), np.uint8)
    for part, some in zip(rows["part"].to_pylist(), rows["bits"].to_pylist(), strict=True):
        bits[part - 1] = np.frombuffer(some, np.uint8)
    return bits.ravel()


def _may_hold(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """False only for runs that are not in the filter."""
    place = runs & np.uint64(_BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _packed(*arrays: np.ndarray | None) -> list[tuple[str, bytes] | None]:
    """Arrays for a broadcast, of which each executor keeps copies on its disk. Filters with few bits get small."""
    return [None if some is None else (some.dtype.str, zlib.compress(some.tobytes(), 1)) for some in arrays]


def _unpacked(packed: list[tuple[str, bytes] | None]) -> list[np.ndarray | None]:
    return [None if some is None else np.frombuffer(zlib.decompress(some[1]), some[0]) for some in packed]


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose runs take little memory."""
    return (batch.slice(start, 500) for batch in batches for start in range(0, batch.num_rows, 500))


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(parts or [np.empty(0, np.uint64)]).view(np.int64))


def _dealt(keys: np.ndarray, parts: int, *columns: np.ndarray) -> list[pa.Array]:
    """The numbers of all parts, and for each column the list of its values in each part, by the hashes ``keys``."""
    part = ((keys >> np.uint64(20)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    offsets = np.cumsum([0, *np.bincount(part, minlength=parts)], dtype=np.int32)
    return [pa.array(np.arange(parts, dtype=np.int32)), *(pa.ListArray.from_arrays(offsets, column[order]) for column in columns)]


def _flat(table: pa.Table, name: str) -> np.ndarray:
    """All values in the lists of a column."""
    return np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table.column(name).chunks])


def _hashed(docs: DataFrame) -> DataFrame:
    """``words``: the hashes of the words of each text and of its end."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        end = np.array([hashes[END]], np.uint64)
        for batch in _small(batches):
            yield pa.RecordBatch.from_arrays([_lists([np.concatenate([hashes.of(text), end]) for text in texts(batch)])], ["words"])

    return docs.select("text").mapInArrow(read, "words array<long>")


def _counted(
    hashed: DataFrame, length: int, parts: int, frequent: np.ndarray | None = None, states: np.ndarray | None = None, wide: np.ndarray | None = None, portion: int | None = None
) -> DataFrame:
    """How often (``n``) each next word follows each context of ``length`` words that can be a state.

    ``context`` is the context and ``tail`` the run from its second to the next word. With length
    0, ``tail`` is each word and ``context`` is 0. All rows of a context are counted in one part,
    which makes them small in the shuffle, but for those in ``wide``. Without it all are spread.
    """
    known = hashed.sparkSession.sparkContext.broadcast(_packed(frequent, states, wide))

    def followed(words: np.ndarray, ends: np.ndarray, frequent: np.ndarray, states: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Contexts and tails of all places in some texts."""
        # Runs over the border of two texts are left out: those with an end before their last word.
        inside = np.ones(len(words) - length, bool)
        for i in range(length):
            borders = ends - 1 - i
            inside[borders[(borders >= 0) & (borders < len(inside))]] = False
        if length == 1:
            inside &= _may_hold(frequent, words[:-1])
            if portion is not None:
                inside &= words[:-1] % np.uint64(_PORTIONS) == portion
            return words[:-1][inside], words[1:][inside]
        # A frequent context has only frequent pairs, and its shorter context is a state.
        pairs = _may_hold(frequent, _longer(words))
        for i in range(length - 1):
            inside &= pairs[i : i + len(inside)]
        at = np.flatnonzero(inside)
        runs = [words[at + i] for i in range(length + 1)]
        while len(runs) > 3:
            runs = [_joined(*two) for two in pairwise(runs)]
        may_be = _may_hold(states, runs[1])
        first, shorter, last = (some[may_be] for some in runs)
        return _joined(first, shorter), _joined(shorter, last)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (frequent, states, wide), found, size = _unpacked(known.value), [], 0

        def rows() -> pa.RecordBatch:
            contexts, tails = (np.concatenate([np.empty(0, np.uint64), *(pair[i] for pair in found)]) for i in (0, 1))
            runs, first, counts = np.unique(_joined(contexts, tails) if length else tails, return_index=True, return_counts=True)
            # Rows of one context stand together, so that they compress well in the shuffle.
            order = np.argsort(contexts[first])
            runs, first, counts = runs[order], first[order], counts[order]
            contexts, tails = contexts[first], tails[first]
            keys = runs if wide is None else np.where(np.isin(contexts, wide), runs, contexts)
            columns = _dealt(keys, parts, contexts.view(np.int64), tails.view(np.int64), counts)
            return pa.RecordBatch.from_arrays(columns, ["part", "context", "tail", "n"])

        for batch in _small(batches):
            column = batch.column("words")
            words, ends = column.flatten().to_numpy().view(np.uint64), np.cumsum(column.value_lengths().to_numpy())
            if not length:
                found.append((np.zeros(len(words), np.uint64), words))
            elif len(words) > length:
                found.append(followed(words, ends, frequent, states))
            size += len(found[-1][0]) if found else 0
            if size > _FLUSH:
                yield rows()
                found, size = [], 0
        yield rows()

    def add(table: pa.Table) -> pa.Table:
        contexts, tails, counts = (_flat(table, name) for name in ("context", "tail", "n"))
        runs = _joined(contexts.view(np.uint64), tails.view(np.uint64))
        _, first, place = np.unique(runs, return_index=True, return_inverse=True)
        sums = np.bincount(place, counts, len(first)).astype(np.int64)
        order = np.argsort(contexts[first])
        return pa.table({"context": contexts[first][order], "tail": tails[first][order], "n": sums[order]})

    lists = hashed.mapInArrow(count, "part int, context array<long>, tail array<long>, n array<long>")
    return lists.groupBy("part").applyInArrow(add, "context long, tail long, n long")


def _left(total: str = "total") -> Column:
    """log10 of the weight that a state leaves to its shorter context."""
    return F.log10(PRIOR / (F.col(total) + PRIOR))


def _parts(tokens: int) -> int:
    return max(32, tokens // _PART)


def _summed(runs: np.ndarray, known: np.ndarray, value: np.ndarray) -> list[np.ndarray]:
    """The distinct runs of some rows of the tree in order, and what each adds to the known tokens and to both scores."""
    runs, place = np.unique(runs.view(np.uint64), return_inverse=True)
    return [runs, *(np.bincount(place, column, len(runs)) for column in (known, known * value, value))]


def _learned(training: DataFrame) -> tuple[DataFrame, np.ndarray, int, int, float]:
    """The tree as a table, a filter of its states, its longest context, the training tokens and the smoothed total.

    The table has ``run``, ``n`` (its occurrences), ``known`` (1 for words, else 0) and ``value``:
    what each occurrence adds to the score, and for words to the base score too. A run that is a
    transition and a state has two rows.
    """
    # A large dictionary holds the distinct words of a file, which takes half the room of their hashes.
    with passing(_hashed(training), "hashed-words", **{"parquet.dictionary.page.size": 16 << 20}) as hashed:
        return _grown(hashed)


def _grown(hashed: DataFrame) -> tuple[DataFrame, np.ndarray, int, int, float]:
    """The result of :func:`_learned` from hashed words."""
    tokens = hashed.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
    parts = _parts(tokens)
    words = stored(_counted(hashed, 0, parts).select(F.col("tail").alias("run"), "n"), "word-counts")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    smooth = total["n"] + 0.5 * (total["words"] + 1)
    chance = (F.col("n") + 0.5) / F.lit(smooth)
    tree = [words.select("run", "n", F.lit(1).alias("known"), F.log10(chance).alias("value"))]
    shorter = words.select(F.col("run").alias("tail"), chance.alias("before"))
    often = words.where((F.col("n") >= LEAST) & (F.col("run") != F.lit(int(np.uint64(WordHashes()[END]).astype(np.int64)))))
    frequent, states, length = _filter(often), None, 0
    every = np.zeros_like(frequent)
    wide = often.where(F.col("n") > _PART).select("run").toArrow()["run"].to_numpy().view(np.uint64)
    # How much better a state foretells each of its next words, learned from all others, than the shorter context.
    gain = F.col("n") * F.log((F.col("n") - 1 + PRIOR * F.col("before")) / F.col("before"))
    while True:
        with ExitStack() as tables:
            if length:
                # The join also drops longer contexts whose shorter one only seemed to be a state.
                portions = [_counted(hashed, length + 1, parts, frequent, states).join(shorter, "tail")]
            else:
                portions = [_counted(hashed, 1, parts, frequent, wide=wide, portion=i) for i in range(_PORTIONS)]
            steps = reduce(DataFrame.unionByName, [tables.enter_context(passing(some, "steps")) for some in portions])
            if length:
                gains = steps.select("context", "n", gain.alias("gain"))
            else:
                # A word that follows once adds the same whatever its frequency, so most rows need no join.
                gains = steps.where("n > 1").join(shorter, "tail").select("context", "n", gain.alias("gain"))
                gains = gains.unionByName(steps.where("n = 1").select("context", "n", F.lit(math.log(PRIOR)).alias("gain")))
            found = gains.groupBy("context").agg(F.sum("n").alias("total"), F.sum("gain").alias("gain")).where(F.col("total") >= LEAST)
            found = found.where(F.col("gain") - F.col("total") * F.log(F.col("total") - 1 + PRIOR) > math.log(max(total["n"], 2)))
            found = stored(found.select("context", "total"), "states")
            states = _filter(found.select(F.col("context").alias("run")))
            if not states.any():
                break
            length, every = length + 1, every | states
            if length == 1:
                frequent = _filter(steps.where(F.col("n") >= LEAST).select(F.xxhash64("context", "tail").alias("run")))
            after = (F.col("n") + PRIOR * F.col("before")) / (F.col("total") + PRIOR)
            held = steps.join(found, "context")
            held = (held if length > 1 else held.join(shorter, "tail")).select(
                F.xxhash64("context", "tail").alias("run"), "n", after.alias("after"), (F.log10(after / F.col("before")) - _left()).alias("value")
            )
            held = stored(held, "transitions")
        shorter = held.select(F.col("run").alias("tail"), F.col("after").alias("before"))
        none = F.lit(0).alias("known")
        tree += [held.select("run", "n", none, "value"), found.select(F.col("context").alias("run"), F.col("total").alias("n"), none, _left().alias("value"))]
    return reduce(DataFrame.unionByName, tree), every, length, total["n"], smooth


def suffix_tree_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores each text of ``docs`` by a suffix tree learned from all texts of ``training``.

    Both have ``text``; ``docs`` has ``doc_id`` too. Returns one row per input row: ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequencies) and
    ``score`` (log10 probability by the tree). A null, empty or blank text is its end alone.
    Ids may be null or repeated: rows are scored one by one. With an empty ``training`` every
    token is unknown.
    """
    tree, states, longest, tokens, smooth = _learned(training)
    share = F.lit(HELD_SHARE * tokens)
    rows = tree.where(F.col("n") >= share).drop("n").toArrow()
    held = docs.sparkSession.sparkContext.broadcast(_packed(states, *_summed(*(rows[name].to_numpy() for name in ("run", "known", "value")))))
    parts = max(_parts(tokens), 4 * docs.rdd.getNumPartitions())

    def scored_together(words: list[np.ndarray], states: np.ndarray, keys: np.ndarray, *sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """The sizes of some texts, their sums over the held runs, and the runs to look up with the number of their text."""
        sizes = np.array([len(some) for some in words])
        runs, text, left = np.concatenate(words), np.repeat(np.arange(len(words)), sizes), np.repeat(np.cumsum(sizes), sizes)
        left -= np.arange(len(runs))
        totals, others = np.zeros((3, len(words))), []
        known = np.ones(len(runs), bool)
        for length in range(1, longest + 2):
            # Only runs within one text count. A longer run can be in the tree if it or its context is a state.
            at = np.flatnonzero(known & (left[: len(runs)] >= length))
            own, place = runs[at], np.zeros(len(at), np.int64)
            inside = np.zeros(len(at), bool)
            if len(keys):
                place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                inside = keys[place] == own
            for own_total, values in zip(totals, sums, strict=True):
                own_total += np.bincount(text[at[inside]], values[place[inside]], len(words))
            others.append((text[at[~inside]], own[~inside]))
            if len(runs) < 2:
                break
            contexts, runs = runs[:-1], _longer(runs)
            known = _may_hold(states, contexts) | _may_hold(states, runs)
        return sizes, *totals, *(np.concatenate([pair[i] for pair in others]) for i in (0, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hashes, row = _unpacked(held.value), WordHashes(), TaskContext.get().partitionId() << 33
        end, found, ids, size = np.array([hashes[END]], np.uint64), [], [], 0

        def rows() -> pa.RecordBatch:
            """The runs to look up by part. One of the parts also gets what the task has added up."""
            *own, texts_of, runs = (np.concatenate(some) for some in zip(*found, strict=True))
            lists = _dealt(runs, parts, runs.view(np.int64), texts_of.astype(np.int16))
            offsets = pa.array(np.where(np.arange(parts + 1) > (row >> 33) % parts, len(own[0]), 0).astype(np.int32))
            own = [pa.ListArray.from_arrays(offsets, some) for some in (pa.concat_arrays(ids), *map(pa.array, own))]
            return pa.RecordBatch.from_arrays([*lists, pa.array(np.full(parts, row)), *own], ["part", "runs", "texts", "first", "doc_id", "n_tokens", "k", "b", "v"])

        for batch in _small(batches):
            words, tokens, start = [], 0, 0
            for i, text in enumerate(texts(batch), 1):
                words.append(np.concatenate([hashes.of(text), end]))
                tokens += len(words[-1])
                if tokens >= _TOGETHER or i == batch.num_rows:
                    *sums, texts_of, runs = scored_together(words, *known)
                    found.append((*sums, texts_of + sum(map(len, ids)), runs))
                    ids.append(batch.column("doc_id").slice(start, len(words)))
                    size, start, words, tokens = size + len(runs), i, [], 0
                    if size > _FLUSH or sum(map(len, ids)) > _MOST_TEXTS:
                        yield rows()
                        row, found, ids, size = row + sum(map(len, ids)), [], [], 0
        if found:
            yield rows()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0

        def rows() -> pa.RecordBatch:
            runs, known, value = (np.concatenate([some.column(i).to_numpy() for some in found]) for i in range(3))
            return pa.RecordBatch.from_arrays(_dealt(runs.view(np.uint64), parts, runs, known, value), ["part", "run", "known", "value"])

        for batch in batches:
            found, size = [*found, batch], size + batch.num_rows
            if size > _FLUSH:
                yield rows()
                found, size = [], 0
        if found:
            yield rows()

    def look_up(tree: pa.Table, texts: pa.Table) -> pa.Table:
        """What the runs of one part add to each text."""
        sizes = np.concatenate([chunk.value_lengths().to_numpy() for chunk in texts["doc_id"].chunks] or [np.empty(0, np.int64)])
        if not len(sizes):
            return pa.table([[]] * 6, schema=sums_kind)
        first, runs = texts["first"].to_numpy(), _flat(texts, "runs").view(np.uint64)
        rows = np.repeat(first, np.concatenate([chunk.value_lengths().to_numpy() for chunk in texts["runs"].chunks])) + _flat(texts, "texts")
        own = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        ids = pa.concat_arrays([chunk.flatten() for chunk in texts["doc_id"].chunks])
        found = [pa.table([own, ids, *(_flat(texts, name) for name in ("n_tokens", "k", "b", "v"))], schema=sums_kind)]
        if tree.num_rows and len(keys := (summed := _summed(*(_flat(tree, name) for name in ("run", "known", "value"))))[0]):
            place = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            inside = keys[place] == runs
            rows, text = np.unique(rows[inside], return_inverse=True)
            none = pa.nulls(len(rows), pa.int64())
            found.append(pa.table([rows, none, none, *(np.bincount(text, some[place[inside]], len(rows)) for some in summed[1:])], schema=sums_kind))
        return pa.concat_tables(found)

    sums_kind = pa.schema([*((name, pa.int64()) for name in ("row", "doc_id", "n_tokens")), *((name, pa.float64()) for name in "kbv")])
    kind = "part int, runs array<long>, texts array<short>, first long, doc_id array<long>, n_tokens array<long>, k array<double>, b array<double>, v array<double>"
    rare = tree.where(F.col("n") < share).select("run", "known", "value").mapInArrow(deal, "part int, run array<long>, known array<int>, value array<double>")
    unknown = (F.col("n_tokens") - F.col("n_known")) * F.lit(math.log10(0.5 / smooth))
    portions = []
    for i in range(_PORTIONS):
        some = docs.select(F.col("doc_id").cast("long"), "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(_PORTIONS)) == i).mapInArrow(score, kind)
        added = rare.groupBy("part").cogroup(some.groupBy("part")).applyInArrow(look_up, "row long, doc_id long, n_tokens long, k double, b double, v double")
        sums = added.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("k").cast("long").alias("n_known"), F.sum("b").alias("b"), F.sum("v").alias("v")
        )
        scores = sums.select(
            "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), (F.col("b") + unknown).alias("base_score"), (F.col("v") + unknown).alias("score")
        )
        portions.append(stored(scores, "scores"))
    return reduce(DataFrame.unionByName, portions)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1


def suffix_tree_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all ``documents``; a fifth of them is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scores = suffix_tree_scores(docs, docs.where(~held_out() | F.col("doc_id").isNull()))
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
