"""Repairing the turn structure of chat conversations at the least cost.

A conversation is sound if it is empty or an optional system turn is followed by user and assistant
turns in strict alternation, the last one by the assistant. Four edits lead there: keep a turn, give
it another role, delete it, or insert an empty one. The edits form a lattice of (turns used, role
reached). A bidirectional Dijkstra search finds the cheapest way through it: one heap works forward
from the first turn, another one back from the last, and once they have met, every crossing of the
same cost is finished, so that the least audit among them can be chosen.

Long conversations go through the search in blocks. For each role that a block can end with, the
best way so far is carried on, together with the running hash of its repaired text. So memory does
not grow with the text of a conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Roles reached: nothing yet, then a turn of the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: For each role reached, the initials that may follow, with the role they lead to.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
SOUND_ENDS = (NOTHING, ASSISTANT)
#: The role that an edit can give a turn, by the role reached before it.
GIVEN = ("user", "user", "assistant", "user")
LEGAL = {"su", "ua", "au"}
RETAG, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
SPACE = " \t\n\x0b\x0c\r"
#: Turns and characters of one conversation that are searched at once.
BLOCK_TURNS, BLOCK_CHARS = 256, 8 << 20

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def fault(text: str, repeated: bool) -> int:
    """The first fault of a turn: blank, said before in the same role, or cut off in mid-sentence."""
    text = text.rstrip(SPACE)
    if not text:
        return BLANK
    return DUPLICATE if repeated else SOUND if text[-1] in ".!?" else TRUNCATED


def onward(turns: list[tuple[str, int]], place: int, role: int) -> Iterator[tuple[int, int, int, str]]:
    """Edits that leave a point of the lattice: the place and role they lead to, cost and initial."""
    given = USER if GIVEN[role] == "user" else ASSISTANT
    yield place, given, INSERT, "I"
    if place < len(turns):
        initial, faulty = turns[place]
        yield place + 1, role, DELETE, "D"
        if faulty in (SOUND, TRUNCATED):
            more = CUT_OFF if faulty == TRUNCATED else 0
            yield place + 1, given, RETAG + more, "R"
            if initial in FOLLOWS[role]:
                yield place + 1, FOLLOWS[role][initial], more, "K"


def backward(turns: list[tuple[str, int]], place: int, role: int) -> Iterator[tuple[int, int, int, str]]:
    """Edits that lead to a point of the lattice: the place and role they come from, cost and initial."""
    for before in (place, place - 1) if place else (place,):
        for start in range(4):
            for end, reached, cost, initial in onward(turns, before, start):
                if (end, reached) == (place, role):
                    yield before, start, cost, initial


def cheapest(turns: list[tuple[str, int]], start: int, ends: Iterable[int]) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits from role ``start`` to one of ``ends``, if there are any.

    ``turns`` has the initial of the role and the fault of each turn. The audit is the initials of
    the edits in order; of equal costs, the least audit counts.

    Two audits of the same cost that lead to one point never begin with one another, since they
    use the same turns and each insertion costs. So the least audit consists of least parts. Only
    keeping a turn is free, and it moves on by a turn: points of equal cost are taken in that
    order, and their audits are final when they are taken.
    """
    ways = (onward, backward)
    best = ({(0, start): (0, "")}, {(len(turns), end): (0, "") for end in ends})
    heaps = [[(0, 0, start)], [(0, -len(turns), end) for end in ends]]
    heapq.heapify(heaps[1])
    settled = (set(), set())
    found = None
    while heaps[0] and heaps[1] and (found is None or heaps[0][0][0] + heaps[1][0][0] <= found[0]):
        side = int((heaps[0][0][0], len(settled[0])) > (heaps[1][0][0], len(settled[1])))
        cost, place, role = heapq.heappop(heaps[side])
        point = (abs(place), role)
        if point in settled[side]:
            continue
        settled[side].add(point)
        audit = best[side][point][1]
        for place, role, more, initial in ways[side](turns, *point):
            reached = (cost + more, initial + audit if side else audit + initial)
            if (place, role) in settled[1 - side]:
                rest = best[1 - side][place, role]
                whole = (reached[0] + rest[0], rest[1] + reached[1] if side else reached[1] + rest[1])
                found = whole if found is None else min(found, whole)
            if (place, role) not in best[side] or reached < best[side][place, role]:
                best[side][place, role] = reached
                heapq.heappush(heaps[side], (reached[0], -place if side else place, role))
    return found


def edited(roles: list[str], audit: str, reached: int) -> Iterator[tuple[str, int | None]]:
    """The role of each repaired turn, with the number of the turn whose text it keeps, if any."""
    turn = 0
    for initial in audit:
        if initial != "D":
            role = roles[turn] if initial == "K" else GIVEN[reached]
            reached = FOLLOWS[reached][role[0]]
            yield role, None if initial == "I" else turn
        turn += initial != "I"


class Repair:
    """The faults of one conversation and the best ways to repair it, fed block by block."""

    def __init__(self) -> None:
        self.counts = [0] * 4
        self.illegal, self.last = 0, None
        self.first_turn = self.last_turn = None
        self.turns = 0
        self.audit: list[str] = []
        #: By role reached: cost, audit beyond the part that all ways share, hash and whether it is empty.
        self.ways = {NOTHING: (0, "", hashlib.sha256(), True)}

    def add(self, rows: list[tuple], last: bool) -> None:
        """Goes on with ``rows`` of turn, role, text and whether role and text were there before."""
        turns = []
        for turn, role, text, repeated in rows:
            turns.append((role[:1], fault(text, repeated)))
            self.counts[turns[-1][1]] += 1
            self.illegal += self.last is not None and self.last + role[:1] not in LEGAL
            self.last = role[:1]
            if turn is not None and turn != self.last_turn:
                self.turns += 1
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
        roles = [role for _, role, _, _ in rows]
        ways = {}
        for ends in [SOUND_ENDS] if last else [(end,) for end in range(4)]:
            options = []
            for start, (cost, audit, _, _) in self.ways.items():
                found = cheapest(turns, start, ends)
                if found:
                    options.append((cost + found[0], audit + found[1], start, found[1]))
            if not options:
                continue
            cost, audit, start, own = min(options)
            _, _, digest, empty = self.ways[start]
            digest, reached = digest.copy(), start
            for role, kept in edited(roles, own, start):
                text = "" if kept is None else rows[kept][2]
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty, reached = False, FOLLOWS[reached][role[0]]
            ways[reached] = (cost, audit, digest, empty)
        shared = commonprefix([audit for _, audit, _, _ in ways.values()])
        self.audit.append(shared)
        self.ways = {end: (cost, audit[len(shared) :], digest, empty) for end, (cost, audit, digest, empty) in ways.items()}

    def result(self) -> tuple:
        """Gaps, counts of faults, illegal neighbours, cost, audit and hash, once all rows are in."""
        ((cost, audit, digest, _),) = self.ways.values()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return gaps, *self.counts[1:], self.illegal, cost, "".join(self.audit) + audit, digest.hexdigest()


RESULT = {
    "conv_id": pa.int64(),
    "gaps": pa.int64(),
    "blank": pa.int64(),
    "duplicate": pa.int64(),
    "truncated": pa.int64(),
    "illegal": pa.int64(),
    "cost": pa.int64(),
    "audit": pa.string(),
    "repaired_sha256": pa.string(),
}


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(RESULT.values())]
    return pa.RecordBatch.from_arrays(columns, list(RESULT))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _blocks(rows: Iterator[tuple]) -> Iterator[tuple[list[tuple], bool]]:
    """Parts of one conversation, each with whether it is the last one."""
    block, chars = [], 0
    for row in rows:
        if len(block) >= BLOCK_TURNS or chars > BLOCK_CHARS:
            yield block, False
            block, chars = [], 0
        block.append(row[1:])
        chars += len(row[3])
    yield block, True


def _ordered(conversations: DataFrame) -> DataFrame:
    """All turns, each conversation whole and in order, with whether a turn was there before."""
    text = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")]
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    turns = turns.withColumn("repeated", F.row_number().over(same) > 1)
    return turns.sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")


def repair_conversations(conversations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The faults of each conversation and the cheapest edits that repair its structure.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken in order, null ones first, equal ones by role and text. A null role or text is a
    space. Returns for each ``conv_id``, null included:

    * ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns, each counted
      by its first fault, and ``illegal`` neighbours by role;
    * ``cost`` and ``audit`` of the repair: the initials of Keep, Rerole, Delete and Insert;
    * ``repaired_sha256``: the hash of the repaired turns as lines of ``role:text``.

    ``known`` may name conversations (``conv_id``) that have no turn left. Like those, an empty
    conversation has zeros, an empty audit and the hash of no text. A turn without a role name
    can't be kept as it is. :func:`repaired_turns` gives the turns themselves.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            whole = Repair()
            for block, last in _blocks(rows):
                whole.add(block, last)
            done.append((conv_id, *whole.result()))
            if len(done) == 1000:
                yield _batch(done)
                done.clear()
        yield _batch(done)

    kind = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    results = _ordered(conversations).mapInArrow(repair, kind)
    if known is None:
        return results
    known = known.select(F.col("conv_id").cast("long").alias("known_id")).distinct()
    empty = dict(zip(list(RESULT)[1:], Repair().result(), strict=True))
    filled = [F.coalesce(name, F.lit(value).cast(results.schema[name].dataType)).alias(name) for name, value in empty.items()]
    return known.join(results, F.col("known_id").eqNullSafe(F.col("conv_id")), "left").select(F.col("known_id").alias("conv_id"), *filled)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` from 0, ``role`` and ``text``.

    Takes the same input as :func:`repair_conversations` and applies the edits that it finds. An
    inserted turn has an empty text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "repeated")
    turns = _ordered(conversations).withColumn("number", F.row_number().over(order))
    edits = repair_conversations(conversations).select("conv_id", F.posexplode(F.split("audit", "")).alias("place", "edit")).where("edit <> ''")
    so_far = Window.partitionBy("conv_id").orderBy("place")
    edits = edits.select(
        F.col("conv_id").alias("id"),
        "edit",
        F.count_if(F.col("edit") != "I").over(so_far).alias("used"),
        (F.count_if(F.col("edit") != "D").over(so_far) - 1).alias("place"),
    ).where("edit <> 'D'")
    same = F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("used") == F.col("number")) & (F.col("edit") != "I")
    joined = edits.join(turns.select("conv_id", "number", "role", "text"), same, "left")
    # Users speak at even places, or at odd ones after a turn of the system.
    system = F.max((F.col("place") == 0) & (F.col("edit") == "K") & F.startswith("role", F.lit("s"))).over(Window.partitionBy("id"))
    given = F.when((F.col("place") + system.cast("int")) % 2 == 0, "user").otherwise("assistant")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(given)
    return joined.select(F.col("id").alias("conv_id"), F.col("place").alias("turn"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
