"""Conversations brought into the order that chat training expects, at the least cost.

A conversation should read ``(system? (user assistant)+)?``.  Real ones have
blank, repeated and cut-off turns, missing answers and wrong roles.  The repair
keeps, reroles, deletes and inserts turns so that the roles fit the grammar.

The roles are read by an LR parser that follows all edits at once.  Its stacks
share their lower parts, and equal stacks are merged: of the ways to reach one,
only the cheapest goes on, ties going to the smallest audit text.  A stack that
can no longer win is given up.  Turns are written out as soon as all remaining
stacks agree on them, so a conversation of any length is repaired as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Parser for Talk -> s Pairs | Pairs, Pairs -> Pairs Pair | Pair, Pair -> u a.
# SHIFT: state and role initial to state.  REDUCE: state to turns taken off the
# stack and the part they form.  GOTO: state and part to state.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (6, "u"): 2, (2, "a"): 4}
REDUCE = {4: (2, "Pair"), 5: (1, "Pairs"), 7: (2, "Pairs")}
GOTO = {(0, "Pair"): 5, (1, "Pair"): 5, (0, "Pairs"): 3, (1, "Pairs"): 6, (3, "Pair"): 7, (6, "Pair"): 7}
COMPLETE = {0, 3, 6}

ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, CUT_OFF, INSERT = 1, 2, 5, 5
# From any stack every continuation of another can be had for two inserted turns and a deleted one.
HOPELESS = 2 * INSERT + DELETE
BLANKS = " \t\n\x0b\x0c\r"
# Turns after which agreement between the stacks is looked for.
SETTLE_AFTER = 512

START = (0, None)


def push(stack: tuple, initial: str) -> tuple | None:
    """The stack after reading a role, with everything reduced; None when the role does not fit."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        taken, part = REDUCE[stack[0]]
        for _ in range(taken):
            stack = stack[1]
        stack = (GOTO[stack[0], part], stack)
    return stack


class Repair:
    """The repair of one conversation, turn by turn; ``write`` gets each edit once it is certain."""

    def __init__(self, write: Callable[[str, str | None, str | None], None]):
        self.write = write
        # Per stack: cost, rank of its audit text among the stacks, last edit.
        self.live = {START: (0, 0, None)}
        self.pending, self.settle_at = 0, SETTLE_AFTER

    def _step(self, edits: Callable[[tuple], list]) -> None:
        """Apply ``edits`` to every stack and to what inserted turns make of it."""
        reached: dict[tuple, tuple] = {}
        for stack, (cost, rank, last) in self.live.items():
            ways = [(stack, cost, "", last)]
            while ways:
                top, paid, inserted, edit = ways.pop()
                for after, price, letter, role, text in edits(top):
                    way = (paid + price, rank, inserted + letter)
                    if after not in reached or way < reached[after][0]:
                        reached[after] = (way, (edit, letter, role, text))
                if len(inserted) < 2:
                    for initial, role in ROLES.items():
                        after = push(top, initial)
                        if after is not None:
                            ways.append((after, paid + INSERT, inserted + "I", (edit, "I", role, "")))
        least = min(way[0] for way, _ in reached.values())
        kept = {s: r for s, r in reached.items() if r[0][0] <= least + HOPELESS}
        order = {way: i for i, way in enumerate(sorted({way[1:] for way, _ in kept.values()}))}
        self.live = {s: (way[0], order[way[1:]], edit) for s, (way, edit) in kept.items()}

    def turn(self, role: str, text: str, must_go: bool, cut_off: bool) -> None:
        def edits(stack: tuple) -> list:
            ways = [(stack, DELETE, "D", None, None)]
            if not must_go:
                extra = CUT_OFF if cut_off else 0
                kept = push(stack, role[:1])
                if kept is not None:
                    ways.append((kept, extra, "K", role, text))
                for initial, name in ROLES.items():
                    changed = push(stack, initial)
                    if changed is not None:
                        ways.append((changed, REROLE + extra, "R", name, text))
            return ways

        self._step(edits)
        self.pending += 1
        if self.pending >= self.settle_at:
            self._settle()

    def _settle(self) -> None:
        """Write the edits that all stacks have in common."""
        chains = []
        for _, _, edit in self.live.values():
            chain = []
            while edit is not None:
                chain.append(edit)
                edit = edit[0]
            chains.append(chain[::-1])
        common = 0
        for same in zip(*chains):
            if any(e is not same[0] for e in same):
                break
            common += 1
        for _, letter, role, text in chains[0][:common]:
            self.write(letter, role, text)
        rebuilt: dict[int, tuple | None] = {id(chains[0][common - 1]) if common else 0: None}
        for chain in chains:
            for edit in chain[common:]:
                if id(edit) not in rebuilt:
                    rebuilt[id(edit)] = (rebuilt.get(id(edit[0])), *edit[1:])
        self.live = {s: (c, r, rebuilt[id(e)] if e is not None else None) for s, (c, r, e) in self.live.items()}
        self.pending = max((len(c) for c in chains), default=0) - common
        # Looking twice as late after a vain attempt keeps the work in proportion to the turns.
        self.settle_at = max(SETTLE_AFTER, 2 * self.pending)

    def finish(self) -> int:
        """End the conversation, write what is left and return the cost."""
        self._step(lambda stack: [(None, 0, "", None, None)] if stack[0] in COMPLETE else [])
        ((cost, _, edit),) = self.live.values()
        self.live = {None: (cost, 0, edit[0])}
        self._settle()
        return cost


class Conversation:
    """One conversation while its turns pass by: counts, repair and digest."""

    def __init__(self, row: dict, emit: Callable[[dict], None] | None):
        self.key, self.emit = row["key"], emit
        self.first = self.last = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.previous, self.place = None, 0
        self.audit, self.digest = bytearray(), hashlib.sha256()
        self.repair = Repair(self._write)

    def _write(self, letter: str, role: str | None, text: str | None) -> None:
        if not letter:
            return
        self.audit += letter.encode()
        if role is None:
            return
        self.digest.update((("\n" if self.place else "") + role + ":" + text).encode("utf-8", "surrogatepass"))
        self.place += 1
        if self.emit:
            self.emit({"key": self.key, "place": self.place, "edit": letter, "role": role, "text": text})

    def add(self, row: dict) -> None:
        turn, role, text = row["turn"], row["role"], row["text"]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        end = text.rstrip(BLANKS)[-1:]
        cut_off = False
        if not end:
            self.blank += 1
        elif row["seen"]:
            self.duplicate += 1
        elif end not in ".!?":
            self.truncated += 1
            cut_off = True
        if self.previous is not None and self.previous + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.previous = role[:1]
        self.repair.turn(role, text, not end or row["seen"], cut_off)

    def result(self) -> dict:
        cost = self.repair.finish()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        counts = {n: getattr(self, n) for n in ("blank", "duplicate", "truncated", "illegal")}
        return {"key": self.key, "gaps": gaps, **counts, "cost": cost, "audit": self.audit.decode(), "repaired_sha256": self.digest.hexdigest()}


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _in_order(turns: DataFrame, key: str) -> DataFrame:
    """All turns of a conversation together and in order, each marked when its role and text occurred before."""
    fill = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select(F.col(key).alias("key"), F.col("turn").cast("bigint").alias("turn"), fill("role"), fill("text"))
    # Conversations are dealt by key once; both orders are then made within the tasks.
    rows = rows.repartition("key")
    first = Window.partitionBy("key", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("seen", F.row_number().over(first) > 1)
    return rows.sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "text", "seen")


def _repair(turns: DataFrame, key: str, schema: T.StructType, per_turn: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = pa.schema([(f.name, {"string": pa.string(), "bigint": pa.int64()}[f.dataType.simpleString()]) for f in schema])
        out: list[dict] = []
        now: Conversation | None = None
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or row["key"] != now.key:
                    done, now = now, Conversation(row, out.append if per_turn else None)
                    if done is not None:
                        result = done.result()
                        out += [] if per_turn else [result]
                now.add(row)
            if out:
                yield pa.RecordBatch.from_pylist(out, target)
                out.clear()
        if now is not None:
            result = now.result()
            out += [] if per_turn else [result]
            yield pa.RecordBatch.from_pylist(out, target)

    return _in_order(turns, key).mapInArrow(run, schema)


def _key_type(turns: DataFrame, key: str) -> T.StructField:
    kind = turns.schema[key].dataType
    return T.StructField("key", T.LongType() if isinstance(kind, T.IntegralType) else T.StringType())


def repaired_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns of every repaired conversation: key, place (from 1), edit, role and text.

    ``edit`` is K for a kept turn, R for one with a new role and I for an
    inserted one, whose text is empty.
    """
    fields = [_key_type(turns, key), T.StructField("place", T.LongType())]
    fields += [T.StructField(n, T.StringType()) for n in ("edit", "role", "text")]
    return _repair(turns, key, T.StructType(fields), True).withColumnRenamed("key", key)


def repair_report(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: what is wrong with it, the edits that repair it and a digest of the result.

    ``turns`` has the key, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns go in order of ``turn``, nulls first, then role and text.  A
    null role or text is one blank; turns with a null key form a conversation.

    The first fault of a turn counts: blank, duplicate (role and text occurred
    earlier) or truncated (does not end in a full stop, exclamation or question
    mark).  ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose
    roles do not follow each other.  Keeping a turn is free, a new role costs 1,
    deleting 2 and inserting 5; blank and repeated turns must go, and truncated
    ones that stay cost 5 more.  ``audit`` has one letter per edit in order (K,
    R, D, I), and ``repaired_sha256`` is the digest of the lines ``role:text``.
    """
    fields = [_key_type(turns, key), *[T.StructField(n, T.LongType()) for n in COUNTS]]
    fields += [T.StructField(n, T.StringType()) for n in ("audit", "repaired_sha256")]
    return _repair(turns, key, T.StructType(fields), False).withColumnRenamed("key", key)
