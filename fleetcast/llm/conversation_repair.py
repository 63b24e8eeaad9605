"""Repair of conversations: the cheapest edits that restore alternating turns.

A repaired conversation may begin with a system turn; then user and assistant turns
alternate, and an assistant turn is last. Turns are kept, given another role,
deleted or inserted, at the costs below. The search is a depth-first branch and
bound over the turns. For every suffix and place in the pattern it knows a lower
bound of what the rest costs; prefixes that cannot beat the best repair so far, or
that reach a place at no less cost than an earlier one, are dropped. The search ends
once nothing on its stack can be cheaper, or equal and first in order.

Every conversation streams through its task twice, in order: first its turns are
reduced to one symbol each, then the edits are applied. Texts are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits; a truncated turn that stays costs more.
DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1
#: Places in the pattern: at the start, and after a turn of each role.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role initials that may follow each place, and the place after them.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The place after a turn whose role the repair chooses.
CHOSEN = (USER, USER, ASSISTANT, USER)
COMPLETE = (START, ASSISTANT)
#: Symbol of a turn that must go; others are role initials, upper case if truncated.
GONE = "-"
SPACE = " \t\n\v\f\r"

REPORT = {
    "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(),
    "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string(),
}


def edits(symbol: str, place: int) -> Iterator[tuple[str, int, int]]:
    """Every way to deal with a turn: the edit's initial, its cost, the place after it."""
    yield "D", DELETE, place
    if symbol != GONE:
        extra = TRUNCATED if symbol.isupper() else 0
        if symbol.lower() in FOLLOWS[place]:
            yield "K", extra, FOLLOWS[place][symbol.lower()]
        yield "R", REROLE + extra, CHOSEN[place]


def suffix_bounds(symbols: str) -> list[tuple[float, ...]]:
    """For each turn and place, the least that the turns from there on cost."""

    def with_inserts(least: list[float]) -> tuple[float, ...]:
        once = [min(least[p], INSERT + least[CHOSEN[p]]) for p in range(4)]
        return tuple(min(once[p], INSERT + once[CHOSEN[p]]) for p in range(4))

    bounds = [with_inserts([0 if p in COMPLETE else inf for p in range(4)])]
    for symbol in reversed(symbols):
        bounds.append(with_inserts([min(cost + bounds[-1][after] for _, cost, after in edits(symbol, p)) for p in range(4)]))
    return bounds[::-1]


def cheapest_repair(symbols: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair: its edits' initials in order, the first
    in ASCII order among equals."""
    bounds = suffix_bounds(symbols)
    best, audit = inf, ""
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        turn, place, cost, depth, edit = stack.pop()
        # Branches with equal bounds come in the order of their audits.
        if cost + bounds[turn][place] >= best or cost >= reached.get((turn, place), inf):
            continue
        reached[turn, place] = cost
        path[max(depth - 1, 0) :] = edit
        if turn == len(symbols) and place in COMPLETE:
            best, audit = cost, "".join(path)
            continue
        branches = [("I", cost + INSERT, turn, CHOSEN[place])]
        if turn < len(symbols):
            branches += [(e, cost + c, turn + 1, after) for e, c, after in edits(symbols[turn], place)]
        branches.sort(key=lambda b: (b[1] + bounds[b[2]][b[3]], b[0]), reverse=True)
        stack += [(at, after, c, depth + 1, e) for e, c, at, after in branches]
    return int(best), audit


class Conversation:
    """One conversation: :meth:`read` all its turns in order, then :meth:`repair` each."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.symbols, self.seen = bytearray(), set()
        self.turns, self.last, self.audit = [], None, None

    def read(self, turn: int | None, role: str, text: str) -> None:
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        end = text.rstrip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if key in self.seen else "truncated" if end not in ".!?" else None
        self.seen.add(key)
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.last is not None and self.last + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last = initial
        symbol = initial if initial in ("s", "u", "a") else "x"
        self.symbols += (GONE if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol).encode()
        if turn is not None:  # in order: first, last and number of different ones
            self.turns = [turn, turn, 1] if not self.turns else [self.turns[0], turn, self.turns[2] + (turn != self.turns[1])]

    def solve(self) -> None:
        self.cost, self.audit = cheapest_repair(self.symbols.decode())
        self.at, self.user_last, self.seen = 0, False, set()

    def _made(self, role: str, text: str) -> tuple[str, str]:
        self.user_last = role[:1] == "u"
        return role, text

    def _chosen(self) -> str:
        return "assistant" if self.user_last else "user"

    def inserted(self) -> Iterator[tuple[str, str]]:
        """The turns to insert here."""
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._made(self._chosen(), "")

    def repair(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        """The next turn as repaired, after any turns inserted before it."""
        if self.audit is None:
            self.solve()
        yield from self.inserted()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit != "D":
            yield self._made(self._chosen() if edit == "R" else role, text)

    def report(self) -> dict:
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return {"gaps": gaps, **self.counts, "cost": self.cost, "audit": self.audit}


def _streamed(turns: DataFrame) -> DataFrame:
    """Every turn twice, so that a task reads each conversation to its end, then again."""
    blank = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.explode(F.array(F.lit(False), F.lit(True))).alias("again"), F.col("turn").cast("bigint").alias("turn"), blank("role"), blank("text")
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "again", F.col("turn").asc_nulls_first(), "role", "text")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Conversation, tuple[str, str] | None]]:
    """Each repaired turn with its conversation, then None at the conversation's end."""
    id = current = None

    def rest() -> Iterator[tuple[object, Conversation, tuple[str, str] | None]]:
        yield from ((id, current, turn) for turn in current.inserted())
        yield id, current, None

    for batch in batches:
        for conv_id, again, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != id:
                if current:
                    yield from rest()
                id, current = conv_id, Conversation()
            if again:
                yield from ((id, current, made) for made in current.repair(role, text))
            else:
                current.read(turn, role, text)
    if current:
        yield from rest()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of all repaired conversations, ``turn`` from 0.

    ``turns`` has ``conv_id, turn, role, text``. Turns are taken in order of their
    number, null first, then of role and text. A null role or text counts as one
    space. Blank turns and later copies of a turn, repeated rows included, are deleted.
    Rows without a ``conv_id`` are left out; an empty table gives no rows. Of a very long
    conversation, a task holds one symbol and one digest per turn, and one batch of texts.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rows = 0, []
        for id, _, made in _repaired(batches):
            if made:
                rows.append({"conv_id": id, "turn": place, "role": made[0], "text": made[1]})
            place = place + 1 if made else 0
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _streamed(turns).mapInArrow(write, f"conv_id {kind}, turn bigint, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and how it is repaired.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated``
    turns by their first fault, ``illegal`` neighbours whose roles cannot follow each
    other. ``cost`` and ``audit`` describe the repair, and ``repaired_sha256`` is the
    digest of its turns as lines of ``role:text``. Conversations listed in
    ``conversations`` that have no turns get zeros and the digest of an empty text.
    Odd rows are treated as in :func:`repaired_turns`.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, started = hashlib.sha256(), False
        for id, conversation, made in _repaired(batches):
            if made:
                digest.update(f"{chr(10) if started else ''}{made[0]}:{made[1]}".encode())
                started = True
                continue
            row = {"conv_id": id, **conversation.report(), "repaired_sha256": digest.hexdigest()}
            yield pa.RecordBatch.from_pylist([row])
            digest, started = hashlib.sha256(), False

    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = ", ".join(f"{c} {'bigint' if t == pa.int64() else 'string'}" for c, t in REPORT.items())
    reports = _streamed(turns).mapInArrow(summarise, f"conv_id {kind}, {columns}")
    if conversations is None:
        return reports
    nothing = {c: 0 for c, t in REPORT.items() if t == pa.int64()} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").where("conv_id is not null").distinct().join(reports, "conv_id", "left").fillna(nothing)
