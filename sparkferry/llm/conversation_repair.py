"""Repair of conversation structure at the least cost, by block tables.

A sound conversation has an optional system turn, then pairs of a user and an
assistant turn, or no turns at all. Turns may be kept (K), given another role
(R), deleted (D) or inserted without text (I), each at a price. Blank and repeated turns
must go.

What the rest of a conversation costs depends only on the place in that
pattern: one number for each of four places. Less their smallest, only few such
vectors ever occur. So the step over every block of ``BLOCK`` turns (as symbols for
role and fault) from every vector is computed once, and conversations are read from their
end a block at a time by lookup. Then each block is expanded backwards
from the vector after it, and walked forwards with, of all cheapest edits, the one
whose letter comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK = 4

START, SYSTEM, USER, ASSISTANT = range(4)  # places: what the last turn was
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the user or assistant turn that may follow
ROLES = {USER: "user", ASSISTANT: "assistant"}
FAR = 1 << 20  # costs more than any repair of one turn
SYMBOLS = 9  # initial s, u, a or another, each sound or truncated, and turns that must go
MUST_GO = 8

WHITE_SPACE = " \t\n\x0b\f\r"
OK_PAIRS = {"su", "ua", "au"}


class Edit(NamedTuple):
    """What happens at one turn: letters, roles of turns inserted before it, and its role afterwards."""

    letters: str
    inserted: tuple[str, ...]
    kept: bool
    role: str | None  # None: as it was


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[place]]) for place, c in enumerate(costs)]
    return costs


def _follows(place: int, symbol: int) -> int | None:
    """The place after keeping a turn, or None where it can't stand there."""
    turn = {0: SYSTEM, 1: USER, 2: ASSISTANT}.get(symbol // 2)
    return turn if turn == NEXT[place] or (turn == SYSTEM and place == START) else None


def _options(after: tuple[int, ...], place: int, symbol: int) -> list[tuple[int, str, int]]:
    """(cost to the end, letter, place after it) of each edit of a turn, by letter."""
    options = [(DELETE + after[place], "D", place)]
    if symbol != MUST_GO:
        price = TRUNCATED * (symbol % 2)
        if (kept := _follows(place, symbol)) is not None:
            options.append((price + after[kept], "K", kept))
        options.append((price + RELABEL + after[NEXT[place]], "R", NEXT[place]))
    return options


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list, list]:
    """Steps from every cost vector over one symbol and over every block, and the edits to choose.

    Returns the vector reached and the cost taken off it, for single symbols
    and for blocks; the vectors; and ``edits[vector after][symbol][place]``.
    """
    end = tuple(_with_inserts([0, FAR, FAR, 0]))
    vectors, numbers, step, taken, edits = [end], {end: 0}, [], [], []
    for after in vectors:  # grows while new vectors turn up
        reached, offs, choices = [], [], []
        for symbol in range(SYMBOLS):
            costs = _with_inserts([min(o[0] for o in _options(after, place, symbol)) for place in range(4)])
            least = min(costs)
            vector = tuple(c - least for c in costs)
            if vector not in numbers:
                numbers[vector] = len(vectors)
                vectors.append(vector)
            reached.append(numbers[vector])
            offs.append(least)
            choices.append([_first_edit(after, costs, place, symbol) for place in range(4)])
        step.append(reached)
        taken.append(offs)
        edits.append(choices)
    step, taken = np.array(step), np.array(taken)
    blocks, spent = step, taken
    for _ in range(BLOCK - 1):  # one more symbol in front
        before = step[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
        spent = (spent[:, None, :] + taken[blocks].transpose(0, 2, 1)).reshape(len(vectors), -1)
        blocks = before
    return step, taken, blocks, spent, vectors, edits


def _first_edit(after: tuple[int, ...], costs: list[int], place: int, symbol: int) -> tuple[Edit, int]:
    """Of the cheapest edits up to and including one turn, those with the first letters; and the place then."""
    letters, inserted = "", []
    while True:
        best = {letter: then for cost, letter, then in _options(after, place, symbol) if cost == costs[place]}
        if INSERT + costs[NEXT[place]] == costs[place]:
            best["I"] = NEXT[place]
        letter = min(best)
        letters += letter
        if letter != "I":
            role = ROLES[best[letter]] if letter == "R" else None
            return Edit(letters, tuple(inserted), letter != "D", role), best[letter]
        place = best["I"]
        inserted.append(ROLES[place])


def cheapest_edits(symbols: bytes) -> tuple[int, list[Edit], list[str]]:
    """Cost, the edit of every turn, and the roles of turns added at the end."""
    step, taken, blocks, spent, vectors, edits = tables()
    cut = len(symbols) % BLOCK
    codes = np.frombuffer(symbols[cut:], np.uint8).reshape(-1, BLOCK) @ (SYMBOLS ** np.arange(BLOCK - 1, -1, -1))
    vector, cost, after = 0, 0, []
    for code in codes[::-1].tolist():
        after.append(vector)
        cost += int(spent[vector, code])
        vector = int(blocks[vector, code])
    after.append(vector)  # of the short block in front
    chosen, place = [], START
    for number, begin in enumerate([0, *range(cut, len(symbols), BLOCK)]):
        block = symbols[begin:cut] if number == 0 else symbols[begin:begin + BLOCK]
        vector, behind = after[len(after) - 1 - number], []
        for symbol in reversed(block):
            behind.append(vector)
            if number == 0:
                cost += int(taken[vector, symbol])
            vector = int(step[vector, symbol])
        if number == 0:
            cost += vectors[vector][START]
        for symbol, vector in zip(block, reversed(behind)):
            edit, place = edits[vector][symbol][place]
            chosen.append(edit)
    added = []
    while place not in (START, ASSISTANT):
        place = NEXT[place]
        added.append(ROLES[place])
    return cost, chosen, added


class Report(NamedTuple):
    gaps: int
    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


class _Marks:
    """What is known of a conversation's turns before their texts come: a few bytes for each."""

    def __init__(self) -> None:
        self.symbols, self.digests, self.initials = bytearray(), [], []
        self.low = self.high = self.last = None
        self.numbers = 0

    def add(self, turn: int | None, initial: str, state: int, digest: bytes) -> None:
        if turn is not None and turn != self.last:  # turns come in order
            self.low, self.high, self.last, self.numbers = turn if self.low is None else self.low, turn, turn, self.numbers + 1
        self.symbols.append(MUST_GO if state == 2 else 2 * ("sua".find(initial) % 4 if initial else 3) + state)
        self.initials.append(initial)
        self.digests.append(digest)

    def repair(self) -> tuple[Report, list[Edit], list[str]]:
        blank = self.symbols.count(MUST_GO)
        duplicate = 0
        if len(self.digests) > 1:
            first = np.zeros(len(self.digests), bool)
            first[np.unique(np.array(self.digests, "V16"), return_index=True)[1]] = True
            for i in np.flatnonzero(~first).tolist():
                if self.symbols[i] != MUST_GO:
                    self.symbols[i] = MUST_GO
                    duplicate += 1
        truncated = sum(s % 2 for s in self.symbols)
        illegal = sum(a + b not in OK_PAIRS for a, b in zip(self.initials, self.initials[1:]))
        cost, edits, added = cheapest_edits(bytes(self.symbols))
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.numbers
        audit = "".join(e.letters for e in edits) + "I" * len(added)
        return Report(gaps, blank, duplicate, truncated, illegal, cost, audit), edits, added


def _sorted_marks_and_texts(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each turn twice, first as a mark without text and then with it, all marks of a conversation before its texts."""
    once, twice = F.array(F.lit(0)), F.array(F.lit(1), F.lit(2))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), twice.alias("parts"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", once.alias("parts")).distinct(), allowMissingColumns=True)
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    state = F.when(trimmed == "", 2).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 0).otherwise(1)
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (rows.repartition("conv_id")  # before turns are doubled, so texts are shuffled once
            .select("*", state.alias("state"), digest.alias("digest"), F.row_number().over(order).alias("place"))
            .select("*", F.explode("parts").alias("part")).drop("parts")
            .withColumn("text", F.when(F.col("part") == 2, F.col("text")))
            .sortWithinPartitions("conv_id", "part", "place"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Report | None, str, str]]:
    """(conversation, None, role, text) of each repaired turn, then (conversation, report, "", "") when it ends."""
    columns = ("conv_id", "part", "turn", "role", "state", "digest", "text")
    current, marks, repair = None, None, None

    def rest():
        report, edits, added = repair or marks.repair()
        yield from ((current, None, role, "") for role in added)
        yield current, report, "", ""

    for batch in batches:
        for conv_id, part, turn, role, state, digest, text in zip(*(batch.column(c).to_pylist() for c in columns)):
            if marks is None or conv_id != current:
                if marks is not None:
                    yield from rest()
                current, marks, repair, position = conv_id, _Marks(), None, 0
            if part == 1:
                marks.add(turn, role[:1], state, digest)
            elif part == 2:
                repair = repair or marks.repair()
                edit = repair[1][position]
                position += 1
                yield from ((current, None, inserted, "") for inserted in edit.inserted)
                if edit.kept:
                    yield current, None, edit.role or role, text
    if marks is not None:
        yield from rest()


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1])
        if size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after repair: ``conv_id``, ``position`` (from 0), ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    number (null first), role and text; null roles and texts are empty, and rows
    without a conversation id form one of their own. Roles count by their first letter. A task
    holds some 100 bytes for each turn of one conversation, but never its texts.
    """
    rows = _sorted_marks_and_texts(turns, None)
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), ("position", pa.int64()),
                            ("role", pa.string()), ("text", pa.string())])

        def numbered():
            position = 0
            for conv_id, report, role, text in _repaired(_chain(first, batches)):
                if report is None:
                    yield conv_id, position, role, text
                position = position + 1 if report is None else 0
        yield from _batches(numbered(), schema)

    return rows.mapInArrow(run, f"conv_id {kind}, position long, role string, text string")


def _chain(first: pa.RecordBatch, others: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from others


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation, one row each.

    Takes the turns of ``repair_conversations``; ``conversations`` may name
    further ids (``conv_id``) that have no turns, which need no repair. Columns: ``conv_id``;
    ``gaps`` in the turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns, each turn counted
    for the first that holds; ``illegal`` pairs of neighbouring roles; ``cost`` and ``audit`` (one
    letter for each edit) of the repair; ``repaired_sha256`` over ``role:text`` of the repaired turns, joined by line breaks.
    """
    rows = _sorted_marks_and_texts(turns, conversations)
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *((f, pa.int64()) for f in Report._fields[:-1]),
                            ("repaired_sha256", pa.string()), ("audit", pa.string())])

        def reports():
            digest, joint = sha256(), ""
            for conv_id, report, role, text in _repaired(_chain(first, batches)):
                if report is None:
                    digest.update(f"{joint}{role}:{text}".encode("utf-8", "surrogatepass"))
                    joint = "\n"
                else:
                    yield conv_id, *report[:-1], digest.hexdigest(), report.audit
                    digest, joint = sha256(), ""
        yield from _batches(reports(), schema)

    numbers = ", ".join(f"{f} long" for f in Report._fields[:-1])
    return (rows.mapInArrow(run, f"conv_id {kind}, {numbers}, repaired_sha256 string, audit string")
            .select("conv_id", *Report._fields, "repaired_sha256"))
