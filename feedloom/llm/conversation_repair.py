"""Repairs the turn structure of conversations with the cheapest edits.

A repaired conversation is empty or reads: perhaps a system turn, then user
and assistant turns in alternation, ending with an assistant. Turns can be
kept, given another role, deleted or inserted; each edit has a price.

A turn matters to the prices only by a symbol: its role and its fault. Equal
consecutive symbols form a run. The cheapest way through one symbol is a
min-plus matrix over the four states a repaired prefix can be in, so a run of
n symbols is a product of cached binary powers of that matrix. Going through
the runs from the end gives the prices; unrolling them from the start gives the
edits, the first in alphabetical order among the cheapest.

Spark sends each conversation's rows to one task twice, in order: first their
symbols, then their texts, which pass through as the edits are applied. So a
task holds one byte per turn of the current conversation and never its texts.

Defined results: turns run by number (missing numbers first), then role and
text; a missing role or text is empty; repeated rows are duplicates; rows
without a conv_id form one conversation; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEEP, REROLE, DELETE, INSERT = "KRDI"
PRICES = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# What a truncated turn costs unless it is deleted.
TRUNCATED_PRICE = 5
# Roles by initial; turns with another role can only be deleted or given a new one.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
# A prefix is empty, or ends with a system, user or assistant turn.
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
TRUNCATED = 4
# Blank and duplicate turns must go, whatever their role.
DOOMED = 8
SPACE = " \t\n\x0b\x0c\r"
SHORT = 64

EDITED = "conv_id long, step long, edit string, turn long, fault string, old_role string, role string, text string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")

Costs = tuple[float, ...]


def _next(state: int) -> int:
    """The state after a turn whose role is free to choose."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _kept(role: int, state: int) -> int | None:
    """The state after a kept turn, or None where its role doesn't fit."""
    if role == SYSTEM:
        return AFTER_SYSTEM if state == EMPTY else None
    if role == OTHER or _next(state) != role + 1:
        return None
    return role + 1


def _moves(symbol: int, state: int) -> list[tuple[str, float, int]]:
    """Edits that use up one turn, each with its price and the state after it, in alphabetical order."""
    moves = [(DELETE, PRICES[DELETE], state)]
    if symbol != DOOMED:
        role, extra = symbol % TRUNCATED, TRUNCATED_PRICE * (symbol >= TRUNCATED)
        kept = _kept(role, state)
        if kept is not None:
            moves.append((KEEP, PRICES[KEEP] + extra, kept))
        moves.append((REROLE, PRICES[REROLE] + extra, _next(state)))
    return moves


def _then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The min-plus product: the cheapest way through both."""
    return (first[:, :, None] + second[None]).min(axis=1)


def _insertions() -> np.ndarray:
    """The cheapest way from state to state by inserted turns alone."""
    costs = np.full((4, 4), np.inf)
    for state in range(4):
        at, price = state, 0
        while costs[state, at] > price:
            costs[state, at] = price
            at, price = _next(at), price + PRICES[INSERT]
    return costs


@lru_cache(maxsize=None)
def _power(symbol: int, k: int) -> np.ndarray:
    """The cheapest way through 2**k equal symbols."""
    if k:
        half = _power(symbol, k - 1)
        return _then(half, half)
    one = np.full((4, 4), np.inf)
    for state in range(4):
        for _, price, after in _moves(symbol, state):
            one[state, after] = min(one[state, after], price)
    return _then(_insertions(), one)


def _before(symbol: int, n: int, after: Costs) -> Costs:
    """What remains to pay before a run of ``n`` symbols, per state, given what remains after it."""
    costs = np.array(after)
    for k in range(n.bit_length()):
        if n >> k & 1:
            costs = (_power(symbol, k) + costs).min(axis=1)
    return tuple(costs.tolist())


@lru_cache(maxsize=1 << 16)
def _unrolled(symbol: int, n: int, state: int, after: Costs) -> tuple[str, int]:
    """The edits of a run entered in ``state``, and the state after it.

    Only differences between the costs in ``after`` matter, so equal halves of
    a long run are unrolled once.
    """
    if n > 1:
        half = 1 << (n - 1).bit_length() - 1
        low = min(after)
        first, state = _unrolled(symbol, n - half, state, _before(symbol, half, tuple(c - low for c in after)))
        second, state = _unrolled(symbol, half, state, tuple(c - low for c in after))
        return first + second, state
    edits = ""
    while True:
        left = _before(symbol, 1, after)
        moves = [*_moves(symbol, state), (INSERT, PRICES[INSERT], _next(state))]
        edit, _, to = min(m for m in moves if m[1] + (left if m[0] == INSERT else after)[m[2]] == left[state])
        edits, state = edits + edit, to
        if edit != INSERT:
            return edits, state


def _edits(symbols: bytes) -> str:
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    closing = _insertions()
    after = [tuple(closing[:, [EMPTY, AFTER_ASSISTANT]].min(axis=1).tolist())]
    for symbol, n in reversed(runs):
        after.append(_before(symbol, n, after[-1]))
    edits, state = [], EMPTY
    for (symbol, n), costs in zip(runs, after[-2::-1]):
        run, state = _unrolled(symbol, n, state, costs)
        edits.append(run)
    while state not in (EMPTY, AFTER_ASSISTANT):
        edits.append(INSERT)
        state = _next(state)
    return "".join(edits)


_short_edits = lru_cache(maxsize=1 << 16)(_edits)


def cheapest_edits(symbols: bytes) -> str:
    """One letter per edit, for a conversation given as one symbol per turn."""
    return _short_edits(symbols) if len(symbols) <= SHORT else _edits(symbols)


def _symbol(role: Column, fault: Column) -> Column:
    initial = F.substring(role, 1, 1)
    code = (F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER))
    return (F.when(fault.isin("blank", "duplicate"), DOOMED)
             .otherwise(code + F.when(fault == "truncated", TRUNCATED).otherwise(0)))


def _two_passes(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in order, first without and then with their texts."""
    empty = F.lit("")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"),
                        F.coalesce("text", empty).alias("text")).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = rows.withColumn("fault", F.when(last == "", "blank").when(copy > 1, "duplicate")
                                     .when(~last.isin(".", "!", "?"), "truncated"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = rows.withColumns({"place": place, "symbol": _symbol(F.col("role"), F.col("fault")),
                             "whole": F.explode(F.array(F.lit(False), F.lit(True)))})
    return (rows.withColumn("text", F.when(F.col("whole"), F.col("text")))
                .sortWithinPartitions("conv_id", "whole", "place"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols, edits, turns_left, state, step = bytearray(), iter(""), 0, EMPTY, 0
    for batch in batches:
        ids, places, steps, done, roles = [], [], [], [], []

        def add(edit: str, row: int, role: str | None) -> None:
            ids.append(conv_id)
            places.append(None if edit == INSERT else row)
            steps.append(step)
            done.append(edit)
            roles.append(role)

        columns = (batch.column(c).to_pylist() for c in ("conv_id", "whole", "symbol", "role"))
        for row, (conv_id, whole, symbol, role) in enumerate(zip(*columns)):
            if not whole:
                symbols.append(symbol)
                continue
            if symbols:
                edits, turns_left, state, step = iter(cheapest_edits(bytes(symbols))), len(symbols), EMPTY, 0
                symbols = bytearray()
            turns_left -= 1
            for edit in edits:
                step += 1
                now = role if edit == KEEP else None
                if edit == KEEP:
                    state = _kept(symbol % TRUNCATED, state)
                elif edit != DELETE:
                    state = _next(state)
                    now = "user" if state == AFTER_USER else "assistant"
                add(edit, row, now)
                # Insertions stand before a turn's own edit, and at the end of the conversation.
                if edit != INSERT and turns_left:
                    break
        if ids:
            at = pa.array(places, pa.int64())
            taken = {c: batch.column(c).take(at) for c in ("turn", "fault", "role", "text")}
            yield pa.record_batch([
                pa.array(ids, pa.int64()), pa.array(steps, pa.int64()), pa.array(done), taken["turn"], taken["fault"],
                taken["role"], pa.array(roles, pa.string()), taken["text"].fill_null("")],
                names=["conv_id", "step", "edit", "turn", "fault", "old_role", "role", "text"])


def edited_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its edit; those without a deletion, by ``step``, are the repaired conversation.

    ``turns`` has conv_id, turn, role and text. ``fault`` is blank, duplicate,
    truncated or NULL. Inserted turns have an empty text and no old role;
    deleted ones have no role. The rows of a conversation lie together and in order.
    """
    return _two_passes(turns).mapInArrow(_apply, EDITED)


class _Report:
    """The running figures of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.first = self.last = self.initial = None
        self.numbers, self.audit, self.text = 0, [], hashlib.sha256()
        self.separator = b""

    def add(self, edit: str, turn: int | None, fault: str | None, old_role: str | None, role: str | None, text: str) -> None:
        self.audit.append(edit)
        self.cost += PRICES[edit]
        if edit != DELETE:
            self.cost += TRUNCATED_PRICE * (fault == "truncated")
            self.text.update(self.separator + f"{role}:{text}".encode())
            self.separator = b"\n"
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        if self.initial is not None:
            self.illegal += self.initial + old_role[:1] not in ("su", "ua", "au")
        self.initial = old_role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report = None
    names = [field.split()[0] for field in REPORT.split(", ")]
    types = [pa.string() if field.endswith("string") else pa.int64() for field in REPORT.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for batch in batches:
        rows = []
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "step", "edit", "turn", "fault", "old_role", "role", "text")]
        for conv_id, step, *rest in zip(*columns):
            if step == 1:
                if report:
                    rows.append(report.row())
                report = _Report(conv_id)
            report.add(*rest)
        if rows:
            yield batch_of(rows)
    if report:
        yield batch_of([report.row()])


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a checksum of the repaired text.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    don't follow each other. ``audit`` has a letter per edit. The checksum covers
    ``role:text`` of the repaired turns, joined by line breaks.
    """
    return edited_turns(turns).mapInArrow(_report, REPORT)
