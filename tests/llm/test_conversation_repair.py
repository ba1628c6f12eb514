"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from feedloom.llm import conversation_repair as repair

TURN = "conv_id long, turn long, role string, text string, edit string"


def fault_of(turn: tuple, earlier: set) -> str | None:
    role, text = turn
    bare = text.rstrip(" \t\n\x0b\x0c\r")
    if not bare:
        return "blank"
    if turn in earlier:
        return "duplicate"
    return None if bare[-1] in ".!?" else "truncated"


def plain(rows: list[tuple]) -> tuple:
    """The report of one conversation, by trying every edit."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda x: (x[0] is not None, x))
    faults, earlier = [], set()
    for _, role, text in rows:
        faults.append(fault_of((role, text), earlier))
        earlier.add((role, text))
    after = {"s": "s", "su": "u", "ua": "a", "au": "u"}

    @lru_cache(maxsize=None)
    def best(i: int, last: str, inserted: int) -> tuple:
        """Cheapest edits from turn i on, after a turn with the initial ``last``."""
        free = "a" if last == "u" else "u"
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        if inserted < 3:
            c, e, turns = best(i, free, inserted + 1)
            found.append((5 + c, "I" + e, ((free, ""), *turns)))
        if i < len(rows):
            c, e, turns = best(i + 1, last, 0)
            found.append((2 + c, "D" + e, turns))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 * (faults[i] == "truncated")
                _, role, text = rows[i]
                c, e, turns = best(i + 1, free, 0)
                found.append((1 + extra + c, "R" + e, ((free, text), *turns)))
                fits = role[:1] == "s" and not last or role[:1] == free
                if fits:
                    c, e, turns = best(i + 1, after[role[:1]] if not last and role[:1] == "s" else free, 0)
                    found.append((extra + c, "K" + e, ((role, text), *turns)))
        return min(found, default=(10**9, "", ()))

    cost, audit, turns = best(0, "", 0)
    names = {"u": "user", "a": "assistant"}
    text = "\n".join(f"{names.get(r, r)}:{x}" for r, x in turns)
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def test_reports_equal_a_plain_search(spark):
    rng = random.Random(3)
    # Made-up conversations: damaged, out of order, with missing, repeated and odd values.
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", None, "Well. \t", "é?"]
    turns = []
    for conv in range(300):
        for i in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant"] * 6 + ["system", "system", "tool", "", None, "sys"])
            text = f"{i}." if rng.random() < 0.6 else rng.choice(texts)
            turns.append((conv or None, rng.choice([i] * 9 + [None, i + 2]), role, text))
    turns += [(900, i, "user", f"{i}.") for i in range(40)] + [(901, i, "assistant", f"{i}") for i in range(23)]
    rng.shuffle(turns)
    grouped: dict = {}
    for conv, *rest in turns:
        grouped.setdefault(conv, []).append(tuple(rest))
    rows = spark.createDataFrame([(*t, "x") for t in turns], TURN)
    found = {r[0]: tuple(r[1:]) for r in repair.repair_reports(rows).collect()}
    assert found == {conv: plain(own) for conv, own in grouped.items()}
    assert all(re.fullmatch("[KRDI]*", r[6]) for r in found.values())
    assert repair.repair_reports(rows.limit(0)).count() == 0


def test_long_runs(spark):
    # Runs far longer than a batch; the texts of the repaired turns stay in order.
    n = 30_001
    rows = spark.range(n).selectExpr("1L AS conv_id", "id AS turn", "'user' AS role", "concat(id, '.') AS text")
    edited = repair.edited_turns(rows).orderBy("step").collect()
    assert len(edited) == n and sum(r.edit == "D" for r in edited) == 1
    kept = [r for r in edited if r.edit != "D"]
    assert [r.role for r in kept] == ["user", "assistant"] * (n // 2)
    assert [int(r.text[:-1]) for r in kept] == sorted(int(r.text[:-1]) for r in kept)


def test_insertions_where_they_are_cheap(monkeypatch):
    # With dear deletions, missing turns are inserted.
    monkeypatch.setitem(repair.PRICES, repair.DELETE, 50)
    for cached in (repair._power, repair._unrolled, repair._short_edits):
        cached.cache_clear()
    try:
        assert repair.cheapest_edits(bytes([repair.SYSTEM])) == "IR"
        assert repair.cheapest_edits(bytes([repair.ASSISTANT])) == "IK"
        assert repair.cheapest_edits(bytes([repair.USER] * 2)) == "KR"
    finally:
        for cached in (repair._power, repair._unrolled, repair._short_edits):
            cached.cache_clear()
