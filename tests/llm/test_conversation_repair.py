"""Repairs against a search of all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.conversation_repair import _tables, cheapest_edits, repair_conversations, repair_report


def best_by_search(rows: tuple[int, ...]) -> tuple[int, str]:
    """The (cost, letters) of the cheapest repair, first by letters among equals. Follows every
    edit of every row with up to two insertions before it, and keeps what is valid."""
    @cache
    def finish(at: int, roles: str, inserted: int) -> tuple[int, str] | None:
        # Only whether it began with a system turn and the last role matter for what may follow.
        options = []
        if at == len(rows):
            if re.fullmatch(r"(s?(ua)+)?", roles):
                options.append((0, ""))
        else:
            symbol = rows[at]
            options.append(_add(2, "D", finish(at + 1, roles, 0)))
            if symbol != 8:
                price = 5 * (symbol % 2)
                options.append(_add(price, "K", follow(at + 1, roles, "suax"[symbol // 2], 0)))
                options += [_add(price + 1, "R", follow(at + 1, roles, r, 0)) for r in "ua"]
        if inserted < 3:
            options += [_add(5, "I", follow(at, roles, r, inserted + 1)) for r in "ua"]
        return min((o for o in options if o), default=None)

    def follow(at, roles, role, inserted):
        longer = roles + role
        if not re.fullmatch(r"s?(ua)*u?", longer):
            return None
        start = "s" if longer[0] == "s" else ""
        rest = longer[len(start):]
        return finish(at, start + (rest if len(rest) < 3 else rest[-2:] if len(rest) % 2 == 0 else "uau"), inserted)

    return finish(0, "", 0)


def _add(cost, letter, rest):
    return rest and (cost + rest[0], letter + rest[1])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 8), max_size=14))
def test_equals_a_search_of_all_edits(symbols):
    edits = [e[0] for e in cheapest_edits(bytes(symbols))]
    kept = iter(symbols)
    cost = 0
    for e in edits:
        cost += {"K": 0, "R": 1, "D": 2, "I": 5}[e]
        if e != "I":
            cost += 5 * (next(kept) % 2) * (e != "D")
    assert (cost, "".join(edits)) == best_by_search(tuple(symbols))


def test_block_table_equals_row_by_row_moves():
    t = _tables()
    for vector in range(len(t.vectors)):
        for block in (0, 17, 4242, 6560):
            here, cost, rest = vector, 0, block
            for _ in range(4):
                rest, symbol = divmod(rest, 9)
                cost += t.row_cost[here, symbol]
                here = t.row_move[here, symbol]
            assert (here, cost) == (t.move[vector, block], t.cost[vector, block])


def test_odd_conversations(spark):
    big = 2**60 + 1
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "assistant", " \t"), (2, 5, "assistant", "Yes!"),
            (3, 0, "assistant", "and then"), (4, None, None, None), (None, 0, "user", "Who?"),
            (None, 1, "assistant", "Me."), (big, 0, "user", "é?"), (big, 1, "tool", "42.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id long, turn long, role string, text string, step string")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi.", "assistant:Hello.")),
        2: (2, 1, 1, 0, 2, 4, "KDDK", digest("user:Hi.", "assistant:Yes!")),
        3: (0, 0, 0, 1, 0, 2, "D", digest()), 4: (0, 1, 0, 0, 0, 2, "D", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:Me.")),
        big: (0, 0, 0, 0, 1, 1, "KR", digest("user:é?", "assistant:42."))}
    assert repair_report(turns.limit(0)).collect() == []
    edits = repair_conversations(turns.where("conv_id = 2")).orderBy("step").collect()
    assert [(e["edit"], e["fault"]) for e in edits] == [("K", None), ("D", "duplicate"), ("D", "blank"), ("K", None)]


def test_a_very_long_conversation(spark):
    turns = spark.range(40_001).selectExpr(
        "7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "id || '.' as text")
    row = repair_report(turns).first()
    assert (row["cost"], row["audit"]) == (2, "K" * 40_000 + "D")
