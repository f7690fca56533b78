"""Conversation repair: the cheapest edits that leave turns in an order one can train on.

A repaired conversation may begin with a system turn; then user and assistant turns alternate,
from a user's to an assistant's. Rows without words and repeated ones have to go. Rows that end in
the middle of a sentence may stay at a price.

The cheapest way to finish from a row on depends only on the state reached before it, so four
costs sum up all rows after it. Reduced by their minimum, these cost vectors are few, and what a
block of rows does to each of them is looked up in a table made once for all possible blocks. The
lookups run from the last block to the first; then each block is expanded row by row to read off
the edits. Knowing the cost of every way to finish, the reading takes the first letter in the
alphabet of all equally cheap edits, which gives one well-defined repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import stage_table

BLOCK = 4
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5  # keeping a row costs nothing

# States: nothing yet, after a system turn, after a user's, after an assistant's.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FINISHED = (_START, _ASSISTANT)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # where the turn goes that may always follow
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_INITIALS = "sua"
# Symbols of rows: initial of the role (s, u, a, other) twice, unfinished ones odd; then rows that
# have to be deleted.
_MUST_GO = 8
SYMBOLS = 9


def _keeps(state: int, symbol: int) -> int | None:
    """The state after a row that is kept as it is; None where its role may not follow."""
    initial = symbol // 2
    if initial == 0:
        return _SYSTEM if state == _START else None
    wanted = {1: _USER, 2: _ASSISTANT}.get(initial)
    return wanted if wanted == _NEXT[state] else None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(len(costs)):
        costs = [min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


def _edits(state: int, symbol: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """(edit, state after it, cost to the end) of a row, ``after`` being the costs from the next."""
    found = [("D", state, DELETE + after[state])]
    if symbol != _MUST_GO:
        price = UNFINISHED * (symbol % 2)
        kept = _keeps(state, symbol)
        if kept is not None:
            found.append(("K", kept, price + after[kept]))
        found.append(("R", _NEXT[state], price + REROLE + after[_NEXT[state]]))
    return found


class _Tables:
    """All reduced cost vectors, and what a row and a block of rows does to each of them."""

    def __init__(self):
        end = _with_inserts([0 if s in _FINISHED else 10 ** 6 for s in range(4)])
        self.vectors, numbers, moves = [end], {end: 0}, []
        for vector in self.vectors:  # grows while it is walked
            moves.append([])
            for symbol in range(SYMBOLS):
                costs = _with_inserts([min(e[2] for e in _edits(s, symbol, vector)) for s in range(4)])
                reduced = tuple(c - min(costs) for c in costs)
                if reduced not in numbers:
                    numbers[reduced] = len(self.vectors)
                    self.vectors.append(reduced)
                moves[-1].append((numbers[reduced], min(costs)))
        self.row_move = np.array([[m[0] for m in row] for row in moves])
        self.row_cost = np.array([[m[1] for m in row] for row in moves])
        # Blocks are numbers with one digit for each row, the first row's highest.
        self.move, self.cost = self.row_move, self.row_cost
        for _ in range(BLOCK - 1):
            self.cost = np.concatenate([self.cost + self.row_cost[self.move, s] for s in range(SYMBOLS)], 1)
            self.move = np.concatenate([self.row_move[self.move, s] for s in range(SYMBOLS)], 1)


_tables = cache(_Tables)


def cheapest_edits(symbols: bytes) -> Iterator[tuple[str, int | None, str | None]]:
    """(edit, row, new role) in the order of the repaired conversation: K(eep), R(erole) and
    D(elete) name the row they are about, I(nsert) and R the role. Takes a byte for each row."""
    tables = _tables()
    rows = np.frombuffer(symbols, np.uint8).astype(np.int64)
    head = len(rows) % BLOCK
    digits = SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
    blocks = rows[head:].reshape(-1, BLOCK) @ digits
    ends = [0]  # the vector after each block, from the last one back
    for block in blocks[::-1].tolist():
        ends.append(int(tables.move[ends[-1], block]))
    state, at = _START, 0
    for size, end in zip([head] + [BLOCK] * len(blocks), reversed(ends)):
        part = rows[at:at + size].tolist()
        inside = [end]
        for symbol in reversed(part):
            inside.append(int(tables.row_move[inside[-1], symbol]))
        for k, symbol in enumerate(part):
            here, after = inside[size - k], inside[size - k - 1]
            less = int(tables.row_cost[after, symbol])
            while True:
                costs = tables.vectors[here]
                options = [(e, to) for e, to, cost in _edits(state, symbol, tables.vectors[after])
                           if cost - less == costs[state]]
                if INSERT + costs[_NEXT[state]] == costs[state]:
                    options.append(("I", _NEXT[state]))
                edit, state = min(options)
                yield edit, None if edit == "I" else at + k, _NAMES[state] if edit in "IR" else None
                if edit != "I":
                    break
        at += size
    while state not in _FINISHED:
        state = _NEXT[state]
        yield "I", None, _NAMES[state]


def _in_frames(rows: Iterator[tuple], types: dict[str, str], size: int = 4096) -> Iterator[pd.DataFrame]:
    while part := list(islice(rows, size)):
        yield pd.DataFrame(part, columns=list(types)).astype(types)


def marked_rows(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, place, turn, role, text, fault) for every row, in conversations ordered by turn.

    ``fault`` is the first that applies: ``blank`` (no characters but ASCII white space),
    ``duplicate`` (role and text seen earlier in the conversation), ``truncated`` (the last such
    character does not end a sentence), or NULL.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    said = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)  # the last character
    fault = F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate") \
        .when(~said.isin(".", "!", "?"), "truncated")
    return rows.repartition("conv_id").withColumn("place", F.row_number().over(in_order) - 1) \
        .withColumn("copy", F.row_number().over(alike)) \
        .select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def repair_conversations(turns: DataFrame, **columns: str) -> DataFrame:
    """Every edit that repairs the conversations of ``turns``, in order: (conv_id, step, edit, role,
    text, turn, old_role, fault).

    ``edit`` is K, R, D or I for rows kept, given another role, deleted and inserted; without the
    deleted rows, ``role`` and ``text`` make up the repaired conversation. Of equally cheap repairs
    the one whose edits come first in the alphabet is taken.

    Rows follow each other by turn, nulls first, then role and text. Null roles and texts count as
    empty, a null conversation id is one conversation, and repeated rows are duplicates. Other
    columns are not looked at. An empty table gives no rows. While a conversation is repaired, one
    byte for each of its rows is held, so its texts may be of any length.
    """
    rows = stage_table(marked_rows(turns, **columns))
    initial = F.instr(F.lit(_INITIALS), F.substring("role", 1, 1))
    kind = F.when((F.length("role") == 0) | (initial == 0), 3).otherwise(initial - 1)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO) \
        .otherwise(kind * 2 + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    # Ids pass through Python as text, so that numbers keep all digits beside nulls.
    symbols = rows.select(F.col("conv_id").cast("string"), "place", symbol.alias("symbol")) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found():
            rows = ((None if pd.isna(c) else c, s) for b in batches for c, s in zip(b["conv_id"], b["symbol"]))
            for conv, part in groupby(rows, key=itemgetter(0)):
                for step, edit in enumerate(cheapest_edits(bytes(s for _, s in part))):
                    yield conv, step, *edit

        return _in_frames(found(), {"conv_id": "object", "step": "int64", "edit": "object",
                                    "place": "Int32", "new_role": "object"})

    steps = symbols.mapInPandas(edits, "conv_id string, step long, edit string, place int, new_role string") \
        .withColumn("conv_id", F.col("conv_id").cast(rows.schema["conv_id"].dataType))
    old = rows.withColumnsRenamed({"conv_id": "_conv", "place": "_place", "role": "old_role"})
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place"))
    return steps.join(old, same, "left").select(
        "conv_id", "step", "edit", F.coalesce("new_role", "old_role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "turn", "old_role", "fault")


_REPORT = {"conv_id": "object", "gaps": "int64", "blank": "int64", "duplicate": "int64",
           "truncated": "int64", "illegal": "int64", "cost": "int64", "audit": "object",
           "repaired_sha256": "object"}
_PRICES = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}


def repair_report(turns: DataFrame, **columns: str) -> DataFrame:
    """One row per conversation: what was wrong with it and what repairs it.

    ``gaps`` are missing turn numbers between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count rows by their first fault, ``illegal`` neighbours whose roles may not
    follow each other. ``cost`` and ``audit`` are the price and the letters of the edits, and
    ``repaired_sha256`` is the digest of the repaired turns, a line ``role:text`` each. Turn
    numbers are integers. Rows are read as a stream, so a conversation of any length fits.
    """
    edits = repair_conversations(turns, **columns)
    rows = edits.withColumns({"conv_id": F.col("conv_id").cast("string"), "turn": F.col("turn").cast("string")}) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "step")
    names = ["conv_id", "edit", "role", "text", "turn", "old_role", "fault"]

    def reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (tuple(None if pd.isna(v) else v for v in row)
                for b in batches for row in zip(*[b[n] for n in names]))
        parts = groupby(rows, key=itemgetter(0))
        return _in_frames((_report(conv, part) for conv, part in parts), _REPORT)

    kinds = ", ".join(f"{n} {'long' if t == 'int64' else 'string'}" for n, t in _REPORT.items())
    return rows.mapInPandas(reports, kinds) \
        .withColumn("conv_id", F.col("conv_id").cast(edits.schema["conv_id"].dataType))


def _report(conv: str | None, rows: Iterator[tuple]) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    digest, audit = hashlib.sha256(), []
    illegal = cost = turns = kept = 0
    first = last = before = None
    for _, edit, role, text, turn, old_role, fault in rows:
        audit.append(edit)
        cost += _PRICES[edit]
        if edit != "I":
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if turn is not None and int(turn) != last:  # rows come by turn
                last = int(turn)
                first = last if first is None else first
                turns += 1
        if edit != "D":
            cost += UNFINISHED * (fault == "truncated")
            digest.update(f"{chr(10) * (kept > 0)}{role}:{text}".encode())
            kept += 1
    gaps = last - first + 1 - turns if turns else 0
    return conv, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()
