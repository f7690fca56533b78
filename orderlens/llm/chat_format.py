"""Chat formatting: turns become one training text with a loss flag per segment.

A declarative template names, for each role, the strings that open and close a turn and
whether the turn's text is trained on. A finite-state machine over the roles checks the
order of turns. Control strings inside a turn's own text are escaped, so the formatted
text can be split back into the exact turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_SCHEMA = ("conv_id long, turn_index long, segment int, text string, loss boolean, "
                  "in_order boolean, may_end boolean")
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long, valid_order boolean")


@dataclass(frozen=True)
class Turn:
    """How one role is written: opening and closing strings, and whether it is trained on."""
    open: str
    close: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """Roles, the strings around them and the allowed order of turns.

    ``moves`` maps a state and a role to the next state; a role without a move is out of
    order and leaves the state as it is. A role that ``turns`` does not name is written as
    ``other_open``, its escaped name, ``other_name_end``, its text, ``other_close``.
    """
    turns: dict[str, Turn]
    moves: dict[tuple[str, str], str]
    start: str = "start"
    final: frozenset[str] = frozenset()
    other_open: str = "<|role|>"
    other_name_end: str = "<|text|>"
    other_close: str = "<|end|>"
    escape: str = "\\"
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        marks = {s for t in self.turns.values() for s in (t.open, t.close)}
        marks |= {self.other_open, self.other_name_end, self.other_close}
        object.__setattr__(self, "controls", tuple(sorted(marks, key=lambda s: (-len(s), s))))
        if any(len(s) < 2 or self.escape in s for s in marks):
            raise ValueError("control strings need two characters or more and no escape character")
        if any(s[k:] == s[:-k] for s in marks for k in range(1, len(s))):
            raise ValueError("a control string may not begin with its own ending")
        if len({t.open for t in self.turns.values()} | {self.other_open}) <= len(self.turns):
            raise ValueError("every role needs an opening string of its own")


INSTRUCTION_TEMPLATE = Template(
    turns={"system": Turn("<<SYS>>", "<</SYS>>"), "user": Turn("[INST]", "[/INST]"),
           "assistant": Turn("<s>", "</s>", loss=True)},
    moves={("start", "system"): "instructed", ("start", "user"): "asked",
           ("instructed", "user"): "asked", ("asked", "assistant"): "answered",
           ("answered", "user"): "asked"},
    final=frozenset({"answered"}))


def escape_text(text: str, template: Template) -> str:
    """``text`` with no control string left in it: escape characters are doubled, and each
    control string gets one after its first character."""
    text = text.replace(template.escape, template.escape * 2)
    return _control_pattern(template).sub(
        lambda m: m[0][0] + template.escape + m[0][1:], text)


def unescape_text(text: str, template: Template) -> str:
    """The inverse of ``escape_text``."""
    mark = re.escape(template.escape)
    return re.sub(f"{mark}({mark}?)", r"\1", text)


def _control_pattern(template: Template) -> re.Pattern:
    # Lookahead on all but the first character, so that control strings that overlap are
    # each broken up.
    return re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})"
                               for c in template.controls))


def turn_segments(role: str, text: str, template: Template) -> list[tuple[str, bool]]:
    """The (text, loss) segments of one turn."""
    turn = template.turns.get(role)
    body = escape_text(text, template)
    if turn is None:
        head = template.other_open + escape_text(role, template) + template.other_name_end
        return [(head, False), (body, False), (template.other_close, False)]
    return [(turn.open, False), (body, turn.loss), (turn.close, False)]


def read_turns(chunks: Iterable[str], template: Template) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of a formatted text that arrives in pieces."""
    closes = {t.open: (role, t.close) for role, t in template.turns.items()}
    closes[template.other_open] = (None, template.other_close)
    opens = sorted(closes, key=len, reverse=True)
    rest = ""
    for chunk in chunks:
        rest += chunk
        while rest:
            start = next((o for o in opens if rest.startswith(o)), None)
            if start is None:
                break
            role, close = closes[start]
            end = rest.find(close, len(start))
            if end < 0:
                break
            body, rest = rest[len(start):end], rest[end + len(close):]
            if role is None:
                name, _, body = body.partition(template.other_name_end)
                yield unescape_text(name, template), unescape_text(body, template)
            else:
                yield role, unescape_text(body, template)
    if rest:
        raise ValueError("formatted text ends inside a turn")


def format_conversations(turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE,
                         conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per text segment, in order within each partition.

    Rows of one conversation are sorted by turn, then role, then text, and streamed, so a
    conversation of any length takes constant memory. Null roles and texts count as empty;
    repeated rows are turns of their own; a null conversation id is one conversation.
    ``in_order`` tells whether the state machine allowed the turn, ``may_end`` whether the
    conversation may stop there. An empty table gives no rows.
    """
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"),
                        F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def segments(batches):
        current, state, index = object(), template.start, 0
        for batch in batches:
            out = []
            ids = [None if pd.isna(x) else int(x) for x in batch["conv_id"]]
            for conv, role, text in zip(ids, batch["role"], batch["text"]):
                if conv != current:
                    current, state, index = conv, template.start, 0
                move = template.moves.get((state, role))
                state = move or state
                for k, (piece, loss) in enumerate(turn_segments(role, text, template)):
                    out.append((conv, index, k, piece, loss, move is not None,
                                state in template.final))
                index += 1
            frame = pd.DataFrame(out, columns=["conv_id", "turn_index", "segment", "text",
                                               "loss", "in_order", "may_end"])
            yield frame.astype({"conv_id": "Int64"})

    return ordered.mapInPandas(segments, SEGMENT_SCHEMA)


class _Reader:
    """Reads one conversation back from its segments and keeps running digests."""

    def __init__(self, template: Template):
        self.template = template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0
        self.pending: list[str] = []
        self.valid, self.may_end = True, False

    def add(self, text: str, loss: bool, in_order: bool, may_end: bool, last: bool) -> None:
        self.chars += len(text)
        self.pending.append(text)
        self.valid &= in_order
        self.may_end = may_end
        if loss:
            plain = unescape_text(text, self.template)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        if last:
            for role, said in read_turns(["".join(self.pending)], self.template):
                self.n_turns += 1
                self.turns.update(f"{role}\n{said}\n".encode())
            self.pending = []

    def row(self, conv: int | None) -> tuple:
        return (conv, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars, bool(self.valid and self.may_end))


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE,
                         **columns: str) -> DataFrame:
    """Formats all conversations, reads the result back and returns one row for each:
    its turns, the digest of the turns, and length and digest of the text trained on."""
    segments = format_conversations(turns, template, **columns)

    def digests(batches):
        reader, current = None, None
        for batch in batches:
            out = []
            ids = [None if pd.isna(x) else int(x) for x in batch["conv_id"]]
            for conv, turn, k, text, loss, in_order, may_end in zip(
                    ids, batch["turn_index"], batch["segment"], batch["text"], batch["loss"],
                    batch["in_order"], batch["may_end"]):
                if reader is None or turn == 0 and k == 0:
                    if reader is not None:
                        out.append(reader.row(current))
                    reader, current = _Reader(template), conv
                reader.add(text, loss, in_order, may_end, last=k == 2)
            yield _digest_frame(out)
        if reader is not None:
            yield _digest_frame([reader.row(current)])

    return segments.mapInPandas(digests, DIGEST_SCHEMA)


def _digest_frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.strip().split()[0] for c in DIGEST_SCHEMA.split(",")]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
