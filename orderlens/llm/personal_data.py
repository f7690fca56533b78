"""Personal data in texts: fixed patterns, and a conditional random field for the rest.

The patterns find well-formed e-mail and IP addresses, card and phone numbers. A linear-chain
conditional random field over word shapes, trained from a small table of labelled tokens,
finds what they miss, such as a phone number run together with a card number. It decodes
every run of words with digits or at-signs in it; other words hold none of these kinds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCS = 2_000
Span = tuple[str, int, int]

AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Neighbouring words that each hold a digit or an at-sign.
RUN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:[ \t]++[^\s0-9@]*+[0-9@]\S*+)*+")
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From the at-sign backwards, so long words without one cost nothing.
    free = 0
    for m in AT.finditer(text):
        start = m.start()
        while start > free and LOCAL.match(text[start - 1]):
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and then by start."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37:
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


@dataclass
class Token:
    text: str
    start: int
    end: int


def tokenize(text: str, start: int, end: int) -> list[Token]:
    return [Token(m[0], *m.span()) for m in TOKEN.finditer(text, start, end)]


def _shape(token: str) -> str:
    if token[0].isdigit():
        n = len(token)
        return "9" * n if n <= 4 else "9-" + str(next(k for k in (7, 12, 15, 19, n) if n <= k))
    if token[0].isalpha():
        return ("X" if token.isupper() else "x") + str(min(len(token), 3))
    return token


def token_features(tokens: list[Token]) -> list[tuple[str, ...]]:
    """Word-shape features of each token: its own, its neighbours', and the gap before it."""
    shapes = ["^", *(_shape(t.text) for t in tokens), "$"]
    gaps = ["_"] + ["_" if a.end < b.start else "" for a, b in zip(tokens, tokens[1:])] + ["_"]
    return [(s, f"{gap}{s}", f"{before}{gap}|{s}", f"{s}|{after_gap}{after}")
            for before, s, after, gap, after_gap
            in zip(shapes, shapes[1:], shapes[2:], gaps, gaps[1:])]


class ShapeCrf:
    """A linear-chain conditional random field. Labels: outside, and for each kind the first
    token of a span and those after it."""

    labels = ("O", *(f"{edge}-{kind}" for kind in KINDS for edge in "BI"))

    def __init__(self, features: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.features, self.weights, self.moves = features, weights, moves

    @classmethod
    def train(cls, rows: list[tuple[list[tuple[str, ...]], list[int]]], rounds: int = 200,
              rate: float = 0.2, ridge: float = 1e-4) -> ShapeCrf:
        """Maximizes the likelihood of the labelled sequences ``rows`` by gradient ascent. Each
        step adds up the gradient over groups of them, so memory does not grow with their number."""
        names = {f: k for k, f in enumerate(sorted({f for seq, _ in rows for t in seq for f in t}))}
        size = len(cls.labels)
        crf = cls(names, np.zeros((len(names) + 1, size)), np.zeros((size + 1, size)))
        if not rows:
            return crf
        groups = []
        for part in _by_length(rows):
            ids, lengths = crf._pack([seq for seq, _ in part])
            gold = np.zeros(ids.shape[:2], int)
            for k, (_, tags) in enumerate(part):
                gold[k, :len(tags)] = tags
            groups.append((ids, lengths, gold))
        params = [crf.weights, crf.moves]
        squares = [np.zeros_like(p) for p in params]
        for _ in range(rounds):
            grad = [np.zeros_like(p) for p in params]
            for group in groups:
                crf._add_gradient(*group, *grad)
            for p, g, s in zip(params, grad, squares):
                g = g / len(rows) - ridge * p
                s += g * g
                p += rate * g / np.sqrt(s + 1e-10)
            crf.weights[-1] = 0  # features never seen
        return crf

    def _add_gradient(self, ids: np.ndarray, lengths: np.ndarray, gold: np.ndarray,
                      weights: np.ndarray, moves: np.ndarray) -> None:
        """Adds the gradient of the likelihood of some sequences to ``weights`` and ``moves``."""
        n, steps = ids.shape[:2]
        size = len(self.labels)
        live = np.arange(steps) < lengths[:, None]
        score = self.weights[ids].sum(2)
        alpha = np.zeros((n, steps, size))
        beta = np.zeros((n, steps, size))
        alpha[:, 0] = score[:, 0] + self.moves[-1]
        inner = self.moves[:-1]
        for t in range(1, steps):
            alpha[:, t] = score[:, t] + _logsum(alpha[:, t - 1, :, None] + inner, 1)
        for t in range(steps - 2, -1, -1):
            after = _logsum(inner + (score[:, t + 1] + beta[:, t + 1])[:, None], 2)
            beta[:, t] = np.where(live[:, t + 1, None], after, 0)
        norm = _logsum(alpha[np.arange(n), lengths - 1], 1)
        node = np.exp(alpha + beta - norm[:, None, None]) * live[..., None]
        error = (np.eye(size)[gold] * live[..., None]) - node
        for k in range(ids.shape[2]):
            np.add.at(weights, ids[..., k].ravel(), error.reshape(-1, size))
        moves[-1] += error[:, 0].sum(0)
        for t in range(1, steps):
            pair = np.exp(alpha[:, t - 1, :, None] + inner
                          + (score[:, t] + beta[:, t])[:, None] - norm[:, None, None])
            on = live[:, t]
            moves[:-1] -= pair[on].sum(0)
            np.add.at(moves, (gold[on, t - 1], gold[on, t]), 1)

    def _pack(self, seqs: list[list[tuple[str, ...]]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(s) for s in seqs])
        unknown = len(self.features)
        ids = np.full((len(seqs), lengths.max(), 4), unknown)
        for k, seq in enumerate(seqs):
            ids[k, :len(seq)] = [[self.features.get(f, unknown) for f in token] for token in seq]
        return ids, lengths

    def decode(self, seqs: list[list[tuple[str, ...]]], cells: int = 200_000) -> list[list[int]]:
        """The most likely labels of each sequence (Viterbi), many sequences at a time."""
        order = sorted(range(len(seqs)), key=lambda k: len(seqs[k]))
        out: list[list[int]] = [[] for _ in seqs]
        while order:
            longest = len(seqs[order[-1]])
            if not longest:
                break
            part = order[-max(1, cells // longest):]
            del order[-len(part):]
            part = [k for k in part if seqs[k]]
            ids, lengths = self._pack([seqs[k] for k in part])
            score = self.weights[ids].sum(2)
            best, back = score[:, 0] + self.moves[-1], np.zeros(score.shape, np.int8)
            ends = best.copy()
            for t in range(1, ids.shape[1]):
                total = best[:, :, None] + self.moves[:-1]
                back[:, t] = total.argmax(1)
                best = total.max(1) + score[:, t]
                ends[lengths == t + 1] = best[lengths == t + 1]
            tags = ends.argmax(1)
            for row, k in enumerate(part):
                tag, found = int(tags[row]), []
                for t in range(lengths[row] - 1, -1, -1):
                    found.append(tag)
                    tag = int(back[row, t, tag])
                out[k] = found[::-1]
        return out


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _by_length(rows: list[tuple[list, list[int]]], cells: int = 20_000) -> Iterator[list]:
    """``rows`` in groups of similar length, each of up to ``cells`` tokens once padded."""
    part: list = []
    for row in sorted(rows, key=lambda row: len(row[0])):
        if part and (len(part) + 1) * len(row[0]) > cells:
            yield part
            part = []
        part.append(row)
    if part:
        yield part


def label_tokens(text: str) -> list[tuple[list[tuple[str, ...]], list[int]]]:
    """Labelled token sequences of a text, from the personal data its patterns find. Runs
    with a malformed match in them say nothing certain and are left out."""
    spans = pattern_spans(text)
    rows = []
    for run in RUN.finditer(text):
        inside = [s for s in spans if s[1] < run.end() and s[2] > run.start()]
        loose = [m.span() for p in (PHONE, CARD) for m in p.finditer(text, *run.span())
                 if m.end() - m.start() >= 9]
        if any(not any(a <= s and e <= b for _, a, b in inside) for s, e in loose):
            continue
        tokens = tokenize(text, *run.span())
        tags = [0] * len(tokens)
        for kind, start, end in inside:
            own = [k for k, t in enumerate(tokens) if t.start >= start and t.end <= end]
            for k in own:
                tags[k] = ShapeCrf.labels.index(f"{'B' if k == own[0] else 'I'}-{kind}")
        rows.append((token_features(tokens), tags))
    return rows


def joined(rows: list[tuple[list, list[int]]]) -> list[tuple[list, list[int]]]:
    """``rows`` and each of them followed by the next: data that touches other data."""
    return rows + [(a + b, x + y) for (a, x), (b, y) in zip(rows, rows[1:]) if any(x) and any(y)]


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          sample_docs: int = SAMPLE_DOCS, max_tokens: int = 60) -> ShapeCrf:
    """Trains from the distinct labelled sequences of up to ``max_tokens`` tokens in up to
    ``sample_docs`` texts with digits, chosen by a hash of their id. The limits bound what is
    learned from; texts and sequences of any length are searched."""
    sample = docs.where(F.col(text_col).rlike("[0-9]")) \
        .select(F.xxhash64(F.col(id_col), F.lit(5)).alias("h"), F.col(id_col).alias("id")) \
        .orderBy("h", "id").limit(sample_docs).select("id").distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(sample), "id").where("text is not null").select("text")

    def label(batches):
        for batch in batches:
            rows = {(tuple(f), tuple(tags)) for t in batch["text"] for f, tags in label_tokens(t)
                    if len(f) <= max_tokens}
            yield pd.DataFrame({"features": [[list(t) for t in f] for f, _ in rows],
                                "tags": [list(tags) for _, tags in rows]})

    table = texts.mapInPandas(label, "features array<array<string>>, tags array<int>") \
        .distinct().orderBy("features", "tags").collect()
    return ShapeCrf.train(joined([([tuple(t) for t in r["features"]], list(r["tags"]))
                                  for r in table]))


def find_spans(crf: ShapeCrf, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that only the random field finds:
    the ones that touch no pattern span."""
    base = [pattern_spans(t) for t in texts]
    runs = [(k, tokenize(t, *m.span())) for k, t in enumerate(texts) for m in RUN.finditer(t)]
    more: list[list[Span]] = [[] for _ in texts]
    decoded = crf.decode([token_features(tokens) for _, tokens in runs])
    for (k, tokens), tags in zip(runs, decoded):
        at = 0
        while at < len(tags):
            end = at + 1
            if tags[at]:
                kind = (tags[at] - 1) // 2
                while end < len(tags) and tags[end] == 2 * kind + 2:
                    end += 1
                start, stop = tokens[at].start, tokens[end - 1].end
                if plausible(KINDS[kind], texts[k][start:stop]) and not any(
                        a < stop and start < b for _, a, b in base[k]):
                    more[k].append((KINDS[kind], start, stop))
            at = end
    return list(zip(base, more))


def plausible(kind: str, text: str) -> bool:
    """Whether a found span has the digits or signs without which its kind makes no sense;
    a number with a wrong check digit is no card."""
    digits = sum(c in "0123456789" for c in text)
    return {"email": "@" in text.strip("@"), "ip": text.count(".") == 3 and digits >= 4,
            "card": 16 <= digits <= 19 and luhn(re.sub("[^0-9]", "", text)), "phone": 7 <= digits <= 15}[kind]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in
                    sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2])))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts, and the spans of each text."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    crf = train(docs)

    def find(batches):
        for batch in batches:
            rows = []
            for base, more in find_spans(crf, list(batch["text"])):
                rows.append((*(sum(s[0] == kind for s in base) for kind in KINDS),
                             hashlib.sha256(_listed(base).encode()).hexdigest(),
                             _listed(base + more)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
              "base_sha256 string, spans string")


def masked(crf: ShapeCrf, text: Column) -> Column:
    """The text with each span of personal data replaced by the name of its kind."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        known = texts.fillna("")
        for text, (base, more) in zip(known, find_spans(crf, list(known))):
            parts, at = [], 0
            for kind, start, end in sorted(base + more, key=lambda s: (s[1], -s[2])):
                if start >= at:
                    parts += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]))
        return pd.Series(out, index=texts.index).where(texts.notna(), None)

    return mask(text)


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in their texts; null texts stay null."""
    return docs.withColumn(text_col, masked(train(docs, id_col, text_col), F.col(text_col)))
