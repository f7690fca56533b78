"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms are words that labelled toxic texts use in many contexts and clean texts do not. The
lexicon is a trie; its intersection with the Levenshtein automata of its terms is walked
word by word and built as far as texts need it. Each hit is weighed by its context: a term
inside quotation marks, with no other hit near it, reports abuse rather than being it.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_DOCS = 4_000         # labelled documents of each label to learn from
MIN_FUZZY_LENGTH = 5        # shorter terms must be spelled right
CONTEXT_WORDS = 8           # words on each side that count as a hit's context
QUOTED_WEIGHT = 0.25
FUZZY_WEIGHT = 0.5
THRESHOLD = 0.7
WORD = re.compile(r"\w+")
QUOTES = re.compile(r"\"[^\"\n]+\"|“[^“”\n]+”|«[^«»\n]+»|„[^„“”\n]+[“”]")  # within a line, of any length


class FuzzyLexicon:
    """Terms, matched with up to one edit. Keeps the automaton's states built so far."""

    def __init__(self, terms: list[str]):
        self.terms = sorted(set(terms))
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]  # 0 no term, 1 exact only, 2 one edit allowed
        for term in self.terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append(0)
                node = self.children[node][c]
            self.ends[node] = 2 if len(term) >= MIN_FUZZY_LENGTH else 1
        self._reset()

    def _reset(self) -> None:
        self.ids: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[int] = []
        self._state(frozenset())           # state 0: no term can follow any more
        self.start = self._state(self._close({(0, 0)}))

    def _close(self, places: set[tuple[int, int]]) -> frozenset:
        """Adds the places reached by leaving out one letter of a term."""
        skipped = {(child, 1) for node, edits in places if edits == 0
                   for child in self.children[node].values()}
        places = places | skipped
        return frozenset((n, e) for n, e in places if e == 0 or (n, 0) not in places)

    def _state(self, places: frozenset) -> int:
        if places not in self.ids:
            self.ids[places] = len(self.states)
            self.states.append(places)
            self.moves.append({})
            exact = any(e == 0 and self.ends[n] for n, e in places)
            near = any(e == 1 and self.ends[n] == 2 for n, e in places) or any(
                e == 0 and self.ends[c] == 2 for n, e in places for c in self.children[n].values())
            self.accepts.append(2 if exact else 1 if near else 0)
        return self.ids[places]

    def _move(self, state: int, c: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            child = self.children[node].get(c)
            if child is not None:
                after.add((child, edits))
            if edits == 0:
                after.add((node, 1))                                            # extra letter
                after |= {(other, 1) for other in self.children[node].values()}  # wrong letter
        self.moves[state][c] = found = self._state(self._close(after))
        return found

    def match(self, word: str) -> int:
        """2 for a term, 1 for a word one edit away from one, else 0."""
        if len(self.states) > 200_000:
            self._reset()
        state, moves = self.start, self.moves
        for c in word:
            after = moves[state].get(c)
            state = self._move(state, c) if after is None else after
            if not state:
                return 0
        return self.accepts[state]


@dataclass
class ToxicityModel:
    lexicon: FuzzyLexicon
    weights: np.ndarray = field(default_factory=lambda: np.array([-3.0, 6.0, 0.0]))

    def features(self, text: str | None) -> tuple[float, float]:
        """Weighed hits of all terms in a text, and of misspelled ones alone: these count for
        less where clean labelled texts have them too."""
        text = (text or "").lower()
        match = self.lexicon.match
        found = {w: kind for w in set(WORD.findall(text)) if (kind := match(w))}
        if not found:
            return 0.0, 0.0
        hits, seen = [], set()  # a misspelled term counts once: rare words may recur too
        for k, m in enumerate(WORD.finditer(text)):
            if m[0] in found and (found[m[0]] == 2 or m[0] not in seen):
                hits.append((k, m.start(), found[m[0]]))
                seen.add(m[0])
        quotes = [m.span() for m in QUOTES.finditer(text)]
        total, at = [0.0, 0.0, 0.0], 0
        for i, (k, start, kind) in enumerate(hits):
            while at < len(quotes) and quotes[at][1] <= start:
                at += 1
            quoted = at < len(quotes) and quotes[at][0] < start
            near = (i > 0 and k - hits[i - 1][0] <= CONTEXT_WORDS
                    or i + 1 < len(hits) and hits[i + 1][0] - k <= CONTEXT_WORDS)
            total[kind] += QUOTED_WEIGHT if quoted and not near else 1.0
        return math.log1p(total[2] + FUZZY_WEIGHT * total[1]), math.log1p(total[1])

    def score(self, terms: np.ndarray, fuzzy: np.ndarray) -> np.ndarray:
        bias, a, b = self.weights
        return 1 / (1 + np.exp(-(bias + a * terms + b * fuzzy)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.0005) -> np.ndarray:
    """Weights of a ridge-regularized logistic regression, by Newton's method. Both classes
    count alike; hits never speak for a clean text, and misspelling never for a toxic one."""
    x = np.column_stack([np.ones(len(x)), x])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([0.1] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty,
                               x.T @ (share * (y - p)) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return np.array([w[0], max(w[1], 0.0), min(w[2], 0.0)])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learns terms and weights from up to ``sample_docs`` documents of each label.

    A term must occur in far more different contexts of toxic texts than chance allows, and
    in next to none of clean ones, however short it is; counting contexts, not documents, keeps the words of a
    text with many copies out. Without labels of both kinds every score is low.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")) \
        .where("id is not null and toxic in (0, 1)")
    chosen = None
    for label in (0, 1):  # two bounded lists of ids, small enough to send to every task
        part = marks.where(F.col("toxic") == label).orderBy(F.xxhash64("id", F.lit(3)), "id") \
            .limit(sample_docs)
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(chosen), "id").select("text", "toxic").where("text is not null").cache()
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}

    def contexts(batches):
        for batch in batches:
            rows = set()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = ["", *WORD.findall(text.lower()), ""]
                rows.update((w, crc32(f"{a} {b}".encode()), toxic)
                            for a, w, b in zip(words, words[1:], words[2:]))
            yield pd.DataFrame(list(rows), columns=["word", "context", "toxic"])

    counted = sample.mapInPandas(contexts, "word string, context long, toxic int") \
        .groupBy("word").agg(F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("context")))
                             .alias("toxic"),
                             F.count(F.when(F.col("toxic") == 0, 1)).alias("clean"))
    base = size.get(1, 0) / max(1, sum(size.values()))
    if not 0 < base < 1:
        sample.unpersist()
        return ToxicityModel(FuzzyLexicon([]))
    evidence = F.col("toxic") * -math.log(base)
    terms = [r["word"] for r in counted.where((evidence >= 12) & (F.col("clean") <= 0.02 * F.col("toxic")))
             .orderBy(F.desc("toxic"), "word").collect()]
    model = ToxicityModel(FuzzyLexicon(terms))
    seen = sample.select("toxic", hits(model, F.col("text")).alias("hit")) \
        .select("toxic", "hit.terms", "hit.fuzzy").toPandas()
    sample.unpersist()
    model.weights = _fit_logistic(seen[["terms", "fuzzy"]].to_numpy(), seen["toxic"].to_numpy())
    return model


def hits(model: ToxicityModel, text):
    """Column (terms, fuzzy, score) of a text column; null and empty texts have no hits."""
    terms, weights = model.lexicon.terms, model.weights
    own: list[ToxicityModel] = []  # built once in each worker: the automaton grows with use

    @F.pandas_udf("terms double, fuzzy double, score double")
    def rate(texts: pd.Series) -> pd.DataFrame:
        if not own:
            own.append(ToxicityModel(FuzzyLexicon(terms), weights))
        found = np.array([own[0].features(t) for t in texts], float).reshape(-1, 2)
        return pd.DataFrame({"terms": found[:, 0], "fuzzy": found[:, 1],
                             "score": own[0].score(found[:, 0], found[:, 1])})

    return rate(text)


def held_out(id_col: str = "doc_id"):
    """One document in three, by a checksum of its id, never used for learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text in ``documents``, learned from labels not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = train(docs, labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"),
                       hits(model, F.col("text")).alias("hit")) \
        .select("doc_id", "held_out", "hit.score",
                (F.col("hit.score") >= THRESHOLD).cast("int").alias("predicted"))
