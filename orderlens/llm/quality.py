"""Text quality scores from a generalised additive model with pairwise interactions.

A few measures of a text (capitals, symbols, repeated words and lines, how well it compresses) are
cut into bins. The model is one lookup table per measure and one per chosen pair of measures; a
score adds up the entries that a text falls into, so every score can be explained. The tables are
learned by boosting: measure after measure, in turn, a tree of up to three leaves is fitted to what
is still unexplained and added to that measure's table with a small weight; then the pairs that
explain most of the rest get theirs the same way.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_DOCS = 4_000   # labelled documents of each label to learn from
THRESHOLD = 0.3
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1

FEATURES = ["length", "capitals", "symbols", "exclamations", "digits", "word_length", "short_words",
            "distinct_words", "top_word", "adjacent_repeats", "line_words", "repeated_lines", "compressed"]

# The kind of each byte: capital, small letter (or part of any letter beyond ASCII), digit, mark of
# ordinary prose, exclamation, white space, other symbol.
_CAPITAL, _SMALL, _DIGIT, _PROSE, _EXCLAIM, _SPACE, _SYMBOL = range(7)
_KIND = np.full(256, _SYMBOL)
_KIND[128:] = _SMALL
for _kind, _members in ((_CAPITAL, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (_SMALL, b"abcdefghijklmnopqrstuvwxyz"),
                        (_DIGIT, b"0123456789"), (_PROSE, b".,;:?'\"()-"), (_EXCLAIM, b"!"),
                        (_SPACE, b" \t\n\x0b\f\r")):
    _KIND[list(_members)] = _kind


def measures(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all 0 for one that is null or blank."""
    data = (text or "").encode()
    words = data.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=7)
    visible = len(data) - kinds[_SPACE]
    lines = [line for line in data.split(b"\n") if line.strip()]
    counts = Counter(words)
    n = len(words)
    return [np.log1p(n), kinds[_CAPITAL] / max(1, kinds[_CAPITAL] + kinds[_SMALL]), kinds[_SYMBOL] / visible,
            kinds[_EXCLAIM] / n, kinds[_DIGIT] / visible, visible / n, sum(len(w) < 4 for w in words) / n,
            len(counts) / n, max(counts.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
            np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines), len(zlib.compress(data, 1)) / len(data)]


def _split(gain_of, g: np.ndarray, h: np.ndarray, low: int, high: int) -> tuple[float, int]:
    """The best (gain, cut) of the bins ``low`` to ``high - 1`` into two parts."""
    if high - low < 2:
        return 0.0, low
    left_g, left_h = np.cumsum(g[low:high])[:-1], np.cumsum(h[low:high])[:-1]
    all_g, all_h = g[low:high].sum(), h[low:high].sum()
    gains = gain_of(left_g, left_h) + gain_of(all_g - left_g, all_h - left_h) - gain_of(all_g, all_h)
    best = int(gains.argmax())
    return float(gains[best]), low + best + 1


def _leaf_gain(g, h):
    return g * g / (h + 1.0)


def _small_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A step function over the bins with up to three levels, fitted to gradient and weight sums."""
    cuts = [0, len(g)]
    for _ in range(2):
        gain, cut = max(_split(_leaf_gain, g, h, a, b) for a, b in zip(cuts, cuts[1:]))
        if gain <= 1e-9:
            break
        cuts = sorted([*cuts, cut])
    out = np.empty(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = -g[a:b].sum() / (h[a:b].sum() + 1.0)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The gain of the best cut of a pair's table into four parts, and the fitted levels."""
    corner_g, corner_h = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    parts = [_corners(corner_g), _corners(corner_h)]
    gains = sum(_leaf_gain(a, b) for a, b in zip(*parts))
    x, y = np.unravel_index(int(gains.argmax()), gains.shape)
    levels = [-a[x, y] / (b[x, y] + 1.0) for a, b in zip(*parts)]
    out = np.empty(g.shape)
    out[:x + 1, :y + 1], out[:x + 1, y + 1:], out[x + 1:, :y + 1], out[x + 1:, y + 1:] = levels
    return float(gains.max() - _leaf_gain(g.sum(), h.sum())), out


def _corners(sums: np.ndarray) -> list[np.ndarray]:
    """Totals of the four parts for every cut, from the sums up to each corner."""
    first = sums[:-1, :-1]
    top, left = sums[:-1, -1:] - first, sums[-1:, :-1] - first
    return [first, top, left, sums[-1, -1] - first - top - left]


@dataclass
class AdditiveModel:
    """Cut points and lookup tables; an input's score is the sum of its entries."""
    cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measures."""
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[k], x[:, k], side="right")]
        coarse = [np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(self.pair_cuts)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _cut_points(x: np.ndarray, bins: int) -> np.ndarray:
    """Values that part a column into up to ``bins`` bins of about equal size."""
    found = np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], method="higher")) if len(x) else []
    return np.asarray(found, float)


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None) -> AdditiveModel:
    """Learns the tables from measures ``x`` and labels ``y`` (0 or 1)."""
    weight = np.ones(len(y)) if weight is None else weight
    share = np.clip((weight * y).sum() / max(weight.sum(), 1e-9), 0.01, 0.99) if len(y) else 0.5
    cuts = [_cut_points(c, BINS) for c in x.T]
    coarse = [_cut_points(c, PAIR_BINS) for c in x.T]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts],
                          coarse, {})
    if len(set(y)) < 2:
        return model
    at = [np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(cuts)]
    pair_at = [np.searchsorted(c, x[:, k], side="right") for k, c in enumerate(coarse)]
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return weight * (p - y), weight * p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            g, h = slopes()
            step = RATE * _small_tree(np.bincount(at[k], g, len(table)), np.bincount(at[k], h, len(table)))
            table += step
            total += step[at[k]]

    def pair_tree(a: int, b: int) -> tuple[float, np.ndarray]:
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        cell = pair_at[a] * shape[1] + pair_at[b]
        return _quadrants(*[np.bincount(cell, s, shape[0] * shape[1]).reshape(shape) for s in slopes()])

    able = [k for k, c in enumerate(coarse) if len(c)]
    ranked = sorted(combinations(able, 2), key=lambda ab: -pair_tree(*ab)[0])[:PAIRS]
    model.pairs = {(a, b): np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1)) for a, b in ranked}
    for _ in range(ROUNDS // 3):
        for (a, b), table in model.pairs.items():
            step = RATE * pair_tree(a, b)[1]
            table += step
            total += step[pair_at[a], pair_at[b]]
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample_docs: int = SAMPLE_DOCS) -> AdditiveModel:
    """A model learned from up to ``sample_docs`` documents of each label.

    The sample is drawn by a hash of the id, so it does not follow the order of the rows. Both
    labels count alike, however rare one is. Labels other than 0 and 1 and null ids are passed
    over; without labels of both kinds all texts score the same.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)")
    chosen = None
    for label in (0, 1):  # two bounded lists of ids, small enough to send to every task
        part = marks.where(F.col("label") == label).orderBy(F.xxhash64("id", F.lit(5)), "id").limit(sample_docs)
        chosen = part if chosen is None else chosen.unionByName(part)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t) for t in texts], dtype=object)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(chosen), "id").select("label", measured("text").alias("x")).toPandas()
    # In a fixed order, so that sums and with them the model do not depend on the tasks.
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort([*x.T, rows["label"]])
    x, y = x[order], rows["label"].to_numpy()[order]
    share = np.array([max(1, (y == label).sum()) for label in (0, 1)])
    return fit(x, y, (len(y) / 2 / share)[y] if len(y) else None)


def quality(model: AdditiveModel, text: Column | str) -> Column:
    """The score of a text column, from 0 to 1; null and blank texts score alike."""
    @F.pandas_udf("double")
    def rate(texts: pd.Series) -> pd.Series:
        found = np.array([measures(t) for t in texts], float).reshape(-1, len(FEATURES))
        return pd.Series(model.score(found))

    return rate(text)


def held_out(id_col: str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, never used for learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every text in ``documents``, learned from labels that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = train(docs, labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality(model, "text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
