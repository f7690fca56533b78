"""Removal of passages that recur anywhere in a corpus, byte for byte.

A passage is a window of ``length`` bytes. Windows are sorted into groups of equal ones by
passes over ever longer parts of them, most significant first, and a window leaves as soon
as its part is unique:

1. the part of a window with the smallest hash, which neighbouring windows share, so that
   they travel as one run;
2. all bytes of such a run: runs found twice are repeated as a whole;
3. the whole window, for the runs at the edge of a repeated passage.

What still has company after the last pass is exactly the repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.sized_join import join_ids
from orderlens.session import stage_table

LENGTH = 200
_MAX_RUN = 1 << 15
_RNG = np.random.default_rng(17)
_BYTES = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _MIX, _OWN = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text needed."""
    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 17)
            steps = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            for s in steps:
                s[0] = 1
            cls.up, cls.down = (np.cumprod(s) for s in steps)
        return cls.up[:n], cls.down[:n]


def window_hashes(text: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of every window of ``length`` bytes, in time linear in the text."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < length:
        return np.zeros(0, np.uint64)
    up, down = _Powers.of(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up, out=total[1:])
    h = (total[length:] - total[:-length]) * down[:len(data) - length + 1]
    h ^= h >> np.uint64(29)
    h *= _MIX
    return h ^ (h >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, least: Callable) -> np.ndarray:
    step = 1
    while step * 2 <= width:
        values = least(values[:-step], values[step:])
        step *= 2
    return least(values[:len(values) - (width - step)], values[width - step:]) \
        if step < width else values


def window_runs(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows whose smallest part is the same: hash of the part, first
    window, number of windows, and whether the part recurs within the text nearby."""
    part = max(1, length * 16 // 25)
    width = length - part + 1
    parts = window_hashes(text, part)
    if len(parts) < width:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none.astype(bool)
    low = _sliding(parts, width, np.minimum)
    start = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    count = np.diff(np.r_[start, len(low)])
    if count.max() > _MAX_RUN:
        start = np.concatenate([np.arange(s, s + n, _MAX_RUN) for s, n in zip(start, count)])
        count = np.diff(np.r_[start, len(low)])
    # A part is chosen where it is the smallest of some window around it.
    edge = np.zeros(width - 1, np.uint64)
    most = _sliding(np.concatenate([edge, low, edge]), width, np.maximum)
    chosen = parts[parts == most]
    key = low[start]
    again = np.isin(key, chosen[1:][chosen[1:] == chosen[:-1]])
    return key, start, count, again


def _recurring(texts: DataFrame, keys_of: Callable) -> DataFrame:
    """(doc_id, start, count) of the runs whose key occurs more than once in all texts.

    ``keys_of`` gives the keys, runs and known repeats of one row. Within a batch of documents
    equal keys are found at once, and only one row tells other batches about them, so a key
    that very many documents have never gathers their rows in one task.
    """
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [keys_of(row) for row in batch.itertuples(index=False)]
            if not parts:
                continue
            key, start, count, again = (np.concatenate(x) for x in zip(*parts))
            doc = np.repeat(batch["doc_id"].to_numpy(), [len(p[0]) for p in parts])
            where = start << 16 | count
            unique, place, times = np.unique(key, return_inverse=True, return_counts=True)
            known = again | (times[place] > 1)
            told = np.unique(key[known])
            own = (where.astype(np.uint64) * _OWN ^ doc.astype(np.uint64)) * _MIX
            yield pd.DataFrame({"key": np.where(known, own, key).view(np.int64), "doc_id": doc,
                                "place": np.where(known, ~where, where)})
            yield pd.DataFrame({"key": told.view(np.int64), "doc_id": 0, "place": _NEWS})

    rows = texts.mapInPandas(emit, "key long, doc_id long, place long")
    several = F.expr("count(*) over (partition by key)") > 1
    place = F.when(F.col("place") < 0, F.bitwise_not("place")).otherwise(F.col("place"))
    return rows.withColumn("several", several) \
        .where(f"place != {_NEWS} and (place < 0 or several)") \
        .select("doc_id", F.shiftright(place, 16).alias("start"),
                place.bitwiseAND(0xFFFF).alias("count"))


_NEWS = (1 << 62)


def _listed(runs: DataFrame) -> DataFrame:
    """The runs of each document in one row."""
    return stage_table(_collected(runs))


def _collected(runs: DataFrame) -> DataFrame:
    packed = F.shiftleft("start", 16) + F.col("count")
    return runs.groupBy("doc_id").agg(F.sort_array(F.collect_list(packed)).alias("runs"))


def _unpack(runs) -> tuple[np.ndarray, np.ndarray]:
    runs = np.array([] if runs is None else runs, np.int64)
    return runs >> 16, runs & 0xFFFF


def repeated_runs(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, stretches) for documents with repeated windows: the stretches of bytes that
    these cover, apart and in order, each as its start and, in the low 32 bits, its end."""
    def parts(row):
        return window_runs(row.text.encode(), length)

    shared = _listed(_recurring(texts, parts))

    def contents(batches):
        for batch in batches:
            out = []
            for doc, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
                text = text.encode()
                key, start, _, again = window_runs(text, length)
                first, count = _unpack(runs)
                at = np.searchsorted(start, first)
                for k, a, s, n in zip(key[at].view(np.int64).tolist(), again[at].tolist(),
                                      first.tolist(), count.tolist()):
                    out.append((k, xxhash.xxh3_64_intdigest(text[s:s + n + length - 1]) - 2**63,
                                doc, s, n, a))
            yield pd.DataFrame(out, columns=["key", "content", "doc_id", "start", "count", "again"])

    # Most documents have such runs, so this list is never short: both sides are shuffled.
    runs = stage_table(texts.join(shared.hint("shuffle_hash"), "doc_id").mapInPandas(
        contents, "key long, content long, doc_id long, start long, count long, again boolean"))
    place = F.struct("doc_id", "start")
    equal = runs.groupBy("key", "content").agg(F.count("*").alias("times"), F.min(place).alias("first"))
    other = equal.groupBy("key").agg(F.count("*").alias("kinds"))
    equal = stage_table(equal.join(other, "key").where("times > 1 or kinds > 1"))
    judged = stage_table(runs.join(equal, ["key", "content"], "left").select(
        "doc_id", "start", "count", (F.coalesce("times", F.lit(1)) > 1).alias("whole"),
        # Equal runs are compared with the rest of their group once.
        (((F.coalesce("times", F.lit(1)) == 1) | (F.col("first") == place))
         & (F.col("again") | (F.coalesce("kinds", F.lit(1)) > 1))).alias("open")))

    def windows(row):
        hashes = window_hashes(row.text.encode(), length)
        start, count = _unpack(row.runs)
        at = np.repeat(start - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        return hashes[at], at, np.ones(len(at), np.int64), np.zeros(len(at), bool)

    edges = _recurring(join_ids(texts, _listed(judged.where("open")), "doc_id", "inner"), windows)

    @F.pandas_udf("array<long>")
    def merged(lists: pd.Series) -> pd.Series:
        out = []
        for runs in lists:
            start, count = _unpack(runs)
            end = np.maximum.accumulate(start + count + length - 1)
            new = np.r_[True, start[1:] > end[:-1]]
            out.append(start[new] << 32 | end[np.r_[new[1:], True]])
        return pd.Series(out)

    found = judged.where("whole").select("doc_id", "start", "count").unionByName(edges)
    return stage_table(_collected(found).select("doc_id", merged("runs").alias("stretches")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its bytes, how many of them lie in a repeated window, in how many
    stretches, and the digest of the bytes that stay. ``with_text`` adds these as ``kept``.

    A window counts as repeated if an equal one starts anywhere else, in the same document
    too; all are judged on the texts as they came. A null text counts as empty. Every row is
    a document of its own, so rows repeated in full are copies of each other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.xxhash64(F.col(id_col), text).alias("doc_id"), text.alias("text"),
                        F.col(id_col).cast("long").alias("id"))
    found = repeated_runs(texts, length)
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text

    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text, stretches in zip(batch["id"], batch["text"], batch["stretches"]):
                text, parts, at = text.encode(), [], 0
                spans = [] if stretches is None else [divmod(int(x), 1 << 32) for x in stretches]
                for start, end in spans:
                    parts.append(text[at:start])
                    at = end
                kept = b"".join([*parts, text[at:]])
                row = (doc, len(text), len(text) - len(kept), len(spans),
                       hashlib.sha256(kept).hexdigest())
                rows.append((*row, kept) if with_text else row)
            yield pd.DataFrame(rows, columns=names)

    return join_ids(texts, found, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
             + ", kept binary" * with_text)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without the passages of 200 bytes or more that occur elsewhere."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
