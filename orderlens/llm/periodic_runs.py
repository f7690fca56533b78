"""Periodic runs: stretches of words that repeat at a fixed distance, found exactly.

Each word is compared with its earlier occurrences. One at a distance of d words opens a diagonal
whose match length grows as long as words equal those d before them; a diagonal that ends long
enough is a run. As a run at distance d matches for d words at least, occurrences are looked up by
sequences of words half that long or longer, not by single words. Frequent words then open next to
no diagonals, and a text that repeats throughout does not open one for every pair of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
WORDS_AT_ONCE = 1_000_000  # short texts are searched together, up to so many words


def _longer_keys(keys: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Numbers for the sequences of ``wanted`` words, from those for sequences of ``size``: equal
    numbers mean equal sequences, and -1 stands for any sequence that occurs once."""
    while size < wanted:
        step = min(size, wanted - size)
        first, second = keys[:max(0, len(keys) - step)], keys[step:]
        at = np.flatnonzero((first >= 0) & (second >= 0))
        keys = np.full(len(first), -1)
        if len(at):
            second = second[at]
            _, number, count = np.unique(first[at] * (second.max() + 1) + second,
                                         return_inverse=True, return_counts=True)
            recurs = count[number] > 1
            keys[at[recurs]] = number[recurs]
        size += step
    return keys


def _diagonals(words: np.ndarray, keys: np.ndarray, size: int, low: int, high: int,
               min_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, distance) of the diagonals at distances ``low`` to ``high - 1`` that match long
    enough for a run; ``keys`` number the sequences of ``size`` words."""
    before_word = np.concatenate([[-1], words[:-1]])
    at = np.flatnonzero(keys >= 0)
    at = at[np.argsort(keys[at], kind="stable")]  # occurrences of a sequence follow each other
    first = np.concatenate([[True], keys[at[1:]] != keys[at[:-1]]])
    last = np.full(len(keys), -1)   # the occurrence before this one
    last[at[1:]] = np.where(first[1:], -1, at[:-1])
    # The nearest earlier occurrence that follows another word than this one does.
    turn = first | np.concatenate([[True], before_word[at[1:]] != before_word[at[:-1]]])
    begin = np.maximum.accumulate(np.where(turn, np.arange(len(at)), 0))
    other = np.full(len(keys), -1)
    other[at] = np.where(first[begin], -1, at[begin - 1])
    here, there = at, last[at]
    while True:
        near = (there >= 0) & (here - there < high)
        here, there = here[near], there[near]
        if not len(here):
            return
        # After equal words, the diagonal has begun earlier.
        begins = before_word[here] != before_word[there]
        distance = here - there
        wanted = begins & (distance >= low)
        i, j, d = here[wanted], there[wanted], distance[wanted]
        rest = np.maximum(d, min_length - d) - size
        inside = i + rest < len(keys)
        i, j, d, rest = i[inside], j[inside], d[inside], rest[inside]
        matches = (keys[i + rest] >= 0) & (keys[i + rest] == keys[j + rest])
        yield j[matches], d[matches]
        there = np.where(begins, last[there], other[there])


def _match_end(words: np.ndarray, start: int, distance: int) -> int:
    """The first place after ``start + distance`` whose word differs from that ``distance`` before."""
    at, step = start + distance, 64
    while at < len(words):
        stop = min(at + step, len(words))
        differs = words[at:stop] != words[at - distance:stop - distance]
        if differs.any():
            return at + int(differs.argmax())
        at, step = stop, step * 2
    return len(words)


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) among ``words``, numbers from 0, by start, then period.

    A run has the smallest period q of its words, holds ``min_length`` and 2 * q words or more,
    and no neighbouring word continues it.
    """
    words = np.asarray(words, np.int64)
    starts, distances = [], []
    # Two keys must cover what a run matches at least, at any distance of a level.
    low, high, size = 1, min_length // 2 + 1, (min_length + 1) // 2
    keys = np.where(np.bincount(words)[words] > 1, words, -1) if len(words) else words
    keys = _longer_keys(keys, 1, size)
    while (keys >= 0).any():
        for start, distance in _diagonals(words, keys, size, low, high, min_length):
            starts.append(start)
            distances.append(distance)
        keys = _longer_keys(keys, size, high)
        low, high, size = high, 2 * high, high
    if not starts:
        return []
    start, distance = np.concatenate(starts), np.concatenate(distances)
    runs, known, current = [], [], -1
    for k in np.lexsort((distance, start)):
        s, q = int(start[k]), int(distance[k])
        if s != current:
            current, known = s, []
        # A multiple of a period that spans it: the same run again.
        if not any(q % p == 0 and end >= s + 2 * q for end, p in known):
            end = _match_end(words, s, q)
            known.append((end, q))
            runs.append((s, end - s, q))
    return runs


def _groups(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of up to ``WORDS_AT_ONCE`` words or one text."""
    group, size = [], 0
    for text in texts:
        words = (text or "").encode().split()  # at ASCII white space only
        if group and size + len(words) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def _group_runs(group: list[list[bytes]], min_length: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text. Every text numbers its words anew, so none match across texts."""
    numbers, base = [], 0
    for words in group:
        known: dict[bytes, int] = {}
        number = known.setdefault
        numbers.append(np.array([number(w, len(known)) for w in words], np.int64) + base)
        base += len(known)
    ends = np.cumsum([len(n) for n in numbers])
    found: list[list[tuple[int, int, int]]] = [[] for _ in group]
    for start, length, period in find_runs(np.concatenate(numbers), min_length):
        k = int(np.searchsorted(ends, start, side="right"))
        found[k].append((start - int(ends[k]) + len(numbers[k]), length, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside runs and the first period of each run, joined by one space."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) for every row of ``docs``, its id as it was.

    ``runs`` lists (start, length, period) in words, by start, then period; ``collapsed`` is the
    text with one period of each run left and single spaces between words, which end at ASCII
    white space. Texts of any length are searched whole. Null and blank texts have no runs and an
    empty collapsed text; repeated rows and null ids give a row each, and an empty table gives
    none. Other columns of ``docs`` are not looked at.
    """
    @F.pandas_udf("starts array<bigint>, lengths array<bigint>, periods array<bigint>, text string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in _groups(texts):
            for words, runs in zip(group, _group_runs(group, min_length)):
                rows.append((*np.array(runs, np.int64).reshape(-1, 3).T, collapse(words, runs).decode()))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "text"])

    found = docs.select(F.col(id_col), search(F.col(text_col)).alias("found"))
    runs = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"),
                        F.col("found.periods").alias("period"))
    return found.select(id_col, runs.alias("runs"), F.col("found.text").alias("collapsed"))


def run_digests(docs: DataFrame, **options) -> DataFrame:
    """One row per document: how many runs it has, the longest, and digests of all runs and of
    the collapsed text. Of equally long runs the first one counts, then the shortest period."""
    rows = periodic_runs(docs, **options)
    id_col = rows.columns[0]
    best = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, "
                  "-r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    found = rows.select(id_col, F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return found.select(
        id_col, "n_runs", (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
