"""Periodic runs against a search of all distances, word by word."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import periodic_runs
from orderlens.llm.periodic_runs import find_runs, run_digests


def all_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    smallest: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(min_length, 2 * q):
                    smallest.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, n, q) for (s, n), q in smallest.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9), st.integers(2, 7),
       st.lists(st.integers(0, 2), max_size=30), st.integers(2, 20))
def test_equals_a_search_of_all_distances(head, period, times, tail, min_length):
    words = head + (head[:period] or [0]) * times + tail
    assert find_runs(np.array(words, int), min_length) == all_runs(words, min_length)


@pytest.mark.parametrize("words,count", [
    (np.zeros(200_000, int), 1), (np.arange(200_000) % 37, 1),
    (np.concatenate([np.zeros(20_000, int), [1], np.zeros(20_000, int)]), 2)])
def test_very_long_repeating_texts(words, count):
    assert len(find_runs(words)) == count


def reference_row(text: str | None) -> tuple:
    """The digest row of one text, computed word by word."""
    words = (text or "").encode().split()
    runs = all_runs(words, 12)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    s, n, q = max(runs, key=lambda r: (r[1], -r[0], -r[2])) if runs else (None,) * 3
    return (len(runs), s, n, q, n and 1000 * n // q, hashlib.sha256(lines.encode()).hexdigest(),
            hashlib.sha256(kept).hexdigest())


def test_documents_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 50)
    same = "la la la la la la la la la la la la end"
    texts = [None, "", " \t\n", "one", same, same, "é ü x " * 9, "a b c " * 5 + "a b d " * 5,
             "x " * 11, "x " * 12, "start " + "one two three four " * 400]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, same, None), (2**60 + 1, same, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [tuple(r) for r in run_digests(docs).collect()]
    assert sorted(got, key=str) == sorted(((i, *reference_row(t)) for i, t, _ in rows), key=str)
    assert run_digests(docs.limit(0)).collect() == []
