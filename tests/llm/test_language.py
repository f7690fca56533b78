"""Language filters: masks against exact n-gram sets, many languages, and filling in languages."""

from __future__ import annotations

import random

import numpy as np

from orderlens.llm import language
from orderlens.llm.language import LanguageFilter, letter_grams, train_filter, with_languages


def test_masks_hold_every_language_that_has_an_ngram():
    rng = np.random.default_rng(1)
    owned = [rng.integers(0, 2**63, 300, dtype=np.uint64) for _ in range(70)]
    owned[69] = np.concatenate([owned[69], owned[2][:50]])
    grams, owners = np.concatenate(owned), np.repeat(np.arange(70), [len(o) for o in owned])
    found = LanguageFilter.build([f"l{k}" for k in range(70)], grams, owners).masks(grams)
    sets = [set(o.tolist()) for o in owned]
    false = 0
    for gram, masks in zip(grams.tolist(), found):
        for k in range(70):
            says = bool(int(masks[k // 64]) >> (k % 64) & 1)
            assert says or gram not in sets[k]   # a filter never misses
            false += says and gram not in sets[k]
    assert false < 0.001 * len(grams) * 70


def test_slices_end_between_words(monkeypatch):
    text = " ".join(["straße", "river", "boat"] * 40)
    whole = np.unique(np.concatenate(list(letter_grams(text))))
    monkeypatch.setattr(language, "_SLICE", 50)
    assert set(np.unique(np.concatenate(list(letter_grams(text)))).tolist()) <= set(whole.tolist())


def test_seventy_languages_and_missing_labels(spark):
    rng = random.Random(2)
    words = {k: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for k in range(70)}
    rows = [(k * 10 + i, " ".join(rng.choices(words[k], k=30)), f"l{k}" if i else None) for k in words for i in range(5)]
    docs = spark.createDataFrame([*rows, (9001, "123 !", None), (9002, None, "l1"), (None, rows[0][1], None)],
                                 "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang"] for r in with_languages(docs).collect()}
    assert len(got) == 351 and all(got[i] == f"l{i // 10}" for i, _, _ in rows) and got[None] == "l0"
    plain = docs.withColumn("lang", docs["lang"].substr(100, 1)).where("lang is null")
    assert {r["lang"] for r in with_languages(plain).collect()} <= {None}
    assert with_languages(docs.limit(0)).collect() == []
    assert train_filter(docs.limit(0)).predict("any text")[0] == "und"
