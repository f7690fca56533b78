"""The additive quality model: its trees against a plain search, its sums entry by entry, and its
accuracy on held-out texts. All texts here are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from orderlens.llm import quality
from orderlens.llm.quality import FEATURES, document_quality, fit, measures
from tests.conftest import data_root


def test_first_cut_of_a_tree_equals_a_search_of_all_cuts():
    rng = np.random.default_rng(1)
    for _ in range(50):
        g, h = rng.normal(size=9), rng.random(9)
        tree = quality._small_tree(g, h)

        def loss(cuts):
            edges = [0, *cuts, 9]
            return -sum(g[a:b].sum() ** 2 / (h[a:b].sum() + 1) for a, b in zip(edges, edges[1:]))

        cuts = []
        for _ in range(2):  # a cut is made where it lowers the loss most, if it does
            best = min((sorted([*cuts, c]) for c in range(1, 9) if c not in cuts), key=loss)
            if loss(best) < loss(cuts):
                cuts = best
        for a, b in zip([0, *cuts], [*cuts, 9]):
            assert np.allclose(tree[a:b], -g[a:b].sum() / (h[a:b].sum() + 1))


def test_quadrants_equal_a_search_of_all_crossings():
    rng = np.random.default_rng(2)
    g, h = rng.normal(size=(5, 4)), rng.random((5, 4))
    gain, levels = quality._quadrants(g, h)

    def parts(x, y):
        return [(slice(0, x), slice(0, y)), (slice(0, x), slice(y, 4)), (slice(x, 5), slice(0, y)), (slice(x, 5), slice(y, 4))]

    best = max(sum(g[p].sum() ** 2 / (h[p].sum() + 1) for p in parts(x, y)) for x in range(1, 5) for y in range(1, 4))
    assert np.isclose(gain, best - g.sum() ** 2 / (h.sum() + 1))
    assert len(np.unique(levels.round(12))) <= 4


def test_pairs_learn_what_no_single_measure_tells():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    row = x[3000]
    total = model.base + sum(t[sum(row[k] >= c for c in model.cuts[k])] for k, t in enumerate(model.tables))
    total += sum(t[sum(row[a] >= c for c in model.pair_cuts[a]), sum(row[b] >= c for c in model.pair_cuts[b])]
                 for (a, b), t in model.pairs.items())
    assert np.isclose(model.score(x[3000:3001])[0], 1 / (1 + np.exp(-total)))


def test_measures_of_odd_texts():
    for text in (None, "", " \n\t"):
        assert measures(text) == [0.0] * len(FEATURES)
    found = dict(zip(FEATURES, measures("BUY BUY now!\n" * 50_000)))
    assert np.isclose(found["exclamations"], 1 / 3) and np.isclose(found["top_word"], 2 / 3)
    assert found["repeated_lines"] > 0.99 and np.isfinite(measures("é" * 200_000)).all()


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_held_out_accuracy(spark, name):
    root = os.path.join(data_root(), name)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    rows = document_quality(spark, root).join(labels, "doc_id").where("held_out and quality is not null").collect()
    for label in (0, 1):
        right = [r["predicted"] == label for r in rows if r["quality"] == label]
        assert np.mean(right) > 0.97


def test_odd_tables(spark):
    good, bad = "A calm text about rivers, boats and the people on them.", "WIN $$$ WIN $$$ WIN $$$ WIN"
    rows = [(i, f"{good} Part {i}." if i % 2 else f"{bad} {i}", "x") for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, good, None), (100, None, None), (101, "", None)],
                                 "doc_id long, text string, label string")
    labels = spark.createDataFrame([*[(i, i % 2) for i in range(60)], (None, 1), (3, None), (4, 7)],
                                   "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", quality.quality(model, "text").alias("s")).collect()}
    assert all((got[i] > 0.5) == bool(i % 2) for i in range(60)) and got[100] == got[101] and got[None] > 0.5
    for some in (labels.limit(0), labels.where("quality = 1")):  # nothing to tell apart
        plain = quality.train(docs, some)
        assert len({r[0] for r in docs.select(quality.quality(plain, "text")).collect()}) == 1
    assert docs.limit(0).select(quality.quality(model, "text")).collect() == []
