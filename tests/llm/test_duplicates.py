"""Duplicate removal, compared with brute force over small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import duckdb
import numpy as np

from orderlens.llm import embedding_dedup, exact_dedup, jaccard_join, repeated_passages

DOC = "doc_id long, text string, size string, component string"


def _components(ids, linked):
    root = {i: i for i in ids}
    for a, b in linked:
        low, high = sorted((root[a], root[b]))
        root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_exact_duplicates_match_sql(spark, small_dir):
    documents = duckdb.read_parquet(os.path.join(small_dir, "documents.parquet"))
    want = duckdb.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    got = exact_dedup.exact_duplicates(spark, small_dir).drop("copies").collect()
    assert len(documents) == len(got) and sorted(map(tuple, got)) == sorted(want)


def test_digest_index_keeps_earlier_batches(spark, scratch_dir):
    index = exact_dedup.create_digest_index(spark, "digests_of_test", scratch_dir + "/index", 4)
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, ""), (4, "")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in exact_dedup.deduplicate_batch(first, index).collect()}
    assert [rows[i]["kept"] for i in (1, 2, 3, 4)] == [False, True, False, True]
    assert rows[3]["group_size"] == 3
    more = spark.createDataFrame([(9, "a"), (10, "new")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in exact_dedup.deduplicate_batch(more, index).collect()}
    assert (rows[9]["kept"], rows[9]["keep_id"], rows[10]["kept"]) == (False, 2, True)
    assert spark.table(index).count() == 3


def test_a_batch_that_runs_again_gets_the_same_answer(spark, scratch_dir):
    index = exact_dedup.create_digest_index(spark, "digests_of_repeated_batch", scratch_dir + "/index", 4)
    exact_dedup.deduplicate_batch(spark.createDataFrame([(1, "old")], "doc_id long, text string"), index)
    docs = spark.createDataFrame([(5, "old"), (6, "a"), (7, "a"), (8, "b")], "doc_id long, text string")
    # As after a stop: the index has the batch already, and its result was never stored.
    runs = [sorted(map(tuple, exact_dedup.deduplicate_batch(docs, index, batch="monday").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and [r[3] for r in runs[0]] == [False, False, True, True]
    assert spark.table(index).count() == 3


def test_one_row_of_each_text_stays(spark):
    docs = spark.createDataFrame([(1, "a", "x", "y"), (1, "a", "x", "y"), (2, "b", None, None),
                                  (None, "c", None, None)], DOC)
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["text"] for r in kept.collect()) == ["a", "b", "c"]
    assert exact_dedup.without_exact_duplicates(docs.limit(0)).count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("text_digests_")]


def test_repeated_bytes_match_brute_force(spark):
    rng = random.Random(3)
    shared = ["ab" * 130, "x" * 450, *("".join(rng.choices("abcdefé", k=k)) for k in (260, 205, 199))]
    texts = ["".join(rng.choice([rng.choice(shared), "".join(rng.choices("ghijk", k=rng.randint(1, 90)))])
                     for _ in range(rng.randint(0, 5))) for _ in range(150)]
    seen = Counter(t.encode()[s:s + 200] for t in texts for s in range(len(t.encode()) - 199))
    got = repeated_passages.remove_repeats(spark.createDataFrame(
        [*enumerate(texts), (999, None)], "doc_id long, text string")).collect()
    for row in got:
        data = texts[row["doc_id"]].encode() if row["doc_id"] != 999 else b""
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 199):
            if seen[data[s:s + 200]] > 1:
                gone[s:s + 200] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert tuple(row)[1:] == (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    assert len(got) == 151


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{k}" for k in range(400)]
    texts = ["", None, "One two", "one  TWO", "three"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(5, 120))
        for _ in range(rng.randint(1, 25)):
            copy = [rng.choice(words) if rng.random() < 0.02 else w for w in base]
            texts.append(" ".join(copy[rng.randint(0, 2):]))
    rows = [(i, t, "s", None) for i, t in enumerate(texts)]
    sets = {i: set(jaccard_join.shingle_set(t).tolist()) for i, t in enumerate(texts)}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _components(sets, linked)
    docs = spark.createDataFrame([*rows, rows[5]], DOC)
    got = jaccard_join.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}
    kept = jaccard_join.without_near_duplicates(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(want.values())


def test_texts_that_share_an_id_are_told_apart(spark):
    words = [f"w{k}" for k in range(60)]
    base, copy, other = " ".join(words), " ".join(words[1:]), " ".join(reversed(words))
    docs = spark.createDataFrame([(1, base, None, None), (2, copy, None, None), (2, other, None, None),
                                  (3, base, None, None), (3, "alone", None, None), (None, base, None, None)], DOC)
    got = sorted((r["doc_id"], r["n_shingles"], r["component_id"])
                 for r in jaccard_join.near_duplicates(docs).collect())
    assert got == [(1, 56, 1), (2, 55, 1), (2, 56, 2), (3, 1, 3), (3, 56, 1)]
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {
        (1, base), (2, other), (3, "alone"), (None, base)}


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[k % 40] + rng.normal(scale=0.12, size=16)).tolist() for k in range(1500)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_groups(df).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    found = np.array([got[k]["n_links"] for k in range(1500)])
    assert (found <= near.sum(1)).all() and found.sum() >= 0.99 * near.sum() > 0
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in range(1500, 1506))
    assert embedding_dedup.near_duplicate_groups(df.limit(0)).count() == 0


def test_identical_vectors_and_a_group_wider_than_a_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "WINDOW", 16)
    rng = np.random.default_rng(3)
    hub = rng.normal(size=8)
    group = hub + rng.normal(scale=0.02, size=(150, 8))  # all alike, many windows wide
    rest = rng.normal(size=(300, 8))
    vectors = np.concatenate([group, np.repeat(rest[:1], 60, axis=0), rest]).astype("float32")
    order = rng.permutation(len(vectors))
    rows = [(int(i), vectors[k].tolist()) for i, k in enumerate(order)]
    df = spark.createDataFrame(rows + rows[:5], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_groups(df).collect()}
    exact = vectors[order].astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    found = np.array([got[i]["n_links"] for i in range(len(order))])
    assert (found <= near.sum(1)).all() and found.sum() >= 0.995 * near.sum()
    for members in (order < 150, (order >= 150) & (order <= 210)):
        assert {got[int(i)]["component_id"] for i in np.flatnonzero(members)} == {np.flatnonzero(members)[0]}


def test_an_id_with_several_vectors_joins_their_groups(spark):
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (7, [1.0, 0.01]), (3, [0.0, 2.0]), (None, [1.0, 0.0]), (9, [1.0, -1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_dedup.near_duplicate_groups(df).collect()}
    assert got == {3: (1, 3, True), 5: (2, 3, False), 7: (1, 3, False), 9: (0, 9, True)}


def test_candidates_grow_with_a_group_not_with_its_square(spark, monkeypatch):
    """Copies with so many edits that the original is not similar, nor are the copies to each other."""
    made = []
    whole = jaccard_join._all_pairs
    monkeypatch.setattr(jaccard_join, "_all_pairs", lambda *a: made.append(whole(*a)) or made[-1])
    rng = random.Random(6)
    original = [f"w{i}" for i in range(200)]
    for copies in (100, 400):
        texts = [original]
        for _ in range(copies):
            texts.append(list(original))
            for at in rng.sample(range(200), 8):
                texts[-1][at] = f"x{rng.randrange(30)}"
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
        groups = jaccard_join.near_duplicates(docs).select("component_id").distinct().count()
        assert groups > 0.9 * copies
    few, many = (pairs.count() for pairs in made)
    assert many <= 6 * max(few, 20)


def test_long_prefixes_do_not_make_all_copies_meet(spark, monkeypatch):
    """Copies just too far from their original to be linked share nearly all of their tokens."""
    met = []
    whole = jaccard_join._meetings
    monkeypatch.setattr(jaccard_join, "_meetings", lambda *a: met.append(whole(*a)) or met[-1])
    rng = random.Random(8)
    original = [f"w{i}" for i in range(200)]
    texts = [original]
    for copy in range(150):  # five made-up edits each
        texts.append(list(original))
        for at in rng.sample(range(4, 196, 6), 5):
            texts[-1][at] = f"x{copy}"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [set(jaccard_join.shingle_set(" ".join(t)).tolist()) for t in texts]
    linked = [(a, b) for a in range(151) for b in range(a + 1, 151)
              if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == _components(range(151), linked)
    assert met[0].count() <= 10 * len(texts)  # of 11,325 pairs
