"""Corpus-wide operators on empty tables and on very long texts. All texts are made up."""

from __future__ import annotations

import pytest

from orderlens.llm import jaccard_join, repeated_passages

DOC = "doc_id long, text string"


@pytest.mark.parametrize("find", [repeated_passages.remove_repeats, jaccard_join.near_duplicates])
def test_no_rows_in_none_out(spark, find):
    assert find(spark.createDataFrame([], DOC)).count() == 0


def test_very_long_texts(spark):
    words = [f"w{k}" for k in range(100_000)]
    long, edited = " ".join(words), " ".join([*words[:50_000], "new", *words[50_000:]])
    docs = spark.createDataFrame([(1, long), (2, edited), (3, "short"), (4, None)], DOC)
    groups = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4}
    rows = {r["doc_id"]: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert rows[1]["n_removed"] == rows[1]["n_bytes"] == len(long)
    # Only the inserted word stays: each space beside it belongs to a passage of the original.
    assert (rows[2]["n_bytes"] - rows[2]["n_removed"], rows[2]["n_spans"]) == (3, 2)
    assert rows[3]["n_removed"] == rows[4]["n_bytes"] == 0
