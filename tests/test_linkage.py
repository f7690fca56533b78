"""Duplicate customers against a comparison of all records. Names and addresses built here are made
up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from orderlens.plans.linkage import alike_pairs, company_records, duplicate_customers


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def all_pairs(records) -> set[tuple[str, str]]:
    blocks = defaultdict(list)
    for r in records:
        if None not in tuple(r):
            blocks[r["postal_code"]].append(r)
    return {tuple(sorted((a["record"], b["record"]))) for block in blocks.values()
            for a, b in combinations(block, 2)
            if abs(len(a["name"]) - len(b["name"])) <= 2 and abs(len(a["address"]) - len(b["address"])) <= 2
            and edits(a["name"], b["name"]) <= 2 and edits(a["address"], b["address"]) <= 2}


@pytest.mark.parametrize("common", [0, 3, 1000])
def test_pairs_equal_a_comparison_of_all(spark, common):
    rng = random.Random(common)

    def typo(text):
        at = rng.randrange(len(text) + 1)
        return rng.choice([text[:at] + text[at + 1:], text[:at] + "x" + text[at:], text[:at] + "ß" + text[at + 1:]])

    rows = []
    for i in range(260):
        name, address = rng.choice(["ab", "abcabcab", "nordseefisch", "nordsee"]), rng.choice(["weg1", "hauptstr5"])
        for _ in range(rng.randrange(4)):
            name = typo(name)
        for _ in range(rng.randrange(3)):
            address = typo(address)
        if name and address:
            rows.append((f"C-{i}", rng.choice("12"), name, address))
    records = spark.createDataFrame(rows, "record string, postal_code string, name string, address string")
    got = {tuple(sorted(p)) for p in alike_pairs(records, common).collect()}
    assert got == all_pairs(records.collect()) and got


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_groups_equal_a_comparison_of_all_records(spark, request, name):
    root = request.getfixturevalue(name)
    group = {}

    def top(r):
        while group.setdefault(r, r) != r:
            r = group[r]
        return r

    for a, b in all_pairs(company_records(spark, root).collect()):
        low, high = sorted((top(a), top(b)))
        group[high] = low
    members = defaultdict(list)
    for r in group:
        members[top(r)].append(r)
    want = {(r, min(rs), len(rs)) for rs in members.values() for r in rs}
    assert {tuple(r) for r in duplicate_customers(spark, root).collect()} == want and want
